"""Words of UTF-8 texts as 64-bit hashes, computed on whole Arrow columns with numpy.

A word is a run of ASCII letters, digits and any other characters beyond ASCII; A-Z count as lower
case. All of this can be told from single UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C13)  # odd, so it has an inverse modulo 2^64
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def _letter_values() -> np.ndarray:
    code = np.arange(256)
    code[65:91] += 32
    ascii_word = ((code >= 48) & (code < 58)) | ((code >= 97) & (code < 123))
    return np.where(ascii_word | (code >= 128), mix(code.astype(np.uint64) + np.uint64(1)) | np.uint64(1), np.uint64(0))


LETTER = _letter_values()
IS_WORD = LETTER != 0


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    steps = np.full(CHUNK, _BASE), np.full(CHUNK, inverse)
    for s in steps:
        s[0] = 1
    return np.cumprod(steps[0]), np.cumprod(steps[1])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and where each row starts (one more entry at the end); null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _hash_chunk(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IS_WORD[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[breaks] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    if not len(starts):
        return np.empty(0, np.uint64), starts
    if len(data) > CHUNK:  # one word longer than a chunk: combine the hashes of its pieces
        pieces = [_hash_chunk(data[i:i + CHUNK], np.empty(0, int))[0] for i in range(0, len(data), CHUNK)]
        total = np.uint64(0)
        for piece in np.concatenate(pieces):
            total = mix(np.array([total * _BASE + piece]))[0]
        return np.array([total]), starts[:1]
    up, down = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTER[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and where each row's words start (one more entry at the end)."""
    hashes, starts, low = [], [], 0
    while low < len(data):
        high = min(low + CHUNK, len(data))
        if high < len(data):  # end the chunk between two words
            gaps = np.flatnonzero(~IS_WORD[data[low:high]])
            rows = offsets[np.searchsorted(offsets, low, "right"):np.searchsorted(offsets, high, "right")]
            last = max(low + gaps[-1] + 1 if len(gaps) else low, rows[-1] if len(rows) else low)
            if last == low:
                later = np.flatnonzero(~IS_WORD[data[high:]])
                rows = offsets[np.searchsorted(offsets, high, "right"):]
                last = min(high + later[0] if len(later) else len(data), rows[0] if len(rows) else len(data))
            high = last
        breaks = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high, "right")] - low
        h, s = _hash_chunk(data[low:high], breaks)
        hashes.append(h)
        starts.append(s + low)
        low = high
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows that hold about ``size`` units each; a longer row is a range of its own."""
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, high
        low = high
