"""Words between blanks, tabs and line breaks, found on whole Arrow columns of UTF-8 text with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def word_places(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and where each row's words start (one more entry at the end).

    Words also end at the bytes in ``cuts``.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IN_WORD[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if cuts is not None:
        cut[cuts] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return starts, ends, np.searchsorted(starts, offsets)


def number_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for every word, equal words having the same, and the distinct words in that order."""
    letters = np.r_[0, np.cumsum(ends - starts)]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(letters), pa.py_buffer(data[IN_WORD[data]])])
    numbered = words.dictionary_encode()
    return numbered.indices.to_numpy().astype(np.int64), numbered.dictionary
