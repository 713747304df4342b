"""FM-index over word numbers: all occurrences of many phrases at once, by backward search.

Symbol 0 separates stretches of text; no phrase holds it.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """Bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.zeros(len(self.words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.words), out=self.before[1:])

    def ones(self, i: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[i >> 6] + np.bitwise_count(self.words[i >> 6] & below)


class WaveletMatrix:
    """Counts of any symbol before any position of a sequence, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for shift in range(max(1, int(size - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.base = self._follow(np.arange(size), np.zeros(size, np.int64))

    def _follow(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(i)
            i = np.where(symbol >> shift & 1, zeros + ones, i - ones)
        return i

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        return self._follow(symbol, i) - self.base[symbol]


def sort_suffixes(text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling. Every separator is a symbol of its own, smaller than all words,
    so suffixes differ at the latest where their stretch ends. ``first[c]``: symbols below c."""
    rank = first[text]
    separators = np.flatnonzero(text == 0)
    rank[separators] = np.arange(len(separators))
    order = np.argsort(rank, kind="stable")
    ranked = rank[order]
    tied = np.zeros(len(text), bool)
    same = ranked[1:] == ranked[:-1]
    tied[1:] |= same
    tied[:-1] |= same
    open_, k = order[tied], 1
    while len(open_):
        group = rank[open_]
        key = group << 32 | rank[open_ + k]  # a tied suffix has k words, so open_ + k is in the text
        by = np.argsort(key, kind="stable")
        open_, key, group = open_[by], key[by], group[by]
        at = np.arange(len(key))
        new_group = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        place = group + at - np.repeat(new_group, np.diff(np.r_[new_group, len(key)]))
        order[place] = open_
        new_key = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[new_key, len(key)])
        rank[open_] = np.repeat(place[new_key], sizes)
        open_, k = open_[np.repeat(sizes > 1, sizes)], 2 * k
    return order


class FMIndex:
    """Index of ``text`` (symbols below ``size``, ending with 0), with text positions kept for every
    ``step``-th word and for the first word of each stretch."""

    def __init__(self, text: np.ndarray, size: int, step: int = 8):
        self.first = np.zeros(size + 1, np.int64)
        np.cumsum(np.bincount(text, minlength=size), out=self.first[1:])
        order = sort_suffixes(text, self.first)
        self.before = text[order - 1]  # the Burrows-Wheeler transform; text[-1] is 0
        self.counts = WaveletMatrix(self.before, size)
        kept = (order % step == 0) | (self.before == 0)
        self.kept, self.positions = Bits(kept), order[kept]
        self.is_kept = kept

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.counts.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``phrases``: one row each, padded with 0 in front. Numbers of those that occur, and their
        ranges in suffix order."""
        found = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[found, column]
            pad = symbol == 0
            low = np.where(pad, low, self._step(symbol, low))
            high = np.where(pad, high, self._step(symbol, high))
            some = low < high
            found, low, high = found[some], low[some], high[some]
        return found, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their place in suffix order."""
        out, steps = np.empty(len(rows), np.int64), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            done = self.is_kept[rows]
            out[waiting[done]] = self.positions[self.kept.ones(rows[done])] + steps
            waiting, rows, steps = waiting[~done], rows[~done], steps + 1
            rows = self._step(self.before[rows], rows)
        return out
