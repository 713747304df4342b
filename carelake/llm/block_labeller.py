"""Bidirectional LSTM in numpy that labels every block of a page from the whole page."""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa

from carelake.llm.words import utf8, word_hashes

PATH_SIZE, WORD_SIZE, HIDDEN = 160, 32, 16
INPUT = PATH_SIZE + WORD_SIZE + 4


@lru_cache(maxsize=100_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH_SIZE, np.float32)
    for word in path:
        a, b = divmod(zlib.crc32(word.encode()), PATH_SIZE)
        out[[b, a % PATH_SIZE]] = 1
    return out


def features(page: list[tuple[str, tuple[str, ...], int]]) -> np.ndarray:
    """One row per block: hashed tag path, hashed words, length, share of link text, and place."""
    out = np.zeros((len(page), INPUT), np.float32)
    if not page:
        return out
    hashes, rows = word_hashes(*utf8(pa.array([text for text, _, _ in page])))
    counts = np.diff(rows)
    cell = np.repeat(np.arange(len(page)), counts) * WORD_SIZE + (hashes >> np.uint64(59)).astype(np.int64)
    words = np.bincount(cell, minlength=len(page) * WORD_SIZE).reshape(len(page), WORD_SIZE)
    length = np.array([len(text) for text, _, _ in page])
    out[:, :PATH_SIZE] = [_path_vector(path) for _, path, _ in page]
    out[:, PATH_SIZE:-4] = words / np.maximum(counts, 1)[:, None]
    out[:, -4], out[:, -3] = np.log1p(length) / 8, np.array([linked for _, _, linked in page]) / length
    out[:, -2], out[:, -1] = np.linspace(0, 1, len(page)), 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """Two LSTMs, one for each direction, and a logistic output over both their states."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None, seed: int = 4):
        rng = np.random.default_rng(seed)
        self.w = weights or {
            **{f"x{d}": rng.normal(0, 0.1, (INPUT, 4 * HIDDEN)) for d in (0, 1)},
            **{f"h{d}": rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)) for d in (0, 1)}, "out": rng.normal(0, 0.2, 2 * HIDDEN), "bias": np.zeros(1)}

    def _run(self, x: np.ndarray, mask: np.ndarray, d: int, keep: bool):
        """States over time for a batch (time, page, input); padding leaves the state as it is."""
        inputs, h, c = x @ self.w[f"x{d}"], np.zeros((x.shape[1], HIDDEN), x.dtype), np.zeros((x.shape[1], HIDDEN), x.dtype)
        states, trace = np.zeros((*x.shape[:2], HIDDEN), x.dtype), []
        for t in range(len(x)) if d == 0 else range(len(x) - 1, -1, -1):
            gates = inputs[t] + h @ self.w[f"h{d}"]
            i, f, o = _sigmoid(gates[:, :HIDDEN]), _sigmoid(gates[:, HIDDEN:2 * HIDDEN] + 1), _sigmoid(gates[:, 2 * HIDDEN:3 * HIDDEN])
            g, m = np.tanh(gates[:, 3 * HIDDEN:]), mask[t][:, None]
            new = f * c + i * g
            wave = np.tanh(new)
            if keep:
                trace.append((t, i, f, o, g, c, h, wave, m))
            c, h = np.where(m, new, c), np.where(m, o * wave, h)
            states[t] = h
        return states, trace

    def probabilities(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(x, mask, d, False)[0] for d in (0, 1)], axis=2)
        return _sigmoid(both @ self.w["out"] + self.w["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss over all blocks."""
        runs = [self._run(x, mask, d, True) for d in (0, 1)]
        both = np.concatenate([r[0] for r in runs], axis=2)
        error = (_sigmoid(both @ self.w["out"] + self.w["bias"]) - y) * mask / mask.sum()
        grad = {"out": np.einsum("tb,tbh->h", error, both), "bias": error.sum(keepdims=True).ravel()}
        for d, (_, trace) in enumerate(runs):
            from_out = error[:, :, None] * self.w["out"][d * HIDDEN:(d + 1) * HIDDEN]
            dh, dc = np.zeros(from_out.shape[1:]), np.zeros(from_out.shape[1:])
            gates, grad[f"h{d}"] = np.zeros((*x.shape[:2], 4 * HIDDEN)), np.zeros_like(self.w[f"h{d}"])
            for t, i, f, o, g, c, h, wave, m in reversed(trace):
                dh = dh + from_out[t]
                down = np.where(m, dh * o * (1 - wave ** 2) + dc, 0)
                gates[t] = np.concatenate([down * g * i * (1 - i), down * c * f * (1 - f), np.where(m, dh * wave * o * (1 - o), 0), down * i * (1 - g ** 2)], axis=1)
                grad[f"h{d}"] += h.T @ gates[t]
                dh, dc = np.where(m, 0, dh) + gates[t] @ self.w[f"h{d}"].T, np.where(m, down * f, dc)
            grad[f"x{d}"] = np.einsum("tbi,tbg->ig", x, gates, optimize=True)
        return grad


def batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of different length as one array (time, page, input), with a mask of real blocks."""
    x = np.zeros((max([1, *map(len, pages)]), len(pages), INPUT), np.float32)
    mask = np.zeros(x.shape[:2], bool)
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, True
    return x, mask


def fit(pages: list[np.ndarray], labels: list[np.ndarray], passes: int = 6, size: int = 32) -> Labeller:
    """Adam over batches of pages of similar length."""
    model, rng = Labeller(), np.random.default_rng(6)
    mean, square = ({k: np.zeros_like(v) for k, v in model.w.items()} for _ in (0, 1))
    step = 0
    order = np.argsort([len(p) for p in pages], kind="stable")
    groups = [order[i:i + size] for i in range(0, len(order), size)]
    for _ in range(passes):
        for k in rng.permutation(len(groups)):
            x, mask = batch([pages[i] for i in groups[k]])
            y = np.zeros(mask.shape)
            for c, i in enumerate(groups[k]):
                y[:len(labels[i]), c] = labels[i]
            step += 1
            for name, g in model.gradients(x.astype(np.float64), mask, y).items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g * g
                model.w[name] = model.w[name] - 0.02 * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
    return model
