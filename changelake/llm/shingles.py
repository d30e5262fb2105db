"""Hashes of word n-grams, computed on whole texts at once."""

from __future__ import annotations

import numpy as np

from .decontamination import words_of

WIDTH = 5
_RANDOM = np.random.default_rng(20_240_229)
_BYTE = _RANDOM.integers(0, 1 << 63, 256, np.uint64)
_ODD = _RANDOM.integers(0, 1 << 62, 16, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = _ODD[-1]
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_powers: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def _steps(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse, for ``n`` positions."""
    global _powers
    if len(_powers[0]) < n:
        _powers = tuple(np.cumprod(np.full(max(n, 1 << 16), x)) for x in (_STEP, _BACK))
    return _powers[0][:n], _powers[1][:n]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each normalised word of a UTF-8 text, in order."""
    words = words_of(text)
    if not words:
        return np.zeros(0, np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    # Sum of byte * step^position within the word, as differences of one running sum.
    powers, back = _steps(len(data))
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * powers)])
    return mixed((running[ends] - running[starts]) * back[starts] + lengths.astype(np.uint64))


def shingle_set(text: bytes, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run, an empty one none."""
    words = word_hashes(text)
    n = max(1, len(words) - width + 1) if len(words) else 0
    total = np.zeros(n, np.uint64)
    for i in range(min(width, len(words))):
        total += words[i : i + n] * _ODD[i]
    return np.unique(mixed(total))
