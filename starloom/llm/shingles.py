"""Hashes of word shingles, for many texts at once.

Words are runs of anything but ASCII white space, with A-Z in lower case.  A
text's set holds its distinct five-word sequences; a shorter text is one sequence
as a whole, and a text without words has an empty set.  Sequences are compared as
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
TEXT_BYTES_AT_ONCE = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (SplitMix64's last step)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    return mixed(steps) | np.uint64(1)


_MULTIPLIERS = numbered(1 << 12, 1)


def _multipliers(longest: int) -> np.ndarray:
    return _MULTIPLIERS if longest <= len(_MULTIPLIERS) else numbered(longest, 1)


_WORD_PLACES = numbered(SHINGLE_WORDS, 2)


def batches_of_texts(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8 in lower case, in runs of about TEXT_BYTES_AT_ONCE."""
    run, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace").lower()  # bytes.lower() changes A-Z only
        run.append(data)
        size += len(data)
        if size >= TEXT_BYTES_AT_ONCE:
            yield run
            run, size = [], 0
    if run:
        yield run


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and how many words each text has."""
    joined = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    inside = ~_SPACE[joined]
    edges = np.diff(inside.astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    lengths = ends - starts
    chars = joined[inside].astype(np.uint64) + np.uint64(1)
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(len(chars)) - np.repeat(offsets, lengths)
    sums = np.add.reduceat(chars * _multipliers(int(lengths.max()))[place], offsets)
    return mixed(sums + lengths.astype(np.uint64)), counts


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order."""
    for run in batches_of_texts(texts):
        words, counts = word_hashes(run)
        rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for k in range(SHINGLE_WORDS):
            rolled += words[k:k + len(rolled)] * _WORD_PLACES[k]
        rolled, at = mixed(rolled), 0
        for n in counts.tolist():
            if n >= SHINGLE_WORDS:
                yield np.unique(rolled[at:at + n - SHINGLE_WORDS + 1])
            elif n:
                # Another last step, so that a short text never equals a shingle.
                yield mixed((words[at:at + n] * _WORD_PLACES[:n]).sum(keepdims=True) ^ np.uint64(n))
            else:
                yield np.zeros(0, np.uint64)
            at += n


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of their union, exactly."""
    small, large = sorted((len(a), len(b)))
    if not small or 100 * small < percent * large:
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)
