"""Hashes of words and of runs of words, for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_AS_IS = np.arange(256, dtype=np.uint64)
_LOWER = _AS_IS.copy()
_LOWER[65:91] += np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD2
    return x ^ (x >> np.uint64(29))


def utf8(part: pa.RecordBatch) -> list[bytes]:
    """The texts of a batch in UTF-8."""
    return part.column("text").cast(pa.binary()).to_pylist()


def word_hashes(contents: list[bytes], lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in all texts, and for each text where its words end.

    Words are separated by ASCII white space; with ``lower``, A-Z counts as a-z.
    """
    data = np.frombuffer(b" ".join([*contents, b""]), np.uint8)
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    begins = np.flatnonzero(begins)
    if not len(begins):
        return np.empty(0, np.uint64), np.zeros(len(contents), np.int64)
    place = np.arange(len(data))[begins[0]:] - np.repeat(begins, np.diff(begins, append=len(data)))
    letters = mixed(((_LOWER if lower else _AS_IS)[data[begins[0]:]] + np.uint64(1)) * ODD + place.astype(np.uint64) * _ODD2)
    letters[space[begins[0]:]] = 0
    return (mixed(np.add.reduceat(letters, begins - begins[0])),
            np.searchsorted(begins, np.cumsum([len(c) + 1 for c in contents])))


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each ``length`` successive words."""
    found = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        found = mixed(found * ODD + words[k:len(found) + k])
    return found
