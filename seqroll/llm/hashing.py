"""Hash the words of a whole text with numpy, without a Python object per word.

Words are the stretches between ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  All hashes are 64 bits wide and
the same on every machine and in every run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in pieces of about this many bytes, so that a very long one needs little memory.
PIECE_BYTES = 1 << 20

IN_WORD = np.ones(256, bool)
IN_WORD[list(b" \t\n\v\f\r")] = False
_SPACE = re.compile(rb"[ \t-\r]")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _factors(n: int) -> np.ndarray:
    """`n` fixed pseudo-random odd factors."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_BY_PLACE = _factors(1 << 12)


def _pieces(data: bytes) -> Iterator[bytes]:
    """Cut at white space only."""
    start = 0
    while start < len(data):
        found = _SPACE.search(data, start + PIECE_BYTES)
        end = found.end() if found else len(data)
        yield data[start:end]
        start = end


def _piece_hashes(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    inside = IN_WORD[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    longest = int(lengths.max())
    by_place = _BY_PLACE if longest <= len(_BY_PLACE) else _factors(longest)
    return mix(np.add.reduceat((codes[inside].astype(np.uint64) + np.uint64(1)) * by_place[place], first))


def word_hashes(data: bytes) -> np.ndarray:
    """One hash for each word, in order."""
    if len(data) <= PIECE_BYTES:
        return _piece_hashes(data)
    return np.concatenate([_piece_hashes(piece) for piece in _pieces(data)])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` words; fewer words make one run of their own, none make none."""
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.uint64)
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k, factor in enumerate(_factors(size)):
        total += words[k:len(words) - size + 1 + k] * factor
    return mix(total)


def texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; a null is empty."""
    return (value.as_py() or b"" for value in column.cast(pa.binary()))
