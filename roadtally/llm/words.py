"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of digits, letters a-z and characters beyond ASCII, after
folding A-Z to lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[9:14] = _NOT_SPACE[28:33] = False
# A random number for each byte at each of 64 places in a word.
_PLACES = 64
_CODES = np.random.default_rng(71).integers(0, 2**64, _PLACES * 256, dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``hashes`` of all words; ``starts`` and ``ends`` of each in ``data``, the
    folded UTF-8 bytes; words ``bounds[d]`` to ``bounds[d + 1]`` are text ``d``'s."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def slices(texts: list[str], chars: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Stretches of the list that hold about ``chars`` characters or one text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on every bit of the input."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each of several spans, none empty, in order and apart."""
    sizes = ends - starts
    heads = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(heads, sizes)
    codes = _CODES[(place % _PLACES) * 256 + data[place + np.repeat(starts, sizes)]]
    if sizes.max() > _PLACES:
        codes *= (2 * (place // _PLACES) + 1).astype(np.uint64)
    return mixed(np.add.reduceat(codes, heads) + sizes.astype(np.uint64))


def hashed_words(texts: list[str], as_written: bool = False) -> Words:
    """The words of a list of texts, in order.

    Words ``as_written`` are whatever stands between ASCII white space, unfolded.
    """
    parts = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join(parts), np.uint8)
    data = data if as_written else _FOLD[data]
    inside = (_NOT_SPACE if as_written else _IN_WORD)[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    firsts = np.cumsum([0, *[len(p) + 1 for p in parts]])
    bounds = np.searchsorted(starts, firsts)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, bounds, data)
    return Words(span_hashes(data, starts, ends), starts, ends, bounds, data)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` successive hashes."""
    count = max(len(hashes) - n + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * STEP + hashes[i:i + count]
    return mixed(out)
