"""Hashes of words and word shingles for whole batches of texts at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tidemark.llm.common import WORD_SPACE

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WORD_SPACE)] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text hashed in one go. Each needs about fifty bytes of memory meanwhile.
AT_ONCE = 1 << 19


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers spread evenly, the same for equal inputs on every machine."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts`` in order, and the number of words in each text."""
    raw = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(r) + 1 for r in raw])
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8) if raw else np.zeros(0, np.uint8)
    space = _IS_SPACE[data]
    before = np.concatenate(([True], space[:-1]))
    starts = np.flatnonzero(~space & before)
    stops = np.flatnonzero(space & ~before)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    # A word's hash sums its bytes, each times an odd power that tells its place in the word.
    lengths = stops - starts
    powers = np.cumprod(np.full(int(lengths.max()), _ODD, np.uint64))
    hashes = np.empty(len(starts), np.uint64)
    bounds = np.unique(np.searchsorted(starts, np.arange(0, len(data) + AT_ONCE, AT_ONCE)))
    for first, last in zip(bounds[:-1], bounds[1:]):
        own = lengths[first:last]
        heads = np.cumsum(own) - own
        place = np.arange(own.sum()) - np.repeat(heads, own)
        hashes[first:last] = np.add.reduceat(_BYTE[data[place + np.repeat(starts[first:last], own)]] * powers[place], heads)
    words_before = np.searchsorted(starts, ends)
    return mixed(hashes + lengths.astype(np.uint64)), np.diff(words_before, prepend=0)


class Shingles(NamedTuple):
    """Distinct shingles of each text, by hash: ``hashes[offsets[i]:offsets[i + 1]]`` is sorted; ``counts`` are their repeats."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def shingles(texts: list[str], width: int = 5) -> Shingles:
    """The shingles of ``width`` words of each text. A shorter text with a word is one shingle; one without has none."""
    words, sizes = word_hashes(texts)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    hashes, counts, offsets = [], [], [0]
    if len(words) >= width:
        joined = np.zeros(len(words) - width + 1, np.uint64)
        for i in range(width):
            joined = mixed(joined + words[i : len(words) - width + 1 + i])
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= width:
            found = np.sort(joined[start : end - width + 1])
        elif end > start:
            short = np.zeros(1, np.uint64)
            for word in words[start:end]:
                short = mixed(short + word)
            found = short
        else:
            found = words[:0]
        first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1]))) if len(found) else np.zeros(0, np.int64)
        hashes.append(found[first])
        counts.append(np.diff(first, append=len(found)))
        offsets.append(offsets[-1] + len(first))
    flat = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return Shingles(flat(hashes, np.uint64), flat(counts, np.int64), np.array(offsets))
