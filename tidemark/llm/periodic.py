"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a longest stretch whose words equal those ``period`` places on, at
least ``TURNS`` periods and ``SHORTEST`` words long. It is found by convolution.
At every scale B = 1, 2, 4, ... the words are cut into blocks of B. A run with a
period from B to 2B - 1 holds a whole block and that block's next occurrence, so
each block is compared with the 2B words after it at all distances at once: the
sum of squared differences of the word numbers is one correlation, computed
exactly by a number-theoretic transform modulo ``PRIME``. Where it is zero the
block occurs again (this is checked word by word), and the distance is a
period whose run is then extended by less than a block on either side.

Blocks that cannot occur again (one of their words does not come back within 2B
places) or that lie deep inside a run found at a smaller scale are left out of
the transform: what they could show is known. The work for n words is thus
O(n log² n) at most, also for a text that is one single run.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, slices, text_of

#: 15 * 2^27 + 1: products of residues fit 64 bits, and transforms of up to 2^27 words exist. 31 generates its units.
PRIME, GENERATOR, LARGEST = 2013265921, 31, 27
#: A run holds its period at least so often, and at least so many words.
TURNS, SHORTEST = 4, 6
#: Words transformed at once, which bounds a task's working memory.
AT_ONCE = 1 << 20

RESULT = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _powers(root: int, n: int) -> np.ndarray:
    """1, root, root², ... (n values, n a power of two) modulo PRIME."""
    out = np.ones(1, np.int64)
    while len(out) < n:
        out = np.concatenate([out, out * pow(root, len(out), PRIME) % PRIME])
    return out


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of every row, in bit-reversed order; ``inverse`` takes that order back."""
    count, size = rows.shape
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    halves = [size >> k for k in range(1, size.bit_length())]
    for half in reversed(halves) if inverse else halves:
        step = pow(root, size // (2 * half), PRIME)
        turns = _powers(pow(step, -1, PRIME) if inverse else step, half)
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        if inverse:
            high = high * turns % PRIME
        both = np.stack([low + high, low - high], axis=2) % PRIME
        if not inverse:
            both[:, :, 1] = both[:, :, 1] * turns % PRIME
        rows = both.reshape(count, size)
    return rows * pow(size, -1, PRIME) % PRIME if inverse else rows


def occurrences(words: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks (by first word) occur again ``size`` to ``2 * size - 1`` words on: their starts and the distances.

    ``words`` holds ``3 * size`` words after the last block's start.
    """
    place = np.arange(2 * size)
    starts, distances = [], []
    for at in range(0, len(blocks), max(1, AT_ONCE // size)):
        first = blocks[at : at + max(1, AT_ONCE // size)]
        own = words[first[:, None] + place[:size]]
        later = words[first[:, None] + size + place]
        backwards = np.zeros_like(later)
        backwards[:, -place[:size]] = own
        crossed = transform(transform(backwards) * transform(later) % PRIME, inverse=True)[:, :size]
        squares = np.cumsum(np.pad(later * later % PRIME, ((0, 0), (1, 0))), axis=1)
        differences = (own * own % PRIME).sum(1)[:, None] + squares[:, size : 2 * size] - squares[:, :size] - 2 * crossed
        block, shift = np.nonzero(differences % PRIME == 0)
        starts.append(first[block])
        distances.append(shift + size)
    return np.concatenate(starts), np.concatenate(distances)


def _reach(same: np.ndarray) -> int:
    """How many leading entries are true."""
    return len(same) if same.all() else int(same.argmin())


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, by start, then period.

    ``words`` are positive numbers below PRIME. Zeros part one text from the next; ``longest`` is the most words of a text.
    """
    n = len(words)
    width = 1 << max(0, longest // TURNS).bit_length()
    words = np.concatenate([words, np.zeros(3 * width + 1, np.int64)])
    order = np.argsort(words[:n], kind="stable")
    comes_back = np.full(n, np.iinfo(np.int64).max)
    again = words[order[1:]] == words[order[:-1]]
    comes_back[order[:-1][again]] = (order[1:] - order[:-1])[again]
    comes_back[words[:n] == 0] = np.iinfo(np.int64).max
    inside, end = np.zeros(n, np.int64), np.zeros(n, np.int64)  # period and end of a run found so far
    found: dict[tuple[int, int], int] = {}
    size = 1
    while TURNS * size <= longest:
        comes_back = comes_back[: n // size * size] if size == 1 else comes_back[: len(comes_back) // 2 * 2].reshape(-1, 2).max(1)
        blocks = np.flatnonzero(comes_back < 2 * size) * size
        blocks = blocks[(inside[blocks] == 0) | (blocks + 3 * size > end[blocks])]
        if len(blocks):
            starts, distances = occurrences(words, blocks, size)
            known = (inside[starts] > 0) & (starts + size + distances <= end[starts]) & (distances % np.maximum(inside[starts], 1) == 0)
            starts, distances = starts[~known], distances[~known]
            order = np.lexsort((starts, distances))
            starts, distances = starts[order], distances[order]
            # Neighbouring blocks at one distance belong to one run, which only the first of them seeds.
            follows = np.zeros(len(starts), bool)
            follows[1:] = (distances[1:] == distances[:-1]) & (starts[1:] == starts[:-1] + size)
            heads = np.flatnonzero(~follows)
            for start, last, period in zip(starts[heads], starts[np.append(heads[1:], len(starts)) - 1] if len(heads) else [], distances[heads]):
                if not np.array_equal(words[start : last + size], words[start + period : last + size + period]):
                    continue
                left = max(0, start - size)
                before = words[left:start]
                start -= _reach(((before == words[left + period : start + period]) & (before > 0))[::-1])
                after = words[last + size : last + 2 * size]
                stop = last + size + period + _reach((after == words[last + size + period : last + 2 * size + period]) & (after > 0))
                if stop - start >= max(SHORTEST, TURNS * period):
                    key = (int(start), int(stop - start))
                    found[key] = min(int(period), found.get(key, int(period)))
            for (start, length), period in found.items():
                if period >= size:
                    free = inside[start : start + length] == 0
                    inside[start : start + length][free] = period
                    end[start : start + length][free] = start + length
        size *= 2
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda run: (run[0], run[2]))


def runs_of_texts(texts: Sequence[str]) -> list[tuple]:
    """The row of ``RESULT`` for each text."""
    numbers: dict[bytes, int] = {}
    split = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    bounds = np.cumsum([0] + [len(words) + 1 for words in split])
    flat = np.zeros(bounds[-1], np.int64)
    for start, words in zip(bounds, split):
        flat[start : start + len(words)] = [numbers.setdefault(w, len(numbers) + 1) for w in words]
    found = find_runs(flat, max(map(len, split), default=0))
    of_text = np.searchsorted(bounds, [run[0] for run in found], side="right") - 1
    own: dict[int, list] = {}
    for text, (start, length, period) in zip(of_text.tolist(), found):
        own.setdefault(text, []).append({"start": int(start - bounds[text]), "length": length, "period": period})
    rows = []
    for number, words in enumerate(split):
        runs = own.get(number, [])
        if runs:
            kept = np.ones(len(words), bool)
            for run in runs:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        rows.append((int(bounds[number + 1] - bounds[number] - 1), runs, b" ".join(words).decode("utf-8", "surrogatepass")))
    return rows


def with_runs(df: DataFrame, text: str = "text", into: str = "periodic") -> DataFrame:
    """``df`` with one more column, the struct ``RESULT``: words, periodic runs, and the text with each run cut to one period.

    Words are parted by ASCII white space and numbered from 0. The collapsed text
    joins the words that are left by single spaces. All rows and columns stay; null
    and empty texts have no words and no runs. Where a column named ``into``
    exists, the new one gets underscores at its end; it is always the last column.
    """

    @F.pandas_udf(RESULT)
    def found(texts: pd.Series) -> pd.DataFrame:
        whole = texts.tolist()
        rows = [row for start, end in slices(whole) for row in runs_of_texts(whole[start:end])]
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return df.withColumn(free_name(df, into), found.asNondeterministic()(text_of(df, text)))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): the number of its runs, the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period. A document without runs has nulls there.
    """
    runs = F.col("periodic.runs")
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    start, length, period = -best["col2"], best["length"], -best["col3"]
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return with_runs(documents.select("doc_id", "text")).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("periodic.collapsed"), 256).alias("collapsed_sha256"),
    )
