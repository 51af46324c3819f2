"""Toxicity scores: a support vector machine over a subsequence kernel, approximated from Nyström landmarks.

The kernel of two words sums, over the sequences of three letters that both
hold in this order, ``DECAY`` to the power of the stretches they take up, up to
``WIDEST`` letters. Letters that are inserted, doubled or left out weaken a match but
do not end it. Landmarks are words and word beginnings that tell toxic from clean
training texts, and the clean words most like them. A word's features are its kernel
values with the landmarks, whitened by the landmarks' own kernel.

Labels mark whole texts, while a few words make a text toxic. So the machine is
trained on one sentence part of each toxic text, its most toxic word so far, against
the clean texts' words; clean words that score highest join the training set in turns.
A text's score is its most toxic word's margin, as a probability on the training texts.

The machine is linear in the letter sequences, so once it is trained the landmarks
fold into one weight per sequence, and scoring a word only sums its weights.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, text_of

DECAY = 0.7
WIDEST = 6
STRONG_LANDMARKS, CLEAN_LANDMARKS = 80, 240
#: Labelled texts of each class that a model is fitted on, at most.
TRAINING_TEXTS = 3000
LONGEST_WORD = 30
#: Letter sequences are told apart by a hash of this many values.
SLOTS = 1 << 18
_WORD = re.compile(r"[^\W\d_]+(?:[^\w\s]{1,2}[^\W\d_]+)*")
_DIGITS_INSIDE = re.compile(r"[^\W\d_]++(?:[\d_]{1,2}[^\W\d_]++)++")
_SPACED = re.compile(r"(?<![^\W\d_])[^\W\d_](?:[\W\d_]{1,3}[^\W\d_](?![^\W\d_])){2,}+")
_INNER = re.compile(r"[\W\d_]+")
#: Steps to the second and third letter of a sequence, and the weight of the stretch.
_STEPS = [(i, i + j, DECAY ** (i + j - 2)) for i in range(1, WIDEST - 1) for j in range(1, WIDEST - i)]


def words_of(text: str) -> set[str]:
    """The distinct lower-case words, with those that marks, digits or gaps take apart.

    Marks inside a word (``i.d-iot``) are left out, and its parts count as words too. Parts
    around digits and underscores (``id1iot``) and single letters in a row (``i d i o t``)
    are joined. Longer words come as overlapping windows of ``LONGEST_WORD`` letters.
    """
    text = text.lower()
    found = set(_WORD.findall(text))
    marked = {w for w in found if not w.isalpha()}
    found |= {part for w in marked for part in _INNER.split(w) if len(part) > 2}
    joined = {_INNER.sub("", w) for w in {*found, *_DIGITS_INSIDE.findall(text), *_SPACED.findall(text)}}
    half = LONGEST_WORD // 2
    return {w[at : at + LONGEST_WORD] for w in joined for at in (range(0, len(w) - half, half) if len(w) > LONGEST_WORD else (0,))}


def _sequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """The letter sequences of all words, step by step: word number, slot, weight. Word ends count as letters."""
    width = min(LONGEST_WORD, max(map(len, words), default=1)) + 2
    letters = np.array([("^" + w[: width - 2] + "$").ljust(width, "\0") for w in words], f"<U{width}").view(np.uint32).reshape(len(words), width).astype(np.int64)
    for second, third, weight in _STEPS:
        if third < width:
            row, at = np.nonzero(letters[:, third:])
            mix = (letters[row, at] * 1_000_003 + letters[row, at + second]) * 1_000_003 + letters[row, at + third]
            yield row, (mix * 0x9E3779B1 >> 12) % SLOTS, weight


def _sums(words: list[str], table: np.ndarray) -> np.ndarray:
    """The sum of ``table`` over each word's sequences, in proportion to their own length."""
    total, norm = np.zeros(len(words)), np.full(len(words), 1e-9)
    for row, slot, weight in _sequences(words):
        total += np.bincount(row, table[slot] * weight, len(words))
        norm += np.bincount(row, minlength=len(words)) * weight**2
    return total / np.sqrt(norm)


def _spread(words: list[str], values: np.ndarray) -> np.ndarray:
    """The table of all words' sequences, each word times its value: the transpose of :func:`_sums`."""
    table, norm = np.zeros(SLOTS), np.full(len(words), 1e-9)
    for row, _, weight in _sequences(words):
        norm += np.bincount(row, minlength=len(words)) * weight**2
    scaled = values / np.sqrt(norm)
    for row, slot, weight in _sequences(words):
        table += np.bincount(slot, scaled[row] * weight, SLOTS)
    return table


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """The normalised kernel of every word with every landmark."""
    norm = np.full(len(landmarks), 1e-9)
    parts = [(row, slot, weight) for row, slot, weight in _sequences(landmarks)]
    for row, _, weight in parts:
        norm += np.bincount(row, minlength=len(landmarks)) * weight**2
    slots = np.unique(np.concatenate([slot for _, slot, _ in parts]))
    place = np.full(SLOTS, -1)
    place[slots] = np.arange(len(slots))
    marks = np.zeros((len(slots), len(landmarks)))
    for row, slot, weight in parts:
        np.add.at(marks, (place[slot], row), weight / np.sqrt(norm[row]))
    out, own = np.zeros((len(words), len(landmarks))), np.full(len(words), 1e-9)
    for row, slot, weight in _sequences(words):
        own += np.bincount(row, minlength=len(words)) * weight**2
        row, at = row[place[slot] >= 0], place[slot][place[slot] >= 0]
        if len(row):
            first = np.flatnonzero(np.diff(row, prepend=-1))
            out[row[first]] += np.add.reduceat(marks[at] * weight, first)
    return out / np.sqrt(own)[:, None]


class Model(NamedTuple):
    """A weight per letter sequence, and how margins become probabilities."""

    table: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, words: list[str]) -> np.ndarray:
        """How toxic each word is: above zero on the toxic side."""
        parts = [_sums(words[i : i + 20_000], self.table) + self.bias for i in range(0, len(words), 20_000)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def probability(self, margins) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.asarray(margins, float) + self.shift, -30, 30)))


def _machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 400) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by accelerated gradient steps."""
    x = np.concatenate([x, np.ones((len(x), 1))], 1)
    sign = np.where(y, 1.0, -1.0)
    step = 1 / (2 * np.linalg.norm(x * np.sqrt(weight)[:, None], 2) ** 2 + 1e-4)
    w = ahead = np.zeros(x.shape[1])
    for turn in range(rounds):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - step * (1e-4 * ahead - 2 * x.T @ (weight * sign * slack))
        w, ahead = new, new + turn / (turn + 3) * (new - w)
    return w[:-1], float(w[-1])


def _telling(bags: list[set[str]], toxic: np.ndarray) -> dict[str, float]:
    """Words and word beginnings that toxic texts hold more often than clean ones: by how much."""
    forms = lambda bag: {w[:n] for w in bag for n in range(4, min(len(w), 9))} | {w + "$" for w in bag if len(w) > 2}
    counts = [Counter(f for bag, t in zip(bags, toxic) if t == side for f in forms(bag)) for side in (True, False)]
    bad, good = max(1, toxic.sum()), max(1, (~toxic).sum())
    gain = lambda n, m: n / bad * np.log((n / bad + 1e-3) / (m / good + 1e-3))
    return {f: g for f, n in counts[0].items() if n > 2 and (g := gain(n, counts[1][f])) > 0}


def fit(texts: list[str], toxic) -> Model:
    """A model from labelled texts; where one label is missing, every text scores its share."""
    bags, toxic = [words_of(t) for t in texts], np.asarray(toxic, bool)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    told = _telling(bags, toxic)
    if not told or toxic.all():
        return Model(np.zeros(SLOTS), 0.0, 0.0, float(np.log(share / (1 - share))))
    strong: list[str] = []
    for form in sorted(told, key=lambda f: (-told[f], -len(f), f)):
        word = form.rstrip("$")
        if not any(word.startswith(s[:4]) and told[form] < 0.9 * told.get(s, 0) for s in strong[:STRONG_LANDMARKS]):
            strong.append(form)
        if len(strong) == STRONG_LANDMARKS:
            break
    strong = sorted({f.rstrip("$") for f in strong})
    clean = sorted(set().union(*(bag for bag, t in zip(bags, toxic) if not t)))
    like = _sums(clean, _spread(strong, np.ones(len(strong))))
    near = [clean[i] for i in np.argsort(-like, kind="stable")[:CLEAN_LANDMARKS]]
    landmarks = strong + [w for w in near if w not in strong]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
    keep = values > 1e-4
    whitening = vectors[:, keep] / np.sqrt(values[keep])

    rank = lambda w: max([told.get(w + "$", 0.0), *(told.get(w[:n], 0.0) for n in range(4, min(len(w), 9)))])
    worst = [max(bag, key=lambda w: (rank(w), w)) for bag, t in zip(bags, toxic) if t and bag]
    times = Counter(w for w in worst if rank(w) > 0)
    against = near + clean[:: max(1, len(clean) // 2000)]
    for _ in range(5):
        against = sorted(set(against) - times.keys())
        rows = [*times, *against]
        label = np.arange(len(rows)) < len(times)
        weight = np.concatenate([np.sqrt(list(times.values())) / np.sqrt(list(times.values())).sum(), np.full(len(against), 4 / len(against))])
        weights, bias = _machine(kernel(rows, landmarks) @ whitening, label, weight)
        model = Model(_spread(landmarks, whitening @ weights), bias, 1.0, 0.0)
        margins = model.margins(clean)
        against += [clean[i] for i in np.argsort(-margins, kind="stable")[:500]]
    return _scaled(model, bags, toxic)


def _scaled(model: Model, bags: list[set[str]], toxic: np.ndarray) -> Model:
    """The model with margins turned into probabilities by a logistic fit on the texts' most toxic words."""
    words = sorted(set().union(*bags))
    margin = dict(zip(words, model.margins(words)))
    best = np.array([max((margin[w] for w in bag), default=-2.0) for bag in bags])
    x = np.stack([best, np.ones(len(best))], 1)
    line = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, x.T @ (p - toxic) + 1e-3 * line), -1, 1)
    return model._replace(slope=float(line[0]), shift=float(line[1]))


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """A model fitted on the texts of up to ``TRAINING_TEXTS`` labelled ids of each label, chosen by a hash of ``key``.

    The ids are chosen before any text is read. Null keys and labels, and labels without a document, are left out.
    """
    known = labels.select(key, (F.col(label) == 1).alias("is_toxic")).dropna()
    first = lambda side: known.filter(side).orderBy(F.xxhash64(key), key).limit(TRAINING_TEXTS)
    chosen = F.broadcast(first("is_toxic").unionByName(first("not is_toxic")))
    sample = documents.select(key, text_of(documents, text).alias("t")).join(chosen, key).orderBy(key, "t").select("t", "is_toxic").toPandas()
    return fit(sample["t"].tolist(), sample["is_toxic"].to_numpy(bool))


def with_toxicity(df: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``df`` with one more, last column: the score of each whole text, from 0 to 1.

    A text without a word scores like one whose words are all far on the clean side. Where a
    column named ``into`` exists, the new one gets underscores at its end.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for batch in batches:
            bags = [words_of(t) for t in batch]
            new = sorted(set().union(*bags) - known.keys())
            known.update(zip(new, model.margins(new).tolist()))
            yield pd.Series(model.probability([max(map(known.__getitem__, bag), default=-2.0) for bag in bags]))
            if len(known) > 1_000_000:  # bounds a task's memory; words are scored anew when they return
                known.clear()

    return df.withColumn(free_name(df, into), scored(text_of(df, text)))
