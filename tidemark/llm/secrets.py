"""Secret scan: fixed patterns, and a conditional random field for what they miss.

Three kinds are found by pattern: ``assign`` (a key word such as ``password``, then a value),
``access`` (access key ids) and ``hex`` (long hexadecimal strings). A linear-chain
conditional random field tags the rest. Each token of a text is the beginning
of a secret, inside one, or outside. Its score comes from its own shape, the words
and marks around it, and how technical the whole text looks; neighbouring tags
add theirs. The best tags of a text are decoded by Viterbi and give spans of
kind ``tagged``, where no pattern has found anything.

The model is trained on lines into which made-up secrets, and strings that only
look like secrets, have been set. It is a table of weights that every task gets.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, slices, text_of

#: The kinds found by pattern: the pattern, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
TAGGED = "tagged"
RESULT = "array<struct<kind:string,start:long,end:long>>"

#: A token: letters, digits and the marks that secrets are made of (some only between others), or one other character.
TOKEN = re.compile(r"[\w+/.~-]+(?:[!$%#&@^*]+[\w+/.~-]+)*|[^\w\s+/.~-]")
OUTSIDE, BEGIN, INSIDE = range(3)
#: Training lines have no more tokens.
LONGEST_LINE = 32
#: Shorter tagged spans are no secrets.
SHORTEST = 6

# What made-up training lines consist of.
KEY_NAMES = (
    "password", "passwd", "pwd", "passphrase", "secret", "client_secret", "secret_key", "token", "access_token", "auth_token",
    "api_key", "apikey", "private_key", "credentials", "auth", "login_pass", "encryption_key", "bearer", "passwort", "contraseña", "mot_de_passe",
)
PLACES = (
    "{key}={secret}", "{key}: {secret}", '"{key}": "{secret}"', "export {KEY}={secret}", "the {key} is {secret}", "{key} {secret}",
    "--{key} {secret}", "{key} = '{secret}'", "Authorization: Bearer {secret}", "<{key}>{secret}</{key}>", "{key} -> {secret}",
)
HARMLESS = (
    "version {v}.{v}.{v}-beta{v}", "order {d}", "https://example.com/{w}/{w}-{d}.html", "{w}.{v}@mail{v}.example.com", "+{d}", "IMG_{d}.jpg", "{u}",
    "id={u}", "2026-0{v}-1{v}T1{v}:0{v}:00Z", "192.168.{v}.{v}", "model {W}-{v}{W}{v}", "{d} {d}", "{w}_{w}_{w}", "{w}({w}, {w}{v})", "the {key} is wrong", "forgot your {key}?",
    "{key}: {w}", "build{v}{w}{v}", "ISBN {d}", "{w}/{w}/{w}{v}.txt",
)


@dataclass(frozen=True)
class Tagger:
    """Weights of each feature and of each pair of neighbouring tags, for the tags outside, begin and inside."""

    weights: dict[str, np.ndarray]
    steps: np.ndarray


class _Kinds(dict):
    """For ``str.translate``: 0 for digits, A for capitals, a for other letters; marks stay."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = "0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        return self[code]


_KINDS, _TWICE = _Kinds(), re.compile(r"(.)\1+")


def looks(token: str) -> tuple:
    """What a token itself looks like: length, shape, changes of kind, digits, start and variety, all in steps."""
    kinds = token[:80].translate(_KINDS)
    shape = _TWICE.sub(r"\1", kinds)
    changes, n = min(len(shape), 12) // 2, len(kinds)
    return min(int(2 * math.log2(len(token))), 12), shape[:5], changes, 4 * kinds.count("0") // n, token[:3] if changes > 2 else "", 8 * len(set(token[:80])) // n


def own_features(look: tuple) -> list[str]:
    """The features of a token that :func:`looks` so."""
    return [f"{name} {value}" for name, value in zip(("length", "shape", "changes", "digits", "starts", "varied"), look)] + [f"length {look[0]}, changes {look[2]}"]


def near_features(token: str) -> list[str]:
    """What a token tells of the one after it, as the last word before it."""
    return [f"after {part}" for part in {token.lower(), *re.split(r"[_.\-/]", token.lower())}]


def mark_feature(token: str, side: str) -> list[str]:
    """What stands directly before or after a token: a mark, or a word."""
    return [f"{side} {token if len(token) == 1 and not token.isalnum() else 'word'}"]


def is_technical(token: str) -> bool:
    """Whether a token is a mark or holds anything but letters."""
    return len(token) == 1 or not token.isalpha()


def text_feature(technical: int, tokens: int) -> list[str]:
    """How many of a text's tokens are technical, in eighths."""
    return [f"technical {8 * technical // max(1, tokens)}"]


def _last_words(is_word: np.ndarray) -> np.ndarray:
    """For each position, that of the last word before it, or -1."""
    seen = np.maximum.accumulate(np.where(is_word, np.arange(len(is_word)), -1))
    return np.concatenate([[-1], seen[:-1]]).astype(int)


def planted_lines(lines: Sequence[str], seed: int) -> list[tuple[list[str], list[int]]]:
    """Each line with a made-up secret or a harmless string in it, as tokens and tags."""
    pick = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    signs = letters + letters.upper() + "0123456789"
    some = lambda alphabet, low, high: "".join(pick.choices(alphabet, k=pick.randint(low, high)))
    secrets = (
        lambda: some(signs, 16, 48), lambda: some(signs + "+/", 20, 60), lambda: some("0123456789abcdef", 16, 64), lambda: f"ghp_{some(signs, 36, 36)}",
        lambda: f"sk_live_{some(signs, 24, 24)}", lambda: f"xoxb-{some('0123456789', 11, 12)}-{some(signs, 24, 24)}", lambda: f"eyJ{some(signs, 20, 30)}.eyJ{some(signs, 30, 60)}.{some(signs + '_-', 43, 43)}",
        lambda: f"{some(letters, 4, 8)}{some('0123456789', 1, 4)}{some('!$#%', 0, 1)}{some(letters, 0, 3)}", lambda: f"{some(letters.upper(), 1, 2)}{some(signs, 6, 10)}{some('!$#%&', 1, 1)}{some('0123456789', 1, 2)}",
    )
    out = []
    for line in lines:
        words = line.split(" ")
        at = pick.randint(0, len(words))
        before, after = " ".join(words[:at]), " ".join(words[at:])
        key, secret = pick.choice(KEY_NAMES), ""
        if pick.random() < 0.5:
            secret = pick.choice(secrets)()
            middle = pick.choice(PLACES).format(key=key, KEY=key.upper(), secret="\0")
        else:
            fill = {"v": lambda: str(pick.randint(1, 9)), "d": lambda: some("0123456789", 4, 16), "w": lambda: pick.choice(words).strip(".,") or "x", "W": lambda: some(letters.upper(), 1, 3)}
            fill |= {"u": lambda: "-".join(some("0123456789abcdef", n, n) for n in (8, 4, 4, 4, 12)), "key": lambda: key}
            middle = re.sub(r"\{(\w+)\}", lambda m: fill[m.group(1)](), pick.choice(HARMLESS))
        left, _, right = f"{before} {middle} {after}".partition("\0")
        parts = [TOKEN.findall(part) for part in (left, secret, right)]
        tags = [OUTSIDE] * len(parts[0]) + [BEGIN] * bool(parts[1]) + [INSIDE] * (len(parts[1]) - 1) + [OUTSIDE] * len(parts[2])
        if 0 < len(tags) <= LONGEST_LINE:
            out.append((sum(parts, []), tags))
    return out


def train(examples: Sequence[tuple[list[str], list[int]]], rounds: int = 50, rate: float = 0.4, shrink: float = 1e-5) -> Tagger:
    """Fit the field to tagged lines by maximum likelihood: full-batch gradients with per-weight step sizes."""
    number: dict[str, int] = {"": 0}
    longest = max((len(tokens) for tokens, _ in examples), default=1)
    features = np.zeros((len(examples), longest, 16), int)
    tags = np.zeros((len(examples), longest), int)
    real = np.zeros((len(examples), longest), bool)
    for row, (tokens, own) in enumerate(examples):
        last = _last_words(np.array([t[0].isalnum() for t in tokens]))
        shared = text_feature(sum(map(is_technical, tokens)), len(tokens))
        for i, token in enumerate(tokens):
            named = own_features(looks(token)) + shared + (near_features(tokens[last[i]]) if last[i] >= 0 else [])
            named += (mark_feature(tokens[i - 1], "mark before") if i else []) + (mark_feature(tokens[i + 1], "mark after") if i + 1 < len(tokens) else [])
            ids = [number.setdefault(name, len(number)) for name in named[:16]]
            features[row, i, : len(ids)] = ids
        tags[row, : len(own)], real[row, : len(own)] = own, True
    weights, steps = np.zeros((len(number), 3)), np.zeros((3, 3))
    past = [np.full_like(weights, 1e-8), np.full_like(steps, 1e-8)]
    truth = np.eye(3)[tags]
    # Before the first and after the last token of a line stands an outside tag; padding is outside as well.
    pairs = np.zeros((3, 3))
    padded = np.pad(tags, ((0, 0), (1, 1)))
    np.add.at(pairs, (padded[:, :-1], padded[:, 1:]), 1)
    flat = features[real]
    for _ in range(rounds):
        scores = np.full((*real.shape, 3), (0, -1e9, -1e9))
        scores[real] = weights[flat].sum(1)
        grow = np.zeros((longest + 1, len(examples), 3))
        grow[0] = (0, -1e9, -1e9)
        for t in range(longest):
            grow[t + 1] = np.logaddexp.reduce(grow[t][:, :, None] + steps, axis=1) + scores[:, t]
        back = np.broadcast_to(steps[:, OUTSIDE], (len(examples), 3))
        total = np.logaddexp.reduce(grow[longest] + back, axis=1)
        expected, met = np.zeros_like(scores), np.zeros((3, 3))
        met[:, OUTSIDE] += np.exp(grow[longest] + back - total[:, None]).sum(0)
        for t in range(longest - 1, -1, -1):
            expected[:, t] = np.exp(grow[t + 1] + back - total[:, None])
            ahead = back + scores[:, t]
            met += np.exp(grow[t][:, :, None] + steps + ahead[:, None] - total[:, None, None]).sum(0)
            back = np.logaddexp.reduce(steps + ahead[:, None], axis=2)
        miss = (truth - expected)[real]
        slope = np.stack([np.bincount(flat.ravel(), np.repeat(miss[:, tag], 16), len(number)) for tag in range(3)], axis=1) / len(examples)
        slope[0] = 0
        for value, gradient, seen in ((weights, slope - shrink * weights, past[0]), (steps, (pairs - met) / len(examples), past[1])):
            seen += gradient**2
            value += rate * gradient / np.sqrt(seen)
    return Tagger({name: weights[i] for name, i in number.items() if i}, steps)


def best_tags(scores: np.ndarray, steps: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    """The best tags of one long chain by Viterbi, given each position's scores; ``fixed`` positions are outside.

    A position whose outside score leads by more than neighbouring tags can make up for
    is outside on the best path, whatever its neighbours are. So the chain falls
    apart there, exactly, and the short pieces between are decoded side by side.
    """
    rest = (BEGIN, INSIDE)
    most = max(steps[a, s] + steps[s, b] - steps[a, OUTSIDE] - steps[OUTSIDE, b] for s in rest for a in range(3) for b in range(3))
    fixed = fixed | (scores[:, OUTSIDE] - scores[:, rest].max(1) > most)
    tags = np.zeros(len(scores), int)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], fixed, [True]]).astype(int)))
    starts, ends = edges[::2], edges[1::2]
    order = np.argsort(starts - ends, kind="stable")  # longest first
    starts, lengths = starts[order], (ends - starts)[order]
    if not len(starts):
        return tags
    before, came = np.tile(steps[OUTSIDE], (len(starts), 1)), []
    best = before + scores[starts]
    for t in range(1, lengths[0]):
        live = int(np.searchsorted(-lengths, -t, side="left"))  # pieces longer than t
        ways = best[:live, :, None] + steps
        came.append(ways.argmax(1))
        best[:live] = ways.max(1) + scores[starts[:live] + t]
    state = (best + steps[:, OUTSIDE]).argmax(1)
    for t in range(lengths[0] - 1, -1, -1):
        live = int(np.searchsorted(-lengths, -t, side="left"))
        tags[starts[:live] + t] = state[:live]
        if t:
            state[:live] = came[t - 1][np.arange(live), state[:live]]
    return tags


class _Scores:
    """Scores of tokens under a model; what is known of a token is looked up, not computed again."""

    #: Distinct tokens remembered between calls, which bounds a long task's memory.
    MOST = 500_000

    def __init__(self, model: Tagger):
        self.model = model
        self.forget()

    def forget(self) -> None:
        """Start with the empty token only; it counts as a word, so that no text sees the one before."""
        self.known = {"": 0}
        # Per token: its rows in the tables of scores by look, as the word before, and as the mark beside; and two flags.
        self.facts = [(0, 0, 0, True, False)]
        self.rows: tuple[dict, dict, dict] = ({None: 0}, {None: 0}, {None: 0})
        self.scores: tuple[list, list, list] = ([np.zeros(3)], [np.zeros(3)], [np.zeros(6)])

    def total(self, names: list[str]) -> np.ndarray:
        """The summed weights of features."""
        return sum((self.model.weights[n] for n in names if n in self.model.weights), np.zeros(3))

    def _row(self, table: int, key, scores) -> int:
        found = self.rows[table].get(key)
        if found is None:
            found = self.rows[table][key] = len(self.scores[table])
            self.scores[table].append(scores())
        return found

    def learn(self, token: str) -> None:
        """Look at a token that is new."""
        look = looks(token)
        near = tuple(name for name in near_features(token) if name in self.model.weights) or None
        mark = token if len(token) == 1 and not token.isalnum() else "word"
        sides = lambda: np.concatenate([self.total(mark_feature(token, "mark before")), self.total(mark_feature(token, "mark after"))])
        rows = self._row(0, look, lambda: self.total(own_features(look))), self._row(1, near, lambda: self.total(near)), self._row(2, mark, sides)
        self.known[token] = len(self.facts)
        self.facts.append((*rows, token[0].isalnum(), is_technical(token)))

    def of(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of all tokens in a row, an empty one after each text, and where these stand."""
        if len(self.known) > self.MOST:
            self.forget()
        for token in set().union(*texts).difference(self.known):
            self.learn(token)
        numbers = np.array([n for tokens in texts for n in (*map(self.known.__getitem__, tokens), 0)], int)
        look, near, mark, word, technical = np.array(self.facts, int)[numbers].T
        by_look, by_word, by_mark = map(np.stack, self.scores)
        bounds = np.cumsum([0] + [len(tokens) + 1 for tokens in texts])
        counts = np.diff(np.concatenate([[0], np.cumsum(technical)])[bounds])
        shared = np.stack([self.total(text_feature(n, len(tokens))) for n, tokens in zip(counts.tolist(), texts)])
        last = _last_words(word.astype(bool))
        sides = np.pad(by_mark[mark], ((1, 1), (0, 0)))
        scores = by_look[look] + np.repeat(shared, np.diff(bounds), axis=0) + np.where(last[:, None] >= 0, by_word[near[last]], 0)
        return scores + sides[:-2, :3] + sides[2:, 3:], numbers == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the patterns find in a text, by start, then kind in their order."""
    found = [
        (m.start(), order, kind, m.end())
        for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan_texts(texts: Sequence[str], scores: _Scores) -> list[list[tuple[str, int, int]]]:
    """The spans of every text, by start: those of the patterns, and tagged ones that touch none of them."""
    tokens = [TOKEN.findall(t) for t in texts]
    each, ends = scores.of(tokens)
    tags = best_tags(each, scores.model.steps, ends)
    out, at = [], 0
    for text, own in zip(texts, tokens):
        spans = pattern_spans(text)
        mine = tags[at : at + len(own)]
        at += len(own) + 1
        if mine.any():
            places = [m.span() for m in TOKEN.finditer(text)]
            tagged: list[list[int]] = []
            for i in np.flatnonzero(mine).tolist():
                if mine[i] == INSIDE and tagged and i and mine[i - 1] and places[i][0] == tagged[-1][1]:
                    tagged[-1][1] = places[i][1]
                else:
                    tagged.append(list(places[i]))
            taken = list(spans)
            free = lambda start, end: all(end <= s or e <= start for _, s, e in taken)
            spans = sorted(spans + [(TAGGED, s, e) for s, e in tagged if e - s >= SHORTEST and free(s, e)], key=lambda span: span[1])
        out.append(spans)
    return out


def training_lines(texts: Sequence[str], most: int = 1200, words: int = 10) -> list[str]:
    """Stretches of ``words`` words without anything that a pattern finds, at most ``most``."""
    lines = []
    for text in texts:
        split = text.split()
        lines += [" ".join(split[i : i + words]) for i in range(0, len(split), words)]
    return [line for line in lines if not pattern_spans(line)][:most]


def train_on(df: DataFrame, key: str, text: str = "text", sample: int = 300, seed: int = 1) -> Tagger:
    """Train on made-up secrets set into lines of ``df``'s own texts.

    The lines come from at most ``sample`` rows, chosen by a hash of ``key``, and from
    their first 20,000 characters; 1,200 lines are used at most. An empty table gives a model that knows only the marks and shapes.
    """
    ids = [r[0] for r in df.select(key).filter(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(sample).collect()]
    texts = [r[0] for r in df.filter(F.col(key).isin(ids)).select(key, F.substring(text_of(df, text), 1, 20_000).alias("t")).distinct().orderBy(key, "t").select("t").limit(2 * sample).collect()]
    lines = training_lines(texts) or ["a line of plain words"] * 500
    return train(planted_lines(lines, seed))


def with_secrets(df: DataFrame, model: Tagger, text: str = "text", into: str = "secrets") -> DataFrame:
    """``df`` with one more column: the spans of secrets (kind, start, end in characters, end exclusive), by start.

    All rows and columns stay; null and empty texts hold none. Where a column named ``into``
    exists, the new one gets underscores at its end; it is always the last column.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    held: list[_Scores] = []

    @F.pandas_udf(RESULT)
    def found(texts: pd.Series) -> pd.Series:
        if not held:
            held.append(_Scores(shared.value))
        whole = texts.tolist()
        spans = [row for start, end in slices(whole, 1_000_000) for row in scan_texts(whole[start:end], held[0])]
        return pd.Series([[dict(zip(("kind", "start", "end"), span)) for span in row] for row in spans])

    return df.withColumn(free_name(df, into), found.asNondeterministic()(text_of(df, text)))
