"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Each kind of data has a pattern, a starting score, an optional validator and
context words. A proposal whose validator fails is dropped. Context words in
the ``CONTEXT_CHARS`` characters before a span raise its score by
``CONTEXT_GAIN``. Spans with a score of ``threshold`` or more are reported.

The four base kinds (email, ip, card, phone) start at the threshold, so context
never removes them. The further kinds are IBANs (confirmed by the mod-97
checksum), and secrets and local phone numbers, which need a context word.
Spans count code points, the end exclusive. A null text is an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, text_of

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "secret", "local_phone")
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.4

_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats match the same spans as greedy ones here and never backtrack.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_HEAD = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
_SECRET = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+")
_LOCAL_PHONE = re.compile(r"(?<![0-9+().-])\(?[0-9]{2,5}\)?[ /.-]?[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9.-])")
_ANY_DIGIT = re.compile(r"[0-9]")

#: Characters of an account number by country.
IBAN_LENGTHS = {
    country: int(length)
    for length, countries in (
        line.split(":")
        for line in (
            "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
            "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST",
            "26:IS TR", "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HN HU LB NI PL SV", "29:BR EG PS QA UA", "30:JO KW MU YE",
            "31:MT SC", "32:LC", "33:RU",
        )
    )
    for country in countries.split()
}
#: What follows the first four characters, in groups of four, by length; None is for countries without a known length.
_IBAN_REST = {
    n: re.compile(rf"(?: ?[A-Z0-9]{{4}}){{{(n - 4) // 4}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") + "(?![A-Za-z0-9])")
    for n in set(IBAN_LENGTHS.values())
} | {None: re.compile(r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?(?![A-Za-z0-9])")}

#: Words that make a span of the kind more likely, in several languages.
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write to|correo|courriel)\b", re.IGNORECASE),
    "ip": re.compile(r"\b(?:ip|host|server|address|client)\b", re.IGNORECASE),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|karte|tarjeta|carte)\b", re.IGNORECASE),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|tel[eé]fono)\b", re.IGNORECASE),
    "iban": re.compile(r"\b(?:iban|account|bank|konto|cuenta|compte)\b", re.IGNORECASE),
    "secret": re.compile(r"(?:token|secret|api[_ -]?key|passw(?:or)?d|bearer)\W{0,12}\Z", re.IGNORECASE),
    "local_phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|tel[eé]fono)\b\W{0,12}\Z", re.IGNORECASE),
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number without spaces passes the mod-97 checksum."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their ``@`` signs in linear time."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers of their country's length that pass the checksum, whatever follows them."""
    done = 0
    for head in _IBAN_HEAD.finditer(text):
        rest = _IBAN_REST[IBAN_LENGTHS.get(head[1])].match(text, head.end()) if head.start() >= done else None
        if rest and 15 <= len(account := (head[0] + rest[0]).replace(" ", "")) <= 34 and mod97(account):
            done = rest.end()
            yield head.start(), done


def _proposals(text: str) -> Iterator[tuple[str, float, int, int]]:
    """Spans that match a pattern and pass its validator, with the kind's starting score."""
    for start, end in _emails(text):
        yield "email", 0.6, start, end
    if _ANY_DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
                yield "ip", 0.5, m.start(), m.end()
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
                yield "card", 0.8, m.start(), m.end()
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_digits(m[0])) <= 15:
                    yield "phone", 0.6, m.start(), m.end()
        for start, end in _accounts(text):
            yield "iban", 0.8, start, end
        for m in _LOCAL_PHONE.finditer(text):
            if 7 <= len(_digits(m[0])) <= 12:
                yield "local_phone", 0.2, m.start(), m.end()
    for m in _SECRET.finditer(text):
        # A long run of letters in one case is a word rather than a secret.
        if _ANY_DIGIT.search(m[0]) or not (m[0][1:].islower() or m[0][1:].isupper()):
            yield "secret", 0.2, m.start(), m.end()


def find_spans(text: str, threshold: float = 0.5) -> list[Span]:
    """Every reported span of a whole text, by kind as in ``KINDS``, then by start.

    A span of a further kind that overlaps an earlier kind's span is left out: it is covered.
    """
    found: list[Span] = []
    covered: bytearray | None = None
    for kind, score, start, end in _proposals(text):
        if CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start):
            score = min(1.0, score + CONTEXT_GAIN)
        if score < threshold:
            continue
        if kind not in BASE_KINDS:
            if covered is None:
                covered = bytearray(len(text))
                for s in found:
                    covered[s.start : s.end] = b"\1" * (s.end - s.start)
            if any(covered[start:end]):
                continue
            covered[start:end] = b"\1" * (end - start)
        found.append(Span(kind, start, end, round(score, 2)))
    return found


def redact(text: str, spans: list) -> str:
    """The text with each run of overlapping spans replaced by its first kind, as ``<EMAIL>``."""
    out, done, merged = [], 0, []
    for s in sorted(spans, key=lambda s: (s[1], -s[2])):
        if merged and s[1] < merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], s[2])
        else:
            merged.append([s[0], s[1], s[2]])
    for kind, start, end in merged:
        out += [text[done:start], f"<{kind.upper()}>"]
        done = end
    return "".join([*out, text[done:]])


RESULT = "spans array<struct<kind: string, start: long, end: long, score: double>>, redacted string"


def with_personal_data(df: DataFrame, text: str = "text", into: str = "personal", threshold: float = 0.5) -> DataFrame:
    """``df`` with one more, last column: a struct of the text's spans and, where there are any, its redacted form.

    All rows and columns stay. Where a column named ``into`` exists, the new one
    gets underscores at its end.
    """

    @F.pandas_udf(RESULT)
    def searched(texts: pd.Series) -> pd.DataFrame:
        spans = [find_spans(t, threshold) for t in texts]
        return pd.DataFrame(
            {
                "spans": [[s._asdict() for s in found] for found in spans],
                "redacted": [redact(t, found) if found else None for t, found in zip(texts, spans)],
            }
        )

    return df.withColumn(free_name(df, into), searched.asNondeterministic()(text_of(df, text)))


def redacted_documents(df: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``df`` in its own columns, every span in ``text`` replaced by its kind and ``length`` set anew."""
    searched = with_personal_data(df, text)
    clean = F.coalesce(F.col(f"`{searched.columns[-1]}`.redacted"), F.col(f"`{text}`"))
    new = {text: clean, length: F.length(clean).cast("long")}
    return searched.select(*(new[c].alias(c) if c in new else F.col(f"`{c}`") for c in df.columns))
