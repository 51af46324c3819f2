"""Line-first quality rules: clean a document line by line, then reject it when too much text went.

Every line with a word is judged on its own:

* **punctuation**: symbols (``#*$%&|<>`` and their like) outnumber half of its
  words, or half of its words are shouted (end in ``!!``);
* **navigation**: a quarter of its words are separators such as ``|``, ``»`` or ``>``;
* **boilerplate**: stock phrases of web pages (cookie notices, "all rights reserved",
  log-in links) make up half of it or more, and it has at most ``BOILERPLATE_WORDS`` words.

Lines that fail are removed. A document is kept when at least ``min_kept`` of
its words remain and it passes the base rules: ten words or more, and no more
than a fifth of the words inside five-word windows that occur twice or more.
Null and empty texts hold no word and are rejected.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import WORD_SPACE, free_name, text_of

SYMBOLS = b"#*$%&|<>"
#: Marks that stand between the entries of menus, breadcrumbs and link lists.
SEPARATORS = frozenset(m.encode() for m in ("|", "||", ">", ">>", "<", "<<", "»", "«", "›", "‹", "•", "·", "::", "/", "→", "←"))
#: Stock phrases of web pages in English, German, French and Spanish.
PHRASES = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of (?:use|service)", "(?:we|this site) uses? cookies", "accept (?:all )?cookies",
    "(?:log|sign) ?in", "sign up", "subscribe to our newsletter", "click here", "read more", "skip to content", "enable javascript", "share (?:this|on)", "back to top", "powered by",
    "alle rechte vorbehalten", "datenschutz(?:erklärung)?", "impressum", "(?:diese (?:web)?(?:seite|site)|wir) verwende[nt] cookies", "(?:alle )?cookies akzeptieren", "hier klicken", "mehr lesen", "weiterlesen", "nach oben",
    "tous droits réservés", "mentions légales", "politique de confidentialité", "(?:ce site|nous) utilis(?:e|ons) des cookies", "accepter (?:tous )?les cookies", "cliquez ici", "lire la suite", "haut de page",
    "todos los derechos reservados", "aviso legal", "política de (?:privacidad|cookies)", "(?:este sitio|esta web) (?:usa|utiliza) cookies", "aceptar (?:todas )?(?:las )?cookies", "haga clic aquí", "leer más", "volver arriba",
)
BOILERPLATE = re.compile(rb"\b(?:" + "|".join(PHRASES).encode() + rb")(?![a-z])", re.IGNORECASE)
BOILERPLATE_WORDS = 20

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " removed_words long, base_failed boolean, kept boolean, clean_text string"
)


def line_fault(line: bytes, words: list[bytes]) -> str | None:
    """The rule that a line breaks, or None; ``words`` are the line's words, at least one."""
    n = len(words)
    separators = sum(map(SEPARATORS.__contains__, words))
    if separators and 4 * separators >= n:
        return "navigation"
    symbols = len(line) - len(line.translate(None, SYMBOLS))
    if 2 * symbols > n and symbols > 2:
        return "punctuation"
    if b"!!" in line and 2 * sum(w.endswith(b"!!") for w in words) > n:
        return "punctuation"
    if n <= BOILERPLATE_WORDS and 2 * sum(m.end() - m.start() for m in BOILERPLATE.finditer(line)) >= len(line.strip()):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """How many words stand in windows of ``width`` words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    total = reach = 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            total += start + width - max(start, reach)
            reach = start + width
    return total


def assess(text: str, min_kept: float) -> tuple:
    """The measures and the verdict of one whole text, in the order of ``RESULT``."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    word_chars = len(text) - (len(raw) - len(raw.translate(None, WORD_SPACE)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    seen: set[bytes] = set()
    repeats = removed = 0
    good: list[bytes] = []
    for line in raw.split(b"\n"):
        own = line.split()
        if own:
            if line in seen:
                repeats += 1
            else:
                seen.add(line)
            if line_fault(line, own):
                removed += len(own)
                continue
        good.append(line)
    in_windows = repeated_words(words)
    base_failed = n < 10 or 100 * in_windows > 20 * n
    kept = not base_failed and n - removed >= min_kept * n
    clean = b"\n".join(good).decode("utf-8", "surrogatepass") if removed else None
    return n, word_chars, symbols, repeats, in_windows, removed, base_failed, kept, clean


def with_quality(df: DataFrame, text: str = "text", into: str = "quality", min_kept: float = 0.7) -> DataFrame:
    """``df`` with one more column: the struct ``RESULT`` of measures, verdict and cleaned text (null: nothing removed).

    All rows and columns stay. Where a column named ``into`` exists, the new one
    gets underscores at its end; it is always the last column.
    """
    names = [part.split()[0] for part in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([assess(t, min_kept) for t in texts], columns=names)

    return df.withColumn(free_name(df, into), judged.asNondeterministic()(text_of(df, text)))


def clean_documents(df: DataFrame, text: str = "text", length: str = "n_chars", min_kept: float = 0.7) -> DataFrame:
    """The documents that pass, without their failed lines, in the columns of ``df``.

    ``length`` is set to the cleaned text's characters when ``df`` has that column.
    """
    judged = with_quality(df, text, min_kept=min_kept)
    verdict = judged.columns[-1]
    clean = F.coalesce(F.col(f"`{verdict}`.clean_text"), F.col(f"`{text}`"))
    new = {text: clean, length: F.length(clean).cast("long")}
    passed = judged.filter(F.col(f"`{verdict}`.kept"))
    return passed.select(*(new[c].alias(c) if c in new else F.col(f"`{c}`") for c in df.columns))
