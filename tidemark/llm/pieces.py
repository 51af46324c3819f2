"""SentencePiece encoding and decoding as a relational lattice over the distinct words of a corpus.

Pieces never run across a word's start, so words are encoded once, not once per
occurrence:

1. the distinct words of all texts are collected, each with the blocks of documents it occurs in;
2. every substring of a word, up to the longest piece, is joined to the piece table;
3. the matches (edges of the word's lattice) are grouped by word and folded in the
   order of their scores: an edge takes effect where it joins exactly two
   neighbouring pieces. For merge-trained models this gives the model's own encoding;
4. each block of documents meets the encodings of its own words and looks them up.

Characters without a piece become byte pieces. Decoding restores the text; only
the character U+2581, which these models use for a space, comes back as a space.
"""

from __future__ import annotations

import os
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm.common import free_name, text_of

SPACE = "▁"
#: Letters with the space before them, other characters likewise, or a line feed.
WORD = rf"{SPACE}?[\p{{L}}\p{{M}}]+|{SPACE}?[^\p{{L}}\p{{M}}\n{SPACE}]+|\n|{SPACE}"
#: Cuts of a word are the bits of a long; longer words keep them in a string.
LONGEST = 60


class Pieces:
    """The piece table of a SentencePiece model with merge scores and byte pieces."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        self.texts = [model.id_to_piece(i) for i in every]
        self.bytes = {int(self.texts[i][3:5], 16): i for i in every if model.is_byte(i)}
        special = {i for i in every if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.special = special - set(self.bytes.values())
        self.ids = {text: i for i, text in enumerate(self.texts) if i not in special}
        # Pieces by rank: the best score first.
        self.ranks = {text: rank for rank, text in enumerate(sorted(self.ids, key=lambda t: -model.get_score(self.ids[t])))}
        if len(self.bytes) != 256 or SPACE not in self.ids:
            raise ValueError("the model needs a piece for each byte and one for a space")
        if any(text.strip(SPACE) and len(regex.findall(WORD, text)) > 1 for text in self.ids):
            raise ValueError("the model has pieces that join letters with other characters")

    def table(self, spark: SparkSession) -> DataFrame:
        """The pieces that merges can make: piece, rank. Runs of spaces are joined last, apart from words."""
        rows = [(text, rank) for text, rank in self.ranks.items() if len(text) > 1 and text.strip(SPACE)]
        return spark.createDataFrame(rows, "piece string, rank long")

    @cached_property
    def longest(self) -> int:
        return max(len(text) for text in self.ids if text.strip(SPACE))

    def joined(self, parts: list[str]) -> list[str]:
        """``parts`` after every merge that is still open, the best one first, then the leftmost."""
        while True:
            open_ = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not open_:
                return parts
            _, i = min(open_)
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]

    def numbers(self, parts: list[str]) -> list[int]:
        """The ids of pieces; a character without a piece gives its bytes."""
        return [n for part in parts for n in ([self.ids[part]] if part in self.ids else [self.bytes[b] for b in part.encode("utf-8", "replace")])]

    @cached_property
    def widest_run(self) -> int:
        return max(len(text) for text in self.ids if not text.strip(SPACE))

    def spaces(self, count: int) -> list[int]:
        """The ids of a run of spaces: the widest pieces from the left, then what merges make of the rest."""
        wide, rest = divmod(count, self.widest_run)
        return self.numbers([SPACE * self.widest_run] * wide + self.joined([SPACE] * rest))

    def decode(self, ids) -> str:
        """The text of piece ids; control pieces have none."""
        out = bytearray()
        value = {i: b for b, i in self.bytes.items()}
        for i in ids:
            out += bytes([value[i]]) if i in value else b"" if i in self.special else self.texts[i].replace(SPACE, " ").encode()
        text = out.decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def word_cuts(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``words`` (distinct in column ``word``, each with what else is known in ``held``) with where their pieces begin and end.

    ``cuts`` has a bit for each such place; for words of over ``LONGEST`` characters ``long_cuts`` has
    a character for each place, 1 where there is one. Words without an edge are left out.
    """
    spark = words.sparkSession
    starts = words.select("*", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("start"))
    tails = starts.withColumn("tail", F.substring("word", F.col("start"), F.lit(pieces.longest)))
    substrings = tails.select("*", F.explode(F.sequence(F.lit(2), F.length("tail"))).alias("size"))
    # Substrings meet pieces by their 64-bit hashes, which joins numbers instead of strings.
    table = pieces.table(spark).select(F.xxhash64("piece").alias("code"), "rank")
    met = substrings.withColumn("code", F.xxhash64(F.expr("left(tail, size)"))).join(F.broadcast(table), "code")
    # An edge is one number: rank, start, length. Sorting the numbers sorts edges by score, then by place.
    edge = F.col("rank") * (1 << 32) + (F.col("start") - 1) * 256 + F.col("size")
    edges = met.groupBy("word").agg(F.any_value("held").alias("held"), F.sort_array(F.collect_list(edge)).alias("edges"))
    start = "cast(shiftright(e, 8) & 16777215 as int)"
    size = "cast(e & 255 as int)"
    span = f"(shiftright(m, {start}) & (shiftleft(2L, {size}) - 1))"
    joins = f"bit_count({span}) = 3 and ({span} & 1) = 1 and shiftright({span}, {size}) = 1"
    merged = f"m & ~shiftleft({span} & (shiftleft(1L, {size}) - 2), {start})"
    short = f"aggregate(edges, shiftleft(2L, length(word)) - 1, (m, e) -> if({joins}, {merged}, m))"
    inner = f"substring(m, {start} + 2, {size} - 1)"
    whole = f"substring(m, {start} + 1, 1) = '1' and substring(m, {start} + {size} + 1, 1) = '1' and length(replace({inner}, '0', '')) = 1"
    long_ = f"aggregate(edges, repeat('1', length(word) + 1), (m, e) -> if({whole}, overlay(m placing repeat('0', {size} - 1) from {start} + 2), m))"
    return edges.select(
        "word",
        "held",
        F.expr(f"if(length(word) <= {LONGEST}, {short}, 0L)").alias("cuts"),
        F.expr(f"if(length(word) > {LONGEST}, {long_}, null)").alias("long_cuts"),
    )


def encode_texts(df: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: its key and ``pieces``, the piece ids of its whole text.

    A null or empty text has no pieces. Documents are dealt to twice as many blocks
    as ``spark.sql.shuffle.partitions`` says; a task holds one block and its words.
    """
    spark = df.sparkSession
    pieces = Pieces(model_file)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = 2 * parts
    content = text_of(df, text)
    texts = df.select(df[key].alias("key"), F.replace(content, F.lit(SPACE), F.lit(" ")).alias("text"), F.pmod(F.xxhash64(df[key], content), F.lit(blocks)).cast("int").alias("block"))

    # A word's blocks are bits of one number, 62 blocks to a part. Fields between spaces are
    # made distinct first, so that only distinct ones are cut into words.
    fields = texts.select("block", F.explode(F.split("text", " ")).alias("field")).filter("field <> ''")
    part = F.floor(F.col("block") / 62).cast("int").alias("part")
    fields = fields.groupBy("field", part).agg(F.bit_or(F.expr("shiftleft(1L, block % 62)")).alias("blocks"))
    words = fields.select(F.explode(F.regexp_extract_all(F.concat(F.lit(SPACE), "field"), F.lit(WORD), F.lit(0))).alias("word"), "part", "blocks")
    words = words.filter("length(word) > 1").groupBy("word", "part").agg(F.bit_or("blocks").alias("blocks"))
    # Words are few bytes but much work: they are dealt out by number, not by size.
    whole = words.repartition(parts, "word").groupBy("word").agg(F.collect_list(F.struct("part", "blocks")).alias("held"))
    bits = F.sequence(F.lit(0), F.lit(61))
    numbers = lambda held: F.transform(F.filter(bits, lambda b: F.getbit(held["blocks"], b) == 1), lambda b: b + held["part"] * 62)
    known = word_cuts(whole, pieces).select(F.explode(F.flatten(F.transform("held", numbers))).alias("block"), "word", "cuts", "long_cuts")

    def look_up(documents: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        code = lambda ids: np.array(ids, "<i4").tobytes()
        words: dict[str, bytes] = {}
        for word, bits, places in zip(known["word"], known["cuts"], known["long_cuts"]):
            places = places or bin(int(bits))[:1:-1]
            at = [i for i, place in enumerate(places) if place == "1"]
            words[word] = code(pieces.numbers(pieces.joined([word[a:b] for a, b in zip(at, at[1:])])))
        lone, fields, cut = pieces.ids[SPACE], {}, regex.compile(WORD).findall

        def code_of(field: str) -> bytes:
            # A word without an edge has no two characters that make a piece.
            return b"".join(words.get(word) or code(pieces.numbers(pieces.joined(list(word)))) for word in cut(SPACE + field))

        def encoded(text: str) -> np.ndarray:
            out, run = [], 0
            for field in text.split(" ") if text else ():
                if not field:
                    run += 1
                    continue
                own = fields.get(field)
                if own is None:
                    own = fields[field] = code_of(field)
                if run:
                    ids = np.frombuffer(own, "<i4")
                    spaces = run + 1 if ids[0] == lone else run
                    own = code(pieces.spaces(spaces)) + (own[4:] if ids[0] == lone else own)
                    run = 0
                out.append(own)
            if run:
                out.append(code(pieces.spaces(run)))
            return np.frombuffer(b"".join(out), "<i4")

        return pd.DataFrame({"key": documents["key"], "pieces": [encoded(t) for t in documents["text"]]})

    kind = df.schema[key].dataType.simpleString()
    found = texts.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(look_up, f"key {kind}, pieces array<int>")
    return found.withColumnRenamed("key", key)


def with_decoded(df: DataFrame, model_file: str, pieces: str = "pieces", into: str = "decoded") -> DataFrame:
    """``df`` with one more, last column: the text of its piece ids (null for null ids)."""
    table = Pieces(model_file)

    @F.pandas_udf("string")
    def decoded(batch: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else table.decode(ids) for ids in batch], dtype=object)

    return df.withColumn(free_name(df, into), decoded(df[pieces]))


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
