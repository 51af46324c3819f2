"""Near-duplicate documents: consistent weighted sampling over TF-IDF shingles, banded, verified.

1. A shingle of five words weighs its count in the text times its inverse
   document frequency, from counts of every shingle over all documents. That is 1
   for a shingle in one document and falls with the logarithm of their number to
   ``LIGHTEST`` for one in all of them: passages that many documents share count
   less, yet a large group of near copies, which makes its own shingles frequent,
   still holds together.
2. Improved consistent weighted sampling turns each distinct text into
   ``BANDS * ROWS`` samples; two texts agree on a sample with a probability of
   their weighted Jaccard similarity.
3. In every band, texts are sorted by their samples, the band's own first. Texts
   that agree on the band stand together, the most similar ones side by side;
   each is paired with its next ``NEIGHBOURS``. That joins most near copies with a
   few pairs a text.
4. Pairs whose samples agree well are verified by their exact weighted Jaccard
   similarity: first each text's best pair, then every pair that still runs between
   two groups. Pairs inside a group cannot change it and are not read again.
5. Texts that share a band but are still in different groups are all compared, since copies
   that were edited independently are often near their original only. First their samples are
   compared; texts that agree well form clusters. Then each cluster's texts are verified, block by
   block. Both give only as many links as join the texts, never all pairs.

Equal texts are one class from the start (null counts as empty). A text with
fewer than five words is a single shingle; one without a word is near no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import slices, text_of, written
from tidemark.llm.components import connected_components
from tidemark.llm.shingles import Shingles, mixed, shingles

BANDS, ROWS = 16, 4
NEIGHBOURS = 4
#: The inverse document frequency of a shingle that all documents hold.
LIGHTEST = 0.75
#: Pairs that agree on fewer samples are not verified: at a similarity of 0.8 one in 500 does.
LEAST_AGREEING = 42
#: Texts that are compared with as many others in one go, and their characters at most.
PART, PART_CHARS = 1000, 4_000_000
#: Characters of the texts whose shingles are counted together.
BLOCK_CHARS = 4_000_000


def weights(found: Shingles, frequencies: list[bytes], documents: int) -> np.ndarray:
    """TF-IDF weights of the shingles of some texts, from how many of all ``documents`` hold each one."""
    held = np.frombuffer(b"".join(frequencies), "<u4")
    rarity = 1 - np.log(held) / max(log(max(documents, 1)), 1e-9)
    return found.counts * (LIGHTEST + (1 - LIGHTEST) * rarity)


class Sampler:
    """Improved consistent weighted sampling with random numbers drawn from the shingles' hashes."""

    SLOTS = 1 << 18

    def __init__(self, samples: int = BANDS * ROWS):
        uniform = lambda seed: (mixed(np.arange(self.SLOTS, dtype=np.uint64) * np.uint64(8) + np.uint64(seed)) >> np.uint64(11)) * 2.0**-53 + 2.0**-54
        self.r = -np.log(uniform(1) * uniform(2))
        self.log_c = np.log(-np.log(uniform(3) * uniform(4)))
        self.beta = uniform(5)
        self.plain = (self.log_c + self.r * self.beta - self.r).astype(np.float32)  # for a weight of 1
        self.reach = (self.r * self.beta).astype(np.float32)  # how far a logarithm of a weight falls from 0 before the value changes
        self.factors = mixed(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1)

    def signatures(self, found: Shingles, weights: np.ndarray) -> list[bytes | None]:
        """A byte per sample for every text; None for texts without shingles."""
        filled = np.flatnonzero(np.diff(found.offsets))
        out: list[bytes | None] = [None] * (len(found.offsets) - 1)
        if not len(filled):
            return out
        starts = found.offsets[:-1][filled]
        log_weight = np.log(weights)
        heavy, light = np.flatnonzero(weights > 1), np.flatnonzero(weights < 1)
        fall = (1e-5 - log_weight[light]).astype(np.float32)
        signs = np.empty((len(filled), len(self.factors)), np.uint8)
        for k, factor in enumerate(self.factors):
            slot = ((found.hashes * factor) >> np.uint64(46)).astype(np.int64)
            value = self.plain[slot]
            changed = np.concatenate([heavy, light[self.reach[slot[light]] < fall]])
            at = slot[changed]
            r, beta = self.r[at], self.beta[at]
            value[changed] = self.log_c[at] - r * (np.floor(log_weight[changed] / r + beta) - beta) - r
            least = np.minimum.reduceat(value, starts)
            signs[:, k] = mixed(least.view(np.uint32).astype(np.uint64)) >> np.uint64(56)
        for row, text in enumerate(filled):
            out[text] = signs[row].tobytes()
        return out


def _packed(codes: np.ndarray) -> bytes:
    """Sorted 48-bit numbers, byte by byte: the leading bytes repeat and compress well."""
    return codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    whole = np.zeros((len(packed) // 6, 8), np.uint8)
    whole[:, :6] = np.frombuffer(packed, np.uint8).reshape(6, -1).T
    return whole.view("<u8").ravel()


def with_signatures(texts: DataFrame, documents: int, characters: int) -> DataFrame:
    """Per distinct text of ``texts`` (doc_id, key, text): key, signature and frequencies.

    ``frequencies`` tells for each shingle of the text, in the order of their hashes, how many documents hold it.
    Documents are dealt into blocks. Each block counts its shingles; the counts of all blocks are added up
    by ranges of hashes, and every block gets back the sums of its own shingles. So a shingle that very many
    documents hold is moved once a block. Shingles are told apart by 48 bits of their hashes.
    """
    blocks = characters // BLOCK_CHARS + 1
    bits = max(6, (blocks // 4).bit_length())  # ranges of hashes grow in number, not in size
    dealt = texts.select(F.pmod(F.xxhash64("key", "doc_id"), F.lit(blocks)).alias("block"), "key", "text")

    def hashed(frame: pd.DataFrame) -> tuple[list[Shingles], np.ndarray]:
        own = frame["text"].tolist()
        found = [shingles(own[start:end]) for start, end in slices(own, 500_000)]
        return found, np.concatenate([part.hashes for part in found]) >> np.uint64(16)

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        codes, counts = np.unique(hashed(frame)[1], return_counts=True)
        parts, starts = np.unique(codes >> np.uint64(48 - bits), return_index=True)
        ends = np.append(starts[1:], len(codes))
        rows = [(_packed(codes[i:j]), counts[i:j].astype("<u4").tobytes()) for i, j in zip(starts, ends)]
        return pd.DataFrame(rows, columns=["codes", "counts"]).assign(block=frame["block"].iat[0], part=parts.astype(np.int64))

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        codes = [_unpacked(packed) for packed in frame["codes"]]
        _, slot = np.unique(np.concatenate(codes), return_inverse=True)
        sums = np.bincount(slot, np.frombuffer(b"".join(frame["counts"]), "<u4"))[slot].astype("<u4")
        ends = np.cumsum([len(c) for c in codes])
        return frame[["block", "part"]].assign(counts=[own.tobytes() for own in np.split(sums, ends[:-1])])

    def sign(frame: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("key")
        found, codes = hashed(frame)
        _, slot = np.unique(codes, return_inverse=True)
        held = np.frombuffer(b"".join(sums.sort_values("part")["counts"]), "<u4")[slot]
        ends = np.cumsum([size for part in found for size in np.diff(part.offsets)])
        frequencies = [own.tobytes() for own in np.split(held, ends[:-1])]
        sampler, signatures = Sampler(), []
        for part in found:
            own = frequencies[len(signatures) : len(signatures) + len(part.offsets) - 1]
            signatures += sampler.signatures(part, weights(part, own, documents))
        return pd.DataFrame({"key": frame["key"].to_numpy(), "signature": pd.Series(signatures, dtype=object), "frequencies": frequencies})

    counted = dealt.groupBy("block").applyInPandas(count, "codes binary, counts binary, block long, part long")
    sums = counted.groupBy("part").applyInPandas(add, "block long, part long, counts binary")
    signed = dealt.groupBy("block").cogroup(sums.groupBy("block")).applyInPandas(sign, "key binary, signature binary, frequencies binary")
    # Copies of a text may lie in several blocks.
    return signed.groupBy("key").agg(F.any_value("signature").alias("signature"), F.any_value("frequencies").alias("frequencies"))


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """Pairs of keys whose samples agree (columns a < b, agreeing), from ``signed`` (key, signature)."""
    rotated = lambda band: F.concat(F.expr(f"substring(signature, {band * ROWS + 1})"), F.expr(f"substring(signature, 1, {band * ROWS})"))
    bands = F.array(*(F.struct(F.lit(b).cast("byte").alias("band"), rotated(b).alias("samples")) for b in range(BANDS)))
    rows = signed.filter("signature is not null").select("key", F.explode(bands).alias("b")).select("b.band", "b.samples", "key")

    def pair(frames):
        last = None
        for frame in frames:
            frame = frame if last is None else pd.concat([last, frame], ignore_index=True)
            carried = 0 if last is None else len(last)
            last = frame.iloc[-NEIGHBOURS:]
            samples = np.frombuffer(b"".join(frame["samples"]), np.uint8).reshape(len(frame), -1)
            band, keys = frame["band"].to_numpy(), frame["key"].to_numpy()
            for step in range(1, NEIGHBOURS + 1):
                one, two = samples[:-step], samples[step:]
                near = (band[:-step] == band[step:]) & (one[:, :ROWS] == two[:, :ROWS]).all(1)
                near[: max(0, carried - step)] = False  # paired in the batch before
                at = np.flatnonzero(near)
                agreeing = (one[at] == two[at]).sum(1)
                at, agreeing = at[agreeing >= LEAST_AGREEING], agreeing[agreeing >= LEAST_AGREEING]
                yield pd.DataFrame({"a": keys[at], "b": keys[at + step], "agreeing": agreeing.astype(np.int32)})

    dealt = rows.repartitionByRange("band", "samples").sortWithinPartitions("band", "samples", "key")
    found = dealt.mapInPandas(pair, "a binary, b binary, agreeing int")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "agreeing").distinct()


def _runs(frames: Iterator[pd.DataFrame], by: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Sorted batches cut so that rows equal in ``by`` stay together, with the bounds of these runs."""
    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        values = frame[by].to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]).any(1)]))
        held = frame.iloc[bounds[-1] :]
        if len(bounds) > 1:
            yield frame.iloc[: bounds[-1]], bounds
    if held is not None and len(held):
        yield held, np.array([0, len(held)])


def dealt_in_blocks(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` (key, chars and more) copied so that any two equal in ``by`` meet in a block, sorted by block.

    The rows of a large group are dealt out in parts; every pair of parts is a block (``one`` <= ``two``),
    and ``own`` is the part of the row itself. Rows that are alone in their group are left out.
    """
    sizes = rows.groupBy(by).agg(F.count("*").alias("texts"), F.sum("chars").alias("all_chars")).filter("texts > 1")
    parts = F.greatest(F.ceil(F.col("texts") / PART), F.ceil(F.col("all_chars") / PART_CHARS))
    dealt = rows.join(sizes.select(by, parts.alias("parts")), by).withColumn("own", F.pmod(F.xxhash64("key", F.lit(7)), "parts"))
    met = dealt.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    block = [by, "one", "two"]
    placed = met.withColumn("one", F.least("own", "met")).withColumn("two", F.greatest("own", "met")).drop("met", "parts", "chars")
    # A fixed number of partitions: the rows are few, the comparisons many.
    return placed.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *block).sortWithinPartitions(*block)


def _sides(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the two parts of a block."""
    own = frame["own"].to_numpy()
    return np.flatnonzero(own == frame["one"].iat[0]), np.flatnonzero(own == frame["two"].iat[0])


def _join(labels: np.ndarray, text: int, near: np.ndarray) -> np.ndarray:
    """Those of ``near`` that join ``text`` to texts of other labels, one for each; their labels become its own."""
    new, at = np.unique(labels[near], return_index=True)
    at = at[new != labels[text]]
    labels[np.isin(labels, labels[near[at]])] = labels[text]
    return near[at]


def _links(key: np.ndarray, found: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
    """Links from each text found to its partners."""
    ends = np.concatenate([partners for _, partners in found]) if found else np.zeros(0, int)
    starts = np.repeat([text for text, _ in found], [len(partners) for _, partners in found]).astype(int)
    return pd.DataFrame({"u": key[starts], "v": key[ends]})


def agreeing_links(members: DataFrame) -> DataFrame:
    """Links (u, v) that join all texts of ``members`` (key, signature, group) whose samples agree across groups.

    Texts that share a band meet. Bands whose texts are all in one group are left out.
    """
    samples = lambda band: F.expr(f"substring(signature, {band * ROWS + 1}, {ROWS})")
    places = F.array(*(F.xxhash64(F.lit(band), samples(band)) for band in range(BANDS)))
    rows = members.select("key", "signature", "group", F.lit(0).alias("chars"), F.explode(places).alias("bucket"))
    several = rows.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most")).filter("least <> most").select("bucket")

    def compare(frames):
        for frame, bounds in _runs(frames, ["bucket", "one", "two"]):
            for start, end in zip(bounds, bounds[1:]):
                run = frame.iloc[start:end]
                group = run["group"].to_numpy()
                if (group == group[0]).all():
                    continue
                signs = np.frombuffer(b"".join(run["signature"]), np.uint8).reshape(len(run), -1)
                left, right = _sides(run)
                labels, found = np.arange(len(run)), []
                for text in left:
                    others = right[group[right] != group[text]]
                    near = others[(signs[others] == signs[text]).sum(1) >= LEAST_AGREEING]
                    found.append((text, _join(labels, text, near)))
                yield _links(run["key"].to_numpy(), found)

    return dealt_in_blocks(rows.join(several, "bucket", "left_semi"), "bucket").mapInPandas(compare, "u binary, v binary")


def near_links(members: DataFrame, documents: int, similarity: float) -> DataFrame:
    """Links (u, v) that join the near texts of each cluster of ``members``.

    Its columns are key, signature, group, cluster, text, frequencies and chars.
    Two texts of different groups are near when their samples agree and their exact weighted Jaccard
    similarity is ``similarity`` or more. Texts joined already are not compared again.
    """

    def compare(frames):
        for frame, bounds in _runs(frames, ["cluster", "one", "two"]):
            for start, end in zip(bounds, bounds[1:]):
                run = frame.iloc[start:end]
                _, labels = np.unique(run["group"].to_numpy(), return_inverse=True)
                if not labels.any():
                    continue
                found = shingles(run["text"].tolist())
                weight = weights(found, run["frequencies"].tolist(), documents)
                _, slot = np.unique(found.hashes, return_inverse=True)
                sizes, total = np.diff(found.offsets), np.add.reduceat(weight, found.offsets[:-1])
                signs = np.frombuffer(b"".join(run["signature"]), np.uint8).reshape(len(run), -1)
                left, right = _sides(run)
                own, links = np.zeros(len(slot)), []
                for text in left:
                    others = right[labels[right] != labels[text]]
                    others = others[(signs[others] == signs[text]).sum(1) >= LEAST_AGREEING]
                    if not len(others):
                        continue
                    mine = slice(found.offsets[text], found.offsets[text + 1])
                    own[slot[mine]] = weight[mine]
                    ends = np.cumsum(sizes[others])
                    at = np.arange(ends[-1]) + np.repeat(found.offsets[others] - ends + sizes[others], sizes[others])
                    shared = np.add.reduceat(np.minimum(own[slot[at]], weight[at]), ends - sizes[others])
                    own[slot[mine]] = 0
                    near = others[shared >= similarity * (total[text] + total[others] - shared) * (1 - 1e-12)]
                    links.append((text, _join(labels, text, near)))
                yield _links(run["key"].to_numpy(), links)

    return dealt_in_blocks(members, "cluster").mapInPandas(compare, "u binary, v binary")


def verified(pairs: DataFrame, texts: DataFrame, documents: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts (key, text, frequencies) have a weighted Jaccard similarity of ``similarity`` or more.

    The pairs of one text a are read together.
    """
    sides = pairs.select(F.col("a").alias("hub"), F.col("b").alias("key"), F.lit(1).alias("side"))
    hubs = pairs.select(F.col("a").alias("hub"), F.col("a").alias("key"), F.lit(0).alias("side")).distinct()
    rows = sides.unionByName(hubs).join(texts, "key").repartition("hub").sortWithinPartitions("hub", "side")

    def compare(frames):
        hub = None
        for frame in frames:
            texts, frequencies = frame["text"].tolist(), frame["frequencies"].tolist()
            passed = []
            for start, end in slices(texts, 500_000):
                found = shingles(texts[start:end])
                weight = weights(found, frequencies[start:end], documents)
                for i in range(end - start):
                    part = slice(found.offsets[i], found.offsets[i + 1])
                    own = found.hashes[part], weight[part], weight[part].sum()
                    if frame["side"].iat[start + i] == 0:
                        hub = own
                        continue
                    _, x, y = np.intersect1d(hub[0], own[0], assume_unique=True, return_indices=True)
                    shared = np.minimum(hub[1][x], own[1][y]).sum()
                    if shared >= similarity * (hub[2] + own[2] - shared) * (1 - 1e-12):
                        passed.append(start + i)
            yield frame.iloc[passed][["hub", "key"]].rename(columns={"hub": "u", "key": "v"})

    return rows.mapInPandas(compare, "u binary, v binary")


def near_duplicate_classes(df: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row per row of ``df``: doc_id, text_key, class_id and kept.

    ``class_id`` is the smallest id of the documents that links join to this one,
    itself included; ``text_key`` tells texts apart. ``kept`` marks one text of
    each class: that of the class's smallest id (ties: the smallest text_key).
    """
    spark: SparkSession = df.sparkSession
    content = text_of(df, text)
    documents = df.select(df[key].alias("doc_id"), F.unhex(F.md5(content)).alias("key"), content.alias("text"))
    ids = written(spark, documents.select("doc_id", "key", F.length("text").alias("chars")), "ids")
    size = ids.agg(F.count("*").alias("documents"), F.coalesce(F.sum("chars"), F.lit(0)).alias("chars")).first()
    signed = written(spark, with_signatures(documents, size["documents"], size["chars"]), "signatures")
    distinct = written(spark, ids.groupBy("key").agg(F.min("doc_id").alias("first_id")).join(signed, "key"), "distinct")
    pairs = written(spark, candidate_pairs(distinct), "pairs")

    def texts_of(keys: DataFrame) -> DataFrame:
        """One text for each key, taken from its first document, so that many copies cost no more than one."""
        first = distinct.join(keys, "key").select("key", F.col("first_id").alias("doc_id"), "frequencies")
        same = documents["key"].eqNullSafe(first["key"]) & documents["doc_id"].eqNullSafe(first["doc_id"])
        return written(spark, documents.join(first, same).select(documents["key"], "text", "frequencies").dropDuplicates(["key"]), "paired-texts")

    texts = texts_of(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct())
    best = F.max_by(F.struct("a", "b"), F.struct("agreeing", "a", "b"))
    either = pairs.select(F.col("a").alias("end"), "*").union(pairs.select(F.col("b").alias("end"), "*"))
    closest = either.groupBy("end").agg(best.alias("p")).select("p.a", "p.b").distinct()
    links = written(spark, verified(closest, texts, size["documents"], similarity), "links")
    groups = connected_components(links)
    side = lambda end: groups.select(F.col("vertex").alias(end), F.col("component").alias(f"group_{end}"))
    rest = pairs.join(closest, ["a", "b"], "left_anti").join(side("a"), "a", "left").join(side("b"), "b", "left")
    between = F.coalesce("group_a", "a") != F.coalesce("group_b", "b")
    more = written(spark, verified(rest.filter(between).select("a", "b"), texts, size["documents"], similarity), "links")

    def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
        return connected_components(groups.select(F.col("vertex").alias("u"), F.col("component").alias("v")).union(links))

    groups = written(spark, joined(groups, more), "groups")
    held = distinct.filter("signature is not null").join(groups.withColumnRenamed("vertex", "key"), "key", "left")
    members = written(spark, held.select("key", "signature", F.xxhash64(F.coalesce("component", "key")).alias("group")), "members")
    agreeing = written(spark, agreeing_links(members), "agreeing")
    if not agreeing.isEmpty():
        clusters = connected_components(agreeing).select(F.col("vertex").alias("key"), F.xxhash64("component").alias("cluster"))
        clusters = written(spark, clusters, "clusters")
        compared = members.join(clusters, "key").join(texts_of(clusters.select("key")), "key").withColumn("chars", F.length("text"))
        links = written(spark, near_links(compared, size["documents"], similarity), "links")
        if not links.isEmpty():
            groups = joined(groups, links)

    classes = distinct.join(groups.withColumnRenamed("vertex", "key"), "key", "left").select(
        "key", "first_id", F.coalesce("component", "key").alias("component")
    )
    head = classes.groupBy("component").agg(F.min(F.struct("first_id", "key")).alias("head"))
    named = classes.join(head, "component").select("key", F.col("head.first_id").alias("class_id"), F.col("head.key").alias("head_key"))
    kept = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("key") == F.col("head_key"))
    return ids.join(named, "key").select("doc_id", F.col("key").alias("text_key"), "class_id", kept.alias("kept"))


def without_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``df`` for each class of near duplicates, in the columns of ``df``: that of its smallest id.

    Of rows that repeat both id and text, one stays.
    """
    kept = near_duplicate_classes(df, key, text).filter("kept").select("doc_id", "text_key").distinct()
    held = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"), df[key].alias("id"), F.unhex(F.md5(text_of(df, text))).alias("key"))
    same = held["id"].eqNullSafe(kept["doc_id"]) & held["key"].eqNullSafe(kept["text_key"])
    return held.join(kept, same).dropDuplicates(["id", "key"]).select("row.*")
