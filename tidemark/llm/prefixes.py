"""Prefix trie of conversations: which first turns are shared, by how many, and what caching them would save.

A node is a distinct sequence of first turns; the root is the empty one. Every
prefix of every conversation gets a digest: the sum of its turns' hashes, each
taken with the turn's place. Most prefixes belong to one conversation only, and
a count-min sketch finds them: the digests are counted in two rows of cells, and
a prefix with a cell of its own in either row is proven single. All longer
prefixes of that conversation are single too, so this tail is written out where
it stands. Only the prefixes before it, possibly shared, are grouped exactly. A
sketch with too few cells sends more of them there; results stay the same.

Sums over subtrees need no walk through the trie. A conversation is the smallest
member of all nodes of its path from some depth on, its *branch*, so every node
lies on one branch, and a node's subtree is made of what its members' branches
add. That is one more sum per node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import written

#: Ends with ids in one such range are joined to one text before a node's ends meet in one task.
ID_RANGE = 4096
DIGEST = ("high", "low")


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth, from 0: its prefix digest, the characters up to it and the conversation's depth.

    ``turns`` holds conversation (long), place (any order, unique in its conversation), role
    and text; a null place stands for a conversation without turns. Null roles and texts
    are empty; rows without a conversation are left out.
    """
    own = Window.partitionBy("conversation")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.filter("conversation is not null")
    placed = known.filter("place is not null").select(
        "conversation", F.row_number().over(own.orderBy("place")).alias("depth"), role.alias("role"), text.alias("text")
    )
    roots = known.select("conversation").distinct().select("conversation", F.lit(0).alias("depth"), F.lit(0).alias("size"), F.lit(None).alias("hash"))
    hashed = placed.select(
        "conversation", "depth", F.length("text").alias("size"), F.sha2(F.concat_ws(":", "depth", F.length("role"), "role", "text"), 256).alias("hash")
    )
    part = lambda start: F.coalesce(F.conv(F.substring("hash", start, 15), 16, 10).cast("decimal(38,0)"), F.lit(0))
    so_far = own.orderBy("depth")
    return roots.unionByName(hashed).select(
        "conversation", "depth",
        F.sum(part(1)).over(so_far).cast("decimal(38,0)").alias("high"), F.sum(part(16)).over(so_far).cast("decimal(38,0)").alias("low"),
        F.sum("size").over(so_far).alias("chars"), "size", F.max("depth").over(own).alias("last"),
    )


def _met_twice(paths: DataFrame, row: int, cells: int) -> DataFrame:
    """``paths`` with ``twice<row>``: whether two or more prefixes, or conversations, fall into the prefix's cell.

    These cells are kept as a bitmap of ``cells`` / 8 bytes, which is broadcast.
    """
    cell = (F.pmod(F.xxhash64(F.lit(row), "depth", *DIGEST), F.lit(cells)) + 1).alias("cell")
    counted = paths.groupBy(cell).count().filter("count > 1")
    bitmap = counted.groupBy(F.bitmap_bucket_number("cell").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    found = paths.select("*", cell).withColumn("page", F.bitmap_bucket_number("cell")).join(F.broadcast(bitmap), "page", "left")
    bit = F.bitmap_bit_position("cell").cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    # The byte's bit, from the lowest: divide by its power of two and look whether the rest is odd.
    held = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return found.withColumn(f"twice{row}", F.coalesce(held, F.lit(False))).drop("cell", "page", "bits")


def possibly_shared(paths: DataFrame, cells: int) -> DataFrame:
    """``paths`` with ``shared``: false where the count-min sketch proves that no other conversation has the prefix."""
    counted = _met_twice(_met_twice(paths, 0, cells), 1, cells)
    return counted.withColumn("shared", F.col("twice0") & F.col("twice1")).drop("twice0", "twice1")


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids in ``ends`` (depth, digest, conversation), ascending, in decimal, joined by commas.

    A digest needs its input in order. Ids are first joined range by range; the texts of a
    node then pass through one task as a stream, and none is held whole.
    """
    node = ("depth", *DIGEST)
    texts = ends.groupBy(*node, F.floor(F.col("conversation") / ID_RANGE).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conversation")), lambda c: c.cast("string")), ",").alias("ids")
    )

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[name].to_pylist() for name in (*node, "ids"))):
                if key != current:
                    if current is not None:
                        done.append((*current, running.hexdigest()))
                    current, running = key, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield rows(done)
        if current is not None:
            yield rows([(*current, running.hexdigest())])

    schema = pa.schema([("depth", pa.int32()), *((name, pa.decimal128(38, 0)) for name in DIGEST), ("ends", pa.string())])
    rows = lambda done: pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
    ordered = texts.repartition(*node).sortWithinPartitions(*node, "range").select(*node, "ids")
    return ordered.mapInArrow(digested, "depth int, high decimal(38,0), low decimal(38,0), ends string")


def prefix_trie(turns: DataFrame, cells: int = 1 << 24) -> DataFrame:
    """One row per node of the trie of ``turns`` (see :func:`prefixes`); no rows without conversations.

    conv_id (its smallest member), depth, parent_conv_id (null at the root), n_convs (members),
    n_children, n_leaves (childless nodes of its subtree), saved_tokens (characters of last turns
    that members after the first repeat, over the subtree), ends_sha256 (digest of the members
    that end here). ``cells`` sizes the sketch: 1/8 byte each for two rows.
    """
    spark = turns.sparkSession
    node = ("depth", *DIGEST)
    screened = written(spark, possibly_shared(written(spark, prefixes(turns), "prefixes"), cells), "prefixes-screened")
    # A conversation's tail starts at its first prefix that is proven single.
    tails = screened.groupBy("conversation").agg(F.coalesce(F.min(F.when(~F.col("shared"), F.col("depth"))), F.max("last") + 1).alias("tail"))
    paths = written(spark, screened.drop("shared").join(tails, "conversation"), "prefixes-parted")
    common, single = paths.filter("depth < tail"), paths.filter("depth >= tail")

    members = common.groupBy(*node).agg(F.min("conversation").alias("smallest"), (F.max("last") == F.col("depth")).alias("childless"))
    members = written(spark, members, "prefix-members")
    # A conversation's branch: the depth from which on it is the smallest member, and whether a leaf ends it.
    first = members.groupBy(F.col("smallest").alias("conversation")).agg(F.min("depth").alias("first"), F.max("childless").alias("childless"))
    has_tail = F.col("tail") <= F.col("last")
    branches = paths.filter("depth = 0").select("conversation", "tail", "last").join(first, "conversation", "left").select(
        "conversation",
        F.least("first", F.when(has_tail, F.col("tail")), F.col("last") + 1).alias("branch"),
        (has_tail | F.coalesce("childless", F.lit(False))).cast("int").alias("leaf"),
    )
    branched = written(spark, common.join(branches, "conversation"), "prefixes-branched")
    # The prefix before a branch is its parent; up to there, the conversation repeats what others hold.
    forks = branched.filter("depth = branch - 1")
    heads = forks.filter("branch <= last").join(members, list(node)).select(
        F.col("conversation").alias("conv_id"), F.col("branch").alias("depth"), F.col("smallest").alias("parent")
    )
    repeated = forks.select("conversation", F.col("chars").alias("repeated"))
    before = F.col("chars") - F.col("size")
    shared_nodes = branched.join(repeated, "conversation", "left").groupBy(*node).agg(
        F.min("conversation").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if((F.col("branch") <= F.col("depth") + 1) & (F.col("depth") < F.col("last"))).alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.when(F.col("branch") > F.col("depth"), F.col("repeated") - before).otherwise(0)).alias("saved_tokens"),
    )
    digests = end_digests(common.filter("depth = last").select(*node, "conversation"))
    ends = lambda own: F.coalesce(own, F.sha2(F.lit(""), 256)).alias("ends_sha256")
    columns = ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")
    single_nodes = single.select(
        F.col("conversation").alias("conv_id"), "depth", F.lit(1).alias("n_convs"), (F.col("depth") < F.col("last")).cast("int").alias("n_children"),
        F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
        ends(F.when(F.col("depth") == F.col("last"), F.sha2(F.col("conversation").cast("string"), 256))),
    )
    nodes = shared_nodes.join(digests, list(node), "left").select(*columns, ends(F.col("ends"))).unionByName(single_nodes)
    parent = F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id"))
    long = {name: F.col(name).cast("long").alias(name) for name in columns}
    return nodes.join(heads, ["conv_id", "depth"], "left").select(
        long["conv_id"], long["depth"], parent.cast("long").alias("parent_conv_id"), *(long[name] for name in columns[2:]), "ends_sha256"
    )
