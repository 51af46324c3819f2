"""The corpus operators over a folder of tables: each job takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import embeddings, licenses, mixing, neardup, pieces, pii, quality, secrets, toxicity, warc
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_table


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: measures of its whole text, whether the base rules reject it, and the verdict after line cleaning."""
    judged = quality.with_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words")
    return judged.select("doc_id", *(F.col(f"quality.{name}") for name in fields))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many addresses, card and phone numbers its text holds, and where every span lies."""
    found = pii.with_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal.spans")
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter(spans, lambda s: s["kind"].isin(*pii.BASE_KINDS))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind in pii.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans")
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the licence notice that matches best, and all notices with their Dice coefficient and place."""
    scanned = licenses.with_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    best = F.array_max(F.transform("licenses", lambda m: F.struct(m["dice"], m["license"])))
    return scanned.select("doc_id", "source", best["license"].alias("license"), best["dice"].alias("dice"), F.col("licenses").alias("matches"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated so that small sources weigh more, in random order; ``copy`` numbers the repetitions."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), into="copy")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page archived as a WARC record, then read back from the archive: its payload's size and digest, and its type."""
    pages = read_table(spark, tables_dir, "pages")
    folder = fresh_dir(spark, "archive")
    warc.write_archive(pages.select(F.col("page_id").alias("record_id"), "url", F.encode("html", "UTF-8").alias("payload")), folder)
    return warc.read_archive(spark, folder).select(
        F.col("record_id").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: how many others have a cosine of 0.9 or more to it, and the group that such links join it to."""
    return embeddings.embedding_links(read_table(spark, tables_dir, "embeddings"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the class of near duplicates it belongs to, and whether it is the one to keep."""
    classes = neardup.near_duplicate_classes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return classes.select("doc_id", "class_id", "kept")


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the piece ids of its whole text, and the digest of the text that they decode to."""
    model = pieces.default_model()
    encoded = pieces.encode_texts(read_table(spark, tables_dir, "documents"), model)
    return pieces.with_decoded(encoded, model).select("doc_id", "pieces", F.md5("decoded").alias("decoded_md5"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how toxic its whole text is, by a model that never saw the labels of the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.train(documents, read_table(spark, tables_dir, "labels").filter(~held_out))
    scored = toxicity.with_toxicity(documents, model, into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each patterned kind its text holds, and where these and the tagged ones lie."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = F.col("secrets")
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(spans, lambda s: s["kind"] != secrets.TAGGED)
    return secrets.with_secrets(documents, secrets.train_on(documents, "doc_id")).select(
        "doc_id", *(count(kind) for kind in secrets.PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans")
    )
