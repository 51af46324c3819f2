"""Content-addressed web archive: payload bytes stored once, exact record headers apart, records rebuilt by a join.

An archive is a folder with two Parquet tables:

* ``payloads``: one row per distinct payload, under its SHA-256 address;
* ``headers``: one row per WARC record with its exact header block and the
  address of its payload.

Of records with equal payloads of ``revisit_from`` bytes or more, the one with
the largest id is a ``response``; the others are ``revisit`` records that refer
to it. Reading joins the tables, checks every payload against its address, and
gives back the records as they would stand in a WARC file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_URN = "urn:tidemark:record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Two line ends close every record of a WARC file.
RECORD_END = "\r\n\r\n"


def _header_lines(revisit, fields: dict):
    """The header block of a record: version line, then one line per field that is not null."""
    lines = [F.lit("WARC/1.1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response")]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def write_archive(records: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z", revisit_from: int = 1000) -> None:
    """Archive ``records`` (record_id long, url string, payload binary) in a new ``folder``.

    A null payload is an empty one. A null url leaves out the target field; white
    space and control characters in a url are percent-encoded as a line could not hold them.
    Rows that repeat a record id each give a record.
    """
    payload = F.coalesce("payload", F.lit(b""))
    rows = records.select("record_id", "url", payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    stored = rows.groupBy("address").agg(F.any_value("payload").alias("payload"), F.max("record_id").alias("holder"))
    stored.write.parquet(f"{folder}/payloads")

    holders = records.sparkSession.read.parquet(f"{folder}/payloads").select("address", "holder")
    light = rows.select("record_id", "url", "address", F.sha1("payload").alias("sha1"), F.length("payload").alias("bytes"))
    revisit = (F.col("bytes") >= revisit_from) & ~F.col("record_id").eqNullSafe(F.col("holder"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    url = F.col("url")
    for char in (" ", "\t", "\r", "\n", "\x0b", "\x0c"):
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    urn = lambda number: F.concat(F.lit(f"<{RECORD_URN}"), number.cast("string"), F.lit(">"))
    header = _header_lines(
        F.col("revisit"),
        {
            "WARC-Record-ID": urn(F.coalesce(F.col("record_id").cast("string"), F.lit("unknown"))),
            "WARC-Date": F.lit(captured_at),
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("sha1")),
            "WARC-Refers-To": F.when(F.col("revisit"), urn(F.col("holder"))),
            "WARC-Profile": F.when(F.col("revisit"), F.lit(REVISIT_PROFILE)),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": (F.length("http") + F.when(F.col("revisit"), 0).otherwise(F.col("bytes"))).cast("string"),
        },
    )
    headers = light.join(holders, "address").withColumn("revisit", revisit).withColumn("http", http)
    headers.select(F.concat(header, "http").alias("header"), "address").write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: one row each, with what its header says and its payload.

    Columns: record_id, record_type, refers_to, url, digest (SHA-1, hex), header
    (the exact text before the payload), payload (in full, also for revisits). A
    payload that does not match its address fails the read.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    payloads = spark.read.parquet(f"{folder}/payloads").select("address", "payload")
    field = lambda name, pattern: F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
    number = lambda name: F.nullif(field(name, rf"<{RECORD_URN}(-?\d+)>"), F.lit("")).cast("long")
    broken = F.raise_error(F.concat(F.lit("payload does not match its address "), F.col("address")))
    checked = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(broken)
    return headers.join(payloads.select("address", checked.alias("payload")), "address").select(
        number("WARC-Record-ID").alias("record_id"),
        field("WARC-Type", r"(\w+)").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
        F.nullif(field("WARC-Target-URI", r"([^\r\n]*)"), F.lit("")).alias("url"),
        field("WARC-Payload-Digest", r"sha1:(\w+)").alias("digest"),
        "header",
        "payload",
    )


def export_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records of :func:`read_archive` with UTF-8 payloads as WARC files that any archive tool reads."""
    block = F.when(F.col("record_type") == "response", F.decode("payload", "UTF-8")).otherwise("")
    records.select(F.concat("header", block)).write.option("lineSep", RECORD_END).option("compression", compression).text(path)
