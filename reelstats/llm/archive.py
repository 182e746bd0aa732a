"""A web archive that stores every payload once, under its SHA-256 digest.

Two tables make up an archive: ``payloads`` (digest, payload) and ``records``
(the exact header lines of each record, and the digest of its payload). The
original records come back by joining them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column) -> Column:
    """A header line; none if the value is null. Line breaks in the value are percent-encoded."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 1000) -> None:
    """Write ``pages(page_id, url, html)`` as the records of a new archive in ``folder``.

    The payload is the html in UTF-8; a null is empty. Of records with equal
    payloads of at least ``least_bytes``, the one of the largest page_id is a
    ``response`` and the others ``revisit`` it. Repeated rows get a record each,
    and are responses if they are the largest. A null page_id or url has no
    header line. Other columns are ignored.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    rows.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")

    light = rows.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes"), F.sha1("payload").alias("sha1"))
    latest = light.groupBy("digest").agg(F.max("page_id").alias("latest"))
    revisit = (F.col("bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("latest"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("latest"), F.lit(">")))),
        _line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))),
        F.lit("\r\n"),
    )
    light.join(latest, "digest").select(header.alias("header"), "digest").write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: ``header`` and its full ``payload``, also for revisits.

    Fails if a payload doesn't have the digest under which it is stored.
    """
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{folder}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    )
    payloads = payloads.select("digest", intact.alias("payload"))
    records = spark.read.schema("header string, digest string").parquet(f"{folder}/records")
    return records.join(payloads, "digest").select("header", "payload")


def header_value(header: Column | str, name: str) -> Column:
    """The value of a header line, null if there is none."""
    return F.nullif(F.regexp_extract(header, rf"\n{name}: ([^\r\n]*)", 1), F.lit(""))
