"""A web archive that stores equal payloads once.

An archive is a folder with two tables.  ``payloads`` holds every distinct
payload under its SHA-256 digest.  ``headers`` holds the exact header of each
WARC record, next to the digest of its payload.  The first record of a
payload is a ``response``; later ones are ``revisit`` records that refer to
it.  Records, and the payloads of revisits too, come back by joining the two
tables, and can be written out as WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE = "\r\n"


def base32(hex_digits: Column, count: int) -> Column:
    """Base 32 (A-Z, 2-7) of ``count`` hex digits, a multiple of ten."""
    tens = [F.lpad(F.conv(F.substring(hex_digits, at, 10), 16, 32), 8, "0") for at in range(1, count, 10)]
    return F.translate(F.concat(*tens), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column) -> Column:
    """A record's URN, which spells out the page's id in a custom UUID."""
    digits = F.lpad(F.hex(page_id), 16, "0")
    part = lambda at, n: F.substring(digits, at, n)
    known = F.concat(part(1, 8), F.lit("-"), part(9, 4), F.lit("-8000-8000-"), part(13, 4), F.lit("00000000"))
    return F.concat(F.lit("<urn:uuid:"), F.lower(F.coalesce(known, F.lit("00000000-0000-8000-8001-000000000000"))), F.lit(">"))


def _page_of(urn: Column) -> Column:
    digits = F.regexp_replace(urn, "^<urn:uuid:([^-]*)-([^-]*)-8000-8000-(.{4}).*$", "$1$2$3")
    return F.conv(digits, 16, -10).cast("long")


def _payload() -> Column:
    return F.coalesce(F.col("html"), F.lit("")).cast("binary")


def _header(date: str) -> Column:
    """The WARC header and the HTTP header of a record."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(LINE))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"),
        line("Content-Length", F.col("size").cast("string")),
        F.lit(LINE),
    )
    revisits = F.col("refers_to").isNotNull()
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("sha1"), 40))),
        F.when(revisits, F.concat(line("WARC-Refers-To", record_id(F.col("refers_to"))), line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(revisits, 0).otherwise(F.col("size"))).cast("string")),
        F.lit(LINE),
        http,
    )


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in the new folder ``path``.

    The payload is the text in UTF-8; null counts as empty.  Of pages with
    equal payloads of ``min_bytes`` or more, the one with the smallest
    ``page_id`` is a response and the others revisit it; smaller payloads
    and pages without an id are always responses.  Rows that repeat the
    smallest id are all responses.  ``date`` is the time of the crawl.
    Payloads are grouped by digest and bytes, and copies collapse before
    they are shuffled."""
    spark = pages.sparkSession
    keyed = pages.select("page_id", _payload().alias("payload")).withColumn("digest", F.sha2("payload", 256))
    distinct = keyed.groupBy("digest", "payload").agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
    distinct.write.parquet(f"{path}/payloads")
    groups = spark.read.schema(distinct.schema).parquet(f"{path}/payloads").select(F.col("digest").alias("shared"), "first_id", "pages")
    if groups.groupBy("shared").count().where("count > 1").limit(1).count():
        raise ValueError("different payloads have the same digest")
    records = pages.select(
        "page_id", "url", F.octet_length(_payload()).alias("size"), F.sha2(_payload(), 256).alias("digest"), F.sha1(_payload()).alias("sha1")
    )
    joined = records.join(groups.where("pages > 1"), F.col("digest") == F.col("shared"), "left")
    refers = F.when((F.col("size") >= min_bytes) & (F.col("first_id") < F.col("page_id")), F.col("first_id"))
    joined.withColumn("refers_to", refers).select("page_id", "digest", _header(date).alias("header")).write.parquet(f"{path}/headers")


def _tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Headers, and payloads that still have the digest they are stored under."""
    headers = spark.read.schema("page_id long, digest string, header string").parquet(f"{path}/headers")
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(damaged)
    return headers, payloads.select(F.col("digest").alias("shared"), intact.alias("payload"))


def list_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: ``page_id``, ``payload_bytes``,
    ``payload_digest`` (SHA-1 in base 32), ``record_type`` and ``refers_to``
    (the page whose response a revisit repeats).  Each payload is checked
    against its digest; only its size takes part in the join."""
    headers, payloads = _tables(spark, path)
    sizes = payloads.select("shared", F.octet_length("payload").cast("long").alias("payload_bytes"))
    field = lambda name: F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    kind = field("WARC-Type")
    return headers.join(sizes, F.col("digest") == F.col("shared")).select(
        "page_id",
        "payload_bytes",
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        kind.alias("record_type"),
        F.when(kind == "revisit", _page_of(field("WARC-Refers-To"))).alias("refers_to"),
    )


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record as it was archived: ``page_id``, ``record`` (the bytes of
    the WARC record without its two closing line breaks) and ``payload``,
    which revisits have too."""
    headers, payloads = _tables(spark, path)
    body = F.when(F.contains("header", F.lit(f"{LINE}WARC-Refers-To: ")), F.lit(b"")).otherwise(F.col("payload"))
    return headers.join(payloads, F.col("digest") == F.col("shared")).select(
        "page_id", F.concat(F.col("header").cast("binary"), body).alias("record"), "payload"
    )


def write_warc_files(spark: SparkSession, archive: str, path: str) -> None:
    """Write an archive as WARC files, one per task, to the new folder ``path``."""
    records = restore_records(spark, archive).select(F.col("record").cast("string"))
    records.write.option("lineSep", LINE * 2).text(path)
