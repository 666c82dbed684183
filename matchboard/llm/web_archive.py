"""A content-addressed web archive.

The bytes of a payload are stored once, under their SHA-256 digest, however often it was
fetched. The exact headers of every WARC record are stored apart from them. Reading joins
both again and checks each payload against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchboard.plans.ordered import materialize

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """The bare upper-case base32 SHA-1 digest: 20 bits, or 4 digits, at a time."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Archive every row of ``pages`` (page_id, url, html) in a new folder.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    page_id is the response and the others revisit it; smaller ones are all responses. A
    null html is an empty payload, a null url an empty one, and a null page_id comes
    before all others. Repeated rows are archived each for itself.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    held = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    named = materialize(
        held.select("page_id", "url", F.length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("digest"), sha1_base32(F.col("payload")).alias("sha1")),
        "records",
    )
    firsts = materialize(named.groupBy("digest").agg(F.max("page_id").alias("first_id")), "responses")
    # Each digest has one owner, so the join and the removal of repeated rows share one shuffle of the payloads.
    owned = held.select(_record_id(F.col("page_id")).alias("owner"), F.sha2("payload", 256).alias("digest"), "payload")
    owners = firsts.select(_record_id(F.col("first_id")).alias("owner"), "digest")
    kept = owned.join(owners, ["owner", "digest"], "left_semi").dropDuplicates(["owner", "digest"])
    kept.select("digest", "payload").write.parquet(f"{path}/payloads")

    revisit = (F.col("bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    block = F.length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first_id")))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block),
    ]
    header = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), http)
    named.join(firsts, "digest").select("digest", header.alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: header (exact text, HTTP header included), digest, payload.

    A payload whose bytes do not match its digest stops the job when it is read.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    )
    return spark.read.parquet(f"{path}/headers").join(payloads.select("digest", checked.alias("payload")), "digest")


def header_field(name: str) -> Column:
    """The value of a field in ``header``, or null."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def record_bytes() -> Column:
    """The whole WARC record as it stands in a .warc file; a revisit has no payload of its own."""
    body = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n"))
