"""Exact copies of texts, found in two passes with a Bloom filter.

The first pass hashes each text to a few places of a filter and marks the places that were hit more than once. A text
that is there twice has hit all its places twice, so a row with any unmarked place is unique and passes straight through.
Only the other rows shuffle, with their digest instead of their text, to learn their group.

The filter has at most ``MOST_BUCKETS`` buckets of 4 KiB, which bounds what is broadcast. A larger table than it is made for
only sends more unique rows through the shuffle; results stay the same.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.skew import join_groups
from hourbook.session import materialize

BUCKET_BITS = 1 << 15
BITS_PER_ROW = 16
PLACES_PER_ROW = 3
MOST_BUCKETS = 1 << 13


def fold_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


def _places() -> list[Column]:
    """Bit numbers of a digest within its bucket."""
    return [F.pmod(F.xxhash64("digest", F.lit(seed)), F.lit(BUCKET_BITS)) for seed in range(PLACES_PER_ROW)]


def _is_marked(place: Column) -> Column:
    """Whether the bit is set in the joined bucket; False where nothing of the bucket is marked."""
    byte = F.conv(F.hex(F.substring(F.col("bits"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))


def repeat_filter(digests: DataFrame, buckets: int) -> DataFrame:
    """The filter as ``bucket, bits``: set bits were hit by two rows or more. Each row sends a few small numbers."""
    hits = (
        digests.select(_bucket(buckets).alias("bucket"), F.explode(F.array_distinct(F.array(*_places()))).alias("place"))
        .groupBy("bucket", "place")
        .count()
        .where(F.col("count") > 1)
    )
    return hits.groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits"))


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after A-Z is lower-cased. Of equal texts the row with the greatest id stays.
    A null text counts as empty, so null and empty texts are copies of each other. Repeated rows with the same id each
    count, and stay or go together. A row with a null id stays only where its group has no other id; then ``keep_id`` is null. An
    empty table gives no rows. Other columns of ``docs`` are not looked at, so their names don't matter.
    """
    text_digest = F.unhex(F.sha2(fold_ascii(F.col(text_column)), 256))
    digests = materialize(docs.select(F.col(id_column).alias("id"), text_digest.alias("digest")), "text-digests")
    total = digests.count()
    buckets = min(MOST_BUCKETS, 1 + total * BITS_PER_ROW // BUCKET_BITS)

    tested = digests.withColumn("bucket", _bucket(buckets)).join(
        F.broadcast(repeat_filter(digests, buckets)), "bucket", "left"
    )
    repeated = F.lit(True)
    for place in _places():
        repeated = repeated & _is_marked(place)
    tested = materialize(tested.select("id", "digest", repeated.alias("repeated")), "tested-digests")

    unique = tested.where(~F.col("repeated")).select(
        "id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    suspects = tested.where("repeated").select("id", "digest")
    groups = suspects.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = join_groups(suspects, groups, ["digest"], "group_size", total)
    return unique.unionByName(grouped).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, location: str) -> DataFrame:
    """Which documents are copies of one another, and which one of each group stays."""
    return find_copies(spark.read.parquet(f"{location}/documents.parquet"))


DOCUMENT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256)
"""
