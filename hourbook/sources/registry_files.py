"""Saved registry replies stored as text files, one JSON document per line.

``scan_registry_lines`` gives them the shape of the ``registry_docs`` table, so
every registry job runs on them unchanged. Lines are read in parallel with the
text reader, and the company number is pulled from each document on the JVM. A
line that is not valid JSON still gets a row, so the registry jobs set it aside
as malformed instead of losing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Where each kind of reply carries the company number (SIREN).
SIREN_PATHS = {"sirene": "$.uniteLegale.siren", "rne": "$.siren"}


def scan_registry_lines(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Replies of one ``kind`` ('sirene' or 'rne') under ``path``, as registry_docs rows.

    ``doc_id`` is a 64-bit hash of the file and the line, and ``fetched_at`` is
    the file's modification time. A line that a file repeats gives one row.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    doc = F.try_parse_json("value")
    return lines.where(F.trim("value") != "").distinct().select(
        F.xxhash64("file_path", "value").alias("doc_id"),
        F.lit(kind).alias("kind"),
        F.try_variant_get(doc, SIREN_PATHS[kind], "string").alias("siren"),
        F.col("modified_at").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("body"),
    )
