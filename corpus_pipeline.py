"""Turn a table of documents into a mix for language-model training.

Stages run in the order of ``STAGES``. Each takes what its predecessor kept, written as Parquet, so a lost executor never
costs more than the stage that runs. All but the last return the columns of the documents. ``location`` is the folder
with the other tables, of which the benchmark is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm import decontamination, mixing, personal_data, quality, similarity
from hourbook.llm.batches import small_batches
from hourbook.session import materialize


@small_batches
def keep_good_text(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that pass the length and repetition rules and read like their language. Null texts go."""
    found = quality.assess(docs, quality.fit_bands(docs), into="_quality")
    return found.where(~quality.fails_rules("_quality") & F.col("_quality.usual")).select(*docs.columns)


@small_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of every class of near duplicates."""
    return similarity.one_per_class(docs)


@small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents in which no benchmark passage occurs."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{location}/benchmark.parquet"), into="_passages")
    return found.where(F.size("_passages.hits") == 0).select(*docs.columns)


@small_batches
def remove_personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, with personal data and terms that reveal it replaced, and ``n_chars`` brought up to date."""
    clean = personal_data.sanitize(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


@small_batches
def mix_to_weights(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The training mix: a row per document part and slot, with the part's text, its shard and slot."""
    mix, _, _ = mixing.mix_sources(docs, ["doc_id", "lang", "source"])
    return mix.select("shard", "slot", "doc_id", "source", "lang", "text", "part_words")


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents in ``location``."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, location), f"pipeline-{name}")
    return docs
