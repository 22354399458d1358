"""Turns the documents of a folder into packed training sequences, in five stages.

Every stage takes ``(spark, docs, base_dir)`` and works on all that the stage before it kept. What
it returns is written as Parquet, and the next stage reads it from there. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lloydkit.llm.content_sort import drop_copies
from lloydkit.llm.mixing import mix_sources
from lloydkit.llm.packing import pack_examples
from lloydkit.llm.simhash import keep_one_per_group
from lloydkit.llm.storage import saved
from lloydkit.llm.toxicity import fit_toxicity_model, toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents with a toxicity score of 0.7 or more, by a model learned from ``labels``."""
    model = fit_toxicity_model(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return docs.where(toxicity(docs, model)(F.col("text")) < 0.7)


def remove_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group whose SimHash fingerprints are linked by 4 bits or fewer."""
    return keep_one_per_group(docs, words=4, radius=4)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeats documents of small sources, up to 1.5 times on average, in the order of the mixture.

    The files that the result is written to follow each other in that order.
    """
    rows = docs.select(F.struct("*").alias("row"))
    mixed = mix_sources(rows, "row.doc_id", "row.source", "row.text", max_epochs=1.5)
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packs the documents into sequences of at most 2048 tokens."""
    return pack_examples(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
