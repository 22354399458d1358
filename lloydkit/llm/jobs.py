"""The corpus operators applied to the tables of a folder, with production parameters.

Every job takes ``(spark, base_dir)`` and reads whole tables from ``base_dir``.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lloydkit.llm.content_sort import exact_copies
from lloydkit.llm.hashing import hash_sample
from lloydkit.llm.html_text import extract_text
from lloydkit.llm.importance import resample
from lloydkit.llm.language import fit_language_model, identify_language
from lloydkit.llm.lexical import rank_documents
from lloydkit.llm.licences import find_licences
from lloydkit.llm.mixing import mix_sources
from lloydkit.llm.negatives import hard_negatives
from lloydkit.llm.packing import pack_examples
from lloydkit.llm.secret_scan import KINDS, of_kinds, scan_secrets, span_list
from lloydkit.llm.simhash import simhash_groups
from lloydkit.llm.syncmers import as_text, likeness, sketch, with_next_text
from lloydkit.llm.toxicity import fit_toxicity_model, score_toxicity


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every web page's main text and its length in characters."""
    texts = extract_text(_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of equal texts; the one with the largest doc_id stays."""
    return exact_copies(_table(spark, base_dir, "documents"), keep="largest").withColumnRenamed("id", "doc_id")


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(_table(spark, base_dir, "documents"), words=4, radius=4)
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document cut into pieces of training sequences of at most 2048 tokens.

    Each piece's ids are given by their checksum, as little-endian 32-bit numbers.
    """
    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        ids = lists.flatten().to_numpy().astype("<i4", copy=False)
        ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return pa.array([zlib.crc32(ids[i:j]) for i, j in zip(ends, ends[1:])], pa.int64())

    pieces = pack_examples(_table(spark, base_dir, "documents")).withColumn("token_ids", checksum("token_ids"))
    return pieces.withColumnsRenamed({"id": "doc_id", "token_ids": "ids_crc32"})


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of a mixture in which no source is read over 1.5 times as often as another."""
    mixed = mix_sources(_table(spark, base_dir, "documents"), max_epochs=1.5)
    return mixed.select("doc_id", "source", "tokens", "epoch", "position")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of those spans, and all spans."""
    found = scan_secrets(_table(spark, base_dir, "documents"))
    spans = F.col("spans")
    counts = [F.size(of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    digest = F.sha2(span_list(of_kinds(spans, *KINDS)), 256)
    return found.select(F.col("id").alias("doc_id"), *counts, digest.alias("base_sha256"), span_list(spans).alias("spans"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of an edited copy and of the next document.

    In the edited copy, the last quarter of the text is replaced by the start of the next one.
    """
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), quarter))
    texts = with_next_text(_table(spark, base_dir, "documents")).withColumn("edited", edited)
    prints = texts.select(
        F.col("id").alias("doc_id"), n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        sketch(F.col("text")).alias("own"), sketch(F.col("edited")).alias("changed"), sketch(F.coalesce("next_text", F.lit(""))).alias("next"))
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))


def _remainder(n: int):
    """The checksum of doc_id modulo ``n``, which sets documents apart for testing models."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, by a model learned from three quarters of the documents."""
    docs = _table(spark, base_dir, "documents")
    model = fit_language_model(docs.where(_remainder(4) != 2))
    found = identify_language(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score, by a model learned from two thirds of the labels."""
    docs = _table(spark, base_dir, "documents")
    model = fit_toxicity_model(docs, _table(spark, base_dir, "labels").where(_remainder(3) != 1))
    scored = score_toxicity(docs, model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_selection(spark: SparkSession, base_dir: str, most_labels: int = 20_000) -> DataFrame:
    """Every document's importance weight for good text, and whether it is among the 85 % drawn.

    Good text is that of at most about ``most_labels`` documents that ``labels`` calls good.
    """
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    good = hash_sample(_table(spark, base_dir, "labels").where("quality = 1").select("doc_id").distinct(), "doc_id", most_labels)
    marked = docs.join(F.broadcast(good.withColumn("good", F.lit(True))), "doc_id", "left")
    return resample(marked, F.col("good"), share=0.85).withColumnRenamed("id", "doc_id")


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every benchmark item, the 50 documents that share most with it."""
    found = rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), k=50)
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding.

    The tables' vectors lie apart by label, so one in seven rows takes part under the next label:
    that gives anchors neighbours of another label.
    """
    rows = _table(spark, base_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 50 == 0)


#: The labels whose names are counted; others only add to these.
COMMON_LICENCES = ("gpl", "apache", "cc-by", "mit")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's licences: places of the common ones' names, all labels, and the best score."""
    scanned = find_licences(_table(spark, base_dir, "documents"))
    found = F.col("found")
    common = F.filter(found, lambda x: (x["kind"] == "phrase") & x["label"].isin(*COMMON_LICENCES))

    def listed(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")

    starts = F.transform(common, lambda x: x["first"])
    return scanned.select(
        F.col("id").alias("doc_id"), "n_words", F.size(common).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(common).alias("base_labels"), listed(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda x: x["score"])), F.lit(0.0)).alias("score"))
