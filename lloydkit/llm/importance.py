"""Selects good training text by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lloydkit.llm.hashing import UNSPACED, mixed, pieces, word_hashes
from lloydkit.llm.storage import saved
from lloydkit.session import ship_package

BUCKET_BITS = 15


def word_buckets(lot: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all single words and pairs of neighbours, and the text in the lot of each."""
    place, (words,) = word_hashes(lot, UNSPACED)
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])[place[:-1] == place[1:]]
    values = np.concatenate([words, pairs]) >> np.uint64(64 - BUCKET_BITS)
    return np.concatenate([place, place[:-1][place[:-1] == place[1:]]]), values.astype(np.int64)


def log_ratios(docs: DataFrame, is_target: Column, text_col: str = "text") -> np.ndarray:
    """By bucket, the log of its probability in target text over that in all text.

    Both models count the n-grams of every whole text. ``is_target`` says which rows are target
    text; without any, the two models are the same.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            for target, texts in batch.groupby("target")["text"]:
                for _, lot in pieces(texts):
                    counts[int(target)] += np.bincount(word_buckets(lot)[1], minlength=1 << BUCKET_BITS)
        used = np.flatnonzero(counts.sum(axis=0))
        yield pd.DataFrame({"bucket": used, "other": counts[0, used], "target": counts[1, used]})

    rows = docs.select(F.coalesce(is_target, F.lit(False)).alias("target"), F.col(text_col).alias("text"))
    found = (rows.mapInPandas(count, "bucket int, other long, target long").groupBy("bucket")
             .agg(F.sum("other").alias("other"), F.sum("target").alias("target")).toPandas())
    raw, target = np.ones(1 << BUCKET_BITS), np.ones(1 << BUCKET_BITS)
    raw[found["bucket"]] += found["other"] + found["target"]
    target[found["bucket"]] += found["target"]
    if not found["target"].sum():
        return np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    return (np.log(target / target.sum()) - np.log(raw / raw.sum())).astype(np.float32)


def largest(rows: DataFrame, key: str, n: int) -> float:
    """The ``n``-th largest value of a column, by counting values in ever narrower ranges."""
    low, high, total = rows.agg(F.min(key), F.max(key), F.count(key)).first()
    if not total or n >= total:
        return low if low is not None else 0.0
    while True:
        width = (high - low) / 1000
        if width <= 0 or low + width == low:
            return low
        spot = F.least(F.floor((F.col(key) - low) / width), F.lit(999))
        inside = rows.where(F.col(key).between(low, high))
        counts = {r["spot"]: r for r in inside.groupBy(spot.alias("spot")).agg(
            F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).collect()}
        for at in sorted(counts, reverse=True):
            if n <= counts[at]["n"]:
                break
            n -= counts[at]["n"]
        low, high = counts[at]["low"], counts[at]["high"]
        if n == 1:
            return high
        if n == counts[at]["n"]:
            return low


def resample(docs: DataFrame, is_target: Column, share: float, id_col: str = "doc_id", text_col: str = "text",
             typical: int = 100, seed: int = 0) -> DataFrame:
    """Draws a ``share`` of the rows without replacement, in proportion to how target-like they are.

    Returns one row per input row: ``id, log_weight, selected``. The weight is the ratio of the
    text's probability under two hashed n-gram models, of target text and of all text, taken for
    ``typical`` n-grams at the text's average so that length does not decide. Adding Gumbel noise
    and keeping the largest sums is a draw by these weights.

    Null and empty texts have log-weight 0. Rows that repeat an id and text get the same noise and
    are selected together, so there can be a few more than asked for. An empty table gives none.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, is_target, text_col))

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for places, lot in pieces(texts):
            place, buckets = word_buckets(lot)
            np.add.at(total, places, np.bincount(place, ratios.value[buckets], minlength=len(lot)))
            np.add.at(count, places, np.bincount(place, minlength=len(lot)))
        return pd.Series(total / np.maximum(count, 1) * typical)

    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col).cast("string")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noise = -F.log(-F.log(uniform))
    rows = saved(docs.select(F.col(id_col).alias("id"), weigh(F.col(text_col)).alias("log_weight"), noise.alias("noise"))
                 .withColumn("key", F.col("log_weight") + F.col("noise")), "weights")
    least = largest(rows, "key", round(share * rows.count()))
    return rows.select("id", "log_weight", (F.col("key") >= least).alias("selected"))
