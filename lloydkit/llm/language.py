"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lloydkit.llm.hashing import mixed, pieces
from lloydkit.session import ship_package

BUCKET_BITS = 16
NGRAMS = (1, 2, 3)
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def ngram_buckets(lot: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each length of n-gram, the bucket at every character of the lot; and where texts start."""
    joined = "".join(f" {t} \0\0" for t in lot)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    starts = np.cumsum([0] + [len(t) + 4 for t in lot[:-1]])
    found, value = [], np.zeros(len(codes), dtype=np.uint64)
    for n in range(max(NGRAMS)):
        shifted = np.concatenate([codes[n:], np.zeros(n, dtype=np.uint64)])
        value = value * np.uint64(0x100000001B3) + shifted + np.uint64(1)
        if n + 1 in NGRAMS:
            found.append((mixed(value) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return found, starts


@dataclass
class LanguageModel:
    """Languages and, by n-gram bucket and language, log-probabilities."""

    languages: list[str]
    prior: np.ndarray
    table: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's most probable language and its posterior probability."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        total = np.tile(self.prior, (len(texts), 1))
        for places, lot in pieces(texts):
            buckets, starts = ngram_buckets(lot)
            scores = sum(self.table[b] for b in buckets)
            np.add.at(total, places, np.add.reduceat(scores, starts, axis=0, dtype=np.float64))
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        known = np.array([bool(t and _LETTER.search(t)) for t in texts], dtype=bool)
        return [self.languages[i] if k else UNKNOWN for i, k in zip(best, known)], np.where(known, score, 0.0)


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       most_rows: int = 20_000) -> LanguageModel:
    """Counts n-grams over about ``most_rows`` labelled rows of each language, whole texts.

    Every language with a labelled row is learned, however rare; the table that every task gets
    has 256 KB for each. Rows without a language are left out.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"), F.col(id_col).cast("string").alias("id"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    large = {k: n for k, n in sizes.items() if n > most_rows}
    if large:
        shares = labelled.sparkSession.createDataFrame([(k, int((1 << 30) * most_rows / n)) for k, n in large.items()], "lang string, most long")
        drawn = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 30)) < F.coalesce("most", F.lit(1 << 30))
        rows = rows.join(F.broadcast(shares), "lang", "left").where(drawn)
    rows = rows.select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
                for _, lot in pieces(texts):
                    for buckets in ngram_buckets(lot)[0]:
                        total += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        for lang, total in counts.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    found = rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((1 << BUCKET_BITS, len(languages)), -np.log(1 << BUCKET_BITS), dtype=np.float32)
    for lang, seen in found.groupby("lang"):
        counts = np.ones(1 << BUCKET_BITS)
        counts[seen["bucket"].to_numpy(dtype=int)] += seen["n"].to_numpy()
        table[:, languages.index(lang)] = np.log(counts) - np.log(counts.sum())
    prior = np.log(np.array([sizes[k] for k in languages], dtype=float) / max(1, sum(sizes.values())))
    return LanguageModel(languages, prior, table)


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id, lang_pred, score``; only its text is looked at.

    ``score`` is the posterior probability. Null texts and texts without letters are ``und`` with
    score 0, and so is every text if the model has seen no language.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        languages, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": languages, "score": scores})

    return docs.select(F.col(id_col).alias("id"), predict(F.col(text_col)).alias("p")).select("id", "p.*")
