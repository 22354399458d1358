"""Hard negatives for training embeddings, found by bounds on vector segments."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lloydkit.llm.storage import saved
from lloydkit.llm.top_k import TopK
from lloydkit.session import ship_package

#: Lengths of the segments that are summarised, from coarse to fine.
SEGMENTS = (16, 4)
#: Anchors compared with all rows at once, which bounds what every task gets.
ANCHORS_AT_ONCE = 4096
#: Rows in a block. The first ones are small, so that few pairs are looked at before the bounds are good.
FIRST_BLOCK, BLOCK = 128, 1024
#: Scores are whole numbers up to this size.
MOST = 2**52


def summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """For each length in ``SEGMENTS``: the means of all segments, then their deviations, one row per vector."""
    found = []
    for length in SEGMENTS:
        parts = vectors.reshape(len(vectors), -1, length)
        found.append(np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1))
    return found


def score_bounds(a: np.ndarray, b: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product that the summaries of two sets of vectors allow.

    Within a segment, an inner product is ``length`` times the product of the means, plus or minus
    at most ``length`` times the product of the deviations.
    """
    half = a.shape[1] // 2
    middle, spread = a[:, :half] @ b[:, :half].T * length, a[:, half:] @ b[:, half:].T * length
    spread += 1e-9 * (np.abs(middle) + spread) + 1e-6
    return middle - spread, middle + spread


@dataclass
class Search:
    """Anchors with their vectors and summaries, and the queries to answer for them.

    A query wants the best rows for an anchor (its place in ``anchor``) with scores from ``low`` to
    ``high``; ``same`` says whether they have the anchor's label or another.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    k: int


def search_rows(search: Search, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best rows of a task for every query: ``query, id, score``."""
    best, size = TopK(search.low, search.k), FIRST_BLOCK
    own = summaries(search.vectors)
    for batch in batches:
        at = 0
        while at < len(batch):
            part = batch.slice(at, size)
            at, size = at + size, min(2 * size, BLOCK)
            ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
            vectors, *rough = (part[c].flatten().to_numpy().reshape(len(part), -1) for c in ("vector", "coarse", "fine"))
            least = np.full(len(search.ids), MOST)
            most = np.full(len(search.ids), -MOST)
            np.minimum.at(least, search.anchor, best.floor)
            np.maximum.at(most, search.anchor, search.high)
            open_pairs = (labels[:, None] == search.labels) == search.same
            for length, row_sums, anchor_sums in zip(SEGMENTS, rough, own):
                rows, anchors = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
                low, high = score_bounds(row_sums[rows], anchor_sums[anchors], length)
                open_pairs[np.ix_(rows, anchors)] &= (high >= least[anchors]) & (low <= most[anchors])
            rows, anchors = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
            if not len(rows) or not len(anchors):
                continue
            scores = np.full((len(rows), len(search.ids)), np.nan)
            exact = np.clip(vectors[rows] @ search.vectors[anchors].T, -MOST, MOST)
            scores[:, anchors] = np.where(open_pairs[np.ix_(rows, anchors)], exact, np.nan)
            scores[ids[rows][:, None] == search.ids] = np.nan
            for start in range(0, len(search.anchor), 1024):
                some = slice(start, start + 1024)
                wanted = scores[:, search.anchor[some]]
                r, q = np.nonzero((wanted >= best.floor[some]) & (wanted <= search.high[some]))
                best.offer(q + start, wanted[r, q].astype(np.int64), ids[rows[r]])
    yield pa.RecordBatch.from_pandas(best.frame(), preserve_index=False)


def _best(rows: DataFrame, search: Search) -> DataFrame:
    """The best rows of every query over all tasks, with their ``rank``."""
    shared = rows.sparkSession.sparkContext.broadcast(search)
    found = rows.mapInArrow(lambda batches: search_rows(shared.value, batches), "query long, id long, score long")
    along = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(along)).where(F.col("rank") <= search.k)


def summarised(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector, coarse, fine``: usable rows with whole-number vectors and their segments' summaries."""
    fine = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & fine)
    each = usable.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"),
                                                                         F.col(vector_col).cast("array<double>").alias("vector")).alias("row"))
    once = each.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.label", "row.vector")
    longest = rows.agg(F.max(F.size(vector_col))).first()[0] or 1
    dims = max(1, -(-longest // SEGMENTS[0])) * SEGMENTS[0]

    def lists(values: np.ndarray) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            vectors = np.zeros((len(batch), dims))
            vectors[np.arange(dims) < sizes[:, None]] = np.floor(256 * batch["vector"].flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], *map(lists, (vectors, *summaries(vectors)))],
                                             names=["id", "label", "vector", "coarse", "fine"])

    return once.mapInArrow(summarise, "id long, label long, vector array<double>, coarse array<double>, fine array<double>")


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Rows of another label that are nearly as close to an anchor as its positives are.

    Components ``x`` become ``floor(256 * x)``, and scores are inner products. An anchor's positives
    are the ``positives`` highest-scoring other rows of its label. For each, the negatives are the
    highest-scoring rows of other labels between ``least_percent`` and ``most_percent`` of its
    score. Equal scores go by ascending id. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Anchors are compared with all rows in lots. Each vector is stored with the means and deviations
    of its segments; from these, a task bounds the scores of whole blocks, first with coarse, then
    with fine segments, and computes only those that may count. ``is_anchor`` is a condition on ``id_col``.

    Rows without an id, label or vector, or with a null or non-finite component, take no part. Of
    rows that repeat an id, the one with the greatest label and vector counts. Short vectors are
    filled up with zeros. Scores are exact up to 2^52 and held there.
    """
    spark = rows.sparkSession
    ship_package(spark)
    table = saved(summarised(rows, id_col, vector_col, label_col), "summaries")
    chosen = table.select(F.col("id").alias(id_col), "label", "vector").where(is_anchor)
    lots = -(-chosen.count() // ANCHORS_AT_ONCE)
    results = []
    for lot in range(lots):
        anchors = chosen.where(F.pmod(F.xxhash64(id_col), F.lit(lots)) == lot).toPandas()
        if not len(anchors):
            continue
        ids, labels, vectors = anchors[id_col].to_numpy(), anchors["label"].to_numpy(), np.stack(anchors["vector"])
        every = np.arange(len(ids))
        near = _best(table, Search(ids, labels, vectors, every, np.full(len(ids), -MOST), np.full(len(ids), MOST), True, positives)).toPandas()
        near = near[near["score"] >= 0]
        score = near["score"].to_numpy()
        low, high = -(-least_percent * score // 100), most_percent * score // 100
        far = _best(table, Search(ids, labels, vectors, near["query"].to_numpy(), low, high, False, negatives))
        pairs = spark.createDataFrame(
            [(i, int(ids[q]), int(p), int(s)) for i, (q, p, s) in enumerate(zip(near["query"], near["id"], score))],
            "query long, anchor_id long, positive_id long, positive_score long")
        results.append(saved(far.join(F.broadcast(pairs), "query").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole
