"""Ranked lexical search of all documents for many items at once, by dual-tree search."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lloydkit.llm.hashing import hash_sample
from lloydkit.llm.storage import saved
from lloydkit.llm.top_k import NO_ID, TopK
from lloydkit.llm.words import words
from lloydkit.session import ship_package

#: Items searched for at once: their number times that of their distinct terms, which bounds what every task gets.
MOST_WEIGHTS = 1 << 23
#: Documents times terms in a tree of documents, which bounds the memory of a task.
TREE_CELLS = 1 << 22
#: Documents whose scores give the first lower bounds of every item's k-th best.
SAMPLE = 20_000
#: Children of a tree's node.
FANOUT = 8


def term_impact(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences add, before the term's weight, in a document of relative ``length``."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * length)


def relative_length(n: list[int], documents: int, terms: int) -> np.ndarray:
    """50 for an empty document, 100 for one of average length."""
    return np.array([50 + 50 * x * documents // terms for x in n], dtype=np.int64)


def term_weight(documents: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))


def levels(leaves: np.ndarray) -> list[np.ndarray]:
    """The coordinate maxima of a tree's nodes, from the root down to groups of ``FANOUT`` leaves."""
    tree = []
    while len(leaves) > 1 or not tree:
        pad = -len(leaves) % FANOUT
        leaves = np.concatenate([leaves, np.zeros((pad, leaves.shape[1]))]).reshape(-1, FANOUT, leaves.shape[1]).max(axis=1)
        tree.insert(0, leaves)
    return tree


@dataclass
class Items:
    """The items' weights, one row per item, their order by similarity, and the maxima of their tree."""

    weights: np.ndarray
    order: np.ndarray
    tree: list[np.ndarray]

    @classmethod
    def of(cls, terms: list[np.ndarray], weight: np.ndarray) -> Items:
        order = np.array(sorted(range(len(terms)), key=lambda i: sorted(-weight[terms[i]])), dtype=np.int64)
        weights = np.zeros((len(terms), len(weight)))
        for row, i in enumerate(order):
            weights[row, terms[i]] = weight[terms[i]]
        return cls(weights, order, levels(weights))


def search_tree(impacts: np.ndarray, ids: np.ndarray, items: Items, best: TopK) -> None:
    """Offers ``best`` all documents that may be among an item's best.

    ``impacts`` has a row per document and a column per term. Documents that share their strongest
    term lie together, and nodes of both trees hold coordinate maxima. The product of two nodes'
    maxima is at least the score of every pair below them. If it is less than the weakest k-th
    score of the node's items, no such pair can change a result, and all are left out at once.
    """
    strongest = (impacts * items.weights.max(axis=0)).argmax(axis=1)
    rows = np.argsort(strongest, kind="stable")
    impacts, ids = impacts[rows], ids[rows]
    nodes = levels(impacts)
    floor = np.maximum(best.floor[items.order], 1)
    weakest = [floor]
    for _ in items.tree:
        pad = np.full(-len(weakest[0]) % FANOUT, np.iinfo(np.int64).max)
        weakest.insert(0, np.concatenate([weakest[0], pad]).reshape(-1, FANOUT).min(axis=1))
    alive = np.ones((1, 1), dtype=bool)
    for depth in range(max(len(nodes), len(items.tree))):
        a, b = min(depth, len(nodes) - 1), min(depth, len(items.tree) - 1)
        for axis, size in ((0, len(nodes[a])), (1, len(items.tree[b]))):
            if alive.shape[axis] < size:
                alive = np.repeat(alive, FANOUT, axis=axis).take(np.arange(size), axis=axis)
        few, many = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        if not len(few):
            return
        bounds = nodes[a][few] @ items.tree[b][many].T
        open_pairs = np.zeros_like(alive)
        open_pairs[np.ix_(few, many)] = bounds >= weakest[b][many]
        alive &= open_pairs
    row = np.flatnonzero(np.repeat(alive.any(axis=1), FANOUT)[:len(ids)])
    item = np.flatnonzero(np.repeat(alive.any(axis=0), FANOUT)[:len(floor)])
    if len(row) and len(item):
        scores = impacts[row] @ items.weights[item].T
        r, i = np.nonzero(scores >= floor[item])
        best.offer(items.order[item[i]], scores[r, i].astype(np.int64), ids[row[r]])


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``id, n, terms, counts``: every document's number of terms, and how often it has each of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = shared.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                found = words(text.as_py())
                known = Counter(map(place, found))
                known.pop(None, None)
                sizes.append(len(found))
                terms.append(list(known))
                counts.append(list(known.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                names=["id", "n", "terms", "counts"])

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


def corpus_counts(counted: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """How many documents have terms, how many terms they have in all, and how many have each of the vocabulary's."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size + 2, dtype=np.int64)
        for batch in batches:
            n = batch["n"].to_numpy()
            total[:size] += np.bincount(batch["terms"].flatten().to_numpy(zero_copy_only=False), minlength=size)[:size]
            total[size:] += np.count_nonzero(n), n.sum()
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], names=["term", "n"])

    found = counted.select("n", "terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(size + 2, dtype=np.int64)
    total[found["term"]] = found["n"]
    return int(total[size]), int(total[size + 1]), total[:size]


def best_in_tasks(counted: DataFrame, items: Items, documents: int, terms: int, floor: np.ndarray, k: int) -> DataFrame:
    """``query, id, score``: of the documents of each task, the best ``k`` of every item that reach ``floor``."""
    shared = counted.sparkSession.sparkContext.broadcast(items)
    held = max(FANOUT, TREE_CELLS // items.weights.shape[1])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        items, best = shared.value, TopK(floor, k)
        for batch in batches:
            lengths = relative_length(batch["n"].to_pylist(), documents, terms)
            ends = batch["terms"].offsets.to_numpy()
            ends = ends - ends[0]
            term, tf = (batch[c].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "counts"))
            row = np.repeat(np.arange(len(lengths)), np.diff(ends))
            impact, ids = term_impact(tf, lengths[row]), batch["id"].to_numpy()
            for start in range(0, len(lengths), held):
                stop = min(start + held, len(lengths))
                part = slice(ends[start], ends[stop])
                impacts = np.zeros((stop - start, items.weights.shape[1]))
                impacts[row[part] - start, term[part]] = impact[part]
                search_tree(impacts, ids[start:stop], items, best)
        yield pa.RecordBatch.from_pandas(best.frame(), preserve_index=False)

    return counted.select("id", "n", "terms", "counts").mapInArrow(search, "query long, id long, score long")


def top_documents(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of every query with their ``rank``; equal scores by ascending id."""
    along = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(along)).where(F.col("rank") <= k)


def batches_of(items: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, list[np.ndarray], dict[bytes, int]]]:
    """The items' ids and terms in lots of bounded size, each with its vocabulary."""
    ids, terms, vocabulary = [], [], {}
    for item, text in items.select(item_col, F.col(text_col).cast("binary")).toLocalIterator():
        own = set(words(text))
        if ids and (len(ids) + 1) * (len(vocabulary) + len(own - vocabulary.keys())) > MOST_WEIGHTS:
            yield ids, terms, vocabulary
            ids, terms, vocabulary = [], [], {}
        ids.append(item)
        terms.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in sorted(own)], dtype=np.int64))
    if vocabulary:
        yield ids, terms, vocabulary


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents for every item, of all those that score above 0.

    Returns ``item_col, rank, id, score``. A document scores for each of the item's terms that it
    has: more for rare terms, for repeated ones (with falling effect) and in short documents. All
    arithmetic but the logarithm in a term's weight is in whole numbers, so results are exact and
    the same on every cluster.

    The documents' terms are counted once. A bounded sample then gives a score that each item's
    k-th document reaches at least, and with these bounds every task searches its documents by a
    tree of its own against the tree of items. Items come in lots that fit in memory; each lot
    reads the documents again.

    Null texts have no terms. Every row counts as a document, repeated ones too; those without an id
    come last among equal scores. An item without terms has no rows, and repeated items have theirs each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind, results = items.schema[item_col].dataType.simpleString(), []
    for ids, terms, vocabulary in batches_of(items, item_col, item_text_col):
        counted = saved(count_terms(docs, vocabulary, id_col, text_col), "term-counts")
        documents, length, df = corpus_counts(counted, len(vocabulary))
        if not documents:
            continue
        tree = Items.of(terms, np.array([term_weight(documents, int(n)) for n in df], dtype=np.int64))
        floor = np.zeros(len(ids), dtype=np.int64)
        first = top_documents(best_in_tasks(hash_sample(counted, "id", SAMPLE), tree, documents, length, floor, k), k).where(F.col("rank") == k)
        for r in first.select("query", "score").toLocalIterator():
            floor[r["query"]] = r["score"]
        found = top_documents(best_in_tasks(counted, tree, documents, length, floor, k), k)
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, `{item_col}` {kind}")
        results.append(found.join(F.broadcast(names), "query").select(
            item_col, "rank", F.when(F.col("id") != NO_ID, F.col("id")).alias("id"), "score"))
    if not results:
        return spark.createDataFrame([], f"`{item_col}` {kind}, rank int, id long, score long")
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole
