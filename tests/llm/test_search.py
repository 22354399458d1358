"""Lexical search and hard negatives against scores of all pairs, on made-up rows with odd ones among them."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lloydkit.llm import lexical, negatives
from lloydkit.llm.lexical import rank_documents
from lloydkit.llm.negatives import hard_negatives
from lloydkit.llm.words import words


def ranked(docs, items, k):
    """The ranking by its definition, over every pair."""
    counts = [(i, Counter(words((t or "").encode()))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, total, df = sum(s > 0 for s in sizes), sum(sizes), Counter(w for _, c in counts for w in c)
    for item, text in items:
        scores = []
        for (i, c), size in zip(counts, sizes):
            m = 50 + 50 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in set(words((text or "").encode())) if w in c)
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        yield from ((item, rank + 1, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k]))


@pytest.mark.parametrize("sample, cells", [(lexical.SAMPLE, lexical.TREE_CELLS), (40, 3000)])
def test_ranking_matches_all_pairs(spark, words, prose, monkeypatch, sample, cells):
    rng = random.Random(3)
    docs = [(i, prose(rng.choice((3, 30, 300)))) for i in range(400)]
    passages = [" ".join(t.split()[:20]) for _, t in docs[:12]]
    docs += [(1000 + i, passages[i % 3] + " " + prose(5)) for i in range(60)] + [(2000 + i, "the very same text") for i in range(70)]
    docs += [(5000, None), (5001, ""), (5002, "Ünï ÉCOLE école 12a"), (5003, " .. "), (7, docs[7][1]), (None, passages[0]), (5004, prose(30_000))]
    items = [*enumerate(passages), (90, "the same"), (91, None), (92, "!"), (93, "unknownword"), (94, "ÉCOLE 12A"), (0, passages[1]), (None, "very")]
    monkeypatch.setattr(lexical, "SAMPLE", sample)
    monkeypatch.setattr(lexical, "TREE_CELLS", cells)
    monkeypatch.setattr(lexical, "MOST_WEIGHTS", lexical.MOST_WEIGHTS if sample > 40 else 700)
    rng.shuffle(docs)
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(6)
    found = rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert found.columns == ["item_id", "rank", "id", "score"]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(ranked(docs, items, 10), key=key)


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs.where("text is null"), items).count() == 0


def test_tree_bounds_leave_out_most_pairs_of_unlike_texts(monkeypatch):
    """Documents on other subjects than an item are not scored for it once its best ones are known."""
    rng = np.random.default_rng(0)
    weight = np.full(400, 1000)
    items = lexical.Items.of([np.arange(i * 40, i * 40 + 40) for i in range(10)], weight)
    impacts = np.zeros((1024, 400))
    for row in range(1024):
        impacts[row, rng.integers(0, 40, 12) + 40 * (row % 10)] = rng.integers(1, 1000, 12)
    best = lexical.TopK(np.zeros(10), 5)
    lexical.search_tree(impacts, np.arange(1024), items, best)
    offered = []
    monkeypatch.setattr(best, "offer", lambda query, score, ids: offered.append(len(query)))
    lexical.search_tree(impacts, np.arange(1024), items, best)
    assert sum(offered) == 50
    order = np.lexsort((best.id, -best.score, best.query))
    exact = (impacts @ items.weights[np.argsort(items.order)].T).astype(np.int64)
    want = [i for q in range(10) for i in np.lexsort((np.arange(1024), -exact[:, q]))[:5]]
    assert best.id[order].tolist() == want


def mined(rows, every, positives=5, negatives=3):
    rows = [(i, l, np.floor(256 * np.array(v))) for i, l, v in rows]
    for i, label, v in rows:
        if i % every:
            continue
        scored = sorted((-int(v @ w), j, m) for j, m, w in rows if j != i)
        for s, j, _ in [x for x in scored if x[2] == label][:positives]:
            fit = [(k, -t) for t, k, m in scored if m != label and -50 * s <= -100 * t <= -95 * s][:negatives]
            yield from ((i, j, rank + 1, k, -s, t) for rank, (k, t) in enumerate(fit))


@pytest.mark.parametrize("lot", [negatives.ANCHORS_AT_ONCE, 7])
def test_negatives_match_all_pairs(spark, monkeypatch, lot):
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 0.2, (6, 20))
    good = [(i, int(rng.integers(0, 4)), (centres[i % 6] + rng.normal(0, 0.1, 20)).tolist()) for i in range(700)]
    good += [(i, i % 3, centres[0].tolist()) for i in range(700, 760)]
    odd = [(900, None, good[0][2]), (910, 1, None), (920, 1, [math.nan] * 20), (930, 1, [math.inf] * 20), (940, 1, [None] * 20), (None, 1, good[0][2])]
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", lot)
    table = spark.createDataFrame([(*r, "x") for r in [*good, *odd, good[5], good[5]]], "vec_id long, label int, embedding array<float>, vector string")
    stored = [(r["vec_id"], r["label"], r["embedding"]) for r in table.where("vec_id < 900").distinct().collect()]
    got = hard_negatives(table.repartition(5), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(mined(stored, 20)) and got.count() > 100
    assert hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_segment_bounds_hold_the_score():
    rng = np.random.default_rng(1)
    a, b = np.floor(rng.normal(0, 50, (200, 64))), np.floor(rng.normal(5, 30, (90, 64)))
    for length, x, y in zip(negatives.SEGMENTS, negatives.summaries(a), negatives.summaries(b)):
        low, high = negatives.score_bounds(x, y, length)
        assert ((low <= a @ b.T) & (a @ b.T <= high)).all()
