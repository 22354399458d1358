"""Exact copies, near copies and connected components against brute force on made-up texts."""

import hashlib
import itertools
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from lloydkit.llm import content_sort, simhash
from lloydkit.llm.components import connected_components
from lloydkit.llm.content_sort import drop_copies, exact_copies
from lloydkit.llm.simhash import bucket_links, covering_masks, fingerprint, keep_one_per_group, simhash_groups


def lower_ascii(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def classes(pairs, nodes):
    """Smallest reachable node of every node, by repeated relabelling."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_exact_copies_match_grouping_by_text(spark, prose):
    texts = [prose(5), "É x", "é x", "A b", "a B", "", None, " ", prose(30_000)]
    hot = "the same text"
    rows = [(i, hot if i % 3 == 0 else texts[i % 9], "s") for i in range(900)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {keep: {r["id"]: r for r in exact_copies(docs, keep=keep).collect()} for keep in ("smallest", "largest")}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(lower_ascii(text), []).append(i)
    for text, ids in groups.items():
        for keep, best in (("smallest", min(ids)), ("largest", max(ids))):
            for i in ids:
                r = found[keep][i]
                assert (r["keep_id"], r["group_size"], r["kept"]) == (best, len(ids), i == best)
                assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert len(found["largest"]) == 900


def test_copies_without_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a"), (None, "A"), (5, "a"), (5, "a"), (7, "a"), (None, "b"), (9, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r["id"] or 0), r["keep_id"] or 0, r["group_size"]) for r in exact_copies(docs).collect())
    assert got == [(0, 0, 1), (0, 5, 5), (0, 5, 5), (5, 5, 5), (5, 5, 5), (7, 5, 5), (8, 8, 2), (9, 8, 2)]
    assert sorted(map(tuple, drop_copies(docs).collect()), key=str) == [(5, "a"), (8, ""), (None, "a"), (None, "b")]
    assert exact_copies(docs.limit(0)).count() == 0


def test_fingerprint_follows_its_definition(prose):
    for text in ("", None, "One", "a b c", "A b\x0bc\td\x1cx e", prose(50), "é É è a b c"):
        found = [w for w in lower_ascii(text).translate({i: " " for i in (9, 10, 11, 12, 13)}).split(" ") if w]
        shingles = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert fingerprint(text) == want


def test_masks_cover_every_pair_within_the_radius():
    masks = covering_masks(4)
    assert len(masks) == 31
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    spots = np.array(list(itertools.combinations(range(64), 4)))
    apart = np.bitwise_or.reduce(bits[spots], axis=1)
    assert np.logical_or.reduce([(apart & m) == 0 for m in masks]).all()


def test_large_buckets_keep_all_components(monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 6, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 3)).astype(np.uint64)
    fps = np.unique(np.repeat(centres, 100)[:400] ^ np.bitwise_xor.reduce(flips, axis=1))
    monkeypatch.setattr(simhash, "COMPARED_AT_ONCE", 20)
    a, b = bucket_links(fps, 4)
    close = [(x, y) for x, y in itertools.combinations(fps.tolist(), 2) if (x ^ y).bit_count() <= 4]
    linked = list(zip(np.concatenate(a).tolist(), np.concatenate(b).tolist()))
    assert all((x ^ y).bit_count() <= 4 for x, y in linked)
    assert classes(linked, fps.tolist()) == classes(close, fps.tolist())


def test_near_copies_match_all_pairs(spark, prose):
    rows, rng = [], random.Random(5)
    for i in range(60):
        base = prose(300).split()
        for _ in range(rng.choice((1, 1, 3, 12))):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(300)] = "changed"
            rows.append((len(rows) + 100, " ".join(copy)))
    rows += [(1, ""), (2, None), (3, "one"), (3, "one"), (None, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    fps = {i: fingerprint(t) for i, t in rows if i is not None}
    want = classes([(a, b) for a, b in itertools.combinations(fps, 2) if (fps[a] ^ fps[b]).bit_count() <= 4], list(fps))
    got = simhash_groups(docs).collect()
    assert len(got) == len(rows)
    assert {r["id"]: r["component_id"] for r in got if r["id"] is not None} == want
    assert [r["component_id"] for r in got if r["id"] is None] == [3]
    kept = keep_one_per_group(docs.withColumn("fp", docs.text)).collect()
    assert {r["doc_id"] for r in kept} == set(want.values()) | {None}
    assert simhash_groups(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)]
    rows = [*chain, *star, (7, 7), (900, 899), (899, 900), (None, 5)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(rows, "x long, y long")).collect()}
    pairs = [p for p in rows if p[0] is not None]
    assert got == classes(pairs, {n for p in pairs for n in p})


def test_normalisation_changes_ascii_letters_only(spark):
    df = spark.createDataFrame([("ÀB Z[",), (None,)], "t string").select(content_sort.normalised(F.col("t")).alias("t"))
    assert [r["t"] for r in df.collect()] == ["Àb z[", ""]
