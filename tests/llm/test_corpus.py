"""Mixing, packing and the whole pipeline on made-up documents."""

import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lloydkit.llm.jobs import document_sequences
from lloydkit.llm.mixing import mix_sources
from lloydkit.llm.packing import pack_examples


@pytest.fixture
def docs(spark, prose):
    rows = [(i, prose(5 + i % 90), "en", "big" if i % 3 else f"s{i % 7}", None, i) for i in range(600)]
    rows += [(600, None, None, None, None, 1), (601, "", "en", "", 0, 1), (602, prose(4000), "en", "big", 1, 1), (602, "again", "en", "s1", 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, tokens int")


def test_mixing_meets_the_repetition_limit_and_loses_nothing(docs):
    mixed = mix_sources(docs, max_epochs=1.5).toPandas()
    assert set(mixed["doc_id"]) == set(range(603))
    once = mixed[mixed["epoch"] == 1].groupby(mixed["source"].fillna(""))["tokens"].sum()
    reads = mixed.groupby(mixed["source"].fillna(""))["tokens"].sum() / once
    assert reads.min() == 1.0 and 1.3 < reads.max() <= 1.5
    assert mixed["position"].between(0, 1).all()


def test_mixing_meets_a_target_entropy_and_a_budget(docs):
    big = docs.where("doc_id < 600")
    mixed = mix_sources(big, max_epochs=None, entropy=1.9, budget=40_000).toPandas()
    share = mixed.groupby("source")["tokens"].sum() / mixed["tokens"].sum()
    assert -(share * np.log(share)).sum() == pytest.approx(1.9, abs=0.05)
    assert mixed["tokens"].sum() == pytest.approx(40_000, rel=0.02)
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("limits", [{}, {"max_segments": 3}, {"max_loss_tokens": 300, "max_tokens": 512, "prompt_col": "lang"}])
def test_packing_places_every_token_once(docs, limits):
    strange = docs.sparkSession.createDataFrame(
        [(700, "<|endoftext|> 𝒳é\n\n  \t x's 12345 " + "!" * 5000, "en", "s", 0, 0)], docs.schema)
    both = docs.union(strange).where("text is distinct from 'again'")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {}
    for r in both.collect():
        before = tokenizer.encode(r["lang"] or "", add_special_tokens=False).ids if "prompt_col" in limits else []
        want[r["doc_id"]] = np.array([*before, *tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], dtype="<u4")
    most = limits.get("max_tokens", 2048)
    sequences, placed = defaultdict(list), defaultdict(list)
    for r in pack_examples(both.repartition(3), **limits).collect():
        ids = want[r["id"]][r["start"]:r["start"] + r["length"]]
        assert r["token_ids"] == ids.tolist() and r["length"] == len(ids) and r["doc_tokens"] == len(want[r["id"]])
        sequences[r["sequence_id"]].append(r)
        placed[r["id"]].append((r["start"], r["length"]))
    for i, ids in want.items():
        ends = [0]
        for start, length in sorted(placed[i]):
            assert start == ends[-1]
            ends.append(start + length)
        assert ends[-1] == len(ids)
    for rows in sequences.values():
        rows.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in rows] == [sum(x["length"] for x in rows[:i]) for i in range(len(rows))]
        total = sum(r["length"] for r in rows)
        assert total <= most and math.log2(total).is_integer()
        assert len(rows) <= limits.get("max_segments", 256)
        assert sum(r["loss_tokens"] for r in rows) <= limits.get("max_loss_tokens", most)


def test_pipeline_stages(spark, docs, prose, scratch):
    """Copies, near copies and toxic texts go; clean ones and extra columns stay."""
    base = prose(300)
    extra = [(800, base, "en", "s1", 0, 5), (801, base.upper(), "en", "s2", 0, 5), (802, base + " end", "en", "s2", 0, 5)]
    toxic = [(900 + i, prose(30) + " zonk " + prose(30) + " blarg", "en", "s3", 0, 5) for i in range(60)]
    both = docs.union(spark.createDataFrame(extra + toxic, docs.schema))
    both.write.parquet(f"{scratch}/documents.parquet")
    both.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") >= 900).cast("int").alias("toxic")).where("doc_id % 3 > 0").write.parquet(f"{scratch}/labels.parquet")
    now, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        now = corpus_pipeline.saved(stage(spark, now, scratch), "stage")
        left[name] = {r["doc_id"] for r in now.select("doc_id").collect()}
        if name != "packing":
            assert now.schema.simpleString() == both.schema.simpleString()
    assert not any(i >= 900 for i in left["toxicity"]) and {800, 801, 802} <= left["toxicity"]
    assert {800, 802} <= left["exact dedup"] and 801 not in left["exact dedup"]
    assert 800 in left["near dedup"] and 802 not in left["near dedup"]
    assert left["near dedup"] == left["mixing"] == left["packing"]
    assert len(left["packing"]) > 550
    assert now.where("size(token_ids) = length and length > 0").count() == now.count()


def test_sequence_checksums_are_those_of_the_ids(spark, docs, scratch):
    docs.where("doc_id < 50").write.parquet(f"{scratch}/documents.parquet")
    pieces = pack_examples(spark.read.parquet(f"{scratch}/documents.parquet")).collect()
    want = {(r["id"], r["start"]): zlib.crc32(np.array(r["token_ids"], dtype="<u4").tobytes()) for r in pieces}
    got = {(r["doc_id"], r["start"]): r["ids_crc32"] for r in document_sequences(spark, scratch).collect()}
    assert got == want
