"""Learned operators by their accuracy on made-up texts that they have not seen."""

import random

import numpy as np
from pyspark.sql import functions as F

from lloydkit.llm.importance import largest, resample
from lloydkit.llm.language import fit_language_model, identify_language
from lloydkit.llm.toxicity import fit_toxicity_model, score_toxicity

SYLLABLES = {"aa": ["ka", "lo", "mi", "ru", "te"], "bb": ["sch", "ung", "ver", "ein", "keit"], "cc": ["eau", "ment", "que", "oi", "é"]}


def made_up(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_language_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, SYLLABLES[lang := rng.choice(list(SYLLABLES))], rng.randint(3, 60)), lang) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 400").union(spark.createDataFrame([(900, "x y", None), (901, None, "aa")], docs.schema)))
    odd = spark.createDataFrame([(1000, None, "aa"), (1001, "", "aa"), (1002, "12 34 !", "aa"), (1003, "ung ver " * 200_000, "bb")], docs.schema)
    got = {r["id"]: r for r in identify_language(docs.where("doc_id >= 400").union(odd), model).collect()}
    assert np.mean([got[i]["lang_pred"] == lang for i, _, lang in rows[400:]]) > 0.98
    assert [got[i]["lang_pred"] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "bb"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    untaught = identify_language(docs, fit_language_model(docs.limit(0))).first()
    assert (untaught["lang_pred"], untaught["score"]) == ("und", 0.0)


def test_rare_languages_are_learned(spark):
    """Made-up texts: two of 3,002 are in a language of its own."""
    rng = random.Random(5)
    rare = ["zhy", "wq", "dzo"]
    rows = [(i, made_up(rng, SYLLABLES["aa" if i % 2 else "bb"], 20), "aa" if i % 2 else "bb") for i in range(3000)]
    rows += [(3000 + i, made_up(rng, rare, 60), "dd") for i in range(2)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id int, text string, lang string"), most_rows=500)
    assert model.languages == ["aa", "bb", "dd"]
    assert model.predict([made_up(rng, rare, 30), made_up(rng, SYLLABLES["aa"], 30)])[0] == ["dd", "aa"]


def test_toxicity_of_unseen_texts(spark, prose):
    """Insults are made-up words, some known only by how they begin."""
    rng = random.Random(4)
    insults = ["zonk", "blarg", "Fnord!"]
    rows = []
    for i in range(900):
        toxic = rng.random() < 0.2
        found = prose(80).split()
        for _ in range(4 if toxic else 0):
            found[rng.randrange(80)] = rng.choice(insults) if i % 2 else "xqzz" + made_up(rng, SYLLABLES["aa"], 1)
        rows.append((i, " ".join(found), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = fit_toxicity_model(docs, docs.where("doc_id < 600").select("doc_id", "toxic"))
    got = {r["id"]: r["score"] for r in score_toxicity(docs.union(spark.createDataFrame([(-1, None, 0), (-2, "", 1)], docs.schema)), model).collect()}
    right = [(got[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[600:]]
    assert np.mean(right) > 0.97
    assert got[-1] == got[-2] < 0.2
    untaught = fit_toxicity_model(docs, docs.limit(0).select("doc_id", "toxic"))
    assert score_toxicity(docs, untaught).agg(F.max("score")).first()[0] < 1e-6


def test_resampling_prefers_the_target(spark, prose):
    rows = [(i, prose(60) if i % 4 else "@@ ## " * 30, i % 8 == 1) for i in range(800)] + [(-1, None, None), (-2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, good boolean")
    got = resample(docs, F.col("good"), share=0.5).toPandas().set_index("id")
    assert got["selected"].sum() == 401
    assert not got["selected"][[i for i in range(800) if i % 4 == 0]].any()
    assert got["log_weight"][-1] == got["log_weight"][-2] == 0
    assert resample(docs.limit(0), F.col("good"), share=0.5).count() == 0


def test_nth_largest_value(spark):
    rng = random.Random(9)
    values = [rng.gauss(0, 1) ** 5 for _ in range(500)] + [1.5] * 50 + [None]
    df = spark.createDataFrame([(v,) for v in values], "key double")
    ordered = sorted((v for v in values if v is not None), reverse=True)
    for n in (1, 2, 60, 300, 549, 550):
        assert largest(df, "key", n) == ordered[n - 1]
