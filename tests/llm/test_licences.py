"""Licence mentions and notices on made-up files."""

import re

import pytest

from lloydkit.llm.licence_texts import NOTICES, PHRASES
from lloydkit.llm.licences import find_licences


@pytest.fixture
def scan(spark):
    def run(texts, **options):
        rows = find_licences(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), **options).collect()
        return [r for r in sorted(rows, key=lambda r: r["id"])]
    return run


def test_phrases_match_a_plain_search(scan, prose):
    texts = [None, "", "Released under the MIT License.", "mit-license MIT  LICENSE; mit licenses", "GNU\nGeneral (Public) License v3 gnu general public",
             "CC BY CC BY-SA 4.0 cc by", prose(200) + " Apache License 2.0 " + prose(20_000) + " apache license", "É MIT İLICENSE mit licenseé", "mit " * 2000 + "license"]
    for text, row in zip(texts, scan(texts)):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        want = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(found)) if found[i:i + len(phrase.split())] == phrase.split())
        assert row["n_words"] == len(found)
        assert sorted((x["first"], x["label"]) for x in row["found"] if x["kind"] == "phrase") == want


@pytest.mark.parametrize("label, required, notice", NOTICES, ids=[n[0] for n in NOTICES])
def test_copied_notices_are_found_with_small_changes(scan, prose, label, required, notice):
    copied = notice.split()
    changed = [w for i, w in enumerate(copied) if i % 23 != 22 or re.sub("[^a-z]", "", w.lower()) in " ".join(required)]
    texts = ["# " + "\n# ".join(notice.strip().split("\n")), prose(400) + notice + prose(400), notice + prose(50) + notice, " ".join(changed), " ".join(sorted(copied)), prose(900)]
    found = [[x for x in r["found"] if x["kind"] == "notice"] for r in scan(texts)]
    assert [[x["label"] for x in each] for each in found[:3]] == [[label], [label], [label, label]]
    assert [x["label"] for x in found[3]] == [label]
    assert all(x["score"] == 1.0 for each in found[:3] for x in each)
    assert found[1][0]["first"] >= 400 and found[1][0]["last"] <= 400 + len(copied) + 20
    assert found[4] == found[5] == []


def test_a_notice_without_its_required_phrase_does_not_count(scan):
    label, required, notice = NOTICES[0]
    lacking = notice.replace("free of charge", "for a fee")
    assert [x for x in scan([lacking])[0]["found"] if x["kind"] == "notice"] == []
    own = scan(["all of these words belong to our own house rule"], phrases={"house rule": "house"},
               notices=[("rule", ["belong to"], "these words belong to our own house")])[0]["found"]
    assert {(x["kind"], x["label"]) for x in own} == {("phrase", "house"), ("notice", "rule")}


def test_rows_come_out_as_they_went_in(spark):
    rows = [(None, "mit license", 1), (3, None, 2), (3, None, 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, found int")
    assert sorted((r["id"] or 0, r["n_words"], len(r["found"])) for r in find_licences(table).collect()) == [(0, 2, 1), (3, 0, 0), (3, 0, 0)]
    assert find_licences(table.limit(0)).count() == 0
