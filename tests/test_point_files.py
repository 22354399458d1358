"""Raw CSV point files: loader rules, quarantine reasons and profiles on small files built here."""

from lloydkit.sources import points_csv as C

LINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def lines_df(spark, files):
    rows = [(name, i + 1, text) for name, body in files.items() for i, text in enumerate(body)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


FILES = {
    "a.csv": ["x1,x2,label", "1,2,0", "", "3,4", "3,4,", "7,8,1,9", "1", "z,2,1", "nan,2,1", " 5 , 6 , 1 ",
              "1e3,-2.5E-1,0", "1,2,x", "1.5e,2,0", "1,inf,0", "1e309,1,1", "   "],
    "no_labels.csv": ["a,b,label", "1,1", "2,2,"],
    "empty.csv": ["", "  "],
    "header_only.csv": ["x1,x2,label", ""],
    "one_column.csv": ["label", "1", "2"],
}


def test_loader_keeps_valid_lines_in_file_order(spark):
    got = {(r["file_name"], r["line_no"]): (r["features"], r["label"]) for r in C.load_points(lines_df(spark, FILES)).collect()}
    assert got[("a.csv", 2)] == ([1.0, 2.0], 0)
    assert got[("a.csv", 4)] == ([3.0, 4.0], None)
    assert got[("a.csv", 5)] == ([3.0, 4.0], None)
    assert got[("a.csv", 6)] == ([7.0, 8.0], 1)
    assert got[("a.csv", 10)] == ([5.0, 6.0], 1)
    assert got[("a.csv", 11)] == ([1000.0, -0.25], 0)
    assert sorted(k[1] for k in got if k[0] == "a.csv") == [2, 4, 5, 6, 10, 11]
    assert got[("no_labels.csv", 2)] == ([1.0, 1.0], None)


def test_quarantine_reasons(spark):
    q = {(r["file_name"], r["line_no"]): r["reason"] for r in C.quarantine(lines_df(spark, FILES)).collect()}
    assert q[("a.csv", 7)] == "too_few_features"
    assert q[("a.csv", 8)] == "not_numeric"
    assert q[("a.csv", 9)] == "not_finite"
    assert q[("a.csv", 12)] == "bad_label"
    assert q[("a.csv", 13)] == "not_numeric"
    assert q[("a.csv", 14)] == "not_finite"
    assert q[("a.csv", 15)] == "not_finite"
    assert q[("empty.csv", 0)] == "empty_file"
    assert q[("header_only.csv", 0)] == "header_only"
    assert q[("one_column.csv", 0)] == "no_features"
    assert not any(k[0] == "one_column.csv" and k[1] > 0 for k in q)


def test_loaded_plus_quarantined_plus_blank_and_header_lines_cover_accepted_files(spark):
    lines = lines_df(spark, FILES)
    loaded = C.load_points(lines).filter("file_name = 'a.csv'").count()
    rejected = C.quarantine(lines).filter("file_name = 'a.csv' and line_no > 0").count()
    blank_or_header = 1 + sum(1 for t in FILES["a.csv"] if not t.strip())
    assert loaded + rejected + blank_or_header == len(FILES["a.csv"])


def test_profile(spark):
    p = {r["file_name"]: r for r in C.profile_files(lines_df(spark, FILES)).collect()}
    assert (p["a.csv"]["n_points"], p["a.csv"]["dimensions"], p["a.csv"]["n_invalid"]) == (6, 2, 7)
    assert (p["a.csv"]["n_labels"], p["a.csv"]["k"], p["a.csv"]["ok"]) == (2, 2, True)
    assert (p["no_labels.csv"]["k"], p["no_labels.csv"]["ok"]) == (5, False)
    assert p["empty.csv"]["dimensions"] is None and not p["empty.csv"]["ok"]
    assert not p["header_only.csv"]["ok"] and not p["one_column.csv"]["ok"]


def test_wide_csv_round_trip_keeps_values_and_order(spark, scratch):
    rows = [("ds", i, (1000 - i) // 2, [float(i) * 0.1, -0.0 if i == 3 else 1.0 / (i + 1)], None if i % 4 == 0 else i % 3)
            for i in range(200)]
    pts = spark.createDataFrame(rows, "dataset STRING, point_id BIGINT, row_no BIGINT, features ARRAY<DOUBLE>, label INT")
    path = scratch + "/points"
    C.write_points_csv(pts.repartition(5), path, 2)
    lines = C.read_parts(spark, path).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == list(range(1, len(rows) + 2))
    assert [r["line_no"] for r in lines if r["line"].startswith("x1,x2,label")] == [1]
    ordered = C.load_points(C.read_parts(spark, path)).orderBy("line_no").collect()
    expected = sorted(rows, key=lambda r: (r[2], r[1]))
    assert len(ordered) == len(expected)
    for got, exp in zip(ordered, expected):
        assert got["features"] == exp[3] or (exp[1] == 3 and got["features"][1] == 0.0)
        assert got["label"] == exp[4]
