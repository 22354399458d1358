"""Point CSV files: parsing raw lines into points with a quarantine, writing wide CSV files and
reading them back as numbered lines.

A point file has a header ``x1,...,xd,label`` (the last header field is always the label,
whatever its name) and one point per line. The input here is a table of physical lines
``(file_name, line_no, line)``, so files of any size spread over many tasks; only a
one-row-per-file header table is joined back to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lloydkit.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, NON_FINITE_PATTERN

# File-level reasons first, then line-level ones; the first that applies is reported.
FILE_REASONS = ["empty_file", "header_only", "no_features"]
LINE_REASONS = ["too_few_features", "not_numeric", "not_finite", "bad_label"]
BLANK = r"^\s*$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _fields(line: Column) -> Column:
    return F.transform(F.split(line, ","), _strip)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: header line number and text (the first line), d, non-blank data line count
    and the file-level rejection reason (NULL for an accepted file)."""
    nb = F.col("line").rlike(BLANK)
    per_file = lines.groupBy("file_name").agg(
        F.min_by(F.struct("line_no", "line"), "line_no").alias("h"),
        F.count(F.when(~nb, 1)).alias("non_blank"),
    )
    no_header = F.col("h.line").rlike(BLANK)
    d = F.when(~no_header, (F.size(F.split(F.col("h.line"), ",")) - 1).cast("int"))
    data_lines = F.col("non_blank") - F.when(no_header, 0).otherwise(1)
    reason = (
        F.when(F.col("non_blank") == 0, F.lit("empty_file"))
        .when(data_lines == 0, F.lit("header_only"))
        .when(no_header | (d <= 0), F.lit("no_features"))
    )
    return per_file.select(
        "file_name", F.col("h.line_no").alias("header_line_no"), F.col("h.line").alias("header"),
        d.alias("d"), data_lines.alias("data_lines"),
        reason.alias("file_reason"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank data line of accepted files with ``features``, ``label`` and ``reason``
    (NULL for a valid line)."""
    heads = file_headers(lines).filter(F.col("file_reason").isNull()).select("file_name", "header_line_no", "d")
    data = (
        lines.filter(~F.col("line").rlike(BLANK))
        .join(heads, "file_name")
        .filter(F.col("line_no") > F.col("header_line_no"))
    )
    fields = _fields(F.col("line"))
    d = F.col("d")
    feat = F.slice(fields, 1, d)
    numeric_like = lambda f: f.rlike(DECIMAL_PATTERN) | F.lower(f).rlike(NON_FINITE_PATTERN)
    non_finite = lambda f: F.lower(f).rlike(NON_FINITE_PATTERN) | (F.abs(f.try_cast("double")) == F.lit(float("inf")))
    label_text = F.try_element_at(fields, d + 1)
    label_ok = label_text.isNull() | (label_text == "") | (label_text.rlike(INTEGER_PATTERN) & label_text.try_cast("int").isNotNull())
    reason = (
        F.when(F.size(fields) < d, F.lit("too_few_features"))
        .when(F.exists(feat, lambda f: ~numeric_like(f)), F.lit("not_numeric"))
        .when(F.exists(feat, non_finite), F.lit("not_finite"))
        .when(~label_ok, F.lit("bad_label"))
    )
    label = F.when(label_text.isNull() | (label_text == ""), F.lit(None).cast("int")).otherwise(label_text.try_cast("int"))
    return data.select(
        "file_name", "line_no", "line", "d", reason.alias("reason"),
        F.transform(feat, lambda f: f.try_cast("double")).alias("features"), label.alias("label"))


def load_points(lines: DataFrame) -> DataFrame:
    """Valid points of accepted files: (file_name, line_no, features ARRAY<DOUBLE>, label)."""
    return parse_lines(lines).filter(F.col("reason").isNull()).select("file_name", "line_no", "features", "label")


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected data lines with their reason, plus one line_no 0 row per file rejected whole."""
    bad_lines = parse_lines(lines).filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    bad_files = file_headers(lines).filter(F.col("file_reason").isNotNull()).select(
        "file_name", F.lit(0).cast("bigint").alias("line_no"), F.col("file_reason").alias("reason"),
        F.lit(None).cast("string").alias("line"))
    return bad_lines.unionByName(bad_files)


def profile_files(lines: DataFrame, default_k: int = 5, requested_k: int = 0) -> DataFrame:
    """Per file: valid points, d, quarantined data lines, distinct labels, k and whether a fit can run.

    ``k`` is ``requested_k`` if that is positive, else the number of labels or ``default_k``.
    """
    heads = file_headers(lines)
    parsed = parse_lines(lines).groupBy("file_name").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_points"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_invalid"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("label"))).alias("n_labels"),
    )
    n = F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint")
    labels = F.coalesce(F.col("n_labels"), F.lit(0)).cast("bigint")
    k = F.lit(requested_k) if requested_k > 0 else F.when(labels > 0, labels.cast("int")).otherwise(F.lit(default_k))
    return heads.join(parsed, "file_name", "left").select(
        "file_name", n.alias("n_points"), F.col("d").alias("dimensions"),
        F.coalesce(F.col("n_invalid"), F.lit(0)).cast("bigint").alias("n_invalid"), labels.alias("n_labels"),
        k.alias("k"), (F.col("file_reason").isNull() & (n >= 1) & (k <= n)).alias("ok"))


def write_points_csv(points: DataFrame, path: str, d: int, order: tuple[str, ...] = ("row_no", "point_id")) -> None:
    """Write points as a wide CSV file ``x1..xd,label`` in ``order``, as a folder of parts.

    A global sort makes each part hold the rows before those of the next one, and the header, which
    sorts first, stands in the first part only: joined in order, the parts are one valid point file.
    """
    fields = [F.col("features")[i].cast("string") for i in range(d)] + [F.coalesce(F.col("label").cast("string"), F.lit(""))]
    rows = points.select(F.lit(1).alias("_part"), *order, F.concat_ws(",", *fields).alias("value"))
    names = ",".join([f"x{i + 1}" for i in range(d)] + ["label"])
    header = points.sparkSession.createDataFrame([(0, names)], "_part INT, value STRING")
    rows.unionByName(header, allowMissingColumns=True).orderBy("_part", *order).select("value").write.mode("error").text(path)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """The parts of a folder as one file: ``(file_name, line_no, line)`` with lines numbered across parts."""
    lines = read_lines(spark, path)
    part = F.regexp_extract("file_name", r"part-([0-9]+)", 1).cast("long")
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_c"))
    before = counts.select("file_name", (F.sum("_c").over(Window.orderBy(part)) - F.col("_c")).alias("_before"))
    return lines.join(before, "file_name").select(F.lit(path).alias("file_name"), (F.col("_before") + F.col("line_no")).alias("line_no"), "line")


def read_lines(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Text files as ``(file_name, line_no, line)`` with 1-based line numbers in file order.

    With ``name``, every file lies in a folder ``<name>=<value>`` that names it, as Spark's
    partitioned writes make them; the values come back as ``name`` in place of ``file_name``.

    Lines of one input split keep their order and get consecutive ids at the scan; a small
    table of per-split counts turns (split start, id) into a line number without a global window.
    """
    files = spark.read.schema(f"value STRING, {name} STRING") if name else spark.read
    raw = files.option("lineSep", "\n").text(path).select(
        (F.col(name) if name else F.col("_metadata.file_path")).alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"), F.col("value").alias("line"))
    splits = raw.groupBy("file_name", "block").agg(F.min("rid").alias("first"), F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("before", F.coalesce(F.sum("c").over(w), F.lit(0)))
    return raw.join(offsets.select("file_name", "block", "first", "before"), ["file_name", "block"]).select(
        F.col("file_name").alias(name or "file_name"), (F.col("before") + F.col("rid") - F.col("first") + 1).alias("line_no"), "line")
