"""Customers grouped by how they order."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lloydkit.functions.vectors import distances_to, is_finite, nearest_index
from lloydkit.operators.lloyd import FitOptions
from lloydkit.plans.clustering import SHIFT_STOP_CTES, FitRun, final_assignment, run_fit, unrolled_lloyd_ctes
from lloydkit.session import scratch_path
from lloydkit.sources.tables import read_table

FEATURES = ["orders", "spend", "recency_days"]
SEGMENTS = 5
MODEL_SCHEMA = "means ARRAY<DOUBLE>, deviations ARRAY<DOUBLE>, centroids ARRAY<ARRAY<DOUBLE>>"


def price() -> Column:
    return F.col("o_totalprice").cast("double")


def order_totals(customers: DataFrame, orders: DataFrame, **more: Column) -> DataFrame:
    """Per customer with orders: ``c_custkey``, their number, their total price and the newest one's time.

    Orders without a date, a finite price or a known customer are left out. They are added up before
    the join, so a very busy customer is no heavier than others. ``more`` names further aggregates.
    """
    finite = is_finite(price()) & F.col("o_orderdate").isNotNull()
    per = orders.filter(finite).groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(price()).alias("spend"), F.max("o_orderdate").alias("newest"),
        *[column.alias(name) for name, column in more.items()])
    return per.join(customers, "c_custkey", "left_semi")


def customer_activity(customers: DataFrame, orders: DataFrame, **more: Column) -> DataFrame:
    """``order_totals`` with the days from a customer's newest order to the newest of all instead of its time."""
    per = order_totals(customers, orders, **more)
    since = (F.col("last") - F.col("newest")).cast("interval second").cast("decimal(18,6)").cast("double")
    return per.join(F.broadcast(per.agg(F.max("newest").alias("last")))).select(
        "c_custkey", F.col("orders").cast("double").alias("orders"), "spend", (since / 86400).alias("recency_days"), *more)


@dataclass(frozen=True)
class SegmentModel:
    """Segments that can be stored and given to customers later: each feature's scale and the centroids."""

    means: list[float]
    deviations: list[float]
    centroids: list[list[float]]

    def features(self) -> Column:
        """A customer's standardised features; 0 where those of the fit were all equal."""
        return F.array(*[(F.col(c) - mean) / deviation if deviation else F.lit(0.0)
                         for c, mean, deviation in zip(FEATURES, self.means, self.deviations)])

    def segment(self) -> Column:
        """The nearest segment of a customer, the lowest index on a tie."""
        centroids = F.array(*[F.array(*map(F.lit, c)) for c in self.centroids])
        return nearest_index(distances_to(self.features(), centroids))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.means, self.deviations, self.centroids)], MODEL_SCHEMA).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        return cls(*spark.read.schema(MODEL_SCHEMA).parquet(path).first())


def fit_segments(spark: SparkSession, active: DataFrame) -> tuple[SegmentModel, FitRun] | None:
    """Five segments of the customers in ``active``, or none if there are fewer customers."""
    stats = active.agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in FEATURES for f in (F.avg, F.stddev_pop)]).first()
    if stats["n"] < SEGMENTS:
        return None
    scale = SegmentModel([stats[f"avg_{c}"] for c in FEATURES], [stats[f"stddev_pop_{c}"] for c in FEATURES], [])
    points = active.select(
        F.lit("customers").alias("dataset"), F.col("c_custkey").alias("point_id"), F.col("c_custkey").alias("row_no"),
        F.lit(None).cast("int").alias("label"), F.lit(len(FEATURES)).alias("d"), scale.features().alias("features"))
    run = run_fit(spark, points, "first", FitOptions(stop="shift"), requested_k=SEGMENTS)
    (fitted,) = run.fits.values()
    return replace(scale, centroids=fitted.centroids.tolist()), run


def customer_segmentation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five segments of customers by standardised order count, spend and recency, and each one's means.

    Every customer's segment is written to ``out_dir``, by default a new folder under the
    checkpoint folder. Fewer than five customers with orders give no rows.
    """
    active = customer_activity(read_table(spark, base_dir, "customer"), read_table(spark, base_dir, "orders")).persist()
    fitted = fit_segments(spark, active)
    if fitted is None:
        return spark.createDataFrame([], "cluster INT, customers BIGINT, mean_orders DOUBLE, mean_spend DOUBLE, mean_recency_days DOUBLE")
    path = out_dir or scratch_path(spark, "segments")
    segment = final_assignment(spark, fitted[1]).select(F.col("point_id").alias("c_custkey"), "cluster")
    active.join(segment, "c_custkey").write.mode("overwrite").parquet(path)
    active.unpersist()
    means = spark.read.parquet(path).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(f"mean_{c}") for c in FEATURES])
    every = spark.range(SEGMENTS).select(F.col("id").cast("int").alias("cluster"))
    return every.join(means, "cluster", "left").fillna(0, ["customers"])


def segment_migration(spark: SparkSession, base_dir: str, model_dir: str | None = None, days: int = 365) -> DataFrame:
    """How many customers moved from which segment to which in the last ``days`` days, and what they spent since.

    The segments are those of the orders up to then. They are stored in ``model_dir``, by default
    a new folder under the checkpoint folder, and the stored ones are applied to both times.
    Customers without earlier orders come from the null segment. Fewer than five customers with
    earlier orders give no rows.
    """
    customers, orders = read_table(spark, base_dir, "customer"), read_table(spark, base_dir, "orders")
    newest = order_totals(customers, orders).agg(F.max("newest").alias("at"))
    cut = F.lit(newest.select(F.col("at") - F.expr(f"INTERVAL {int(days)} DAYS")).first()[0])
    earlier = F.col("o_orderdate") <= cut
    before = customer_activity(customers, orders.filter(earlier)).persist()
    fitted = fit_segments(spark, before)
    if fitted is None:
        return spark.createDataFrame([], "from_cluster INT, to_cluster INT, customers BIGINT, spend_since DOUBLE")
    fitted[1].prepared.release()
    path = model_dir or scratch_path(spark, "segment-model")
    fitted[0].save(spark, path)
    segment = SegmentModel.load(spark, path).segment()
    now = customer_activity(customers, orders, spend_since=F.sum(F.when(~earlier, price()).otherwise(0.0)))
    moves = now.select("c_custkey", segment.alias("to_cluster"), "spend_since").join(
        before.select("c_custkey", segment.alias("from_cluster")), "c_custkey", "left")
    return moves.groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("customers"), F.sum("spend_since").alias("spend_since"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _activity_sql(orders: str = "orders") -> str:
    return f"""
SELECT *, epoch_us(max(newest) OVER ()) / 86400e6 - epoch_us(newest) / 86400e6 AS recency FROM (
  SELECT o_custkey AS id, CAST(count(*) AS DOUBLE) AS orders, fsum(o_totalprice) AS spend, max(o_orderdate) AS newest FROM {orders}
  WHERE isfinite(o_totalprice) AND o_orderdate IS NOT NULL AND o_custkey IN (SELECT c_custkey FROM customer) GROUP BY o_custkey)
"""


def _segment_ctes(activity: str) -> str:
    """CTEs of the fit: ``final`` has the centroids and ``labelled`` each customer's cluster."""
    points = "SELECT 'customers' AS dataset, id AS point_id, [" + ", ".join(
        f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END"
        for c in ("orders", "spend", "recency")) + f"] AS f FROM ({activity})"
    seeds = f"""
SELECT dataset, CAST(row_number() OVER (ORDER BY point_id) - 1 AS INTEGER) AS cluster, f AS centroid FROM ({points})
ORDER BY point_id LIMIT 5
"""
    return unrolled_lloyd_ctes(20, points, seeds) + SHIFT_STOP_CTES.format(passes=20)


CUSTOMER_SEGMENTATION_SQL = _segment_ctes(_activity_sql()) + f"""
SELECT f.cluster, count(a.id) AS customers, avg(a.orders) AS mean_orders, avg(a.spend) AS mean_spend, avg(a.recency) AS mean_recency_days
FROM final f LEFT JOIN labelled l ON l.cluster = f.cluster LEFT JOIN ({_activity_sql()}) a ON a.id = l.point_id GROUP BY f.cluster
"""

_CUT_SQL = f"(SELECT max(newest) - INTERVAL 365 DAYS FROM ({_activity_sql()}))"
_BEFORE_SQL = _activity_sql(f"(SELECT * FROM orders WHERE o_orderdate <= {_CUT_SQL})")
SEGMENT_MIGRATION_SQL = _segment_ctes(_BEFORE_SQL) + f""",
scale AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in ("orders", "spend", "recency"))} FROM ({_BEFORE_SQL})),
now AS (SELECT id, [{", ".join(f"CASE WHEN s_{c} = 0 THEN 0 ELSE ({c} - m_{c}) / s_{c} END" for c in ("orders", "spend", "recency"))}] AS f
        FROM ({_activity_sql()}), scale),
moved AS (SELECT id, cluster FROM (SELECT n.id, c.cluster, list_distance(n.f, c.c) AS away FROM now n, final c)
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY away, cluster) = 1),
since AS (SELECT o_custkey AS id, fsum(o_totalprice) AS spend FROM orders
          WHERE isfinite(o_totalprice) AND o_orderdate > {_CUT_SQL} GROUP BY o_custkey)
SELECT l.cluster AS from_cluster, m.cluster AS to_cluster, count(*) AS customers, coalesce(sum(s.spend), 0) AS spend_since
FROM moved m LEFT JOIN labelled l ON l.point_id = m.id LEFT JOIN since s ON s.id = m.id GROUP BY ALL
"""
