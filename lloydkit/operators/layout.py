"""Point tables laid out by place, so that a search in a box reads few of the files.

Sort-tile-recursive packing: a dataset is cut into strips of equally many points along its first
coordinate, and every strip into tiles along the second. Each tile is one file in a folder of its
own, so Spark prunes tiles like any other partition. Ranks rather than distances set the borders:
outliers and dense spots don't make tiles uneven.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lloydkit.operators.timelines import SLICE, in_slices, slice_borders

#: A dataset of this many points gets at least ``LEAST_TILES`` files.
SPLIT_FROM, LEAST_TILES = 1000, 16
POINTS_PER_FILE = 1_000_000
#: Whether a tile may hold points of a box.
MAY_HOLD = "max_x >= low_x AND min_x <= high_x AND max_y >= low_y AND min_y <= high_y"


def coordinate(i: int) -> Column:
    """The i-th coordinate, or 0 where points have fewer."""
    return F.coalesce(F.get("features", F.lit(i)), F.lit(0.0))


def shares(rows: DataFrame, group: list[str], value: str, tie: str, parts: Column, out: str) -> DataFrame:
    """Adds ``out``, the number of the part that a row is in when its group is cut into ``parts`` equal ones by ``value``."""
    sliced = in_slices(rows, value, slice_borders(rows, value))
    counts = sliced.groupBy(*group, SLICE).agg(F.count(F.lit(1)).alias("_c"))
    along = Window.partitionBy(*group).orderBy(SLICE)
    before = counts.select(*group, SLICE, (F.sum("_c").over(along) - F.col("_c")).alias("_before"),
                           F.sum("_c").over(Window.partitionBy(*group)).alias("_all"))
    place = F.row_number().over(Window.partitionBy(*group, SLICE).orderBy(value, tie)) - 1
    ranked = sliced.withColumn("_place", place).join(before, [*group, SLICE])
    part = F.floor((F.col("_before") + F.col("_place")) * parts / F.col("_all")).cast("int")
    return ranked.withColumn(out, part).drop(SLICE, "_place", "_before", "_all")


def tile_of(points: DataFrame, tiled: DataFrame) -> DataFrame:
    """Adds ``tile`` to whole points, by the first point of every strip and tile in ``tiled``.

    The table of these first points has a row for each dataset and an entry for each file, so it is broadcast.
    """
    tiles = tiled.groupBy("dataset", "_strip", "tile").agg(F.min(F.struct("_x", "ord")).alias("x"), F.min(F.struct("_y", "ord")).alias("y"))
    strips = tiles.groupBy("dataset", "_strip").agg(F.min("x").alias("x"), F.collect_list(F.struct("y", "tile")).alias("tiles"))
    borders = strips.groupBy("dataset").agg(F.sort_array(F.collect_list(F.struct("x", F.sort_array("tiles").alias("tiles")))).alias("_strips"))

    def last(entries: Column, key: str, value: Column) -> Column:
        return F.element_at(F.filter(entries, lambda e: e[key] <= F.struct(value, "ord")), -1)

    tile = last(last(F.col("_strips"), "x", coordinate(0))["tiles"], "y", coordinate(1))["tile"]
    return points.join(F.broadcast(borders), "dataset").select(*points.columns, tile.alias("tile"))


def write_tiles(points: DataFrame, path: str, points_per_file: int = POINTS_PER_FILE) -> DataFrame:
    """Writes a point table as ``<path>/points``, one file per tile, and returns the list of tiles.

    ``points`` has ``dataset``, ``ord`` and ``features`` and is read several times. The list, kept
    as ``<path>/tiles``, has each tile's number of points and smallest and largest coordinates.
    Borders are found from two coordinates alone, so whole points are shuffled only once, to their files.
    """
    sizes = points.groupBy("dataset").agg(F.count(F.lit(1)).alias("_n"))
    tiles = F.greatest(F.ceil(F.col("_n") / points_per_file), F.when(F.col("_n") >= SPLIT_FROM, LEAST_TILES).otherwise(1))
    sides = sizes.select("dataset", F.ceil(F.sqrt(tiles)).cast("int").alias("_side"))
    rows = points.select("dataset", "ord", coordinate(0).alias("_x"), coordinate(1).alias("_y")).join(sides, "dataset")
    strips = shares(rows, ["dataset"], "_x", "ord", F.col("_side"), "_strip")
    tiled = shares(strips, ["dataset", "_strip"], "_y", "ord", F.col("_side"), "_tile")
    tiled = tile_of(points, tiled.withColumn("tile", F.col("_strip") * F.col("_side") + F.col("_tile")))
    tiled.repartition("dataset", "tile").write.partitionBy("dataset", "tile").parquet(f"{path}/points")
    spark = points.sparkSession
    x, y = coordinate(0), coordinate(1)
    read_tiles(spark, path, points).groupBy("dataset", "tile").agg(
        F.count(F.lit(1)).alias("points"), F.min(x).alias("min_x"), F.max(x).alias("max_x"), F.min(y).alias("min_y"), F.max(y).alias("max_y")
    ).write.parquet(f"{path}/tiles")
    return spark.read.parquet(f"{path}/tiles")


def read_tiles(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The written points, with the columns of ``like`` and ``tile``."""
    return spark.read.schema(like.withColumn("tile", F.lit(0)).schema).parquet(f"{path}/points")


def search_boxes(points: DataFrame, tiles: DataFrame, boxes: DataFrame) -> DataFrame:
    """The points in each dataset's box, bounds included.

    ``boxes`` has one row per ``dataset`` with ``low_x, high_x, low_y, high_y``. Tiles that can't
    hold such a point are ruled out by the list of tiles, and their files are not opened. The names
    of the files to read pass through the driver, as they do for any scan.
    """
    possible = tiles.join(boxes, "dataset").where(MAY_HOLD)
    name = F.concat_ws("/", "tile", "dataset")
    wanted = [r["name"] for r in possible.select(name.alias("name")).toLocalIterator()]
    x, y = coordinate(0), coordinate(1)
    return points.where(name.isin(wanted)).join(boxes, "dataset").where(
        x.between(F.col("low_x"), F.col("high_x")) & y.between(F.col("low_y"), F.col("high_y"))).select(*points.columns)
