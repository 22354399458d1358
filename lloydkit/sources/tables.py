"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet folder with the given columns, or no rows where the path does not exist.

    Spark looks for the path, so this works for every store that it can read; any other
    failure is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
