"""Tables that a job writes and rereads between its steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from lloydkit.session import checkpoint_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder, then read back.

    The rows are fixed from here on: later steps may use them several times, and a lost
    executor costs no recomputation of what came before. The folder is new for every call.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
