"""Jobs over the events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lloydkit.operators.properties import property_profile
from lloydkit.sources.tables import read_table


def event_property_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which properties the events' JSON texts hold: how often, of which types, with how many values."""
    return property_profile(read_table(spark, base_dir, "events"), "props")
