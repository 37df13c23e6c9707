"""Small DataFrames built from literal values."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame with its rows inlined in the query plan, so it needs no Python worker."""
    return spark.tvf.inline(
        F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    )
