"""Test helpers for building small synthetic corpora and checking query results."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careframe.catalog import Job, get_reference_sql
from tests.support import to_multiset

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Synthetic texts chosen to exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "It's  DONE,\xa0really.\n\n  ΟΔΟΣ İstanbul café 中文\u3000text 😀 \x00\x1f end",
    "a <|endoftext|>b  <|endoftext|>  <|startoftext|>.",
    "w" * 5000,
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def random_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "z" + "".join("bcdfghkmnp"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def read_rows(source: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``source`` as a list of tuples."""
    rows = pq.read_table(
        f"{source}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_matches_reference_sql(
    spark: SparkSession, query: Job, source: str, *table_names: str
) -> None:
    """Assert that a query returns the same schema and rows as its reference SQL in DuckDB."""
    connection = duckdb.connect()
    for name in table_names:
        connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
    expected = connection.sql(get_reference_sql(query)).to_arrow_table()
    actual = query(spark, source).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(map(dict.values, actual.to_pylist())) == to_multiset(
        map(dict.values, expected.to_pylist())
    )
