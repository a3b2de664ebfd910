"""Helpers for building small synthetic test DataFrames."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def words(count: int, seed) -> list[str]:
    """Generate random words that are unlikely to collide across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdfgklmnprstvz", k=4) + rng.choices("aeiou", k=3))
        for _ in range(count)
    ]


def replace_words(original: list[str], positions, seed) -> list[str]:
    replacements = dict(zip(positions, words(len(original), f"edit {seed}")))
    return [replacements.get(position, word) for position, word in enumerate(original)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
