"""Helpers for building DataFrames and running Spark actions."""

import json
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a run report, without requiring a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build a single array constant from numbers or dicts, avoiding one expression per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], Result]
) -> Future:
    """Submit a Spark action to `pool`, inheriting the caller's job group and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle.

    All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]
