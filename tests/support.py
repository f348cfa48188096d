"""Helpers for building small inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import assert_true, input_file_name, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsmith import definitions
from starsmith.frames import literal_frame
from starsmith.sources.extracts import EXTRACTS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def create_df(spark, schema, rows):
    """Create a DataFrame from rows and a schema given as a DDL string or StructType."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return literal_frame(spark, rows, schema)


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset, rounding floats to 10 significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def largest_task_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        df.select("*", spark_partition_id()).toArrow().columns[-1].to_pylist()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def get_physical_plan(df):
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(key=lambda df, path: path):
    """Capture the physical plan of every Parquet write, keyed by output path by default."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, *args, **kwargs):
        plans[key(writer._df, path)] = get_physical_plan(writer._df)
        original_write(writer, path, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans


def count_scanned_files(df):
    """Run the query and return the number of files scanned. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numFiles").value() for i in range(scans.size())
    )


def list_current_files(table):
    """Return the paths of the data files containing the table's current rows."""
    return {
        path for (path,) in table.read().select(input_file_name()).distinct().collect()
    }


def with_task_failure(df):
    """Add a filter that raises inside a Spark task when the DataFrame is evaluated."""
    return df.where(assert_true(spark_partition_id() < 0, "planted failure").isNull())


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def add_file(data_dir, extract, rows):
    """Append rows to an extract in `data_dir` as a new Parquet file."""
    schema = to_arrow_schema(EXTRACTS[extract])
    extract_dir = Path(data_dir, f"{extract}.parquet")
    extract_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), extract_dir / f"{uuid4().hex}.parquet"
    )


def write_extracts(data_dir, **extracts):
    """Write each extract to `data_dir` as two Parquet files. Omitted extracts are written empty."""
    for name in EXTRACTS:
        rows = extracts.get(name, [])
        add_file(data_dir, name, rows[::2])
        add_file(data_dir, name, rows[1::2])
    return str(data_dir)


def read_extract_rows(data_dir, extract):
    return query(data_dir, f"SELECT * FROM {extract}").fetchall()


def query(data_dir, sql):
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.sql(sql)


def run_reference_query(data_dir, name, select="*", extra_clauses=""):
    """Run the named reference query against `data_dir` and return rows selected from its result."""
    sql = f"SELECT {select} FROM ({definitions.build_query(name)}) {extra_clauses}"
    return query(data_dir, sql).fetchall()


def assert_matches_reference(actual_df, data_dir, name):
    """Assert that the DataFrame has the same columns, types and rows as the reference query."""
    expected = query(data_dir, definitions.build_query(name))
    expected_types = [
        SPARK_TYPE_NAMES.get(dtype, dtype)
        for dtype in map(str.lower, map(str, expected.types))
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    actual_rows = to_multiset(actual_df)
    expected_rows = to_multiset(expected.fetchall())
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == (
        Counter(),
        Counter(),
    )
