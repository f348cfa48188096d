"""Parse a delivery of CSV files into typed rows, with a reject reason for each invalid line.

A delivery is represented as a DataFrame of lines (`schemas.DELIVERY_LINES`). The format is strict
and has no quoting: each file's first line is a header that is skipped without validation, every
comma is a delimiter, fields map to columns by position, and empty fields are null. Spark's CSV
parser is not used because it accepts padded numbers and loosely formatted dates, detects errors
only in the columns a query reads, and does not report why a line is malformed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    size,
    split,
    when,
    zip_with,
)

from starsmith.frames import union_all
from starsmith.operators.ordering import POSITION_BITS
from starsmith.session import clone_session
from starsmith.sources import schemas
from starsmith.sources.schemas import BIGINT, DATE, INT, TEXT, MAX_TEXT_LENGTH
from starsmith.storage.files import Folder

# Required formats for non-text fields. A value must also cast successfully to its type.
TYPE_PATTERNS = {
    INT: "[+-]?[0-9]+",
    BIGINT: "[+-]?[0-9]+",
    DATE: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Patterns that match only valid values. Lines whose fields all match skip full validation.
FAST_PATH_PATTERNS = {
    TEXT: f"[^,]{{1,{MAX_TEXT_LENGTH}}}+",
    INT: "-?[0-9]{1,9}+",
    BIGINT: "-?[0-9]{1,18}+",
    DATE: "[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
}

# Subdirectory and base file name of each extract in deliveries laid out by source system.
SOURCE_SYSTEM_FILES = {
    schemas.CUSTOMERS: ("source_crm", "cust_info"),
    schemas.PRODUCTS: ("source_crm", "prd_info"),
    schemas.SALES: ("source_crm", "sales_details"),
    schemas.DEMOGRAPHICS: ("source_erp", "cust_az12"),
    schemas.LOCATIONS: ("source_erp", "LOC_A101"),
    schemas.CATEGORIES: ("source_erp", "PX_CAT_G1V2"),
}
MAX_PART_DIGITS = 20

# Make each task read exactly one file split, so its first row is the first row of that split.
ONE_SPLIT_PER_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "64m",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}

# Either a DataFrame of lines or a mapping from each extract to its CSV file, directory or glob.
Delivery = DataFrame | Mapping[str, str]


def build_csv_globs(delivery_dir: str) -> dict[str, str]:
    """Build a glob per extract for files named after its table or `SOURCE_SYSTEM_FILES` entry.

    The base name must be followed by `.csv`, or by `_<digits>.csv` for part files. Other files
    are not matched, even if their names are similar.
    """
    return {
        table: f"{delivery_dir}/{_build_file_glob(table)}" for table in schemas.BRONZE
    }


def list_delivery_files(
    spark: SparkSession, delivery_dir: str
) -> dict[str, str | None]:
    """Map each file in a delivery directory to its source table, or to None if unmatched."""
    folder = Folder(spark, delivery_dir)
    table_by_path = {
        path: table
        for table in schemas.BRONZE
        for path in folder.matching(_build_file_glob(table))
    }
    return {path: table_by_path.get(path) for path in folder.file_paths()}


def read_csv_files(
    spark: SparkSession, paths: Mapping[str, str], streaming: bool = False
) -> DataFrame:
    """Read raw CSV lines from the file, directory or glob given for each source table.

    Large files are read in parallel splits, so `line_no` is null after a file's first split.
    Streaming DataFrames cannot number rows; apply `with_line_numbers` to each micro-batch instead.
    """
    session = clone_session(spark, ONE_SPLIT_PER_TASK_CONF)

    def read_table_lines(table: str, path: str) -> DataFrame:
        reader = session.readStream if streaming else session.read
        return reader.text(path, lineSep="\n").select(
            col("_metadata.file_name").alias("file_name"),
            (col("_metadata.file_block_start") == 0).alias("in_first_split"),
            lit(table).alias("source_table"),
            col("value").alias("line_text"),
        )

    lines_df = union_all(read_table_lines(table, path) for table, path in paths.items())
    return lines_df if streaming else with_line_numbers(lines_df)


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add `line_no` to lines read directly from files. No-op if the column already exists."""
    if "line_no" in lines_df.columns:
        return lines_df
    row_index = monotonically_increasing_id().bitwiseAND((1 << POSITION_BITS) - 1)
    numbered_df = lines_df.withColumn(
        "line_no", when(col("in_first_split"), row_index + 1)
    )
    return numbered_df.select(schemas.DELIVERY_LINES.names)


def read_delivery_lines(
    spark: SparkSession, delivery: Delivery, table: str
) -> DataFrame:
    """Return all lines for `table`, possibly with other tables' lines. Raise on missing files."""
    if isinstance(delivery, DataFrame):
        return delivery
    return read_csv_files(spark, {table: delivery[table]})


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Validate every line of the six extracts, dropping lines from other tables.

    `skipped` flags headers and empty lines. `reason` holds the reject reason, or null if none.
    """
    return _validate_table_lines(lines_df, list(schemas.BRONZE))


def get_accepted_rows(validated_df: DataFrame, table: str) -> DataFrame:
    """Return one table's accepted lines from the output of `validate_lines` as typed rows."""
    is_accepted = (col("source_table") == table) & ~col("skipped") & isnull("reason")
    return _parse_fields(validated_df.where(is_accepted), table)


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines rejected by `validate_lines`, with their full text and reject reason."""
    return validated_df.where(isnotnull("reason")).select(schemas.REJECTED_LINES.names)


def count_lines(validated_df: DataFrame) -> DataFrame:
    """Count lines by validation status, and null fields in accepted lines, per file and table."""
    is_accepted = ~col("skipped") & isnull("reason")
    empty_field_count = regexp_count("line_text", lit(r"(?<![^,])(?![^,])"))
    return validated_df.groupBy("file_name", "source_table").agg(
        count_if(is_accepted).alias("accepted_count"),
        count("reason").alias("rejected_count"),
        count_if("skipped").alias("skipped_count"),
        F.sum(when(is_accepted, empty_field_count).otherwise(0)).alias("null_count"),
    )


def parse_extract(lines_df: DataFrame, table: str) -> DataFrame:
    """Parse one table's data lines into its typed columns plus the rejected-line columns.

    This lets a load write accepted and rejected rows in one pass. `reason` is null if accepted.
    """
    validated_df = _validate_table_lines(lines_df, [table]).where(~col("skipped"))
    rejected_text = when(isnotnull("reason"), col("line_text")).alias("line_text")
    return _parse_fields(
        validated_df, table, "source_table", "file_name", rejected_text, "reason"
    )


def _build_file_glob(table: str) -> str:
    system_dir, base_name = SOURCE_SYSTEM_FILES[table]
    part_suffixes = ",".join(
        "_" + "[0-9]" * digits for digits in range(1, MAX_PART_DIGITS + 1)
    )
    return f"{{{table},{system_dir}/{base_name.lower()},{system_dir}/{base_name.upper()}}}{{,{part_suffixes}}}.csv"


def _validate_table_lines(lines_df: DataFrame, tables: Sequence[str]) -> DataFrame:
    text = col("line_text")
    source_table = col("source_table")
    is_fast_path = lit(False)
    type_names = lit(None)
    for table in tables:
        types = [column.dataType for column in schemas.BRONZE[table]]
        pattern = ",".join(
            f"(?:{FAST_PATH_PATTERNS[data_type]})?" for data_type in types
        )
        is_fast_path = when(
            source_table == table, _matches_pattern(text, pattern)
        ).otherwise(is_fast_path)
        type_names = when(
            source_table == table, lit([t.simpleString() for t in types])
        ).otherwise(type_names)

    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1))
    return (
        lines_df.where(source_table.isin(list(tables)))
        .withColumn("line_text", text_without_cr.otherwise(text))
        .withColumn("skipped", col("line_no").eqNullSafe(1) | (text == ""))
        .withColumn(
            "reason",
            when(~is_fast_path & ~col("skipped"), _get_reject_reason(text, type_names)),
        )
        .drop("line_no")
    )


def _get_reject_reason(line: Column, type_names: Column) -> Column:
    """Validate a line against `type_names` and return the first reject reason, or null if valid."""
    fields = split(line, ",")

    def is_bad_value(field: Column, type_name: Column) -> Column:
        type_checks = [
            when(
                type_name == data_type.simpleString(),
                _matches_pattern(field, pattern)
                & field.try_cast(data_type).isNotNull(),
            )
            for data_type, pattern in TYPE_PATTERNS.items()
        ]
        return (field != "") & ~coalesce(*type_checks)

    def is_too_long(field: Column, type_name: Column) -> Column:
        return (type_name == TEXT.simpleString()) & (length(field) > MAX_TEXT_LENGTH)

    return (
        when(size(fields) != size(type_names), "field_count")
        .when(
            array_contains(zip_with(fields, type_names, is_bad_value), True),
            "bad_value",
        )
        .when(
            array_contains(zip_with(fields, type_names, is_too_long), True), "too_long"
        )
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _parse_fields(
    lines_df: DataFrame, table: str, *extra_columns: Column | str
) -> DataFrame:
    fields = [
        (get("_fields", i), column) for i, column in enumerate(schemas.BRONZE[table])
    ]
    typed_columns = [
        when(text != "", text).try_cast(c.dataType).alias(c.name) for text, c in fields
    ]
    return lines_df.withColumn("_fields", split("line_text", ",")).select(
        *typed_columns, *extra_columns
    )
