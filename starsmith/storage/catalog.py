"""Register stored datasets in the session catalog so analysts can query them with SQL.

Datasets are registered as views and updated atomically with `ALTER VIEW`, so a view is never
missing or partially updated. `CREATE OR REPLACE VIEW` would drop the view first.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True)
class CatalogConfig:
    """The database to register tables in, and the per-table column comments shown by `DESCRIBE`."""

    database: str
    location: str
    comments: Mapping[str, Mapping[str, str]] = field(default_factory=dict)


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet dataset filtered by `condition`. A source without a `path` is empty."""

    schema: StructType
    partition: StructField | None
    path: str | None
    condition: str

    @property
    def columns(self) -> list[StructField]:
        return [*self.schema, *filter(None, [self.partition])]


def create_database(spark: SparkSession, config: CatalogConfig) -> None:
    """Create the configured database if it does not exist."""
    database = _quote_identifier(config.database)
    location = quote_literal(config.location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")


def show(
    spark: SparkSession,
    config: CatalogConfig,
    sources: Mapping[str, ParquetSource],
    group: str | None = None,
) -> None:
    """Register a view per table, plus `<name>_by_<partition>` to expose any partition column.

    Only one base view is ever altered. If `group` is set, it names the base view, which unions
    all the tables. The other views select from the base view, and Spark prunes unneeded data.
    """
    view_specs = {}
    for table, source in sources.items():
        view_specs[table] = (table, source.schema.names)
        if source.partition:
            partition_column = source.partition.name
            view_specs[f"{table}_by_{partition_column}"] = (
                table,
                [*source.schema.names, partition_column],
            )
    base_view = group or list(view_specs)[-1]

    def qualify_name(name: str) -> str:
        return f"{_quote_identifier(config.database)}.{_quote_identifier(name)}"

    def create_view(name: str, table: str, columns: Iterable[str], query: str) -> None:
        comments = config.comments.get(table, {})
        column_defs = (
            _quote_identifier(c)
            + (f" COMMENT {quote_literal(comments[c])}" if c in comments else "")
            for c in columns
        )
        spark.sql(
            f"CREATE VIEW {qualify_name(name)} ({', '.join(column_defs)}) AS {query}"
        )

    if not spark.catalog.databaseExists(_quote_identifier(config.database)):
        create_database(spark, config)
    views = spark.sql(f"SHOW VIEWS IN {_quote_identifier(config.database)}").collect()
    existing_views = {view.viewName for view in views if not view.isTemporary}

    all_columns = {
        column.name: column for source in sources.values() for column in source.columns
    }
    union_query = " UNION ALL ".join(
        _build_select(source, all_columns.values(), group and table)
        for table, source in sources.items()
    )
    if base_view in existing_views:
        spark.sql(f"ALTER VIEW {qualify_name(base_view)} AS {union_query}")
    else:
        create_view(
            base_view, base_view, [*all_columns, *["member"] * bool(group)], union_query
        )

    for name in view_specs.keys() - existing_views - {base_view}:
        table, columns = view_specs[name]
        member_filter = f" WHERE member = {quote_literal(table)}" if group else ""
        query = f"SELECT {', '.join(map(_quote_identifier, columns))} FROM {qualify_name(base_view)}{member_filter}"
        create_view(name, table, columns, query)


def quote_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_select(
    source: ParquetSource, columns: Iterable[StructField], member: str | None
) -> str:
    """Build a query that selects `columns` from the source, filling missing columns with null."""
    source_columns = (
        {column.name for column in source.columns} if source.path else set()
    )

    def build_cast_expr(column: StructField) -> str:
        name = _quote_identifier(column.name)
        type_name = column.dataType.simpleString()
        return f"CAST({name if column.name in source_columns else 'NULL'} AS {type_name}) AS {name}"

    select_exprs = list(map(build_cast_expr, columns))
    select_exprs += [f"{quote_literal(member)} AS member"] if member else []
    source_clause = (
        f"FROM parquet.{_quote_identifier(source.path)} WHERE {source.condition}"
        if source.path
        else "LIMIT 0"
    )
    return f"(SELECT {', '.join(select_exprs)} {source_clause})"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
