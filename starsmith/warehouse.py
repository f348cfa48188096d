"""The layers and tables of a warehouse, stored under a single root location."""

import atexit
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from starsmith.frames import run_concurrently
from starsmith.plans.dictionary import COLUMN_DESCRIPTIONS
from starsmith.plans.gold import Star
from starsmith.sources import schemas
from starsmith.sources.extracts import Layer
from starsmith.sources.schemas import DATE, INT, TEXT
from starsmith.storage import catalog
from starsmith.storage.files import Folder
from starsmith.storage.scratch import new_scratch_path
from starsmith.storage.table import TableGroup, Partitioning, Table

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
QUARANTINE, AUDIT = "quarantine", "audit"
LAYERS = (BRONZE, SILVER, GOLD, QUARANTINE, AUDIT)

# Merge targets are partitioned so that only affected partitions are rewritten. Late orders fall in
# recent periods and new customers in the highest ids. Out-of-range years share the null partition
# with undated lines and the id blocks wrap around, capping a table at about a thousand partitions.
ORDER_QUARTER = Partitioning(
    "order_quarter",
    DATE,
    "CASE WHEN year(sls_order_dt) BETWEEN 1901 AND 2099 THEN trunc(sls_order_dt, 'quarter') END",
    sort_key="upper(rtrim(sls_ord_num))",
)
ORDER_YEAR = Partitioning(
    "order_year",
    INT,
    "CASE WHEN year(order_date) BETWEEN 1901 AND 2099 THEN year(order_date) END",
    sort_key="upper(rtrim(order_number))",
)
RAW_ORDER_QUARTER = Partitioning(
    "order_quarter",
    INT,
    "CASE WHEN sls_order_dt BETWEEN 19010101 AND 20991231"
    " THEN sls_order_dt div 10000 * 10 + least((sls_order_dt % 10000 - 100) div 300 + 1, 4) END",
    sort_key="sls_ord_num",
)
ID_BLOCK = Partitioning("id_block", INT, "pmod(cst_id div 100000, 1000)")

REJECTED_LINES = "rejected_lines"
LATEST_CUSTOMERS = "latest_customers"
DISTINCT_SALES = "distinct_sales"

PARTITIONINGS = {
    (BRONZE, LATEST_CUSTOMERS): ID_BLOCK,
    (BRONZE, DISTINCT_SALES): RAW_ORDER_QUARTER,
    (SILVER, schemas.CUSTOMERS): ID_BLOCK,
    (SILVER, schemas.SALES): ORDER_QUARTER,
    (GOLD, schemas.FACT_SALES): ORDER_YEAR,
    (QUARANTINE, REJECTED_LINES): Partitioning("origin", TEXT, "source_table"),
}

# Every layer stores all order lines, so they use a high-ratio codec unless the session sets one.
# Lookup tables do not, because their size on disk determines whether they are broadcast.
COMPRESSION_CODECS = {schemas.SALES: "zstd", schemas.FACT_SALES: "zstd"}
COMPRESSION_SETTING = "spark.sql.parquet.compression.codec"

# Surrogate keys are valid for one build only, so the dimensions and fact are committed atomically.
STAR_TABLE_GROUP = TableGroup(
    "star",
    {
        name: (schema, PARTITIONINGS.get((GOLD, name)))
        for name, schema in schemas.GOLD.items()
    },
)


@dataclass(frozen=True)
class Warehouse:
    """Each layer is a folder under `root` and a catalog database named `<prefix><layer>`."""

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def at(cls, spark: SparkSession, location: str, prefix: str = "") -> "Warehouse":
        """Return the warehouse at a location on any Hadoop file system. It need not exist yet."""
        return cls(spark, Folder(spark, location).absolute(), prefix)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create a scratch warehouse whose files and databases are removed at process exit."""
        warehouse = cls(
            spark, new_scratch_path(spark, "warehouse"), f"trial_{uuid4().hex[:12]}_"
        )
        atexit.register(_drop_scratch_databases, spark, warehouse.prefix)
        return warehouse

    def table(self, layer: str, name: str, schema: StructType | None = None) -> Table:
        """Return a table in the given layer. It need not exist yet."""
        comments = COLUMN_DESCRIPTIONS if layer == GOLD else {}
        catalog_config = catalog.CatalogConfig(
            self.prefix + layer, f"{self.root}/{layer}", comments
        )
        partitioning = PARTITIONINGS.get((layer, name))
        group = (
            STAR_TABLE_GROUP
            if layer == GOLD and name in STAR_TABLE_GROUP.members
            else None
        )
        compression = self.spark.conf.get(
            COMPRESSION_SETTING, COMPRESSION_CODECS.get(name)
        )
        return Table(
            self.spark,
            self.root,
            layer,
            name,
            catalog_config,
            schema,
            partitioning,
            group,
            compression,
        )

    def bronze(self, name: str) -> Table:
        """Return one of the six raw tables."""
        return self.table(BRONZE, name, schemas.BRONZE[name])

    def silver(self, name: str) -> Table:
        """Return one of the six cleansed tables. Its last column is the load timestamp."""
        fields = [
            *schemas.SILVER[name],
            StructField(schemas.LOAD_TIME_COLUMN, schemas.TIMESTAMP),
        ]
        return self.table(SILVER, name, StructType(fields))

    def gold(self, name: str) -> Table:
        """Return a star schema table or a report table."""
        return self.table(GOLD, name, schemas.GOLD.get(name))

    @property
    def rejected_lines(self) -> Table:
        """The quarantine table of CSV lines that failed validation, partitioned by source table."""
        return self.table(QUARANTINE, REJECTED_LINES, schemas.REJECTED_LINES)

    def create(self, *layers: str) -> None:
        """Create the layers (default: all three) and their typed tables, keeping existing rows."""
        layer_tables = {
            BRONZE: map(self.bronze, schemas.BRONZE),
            SILVER: map(self.silver, schemas.SILVER),
            GOLD: [self.gold(schemas.FACT_SALES)],
        }
        tables = [
            table for layer in layers or layer_tables for table in layer_tables[layer]
        ]
        for catalog_config in {table.layer: table.listing for table in tables}.values():
            catalog.create_database(self.spark, catalog_config)
        run_concurrently(self.spark, *[table.register for table in tables])

    def publish(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with `df` and read it back through the catalog."""
        table = self.table(layer, name)
        table.replace(df)
        return self.spark.table(table.full_name)

    def published_tables(self) -> list[Table]:
        """List the tables published to this warehouse by any run."""
        folders = {
            layer: Folder(self.spark, f"{self.root}/{layer}").names()
            for layer in LAYERS
        }
        folders[GOLD] = sorted({*folders[GOLD], *STAR_TABLE_GROUP.members})
        tables = (
            self.table(layer, name) for layer in LAYERS for name in folders[layer]
        )
        return [table for table in tables if table.exists()]

    def attach(self) -> None:
        """Register published tables in the catalog, for sessions without a persistent metastore."""
        for table in self.published_tables():
            table.register()

    def read_bronze(self) -> Layer:
        """Read the bronze tables lazily. Each is snapshotted on first access."""
        return Layer(lambda name: self.bronze(name).read())

    def read_silver(self) -> Layer:
        """Like `read_bronze` for the silver tables, without the load timestamp column."""
        return Layer(
            lambda name: self.silver(name).read().drop(schemas.LOAD_TIME_COLUMN)
        )

    def read_star(self) -> Star:
        """Read the current snapshot of the star schema."""
        return Star(*self.gold(schemas.FACT_SALES).read_group())


def _drop_scratch_databases(spark: SparkSession, prefix: str) -> None:
    """Drop scratch databases so a persistent metastore does not point to deleted folders."""
    is_running = spark.sparkContext._jsc is not None
    if is_running and spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        for layer in LAYERS:
            spark.sql(f"DROP DATABASE IF EXISTS {prefix}{layer} CASCADE")
