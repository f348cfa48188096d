"""Readers for extracts stored in a data directory as `<name>.parquet` files or directories."""

from collections.abc import Callable
from functools import cache
from typing import TYPE_CHECKING, Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession

from starsmith.sources import schemas

if TYPE_CHECKING:
    from starsmith.plans.gold import Star

NEXT_CUSTOMERS = "crm_cust_info_next"
LATE_SALES = "crm_sales_details_late"
DELIVERY = "source_file_lines"

EXTRACTS = {
    **schemas.BRONZE,
    NEXT_CUSTOMERS: schemas.BRONZE[schemas.CUSTOMERS],
    LATE_SALES: schemas.BRONZE[schemas.SALES],
    DELIVERY: schemas.DELIVERY_LINES,
}


class Layer:
    """The six source tables in one medallion layer, each opened lazily on first access.

    `is_stored` is True if the tables are read from files and False if recomputed on every use.
    """

    def __init__(self, open_table: Callable[[str], DataFrame], is_stored: bool = True):
        self._open_table = cache(open_table)
        self.is_stored = is_stored

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def with_table(self, name: str, df: DataFrame) -> "Layer":
        """Return a copy of this layer with table `name` replaced by `df`."""
        return Layer(lambda table: df if table == name else self[table], self.is_stored)

    @property
    def customers(self) -> DataFrame:
        return self[schemas.CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[schemas.PRODUCTS]

    @property
    def sales(self) -> DataFrame:
        return self[schemas.SALES]

    @property
    def demographics(self) -> DataFrame:
        return self[schemas.DEMOGRAPHICS]

    @property
    def locations(self) -> DataFrame:
        return self[schemas.LOCATIONS]

    @property
    def categories(self) -> DataFrame:
        return self[schemas.CATEGORIES]


@runtime_checkable
class StoredLayers(Protocol):
    """A loaded warehouse whose persisted layers can be read without recomputing them."""

    def read_bronze(self) -> Layer: ...

    def read_silver(self) -> Layer: ...

    def read_star(self) -> "Star": ...


# Input to a report, check or model: a directory of extracts or a loaded warehouse.
Source = str | StoredLayers


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract using its declared schema."""
    return spark.read.schema(EXTRACTS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_bronze(spark: SparkSession, source: Source) -> Layer:
    """Read the six raw source tables from a data directory or a warehouse."""
    if isinstance(source, StoredLayers):
        return source.read_bronze()
    return Layer(lambda name: read_extract(spark, source, name))


def stream_extract(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Read an extract as a file stream using its declared schema."""
    # File streams accept only directories and globs, so use a glob to support single files too.
    glob_path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(EXTRACTS[name])
    return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(glob_path)
