"""Parquet tables with atomic commits and idempotent writes.

Overwriting a Parquet folder deletes the old rows before the new ones exist, so a failed job
loses the data. Here Spark always writes to a new folder, and a small manifest file, replaced
atomically, points to the current one. That folder is an ordinary partitioned dataset,

    rows-<id>/edition=<number>/batch=<name>/<partition column>=<value>/

so Spark handles partition discovery and pruning. An append only moves a completed `batch` folder
into it, named after its idempotency key (`receipt`). Overwritten partitions form a new version
(`edition`), and a filter on the partition columns hides their superseded rows. A table supports
one writer at a time.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StringType, StructField, StructType

from starsmith.frames import literal_frame
from starsmith.session import clone_session
from starsmith.storage import catalog
from starsmith.storage.files import Folder

MANIFEST_FILE = "_current.json"
FIRST_BATCH = "first"
# Spark's folder name for a null partition. Elsewhere it is represented by the empty string.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A task keeps one file open per partition and falls back to sorting only above this limit.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass(frozen=True)
class Partitioning:
    """A partition column of bounded cardinality, computed by a SQL `expression`.

    Files are sorted by the string expression `sort_key`, stored as a column of that name, so that
    range filters on it can skip data using Parquet statistics.
    """

    name: str
    kind: DataType
    expression: str
    sort_key: str | None = None


@dataclass(frozen=True)
class IdempotencyKey:
    """Identifies a change that must be applied only once: a delivery or a micro-batch."""

    source: str
    sequence: int = 0

    @property
    def marker(self) -> str:
        """The key encoded as a folder name."""
        return f"r{sha256(self.source.encode()).hexdigest()[:24]}-{self.sequence}"


@dataclass(frozen=True)
class StagedFiles:
    """Files that are written but not yet committed. No `folder` means no rows."""

    schema: StructType
    folder: str | None = None


@dataclass(frozen=True)
class State:
    """A table snapshot: data folder, latest version per overwritten partition, idempotency keys."""

    schema: dict
    folder: str | None = None
    rewritten: dict[str, int] = field(default_factory=dict)
    receipts: dict[str, int] = field(default_factory=dict)

    def with_receipt(self, receipt: IdempotencyKey | None) -> "State":
        added = {receipt.source: receipt.sequence} if receipt else {}
        return replace(self, receipts=self.receipts | added)


@dataclass(frozen=True)
class TableGroup:
    """Tables of one layer that share a manifest, so readers never see a mix of two loads."""

    name: str
    members: Mapping[str, tuple[StructType, Partitioning | None]]


@dataclass(frozen=True)
class Table:
    """A table stored in `<root>/<layer>/<name>`, registered in the catalog if `listing` is set.

    Rows must conform to `schema` if one is declared; otherwise the table adopts their schema.
    `compression` defaults to the session's codec.
    """

    spark: SparkSession
    root: str
    layer: str
    name: str
    listing: catalog.CatalogConfig | None = None
    schema: StructType | None = None
    partitioning: Partitioning | None = None
    group: TableGroup | None = None
    compression: str | None = None

    @property
    def full_name(self) -> str:
        """The qualified SQL name. `<name>_by_<partition column>` also exposes that column."""
        return f"{self.listing.database}.{self.name}"

    def unlisted(self) -> "Table":
        """Return a handle to the same table whose writes skip catalog registration."""
        return replace(self, listing=None)

    def state(self) -> State | None:
        """Return the current snapshot, or None if nothing has been committed."""
        return self._states().get(self.name)

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot, even an empty one."""
        return self.state() is not None

    def includes(self, receipt: IdempotencyKey) -> bool:
        """Return whether the change with this idempotency key has already been applied."""
        state = self.state()
        if state and state.receipts.get(receipt.source, -1) >= receipt.sequence:
            return True
        batch_glob = f"edition=*/batch={receipt.marker}"
        return bool(
            state and state.folder and self._at(state.folder).matching(batch_glob)
        )

    def confirm(self, receipt: IdempotencyKey) -> bool:
        """Like `includes`, but if applied, sync the catalog in case the job failed before that."""
        is_applied = self.includes(receipt)
        if is_applied:
            self.register()
        return is_applied

    def acknowledge(self, receipt: IdempotencyKey) -> None:
        """Record an idempotency key without changing any rows."""
        state = self.state() or State(self.schema.jsonValue())
        self._switch(self._states() | {self.name: state.with_receipt(receipt)})

    def read(
        self, partitions: Collection[str] | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current snapshot, isolated from later writes. `where` may use `sort_key`."""
        df = self._scan(self.state())
        if partitions is not None:
            df = df.where(expr(self._partition_text()).isin(list(partitions)))
        return self._declared(df if where is None else df.where(where))

    def read_files(self, files: StagedFiles) -> DataFrame:
        """Read staged files, before they are committed or after they have replaced the table."""
        return self._declared(self._scan(State(files.schema.jsonValue(), files.folder)))

    def read_group(self) -> list[DataFrame]:
        """Read a consistent snapshot of every table in this table's group."""
        states = self._states()
        return [
            table._declared(table._scan(states.get(table.name)))
            for table in self._members()
        ]

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of the rows. Their cardinality is bounded."""
        values = rows.select(
            expr(self.partitioning.expression).alias(self.partitioning.name)
        )
        return {
            name
            for (name,) in values.distinct()
            .selectExpr(self._partition_text())
            .collect()
        }

    def write(
        self, rows: DataFrame, partition_by: Sequence[str] = (), rebalance: bool = True
    ) -> StagedFiles:
        """Stage rows for this table without committing them.

        A table that is only ever fully overwritten may set `partition_by` to its trailing columns,
        which lets Spark and other tools prune files. `rebalance` can be disabled to avoid a second
        shuffle when the rows have just been shuffled into well-sized tasks.
        """
        rows = self._fitted(rows)
        folder = self._new_folder()
        self._write(rows, f"{folder}/{_get_batch_folder(0)}", partition_by, rebalance)
        return StagedFiles(rows.schema.toNullable(), folder)

    def write_beside(self, kept: DataFrame, rows: DataFrame) -> StagedFiles:
        """Like `write`, for new rows plus a large set of rows `kept` from this table's own files.

        The existing rows were rebalanced and sorted when first written, so they are only copied.
        """
        rows = self._fitted(rows)
        folder = self._new_folder()
        spec = self.partitioning
        partition_by = [spec.name] if spec else []
        kept = self._with_sort_key(self._with_partition(self._fitted(kept)))
        combined_df = kept.unionByName(self._arranged(rows, partition_by))
        path = f"{self.root}/{folder}/{_get_batch_folder(0)}"
        _write_partitions_unsorted(combined_df, path, partition_by, self.compression)
        self._leave_a_file(
            combined_df, f"{folder}/{_get_batch_folder(0)}", partition_by
        )
        return StagedFiles(rows.schema.toNullable(), folder)

    def write_apart(
        self, rows: DataFrame, is_invalid: Column
    ) -> tuple[StagedFiles, DataFrame]:
        """Stage the valid rows and split off the invalid ones in a single pass.

        The input may have columns beyond the table's schema. The invalid rows retain all of them.
        """
        temp_dir, folder = self._new_folder("draft"), None
        flagged = rows.withColumn("faulty", is_invalid)
        _write_partitions_unsorted(
            flagged, f"{self.root}/{temp_dir}", ["faulty"], self.compression
        )
        if self._at(temp_dir).has("faulty=false"):
            folder = self._new_folder()
            self._at(f"{temp_dir}/faulty=false").move_to(
                f"{self.root}/{folder}/{_get_batch_folder(0)}"
            )
        invalid_df = (
            self.spark.read.schema(rows.schema)
            .parquet(f"{self.root}/{temp_dir}")
            .drop("faulty")
        )
        return StagedFiles(self.schema, folder), invalid_df

    def replace(
        self, rows: DataFrame | StagedFiles, receipt: IdempotencyKey | None = None
    ) -> None:
        """Overwrite the table, discarding the previous rows and their idempotency keys."""
        files = self._written(rows)
        self._switch(self._states() | {self.name: _build_initial_state(files, receipt)})

    def replace_group(self, files: Mapping[str, StagedFiles]) -> None:
        """Atomically overwrite all tables in this table's group. Omitted tables are unpublished."""
        self._switch(
            {name: _build_initial_state(staged, None) for name, staged in files.items()}
        )

    def update(
        self,
        rows: DataFrame | StagedFiles,
        partitions: Collection[str] | None = None,
        receipt: IdempotencyKey | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions, or all by default, preserving the idempotency keys.

        If `rows` is a DataFrame, `kept` may supply existing rows to retain in those partitions.
        Raises `FileExistsError` if another job commits while the rows are being written.
        """
        old_state = self.state()
        files = self._written(rows) if kept is None else self.write_beside(kept, rows)
        states = self._states()
        if states.get(self.name) != old_state:
            raise FileExistsError(
                f"{self.layer}.{self.name} was changed by another job"
            )
        if partitions is None or not (old_state and old_state.folder):
            new_state = replace(
                _build_initial_state(files, None),
                receipts=old_state.receipts if old_state else {},
            )
        else:
            # A version orphaned by a failed job keeps its number and is never visible to readers.
            version = len(self._at(old_state.folder).names())
            target = f"{self.root}/{old_state.folder}/edition={version}"
            self._at(f"{files.folder}/edition=0").move_to(target)
            new_state = replace(
                old_state,
                rewritten=old_state.rewritten | dict.fromkeys(partitions, version),
            )
        self._switch(states | {self.name: new_state.with_receipt(receipt)})

    def append(self, rows: DataFrame, receipt: IdempotencyKey | None = None) -> None:
        """Append rows, unless a change with this idempotency key has already been applied."""
        if receipt and self.confirm(receipt):
            return
        rows = self._fitted(rows)
        marker = (receipt or IdempotencyKey(uuid4().hex)).marker
        state = self.state() or State(rows.schema.toNullable().jsonValue())
        folder = state.folder or self._new_folder()
        temp_dir = self._new_folder("draft")
        batch_folder = _get_batch_folder(
            max(state.rewritten.values(), default=0), marker
        )
        self._write(rows, temp_dir)
        self._at(temp_dir).move_to(f"{self.root}/{folder}/{batch_folder}")
        if state.folder is None:
            self._switch(self._states() | {self.name: replace(state, folder=folder)})
        elif self.listing and not self.spark.catalog.tableExists(self.full_name):
            self.register()

    def register(self) -> None:
        """Register the current snapshot in the catalog, or an empty typed table if none exists."""
        if self.listing is None:
            return
        states = self._states()
        sources = {
            table.name: table._source(states.get(table.name))
            for table in self._members()
        }
        catalog.show(self.spark, self.listing, sources, self.group and self.group.name)

    def _members(self) -> list["Table"]:
        members = (
            self.group.members
            if self.group
            else {self.name: (self.schema, self.partitioning)}
        )
        return [
            replace(self, name=name, schema=schema, partitioning=spec)
            for name, (schema, spec) in members.items()
        ]

    def _states(self) -> dict[str, State]:
        folder = self._switch_folder()
        entries = (
            json.loads(folder.read_text(MANIFEST_FILE))
            if folder.has(MANIFEST_FILE)
            else {}
        )
        return {name: State(**entry) for name, entry in entries.items()}

    def _switch(self, states: Mapping[str, State]) -> None:
        entries = {name: asdict(state) for name, state in states.items()}
        self._switch_folder().replace_text(MANIFEST_FILE, json.dumps(entries))
        self.register()

    def _switch_folder(self) -> Folder:
        return self._at(f"{self.layer}/{(self.group or self).name}")

    def _source(self, state: State | None) -> catalog.ParquetSource:
        if state is None and self.schema is None:
            raise LookupError(f"{self.layer}.{self.name} has not been published yet")
        state = state or State(self.schema.jsonValue())
        spec = self.partitioning
        return catalog.ParquetSource(
            StructType.fromJson(state.schema),
            spec and StructField(spec.name, spec.kind),
            state.folder and f"{self.root}/{state.folder}",
            (
                self._shown(state.rewritten)
                if state.rewritten
                else f"edition = 0 OR batch != '{FIRST_BATCH}'"
            ),
        )

    def _shown(self, versions: Mapping[str, int]) -> str:
        """Build a SQL predicate selecting each partition's latest overwrite and later appends."""
        cases = " ".join(
            f"WHEN {catalog.quote_literal(part)} THEN {n}"
            for part, n in versions.items()
        )
        latest = f"CASE {self._partition_text()} {cases} ELSE 0 END"
        return (
            f"edition = {latest} OR (edition > {latest} AND batch != '{FIRST_BATCH}')"
        )

    def _scan(self, state: State | None) -> DataFrame:
        source = self._source(state)
        is_sorted = self.partitioning and self.partitioning.sort_key
        read_schema = StructType(
            source.columns
            + ([StructField("sort_key", StringType())] if is_sorted else [])
        )
        if source.path is None:
            return literal_frame(self.spark, [], read_schema)
        df = self.spark.read.schema(read_schema).parquet(source.path)
        return df.where(source.condition).select(read_schema.names)

    def _declared(self, rows: DataFrame) -> DataFrame:
        return (
            rows.drop(self.partitioning.name, "sort_key") if self.partitioning else rows
        )

    def _written(self, rows: DataFrame | StagedFiles) -> StagedFiles:
        return rows if isinstance(rows, StagedFiles) else self.write(rows)

    def _fitted(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self.schema is None
            else rows.select(self.schema.names).to(self.schema)
        )

    def _write(
        self,
        rows: DataFrame,
        folder: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Write Parquet. Rebalancing makes the file count depend on data size, not task count."""
        spec = self.partitioning
        path = f"{self.root}/{folder}"
        partition_by = [spec.name] if spec else partition_by
        rows = self._arranged(rows, partition_by if rebalance else ())
        if rebalance or (spec and spec.sort_key):
            rows.write.parquet(
                path, partitionBy=list(partition_by), compression=self.compression
            )
        else:
            _write_partitions_unsorted(rows, path, partition_by, self.compression)
        self._leave_a_file(rows, folder, partition_by)

    def _arranged(self, rows: DataFrame, rebalance_by: Sequence[str]) -> DataFrame:
        spec = self.partitioning
        rows = self._with_partition(rows)
        rows = self._with_sort_key(
            rows.hint("rebalance", *rebalance_by) if rebalance_by else rows
        )
        return (
            rows.sortWithinPartitions(spec.name, "sort_key")
            if spec and spec.sort_key
            else rows
        )

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        spec = self.partitioning
        return (
            rows.withColumn(spec.name, expr(spec.expression).cast(spec.kind))
            if spec
            else rows
        )

    def _with_sort_key(self, rows: DataFrame) -> DataFrame:
        spec = self.partitioning
        return (
            rows.withColumn("sort_key", expr(spec.sort_key))
            if spec and spec.sort_key
            else rows
        )

    def _leave_a_file(
        self, rows: DataFrame, folder: str, partition_by: Sequence[str]
    ) -> None:
        """Write an empty file if no partition was written, as SQL needs one to infer the schema."""
        if partition_by and not self._at(folder).matching("*=*"):
            null_dir = "/".join(f"{name}={NULL_PARTITION}" for name in partition_by)
            rows.drop(*partition_by).limit(0).write.parquet(
                f"{self.root}/{folder}/{null_dir}"
            )

    def _partition_text(self) -> str:
        return f"coalesce(CAST({self.partitioning.name} AS STRING), '')"

    def _new_folder(self, prefix: str = "rows") -> str:
        return f"{self.layer}/{self.name}/{prefix}-{uuid4().hex}"

    def _at(self, folder: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{folder}")


def _write_partitions_unsorted(
    rows: DataFrame, path: str, partition_by: Sequence[str], compression: str | None
) -> None:
    """Write partitioned Parquet without Spark's implicit sort, which buffers all rows of a task."""
    spark = rows.sparkSession
    view = f"rows_{uuid4().hex}"
    global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
    rows.createGlobalTempView(view)
    try:
        df = clone_session(spark, CONCURRENT_WRITERS_CONF).table(
            f"{global_temp_db}.{view}"
        )
        df.write.parquet(path, partitionBy=list(partition_by), compression=compression)
    finally:
        spark.catalog.dropGlobalTempView(view)


def _build_initial_state(files: StagedFiles, receipt: IdempotencyKey | None) -> State:
    return State(files.schema.jsonValue(), files.folder).with_receipt(receipt)


def _get_batch_folder(version: int, batch: str = FIRST_BATCH) -> str:
    return f"edition={version}/batch={batch}"
