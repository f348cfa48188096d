"""Exactly-once micro-batch writes to warehouse tables."""

from collections.abc import Callable, Sequence
from typing import Literal
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starsmith.storage.files import Folder
from starsmith.storage.scratch import short_lived_scratch
from starsmith.storage.table import StagedFiles, IdempotencyKey, Table
from starsmith.warehouse import Warehouse

# How a stream handles rows written to its target tables by a full load or another stream.
ExistingRowsPolicy = Literal["refuse", "keep", "replace"]


class ExistingRowsError(RuntimeError):
    """A target table has rows from another writer, which the stream's input may duplicate."""


def start_micro_batch_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, IdempotencyKey], None],
    interval: str | None = None,
    targets: Sequence[Table] = (),
    other_rows: ExistingRowsPolicy = "refuse",
) -> StreamingQuery:
    """Run `apply_batch` on each micro-batch, resuming from the checkpoint of stream `name`.

    The stream stops after processing the available data, or keeps polling if given a trigger
    `interval` such as "1 minute". On restart Spark replays the unfinished batch with the same rows
    and idempotency key, so a table that commits the key with its rows applies each batch once.

    The `targets` hold the stream's ownership key until they are overwritten. If a target has rows
    but lacks that key, `other_rows` decides whether to `refuse` to start, `keep` the rows because
    the input has only newer ones, or `replace` them by reprocessing the input from the beginning.
    """
    checkpoint_root = f"{warehouse.root}/_streams/{name}"
    run_ids = Folder(warehouse.spark, checkpoint_root).names()
    new_run_id = f"{len(run_ids):06d}-{uuid4().hex}"
    run_id = run_ids[-1] if run_ids else new_run_id
    unowned = [
        table for table in targets if not table.includes(_build_ownership_key(run_id))
    ]
    if unowned and other_rows == "keep":
        for table in unowned:
            table.acknowledge(_build_ownership_key(run_id))
    elif unowned:
        if other_rows == "refuse":
            _raise_on_existing_rows(
                [
                    table
                    for table in unowned
                    if table.exists() and not table.read().isEmpty()
                ],
                name,
            )
        run_id = new_run_id
        for table in targets:
            table.replace(StagedFiles(table.schema), _build_ownership_key(run_id))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _raise_on_existing_rows(
            [
                table
                for table in targets
                if not table.includes(_build_ownership_key(run_id))
            ],
            name,
        )
        with short_lived_scratch(batch.sparkSession):
            apply_batch(batch, IdempotencyKey(f"stream:{run_id}", batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{checkpoint_root}/{run_id}")
        .trigger(**trigger)
        .start()
    )


def _build_ownership_key(run_id: str) -> IdempotencyKey:
    return IdempotencyKey(f"claim:{run_id}")


def _raise_on_existing_rows(tables: Sequence[Table], stream_name: str) -> None:
    if tables:
        names = ", ".join(f"{table.layer}.{table.name}" for table in tables)
        raise ExistingRowsError(
            f"stream {stream_name} did not fill {names}; say whether to keep or replace the rows"
        )
