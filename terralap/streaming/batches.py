"""Starts streaming queries that write micro-batches to a workspace exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from terralap.sources.folders import encode_folder_name
from terralap.sources.workspace import Workspace

BATCH = "_batch"

BatchWriter = Callable[[DataFrame, int, Workspace], object]


def start_foreach_batch(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    batch_writer: BatchWriter,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_writer`` with each micro-batch, its ID and a workspace bound to its session.

    The checkpoint is stored in the workspace, alongside its tables. The last batch may be replayed
    after a restart, so ``batch_writer`` must pass the batch ID to every table write.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_writer(
            batch_df, batch_id, Workspace(batch_df.sparkSession, workspace.folder)
        )

    checkpoint_path = f"{workspace.folder}/_streams/{encode_folder_name(name)}"
    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_path
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start()
