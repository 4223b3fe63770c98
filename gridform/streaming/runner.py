"""Run a job's streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridform.operators.frames import create_empty_df
from gridform.runtime import ScratchDir
from gridform.workspace import Workspace


def run_stream(
    workspace: Workspace,
    name: str,
    updates: DataFrame,
    process_batch: Callable[[DataFrame], None],
    quarantined: DataFrame | None = None,
) -> DataFrame:
    """Call `process_batch` on each micro-batch of new or updated rows, then return the table `name` it maintains.

    Checkpoints are stored under `progress/<name>` in the output directory, so a later run resumes where this
    one stopped. Rows from the `quarantined` stream are appended to the Parquet directory `quarantine/<name>`.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that each action does not hit the state store again. This also moves the rows
        # out of the streaming session, where adaptive query execution is disabled and skewed joins are not split.
        with ScratchDir(workspace.spark) as scratch:
            process_batch(scratch.keep(batch_df))

    writers = {
        "updates": updates.writeStream.outputMode("update").foreachBatch(on_batch)
    }
    if quarantined is not None:
        quarantine_dir = f"{workspace.out_dir}/quarantine/{name}"
        writers["quarantine"] = quarantined.writeStream.format("parquet").option(
            "path", quarantine_dir
        )
    active_queries: list[StreamingQuery] = []
    try:
        for sink_name, writer in writers.items():
            active_queries.append(
                _start_query(workspace, f"{name}/{sink_name}", writer)
            )
        # Poll the queries in turn so that a failure in either one fails the job.
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
    table = workspace.output(name)
    if not table.exists():
        # With no input files, no micro-batch ran. Process an empty one to create the table with its schema.
        process_batch(create_empty_df(workspace.spark, updates.schema))
    return table.read()


def _start_query(
    workspace: Workspace, name: str, writer: DataStreamWriter
) -> StreamingQuery:
    interval = workspace.settings.poll_interval
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{workspace.out_dir}/progress/{name}"
    ).start()
