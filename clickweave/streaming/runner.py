"""Running streaming queries over topics and keeping what they write."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from clickweave.context import fresh_dir
from clickweave.streaming.tables import BatchTable


def run_foreach_batch(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None, output_mode: str = "append"):
    """Start ``process`` over every micro-batch with a checkpoint, and wait when the input is finite.

    With ``available_now`` the query takes everything present at start (in
    as many micro-batches as the source's rate limits ask) and stops; a
    restart resumes from the checkpoint's offsets.
    """
    writer = stream.writeStream.foreachBatch(process).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_to_files(stream: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = (),
                 max_rows_per_file: int = 0):
    """Append a stream to Parquet files, taking all available input, and wait; each row is written once."""
    query = (stream.writeStream.format("parquet").partitionBy(*partition_by).option("checkpointLocation", checkpoint)
             .option("maxRecordsPerFile", max_rows_per_file).option("path", path).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def observed_counts(query, name: str) -> list[tuple]:
    """What a finished stream counted under ``name`` while its latest batches ran: the batch id, then the counts."""
    return [(p.batchId, *p.observedMetrics[name]) for p in query.recentProgress if name in p.observedMetrics]


def write_outputs(stream: DataFrame, outputs: Mapping[str, Callable[[DataFrame], DataFrame]],
                  store: str | None = None) -> dict[str, BatchTable]:
    """Write several row-wise views of a stream, such as its readable and its rejected rows, each to its own table.

    ``store`` holds the tables and the checkpoint; running again with the same one goes on where it stopped.
    """
    spark = stream.sparkSession
    store = store or fresh_dir(spark, "stream")
    tables = {name: BatchTable(spark, f"{store}/{name}", view(stream).schema) for name, view in outputs.items()}

    def process(rows: DataFrame, epoch: int) -> None:
        rows = rows.persist()
        try:
            for name, view in outputs.items():
                tables[name].write(view(rows), epoch)
        finally:
            rows.unpersist()

    run_foreach_batch(stream, process, f"{store}/_checkpoint")
    return tables


def write_aggregate(aggregated: DataFrame, store: str | None = None) -> BatchTable:
    """Run a streaming aggregate and write the rows that each batch changed.

    Spark's state store holds the running values; ``latest`` of the table by
    the grouping keys gives the current ones, whatever the batch cut.
    """
    spark = aggregated.sparkSession
    store = store or fresh_dir(spark, "stream")
    table = BatchTable(spark, f"{store}/rows", aggregated.schema)
    run_foreach_batch(aggregated, table.write, f"{store}/_checkpoint", output_mode="update")
    return table
