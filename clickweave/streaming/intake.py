"""How many records of each log topic came in, and how many its job can't read."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.streaming import ads, logs
from clickweave.streaming.runner import run_foreach_batch
from clickweave.streaming.tables import BatchTable

#: For each topic, the records that its own job rejects or drops as unreadable.
REJECTED: dict[str, Callable[[DataFrame], DataFrame]] = {
    "ad_click_log": lambda records: records.withColumn("rejected", ads.unreadable_click()),
    "visit_log": lambda records: records.withColumn("rejected", logs.unreadable_visit()),
    "access_log": lambda records: records.withColumn("rejected", logs.dropped_access_line()),
    "item_log": lambda records: records.withColumn("rejected", logs.unreadable_item()),
    "user_events": lambda records: logs.parse_user_events(records, keep=("msg_ts", "value")).withColumn("rejected", logs.unusable_event()),
    "word_feed": lambda records: records.withColumn("rejected", logs.too_few_words()),
}
COUNTS = ["records", "null_values", "rejected"]


def count_intake(topics: dict[str, DataFrame], store: str) -> BatchTable:
    """Read topic streams to their present end and store each batch's counts per topic and UTC arrival date.

    The table has one part per batch, so it also tells what each batch read and
    rejected. A repeated batch counts once, and a stopped job goes on where it was.
    """
    flagged = [REJECTED[name](records).select(F.lit(name).alias("topic"), F.to_date("msg_ts").alias("arrival_date"),
                                              F.col("value").isNull().alias("null_value"), "rejected") for name, records in topics.items()]
    stream = reduce(DataFrame.unionByName, flagged)
    table = BatchTable(stream.sparkSession, f"{store}/intake", "topic string, arrival_date date, records bigint, null_values bigint, rejected bigint")

    def process(records: DataFrame, epoch: int) -> None:
        table.write(records.groupBy("topic", "arrival_date").agg(
            F.count("*").alias("records"), F.count_if("null_value").alias("null_values"), F.count_if("rejected").alias("rejected")), epoch)

    run_foreach_batch(stream, process, f"{store}/_checkpoint")
    return table


def intake_report(table: BatchTable) -> DataFrame:
    """Records, null values and rejects of every topic and arrival date over all batches, with the share rejected."""
    return table.totals(*COUNTS).withColumn("reject_rate", F.col("rejected") / F.col("records"))
