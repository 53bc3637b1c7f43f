"""Tables that a streaming job writes micro-batch by micro-batch.

Each micro-batch has a folder of its own, and a batch that runs again
overwrites it. With the offsets in the stream's checkpoint, a stop, a restart or
a repeated batch so leaves every row once. Running totals are a grouping over
the batches' rows, and the latest state of a group is that of its last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark, self.path = spark, path
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        # an empty first batch, so that the table can be read at once
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(f"{path}/epoch=-1")

    def write(self, rows: DataFrame, epoch: int) -> None:
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/epoch={epoch}")

    def read(self, before: int | None = None) -> DataFrame:
        """The rows and the ``epoch`` of their batch, optionally of the batches before one only."""
        rows = self.spark.read.schema(StructType(self.schema.fields).add("epoch", "long")).parquet(self.path)
        return rows if before is None else rows.where(F.col("epoch") < before)

    def rows(self, before: int | None = None) -> DataFrame:
        return self.read(before).select(*self.schema.names)

    def totals(self, *sums: str, before: int | None = None) -> DataFrame:
        """One row per value of the other columns, with the columns ``sums`` added up."""
        keys = [c for c in self.schema.names if c not in sums]
        added = self.read(before).groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])
        return added.select(*self.schema.names)

    def latest(self, *group: str, before: int | None = None) -> DataFrame:
        """For each group, the rows of the last batch that wrote any."""
        last = F.max("epoch").over(Window.partitionBy(*group))
        return self.read(before).withColumn("_last", last).where("epoch = _last").select(*self.schema.names)
