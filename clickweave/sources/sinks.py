"""Result sinks: named tables in a Parquet folder or a JDBC database.

Batch reports append their rows (each carrying the task id); loads can
replace a table. A JDBC sink writes through Spark's JDBC writer, one
connection per task and batched inserts, so nothing passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


class TableSink:
    def __init__(self, spark: SparkSession, location: str, kind: str = "parquet", properties: dict | None = None):
        if kind not in ("parquet", "jdbc"):
            raise ValueError(kind)
        self.spark = spark
        self.location = location.rstrip("/") if kind == "parquet" else location
        self.kind = kind
        self.properties = dict(properties or {})

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def write(self, name: str, df: DataFrame, mode: str = "append") -> None:
        if self.kind == "parquet":
            df.write.mode(mode).parquet(self._path(name))
        else:
            props = dict(self.properties)
            props.setdefault("batchsize", "1000")
            # databases have no arrays: their elements are written as text, joined by commas
            df = df.select(*[F.array_join(F.col(f.name).cast("array<string>"), ",").alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
                             for f in df.schema.fields])
            df.write.mode(mode).jdbc(self.location, name, properties=props)

    def append(self, name: str, df: DataFrame) -> None:
        self.write(name, df, "append")

    def overwrite(self, name: str, df: DataFrame) -> None:
        self.write(name, df, "overwrite")

    def read(self, name: str) -> DataFrame:
        if self.kind == "parquet":
            return self.spark.read.parquet(self._path(name))
        return self.spark.read.jdbc(self.location, name, properties=self.properties)


def read_key_ranges(database: TableSink, table: str, key: str, lower: int = 0, upper: int = 1000, parts: int = 4) -> DataFrame:
    """All rows of a database table, read by ``parts`` tasks at once.

    The bounds only divide the work: the first range also takes the rows below
    ``lower`` and those without a key, the last one all from ``upper`` on.
    """
    return database.spark.read.jdbc(database.location, table, column=key, lowerBound=lower, upperBound=upper, numPartitions=parts,
                                    properties={"fetchsize": "1000", **database.properties})


def extract_table(database: TableSink, table: str, key: str, lines: str, copy: str, lower: int = 0, upper: int = 1000,
                  parts: int = 4) -> DataFrame:
    """Save a database table as text, one JSON object a line, and overwrite its copy in the database; returns the copy.

    Nulls are left out of a line, so they differ from empty texts. The copy is
    written from the saved lines, and the table is read only once.
    """
    rows = read_key_ranges(database, table, key, lower, upper, parts)
    rows.write.mode("overwrite").json(lines)
    database.overwrite(copy, database.spark.read.schema(rows.schema).json(lines))
    return database.read(copy)
