"""Employment figures: load a comma-separated file, store it, list it by employment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweave.sources.sinks import TableSink

EMPLOYMENT_SCHEMA = "province string, company string, employ int, industry string, unemployment int"


def load_and_rank(spark: SparkSession, path: str, sink: TableSink, table: str = "employment", rejects: str | None = None) -> DataFrame:
    """Read the file (no quoting, fields trimmed), replace the stored table, and order by employment.

    Lines without exactly five fields or with an unreadable count are left out
    and written to the folder ``rejects``, if given. Repeated lines stay repeated.
    """
    fields = F.transform(F.split("value", ",", -1), lambda field: F.trim(field))
    target = StructType.fromDDL(EMPLOYMENT_SCHEMA)
    columns = [F.get("_f", F.lit(i)).try_cast(f.dataType).alias(f.name) for i, f in enumerate(target)]
    rows = spark.read.text(path).withColumn("_f", fields).select("value", F.size("_f").alias("_n"), *columns)
    usable = (F.col("_n") == len(target)) & F.col("employ").isNotNull() & F.col("unemployment").isNotNull()
    sink.overwrite(table, rows.where(usable).select(*target.names))
    if rejects:
        rows.where(~usable).select("value").write.mode("overwrite").text(rejects)
    return sink.read(table).orderBy(F.col("employ").desc(), "province", "company")
