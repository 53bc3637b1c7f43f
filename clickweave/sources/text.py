"""Text, delimited and LIBSVM files."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def read_delimited(spark: SparkSession, path: str, schema: str | StructType, sep: str = ",") -> DataFrame:
    """Split on ``sep`` with no quoting, trim every field, then cast to ``schema``.

    Fields are read as text first so that blanks around numbers are trimmed
    before the cast; an unreadable number becomes NULL.
    """
    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    as_text = StructType([f.__class__(f.name, StringType(), True) for f in target.fields])
    raw = spark.read.schema(as_text).option("sep", sep).option("quote", "").option("header", "false").csv(path)
    return raw.select(*[F.trim(F.col(f.name)).try_cast(f.dataType).alias(f.name) for f in target.fields])


def write_lines(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write one text line per row, fields joined by ``sep``; a null field is empty."""
    df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]).alias("value")).write.mode(
        "overwrite").text(path)


def read_libsvm(spark: SparkSession, path: str, width: int) -> DataFrame:
    """``label`` and ``features`` of each line ``label index:value ...``, every vector ``width`` long.

    Elements that a line leaves out are 0, also at the end. Equal lines are rows of their own.
    """
    schema = "label double, features array<double>"
    if width == 0:  # no vector has an element, so there is nothing to read but labels
        return spark.read.text(path).select(F.trim("value").cast("double").alias("label"), F.array().cast("array<double>").alias("features"))
    rows = spark.read.format("libsvm").option("numFeatures", width).load(path)
    return rows.select("label", vector_to_array("features").alias("features")).to(StructType.fromDDL(schema))
