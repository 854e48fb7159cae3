"""Delimited text files with a header line, read with a declared or inferred schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The reader maps an empty unquoted field to its null marker and a quoted empty
# field to "". Spark turns a value equal to the marker into null, so the marker
# must differ from "" for quoted empty strings to come back as empty strings.
NULL_MARK = "\u0000"


def read_delimited(spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ";") -> DataFrame:
    """Read ``sep``-separated files with one header line each.

    With a declared schema every value comes back exactly as written: spaces
    and leading zeros kept, an empty unquoted field as null and a quoted empty
    field as an empty string. Without one, the reader infers column types.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_MARK)
        .option("emptyValue", "")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
