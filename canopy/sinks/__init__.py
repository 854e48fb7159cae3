"""Sinks: delimited files, text lines, JSON and catalog tables.

Every sink replaces its target, so a rerun after a stop never appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# The reader maps an empty unquoted field to its null marker and a quoted empty
# field to "". Spark turns a value equal to the marker into null, so the marker
# must differ from "" for quoted empty strings to come back as empty strings.
NULL_MARK = "\u0000"


def write_delimited(df: DataFrame, path: str, sep: str = ";", header: bool = True, trim: bool = False) -> None:
    """Write a folder of delimited part files, one header line each, replacing the folder.

    Values holding the separator or a quote are quoted with inner quotes
    doubled; null is an empty unquoted field and an empty string a quoted empty
    field. Leading and trailing spaces are kept unless ``trim``.
    """
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", trim)
        .option("ignoreTrailingWhiteSpace", trim)
        .csv(path)
    )


def read_delimited_back(spark: SparkSession, path: str, schema: StructType, sep: str = ";") -> DataFrame:
    """Read files written by ``write_delimited`` with a declared text schema.

    The header line must name the schema's columns in order.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_MARK)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def text_lines(df: DataFrame) -> DataFrame:
    """One ``[a,b,null]`` line per row: values joined by ',', null written as null."""
    parts = [F.coalesce(F.col(c).cast(StringType()), F.lit("null")) for c in df.columns]
    return df.select(F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]")).alias("value"))


def write_text(df: DataFrame, path: str) -> None:
    """Write each row as one bracketed text line, replacing the folder."""
    text_lines(df).write.mode("overwrite").text(path)


def write_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write gzipped JSON lines keeping null fields; ``single_file`` only for small snapshots.

    Every line repeats all field names, so the files take a small part of their plain size.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("ignoreNullFields", False).option("compression", "gzip").json(path)


def write_table(df: DataFrame, name: str) -> None:
    """Overwrite a catalog table: a rerun replaces its rows, never appends."""
    df.write.mode("overwrite").saveAsTable(name)
