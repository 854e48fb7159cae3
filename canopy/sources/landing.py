"""Parse landing files kept one physical line per row.

Landing files are ``;``-separated text with a header line. A field that
starts with ``"`` ends at the next ``"`` that is not doubled, doubled quotes
inside stand for one, and the closing quote must be followed by ``;`` or
the end of the line. An empty unquoted field is null; a quoted empty field is
an empty string. A line is accepted when it splits cleanly into exactly the
expected number of fields; other lines are quarantined with a reason, so no
bad line reaches the extract silently.

The whole parse is built from regular-expression column functions, so it
runs inside the JVM with code generation and scales with the number of lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BOM = "\ufeff"
# One field: a quoted field, an unquoted field (not starting with a quote), or empty.
FIELD = '(?:"(?:[^"]|"")*+"|[^;"][^;]*+|)'
CLEAN_LINE = f"^{FIELD}(?:;{FIELD})*+\\z"
FIELD_AFTER_SEP = f";({FIELD})"


@dataclass(frozen=True)
class LandingLayout:
    """Expected columns of the landing files, in file order."""

    columns: tuple[str, ...]
    sep: str = ";"

    @property
    def header(self) -> str:
        return self.sep.join(c.upper() for c in self.columns)


def clean_line(line: Column) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^" + BOM, ""), "\r\\z", "")


def _unquote(raw: Column) -> Column:
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return (
        F.when(raw == F.lit(""), F.lit(None).cast(StringType()))
        .when(raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(raw)
    )


def classify_lines(lines: DataFrame, layout: LandingLayout) -> DataFrame:
    """Add ``kind`` (blank, header, data, bad), ``reason``, ``fields`` and the raw field list."""
    cleaned = clean_line(F.col("line"))
    raw_fields = F.regexp_extract_all(F.concat(F.lit(";"), F.col("__clean")), F.lit(FIELD_AFTER_SEP), 1)
    n = len(layout.columns)
    staged = lines.withColumn("__clean", cleaned)
    quote_ok = F.col("__clean").rlike(CLEAN_LINE)
    staged = staged.withColumn("__quote_ok", quote_ok).withColumn(
        "__raw", F.when(F.col("__quote_ok"), raw_fields)
    )
    count = F.size(F.col("__raw"))
    kind = (
        F.when(F.col("__clean") == F.lit(""), F.lit("blank"))
        .when(F.col("__clean") == F.lit(layout.header), F.lit("header"))
        .when(F.col("__quote_ok") & (count == F.lit(n)), F.lit("data"))
        .otherwise(F.lit("bad"))
    )
    reason = F.when(kind == "bad", F.when(F.col("__quote_ok"), F.lit("field_count")).otherwise(F.lit("quote")))
    fields = F.when((kind == "bad") & F.col("__quote_ok"), count)
    return staged.withColumn("kind", kind).withColumn("reason", reason).withColumn("fields", fields.cast("int"))


def parse_lines(lines: DataFrame, layout: LandingLayout) -> tuple[DataFrame, DataFrame]:
    """Split landing lines into (accepted rows, quarantined lines).

    Accepted: ``file_name``, ``line_no`` and the layout's columns, all text.
    Quarantined: ``file_name``, ``line_no``, ``line`` as stored, ``reason``
    (``quote`` or ``field_count``) and ``fields`` (the field count, for
    ``field_count`` only). Blank and header lines are skipped.
    """
    classified = classify_lines(lines, layout)
    good = _emit_when(
        classified,
        F.col("kind") == "data",
        [F.col("file_name"), F.col("line_no"), *[_unquote(F.col("__raw")[i]).alias(c) for i, c in enumerate(layout.columns)]],
    )
    bad = _emit_when(classified, F.col("kind") == "bad", [F.col(c) for c in ("file_name", "line_no", "line", "reason", "fields")])
    return good, bad


def _emit_when(df: DataFrame, cond: Column, cols: list[Column]) -> DataFrame:
    # A filter on the parse result would be pushed below the projection and
    # parse every line twice; emitting through a generator parses it once.
    one = F.when(cond, F.array(F.struct(*cols)))
    out = df.select(F.posexplode_outer(one).alias("__pos", "__row")).where(F.col("__pos").isNotNull())
    return out.select("__row.*")


def header_report(lines: DataFrame, layout: LandingLayout) -> DataFrame:
    """One row per file: byte-order mark, header check, repeated headers, line endings and line counts."""
    c = classify_lines(lines, layout)
    first = F.col("line_no") == F.lit(1)
    as_int = lambda cond: F.sum(F.when(cond, 1).otherwise(0)).cast("int")
    return c.groupBy("file_name").agg(
        F.coalesce(F.max(F.when(first, F.col("line").startswith(BOM))), F.lit(False)).alias("has_bom"),
        F.coalesce(F.max(F.when(first, F.col("__clean") == F.lit(layout.header))), F.lit(False)).alias("header_ok"),
        as_int(~first & (F.col("kind") == "header")).alias("extra_headers"),
        as_int(F.col("line").endswith("\r")).alias("crlf_lines"),
        as_int(F.regexp_replace(F.col("line"), "\r\\z", "") == F.lit("")).alias("blank_lines"),
        as_int(F.col("kind") == "data").alias("data_lines"),
        as_int(F.col("kind") == "bad").alias("bad_lines"),
    )
