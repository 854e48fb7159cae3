"""Coverage periods: continuous coverage of each member, and covered members by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.scalar import valid_date
from canopy.operators.periods import continuous_spans, covered_counts, overlaps
from canopy.plans import enrollment as E
from canopy.plans.extract_jobs import source_rows

MEMBER = [*E.POLICY_KEYS, "mbr_nbr"]
COMPONENT = [*MEMBER, "plcy_fam_compnt_cd"]

#: First and last month of the member counts.
FIRST_MONTH, LAST_MONTH = (2015, 1), (2026, 6)


def _start() -> Column:
    return valid_date(F.col("covrg_eff_dt"))


def _end() -> Column:
    """Last covered day; a missing end is open."""
    return valid_date(F.coalesce("covrg_end_dt", F.lit(E.OPEN_END)))


def is_usable() -> Column:
    """True for a row with a member number and a period of valid dates in the right order."""
    return F.coalesce(F.col("mbr_nbr").isNotNull() & (_start() <= _end()), F.lit(False))


def covered_days(rows: DataFrame, *keep: str) -> DataFrame:
    """The usable periods of enrollment rows as day numbers ``first`` and ``last``, with the member, component and ``keep``."""
    return rows.where(is_usable()).select(*keep, *COMPONENT, F.unix_date(_start()).alias("first"), F.unix_date(_end()).alias("last"))


def member_coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous coverage of each member and component, with the days without coverage before each span."""
    days = covered_days(source_rows(spark, data_dir))
    spans = continuous_spans(days, COMPONENT, "first", "last")
    before = F.lag("last").over(Window.partitionBy(*COMPONENT).orderBy("first"))
    return spans.select(
        *COMPONENT,
        F.date_from_unix_date("first").alias("span_start"),
        F.date_from_unix_date("last").alias("span_end"),
        "periods",
        (F.col("first") - before - 1).alias("gap_days"),
    )


def unusable_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment rows that say no coverage period: no member number, a bad date, or an end before the start."""
    return source_rows(spark, data_dir).where(~is_usable())


def write_member_coverage_spans(spark: SparkSession, data_dir: str, output_dir: str, unusable_dir: str) -> None:
    """Write the spans and, separately, the rows that could not be used for them."""
    member_coverage_spans(spark, data_dir).write.mode("overwrite").parquet(output_dir)
    unusable_periods(spark, data_dir).write.mode("overwrite").parquet(unusable_dir)


def member_months(spark: SparkSession, data_dir: str, first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH) -> DataFrame:
    """Members covered on at least one day of each month, by employer group.

    Each member's months in a group are joined first, so that a member counts
    once however many rows say so, and no row is repeated for every month.
    """

    def month(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day) - 1

    since, until = (F.lit(y * 12 + m - 1) for y, m in (first, last))
    rows = source_rows(spark, data_dir).where(is_usable())
    months = rows.select("grp_nbr", *MEMBER, F.greatest(month(_start()), since).alias("first"), F.least(month(_end()), until).alias("last"))
    spans = continuous_spans(months.where("first <= last"), ["grp_nbr", *MEMBER], "first", "last")
    counts = covered_counts(spans, ["grp_nbr"], "first", "last", "unit", "members")
    day = F.make_date(F.floor(F.col("unit") / 12).cast("int"), F.col("unit") % 12 + 1, F.lit(1))
    return counts.select(day.alias("month"), "grp_nbr", "members")


def dual_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which several employer groups cover one member for the same component, so that a benefit could be paid twice."""
    days = covered_days(source_rows(spark, data_dir).where("grp_nbr IS NOT NULL"), "grp_nbr")
    return overlaps(days, COMPONENT, "grp_nbr", "first", "last").select(
        *COMPONENT,
        F.date_from_unix_date("first").alias("overlap_start"),
        F.date_from_unix_date("last").alias("overlap_end"),
        F.col("members").alias("groups"),
        (F.col("last") - F.col("first") + 1).alias("days"),
    )
