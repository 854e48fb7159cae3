"""Profiles of the enrollment rows: nulls, dates, conflicts, duplicates, sizes and skew.

These run before the rules to show where rules will fail and how the data
will spread over tasks. Every aggregation is split so that hot keys (one
employer group holds a tenth of all rows; a single repeated row can be
frequent) are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from canopy.functions.scalar import is_blank, is_valid_date, valid_date
from canopy.operators.quality import distinct_difference, first_keys, nth_key, rows_of_keys, sample_keys
from canopy.plans import enrollment as E
from canopy.plans.extract_jobs import source_rows
from canopy.plans.hierarchy_jobs import policy_sizes
from canopy.session import read_table

ADDRESS = list(E.ADDRESS_COLUMNS)
POLICY = list(E.POLICY_KEYS)
# Position (in key order) of the policy inspected when narrowing down a malformed record.
NARROW_DOWN_N = 2732
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: rows, nulls, blanks and exact distinct non-null values.

    The table is unpivoted to (column, value) pairs and counted per pair, so
    repeated values collapse map-side; no per-column distinct aggregate
    multiplies the rows.
    """
    flat = source_rows(spark, data_dir)
    pairs = flat.unpivot([], list(E.SOURCE_COLUMNS), "column_name", "value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # One empty entry a column, so that an empty table is profiled too.
    every = spark.createDataFrame([(c, None, 0) for c in E.SOURCE_COLUMNS], "column_name string, value string, n long")
    per_value = per_value.unionByName(every)
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast(LongType()).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast(LongType()).alias("nulls"),
        F.coalesce(F.sum(F.when(is_blank(F.col("value")), F.col("n"))), F.lit(0)).cast(LongType()).alias("blanks"),
        F.count("value").cast(LongType()).alias("distinct_values"),
    )


def invalid_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date column: non-null, invalid and open-end values; ends before starts."""
    flat = source_rows(spark, data_dir)
    aggs = []
    for c in E.DATE_COLUMNS:
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"{c}__non_null"),
            F.sum(F.when(v.isNotNull() & ~is_valid_date(v), 1).otherwise(0)).alias(f"{c}__invalid"),
            F.sum(F.when(v == F.lit(E.OPEN_END), 1).otherwise(0)).alias(f"{c}__sentinel"),
        ]
    eff, end = F.col("covrg_eff_dt"), F.col("covrg_end_dt")
    before = valid_date(end) < valid_date(eff)
    aggs.append(F.sum(F.when(before, 1).otherwise(0)).alias("end_before_start"))
    totals = flat.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__non_null").cast(LongType()).alias("non_null"),
            F.coalesce(F.col(f"{c}__invalid"), F.lit(0)).cast(LongType()).alias("invalid"),
            F.coalesce(F.col(f"{c}__sentinel"), F.lit(0)).cast(LongType()).alias("sentinel"),
            (F.coalesce(F.col("end_before_start"), F.lit(0)) if c == "covrg_end_dt" else F.lit(None)).cast(LongType()).alias("end_before_start"),
        )
        for c in E.DATE_COLUMNS
    ]
    return totals.select(F.inline(F.array(*rows)))


def member_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member numbers that split into several members because their rows disagree."""
    flat = source_rows(spark, data_dir).where(F.col("mbr_nbr").isNotNull())
    versions = flat.groupBy(*POLICY, *E.MEMBER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_member = versions.groupBy(*POLICY, "mbr_nbr").agg(
        F.count(F.lit(1)).cast(IntegerType()).alias("versions"),
        F.sum("n").cast(LongType()).alias("rows"),
        F.size(F.collect_set(F.struct(*ADDRESS))).cast(IntegerType()).alias("addresses"),
    )
    return per_member.where(F.col("versions") > 1)


def duplicate_coverage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that occur more than once, with their number of copies."""
    flat = source_rows(spark, data_dir)
    counted = flat.groupBy(*E.SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def policy_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers that hold policies under more than one corporate entity."""
    flat = source_rows(spark, data_dir)
    per_key = flat.groupBy("sub_id", "corp_ent_cd").agg(F.count(F.lit(1)).alias("n"))
    per_sub = per_key.groupBy("sub_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").cast(LongType()).alias("rows"),
        F.sort_array(F.collect_list(F.struct("corp_ent_cd"))).alias("e"),
    )
    return per_sub.where(F.col("k") >= 2).select("sub_id", F.transform("e", lambda s: s["corp_ent_cd"]).alias("entities"), "rows")


def entity_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many policies have each size, and their largest member count."""
    sizes = policy_sizes(spark, data_dir)
    return sizes.groupBy(F.col("coverages").cast(IntegerType()).alias("coverages")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("policies"), F.max("members").cast(IntegerType()).alias("max_members")
    )


def largest_entities(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The largest policies by coverage rows (a top-n, not a full sort)."""
    sizes = policy_sizes(spark, data_dir)
    order = [F.col("coverages").desc(), F.col("sub_id").asc(), F.col("corp_ent_cd").asc()]
    best = sizes.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast(IntegerType()).alias("rank"),
        "sub_id",
        "corp_ent_cd",
        F.col("coverages").cast(LongType()).alias("coverages"),
        F.col("members").cast(IntegerType()).alias("members"),
    )


def group_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and policies per employer group, and each group's share of all rows."""
    flat = source_rows(spark, data_dir)
    per_policy = flat.groupBy("grp_nbr", *POLICY).agg(F.count(F.lit(1)).alias("n"))
    per_group = per_policy.groupBy("grp_nbr").agg(
        F.sum("n").cast(LongType()).alias("coverages"), F.count(F.lit(1)).cast(LongType()).alias("policies")
    )
    # The table's row count as a scalar subquery: computed once, then a constant.
    total = flat.agg(F.count(F.lit(1))).scalar()
    return per_group.select("grp_nbr", "coverages", "policies", (F.col("coverages") / total).alias("share"))


def approx_members_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and approximate distinct members per non-null employer group (HyperLogLog++)."""
    flat = source_rows(spark, data_dir).where(F.col("grp_nbr").isNotNull())
    return flat.groupBy("grp_nbr").agg(
        F.count(F.lit(1)).cast(LongType()).alias("coverages"),
        F.approx_count_distinct("mbr_nbr", rsd=0.01).cast(LongType()).alias("members_approx"),
    )


def entity_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy count, approximate size quantiles and the largest size."""
    sizes = source_rows(spark, data_dir).groupBy(*POLICY).agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], 10000)
    return sizes.agg(F.count(F.lit(1)).cast(LongType()).alias("policies"), q.alias("q"), F.max("n").cast(IntegerType()).alias("max_coverages")).select(
        "policies",
        F.col("q")[0].cast(IntegerType()).alias("p50"),
        F.col("q")[1].cast(IntegerType()).alias("p90"),
        F.col("q")[2].cast(IntegerType()).alias("p99"),
        "max_coverages",
    )


def sample_policies(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible sample of whole policies, each chosen with probability ``fraction``."""
    return sample_keys(source_rows(spark, data_dir), POLICY, fraction, seed)


def limit_rows(spark: SparkSession, data_dir: str, n: int = NARROW_DOWN_N) -> DataFrame:
    """The first n policies by (sub_id, corp_ent_cd), with position and coverage rows."""
    first = first_keys(source_rows(spark, data_dir), POLICY, n, [F.count(F.lit(1)).cast(LongType()).alias("coverages")])
    return first.select("sub_id", "corp_ent_cd", F.col("position").cast(IntegerType()).alias("position"), "coverages")


def isolate_record(spark: SparkSession, data_dir: str, n: int = NARROW_DOWN_N) -> DataFrame:
    """Every row of the n-th policy in key order: zero rows when there are fewer policies."""
    flat = source_rows(spark, data_dir)
    return rows_of_keys(flat, nth_key(flat, POLICY, n), POLICY)


def except_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct current rows that no delivery repeats on all 24 columns."""
    current = source_rows(spark, data_dir)
    delivered = E.conform_source(read_table(spark, data_dir, "enrollment_deliveries"))
    return distinct_difference(current, delivered)
