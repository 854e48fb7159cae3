"""Nesting, flattening and record-mapping jobs on the enrollment hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators.hierarchy import flatten_level
from canopy.operators.mapping import OutCol, blank_children, conform
from canopy.plans import enrollment as E
from canopy.plans.extract_jobs import source_rows


def _coverage_total(members) -> F.Column:
    return F.aggregate(members, F.lit(0), lambda acc, m: acc + F.size(m["coverages"]))


def nest_one_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member (policy key + 13 member columns) with its sorted coverage list."""
    return E.nest_members(source_rows(spark, data_dir))


def nest_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies holding members holding coverages, built with one shuffle on the policy key."""
    return E.nest_policies(source_rows(spark, data_dir))


def flatten_one_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested policies flattened one level: one row per member with its coverage count."""
    nested = E.nest_policies(source_rows(spark, data_dir))
    members = flatten_level(nested, "members", alias="member")
    return members.select(
        *E.POLICY_KEYS,
        *[F.col("member")[c].alias(c) for c in E.MEMBER_COLUMNS],
        F.size(F.col("member")["coverages"]).alias("coverage_count"),
    )


def flatten_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested policies flattened to the leaves: the 21 used columns in table order."""
    flat = E.flatten_policies(E.nest_policies(source_rows(spark, data_dir)))
    used = [c for c in E.SOURCE_COLUMNS if c in flat.columns]
    return flat.select(*used)


def policy_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per policy with its members and coverage rows, counted without nesting them."""
    members = source_rows(spark, data_dir).groupBy(*E.POLICY_KEYS, *E.MEMBER_COLUMNS).agg(F.count("*").alias("n"))
    return members.groupBy(*E.POLICY_KEYS).agg(F.sum("n").alias("coverages"), F.count("*").alias("members"))


def count_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies, members and coverages that go into the rules."""
    total = {c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("members", "coverages")}
    return policy_sizes(spark, data_dir).agg(F.count("*").alias("policies"), total["members"], total["coverages"])


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested policies per partition at the point where the rules run."""
    records = E.records_from_flat(source_rows(spark, data_dir))
    return (
        records.select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("policies"))
    )


def map_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy records: renamed keys, empty targets and trace, member and coverage counts."""
    records = E.records_from_flat(source_rows(spark, data_dir))
    return records.select(
        *[name for name, _ in E.POLICY_RECORD],
        F.size("members").alias("member_count"),
        _coverage_total(F.col("members")).alias("coverage_count"),
    )


def map_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member records, one row per member, with the policy key and coverage count."""
    records = E.records_from_flat(source_rows(spark, data_dir))
    members = flatten_level(records.select("subscriberID", "corporationEntityCode", "members"), "members", alias="m")
    return members.select(
        "subscriberID",
        "corporationEntityCode",
        *[F.col("m")[name].alias(name) for name, _ in E.MEMBER_RECORD],
        F.size(F.col("m")["coverages"]).alias("coverage_count"),
    )


GRANDCHILD_LAYOUT = [OutCol("subscriberID", "policy", "subscriberID"), OutCol("memberNumber", "member", "memberNumber")] + [
    OutCol(name, "coverage", name) for name, _ in E.COVERAGE_RECORD
]


def map_grandchildren(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage records, one row per coverage, with subscriber and member number."""
    records = E.records_from_flat(source_rows(spark, data_dir))
    return E.leaf_columns(records, GRANDCHILD_LAYOUT)


PLACEHOLDER_LAYOUT = [
    OutCol("subscriberID", "policy", "subscriberID"),
    OutCol("memberNumber", "member", "memberNumber"),
    OutCol("grpID", "coverage", "grpID"),
    OutCol("providers", "coverage", "providers"),
]


def map_placeholder_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coverage with its own placeholder list of one all-null provider."""
    records = E.records_from_flat(source_rows(spark, data_dir), providers=True)
    return E.leaf_columns(records, PLACEHOLDER_LAYOUT)


def map_blank_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: its coverage list replaced by as many blank providers."""
    nested = E.nest_policies(source_rows(spark, data_dir))
    members = flatten_level(nested, "members", alias="m")
    return members.select(
        F.col("sub_id").alias("subscriberID"),
        F.col("corp_ent_cd").alias("corporationEntityCode"),
        F.col("m")["mbr_nbr"].alias("memberNumber"),
        F.size(F.col("m")["coverages"]).alias("coverage_count"),
        blank_children(F.col("m")["coverages"], E.PROVIDER_FIELDS).alias("blanks"),
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records imposed on the declared record schema: fields reordered and
    widened as declared, and declared fields the data lacks (the coverages'
    provider lists) added as nulls, inside the nested lists too."""
    records = E.records_from_flat(source_rows(spark, data_dir))
    return conform(records, E.record_schema(providers=True))


def sink_json_snapshot(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the nested records that go into the rules as JSON lines (nulls kept) and read them back."""
    from canopy.session import work_dir
    from canopy.sinks import write_json

    path = output_dir or work_dir(spark, "records-json")
    write_json(E.records_from_flat(source_rows(spark, data_dir), providers=True), path)
    return spark.read.schema(E.record_schema(providers=True)).json(path)
