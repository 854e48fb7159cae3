"""Comparing two stored extracts, as after a migration, by digests of key ranges.

An extract is stored by ranges of the policy key's hash, beside a digest of every
policy and of every range. Equal digests end the comparison there: first ranges are
compared, then the policies of those that differ, and only then their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators.mapping import OutCol
from canopy.plans import enrollment as E
from canopy.plans.extract_jobs import EXTRACT_GROUP, rule_book, source_rows

POLICY = list(E.POLICY_KEYS)
COLUMNS = list(E.EXTRACT_COLUMNS)
RANGE = "key_range"
RANGES = 64


def _range(ranges: int) -> Column:
    return F.pmod(F.xxhash64(*POLICY, F.lit("range")), F.lit(ranges)).cast("int")


def policy_extract(spark: SparkSession, data_dir: str, ranges: int = RANGES) -> DataFrame:
    """The extract with the key of each row's policy.

    Policies are nested by parts of the key ranges, so each task holds rows of a
    few ranges and they can be stored without another shuffle.
    """
    parts = source_rows(spark, data_dir).withColumn("__part", _range(16 * ranges)).repartition("__part")
    records = E.records_per_delivery(parts, "__part", shuffle=False)
    ruled = E.apply_rules(records, E.rules_from_table(rule_book(spark, data_dir), records), EXTRACT_GROUP)
    key = [OutCol("sub_id", "policy", "subscriberID"), OutCol("corp_ent_cd", "policy", "corporationEntityCode")]
    return E.leaf_columns(ruled, key + E.EXTRACT_LAYOUT)


def _digest(row: Column) -> list[Column]:
    """The number of rows and a sum over their hashes, which doesn't depend on their order."""
    return [F.count("*").alias("n"), F.sum(F.pmod(row, F.lit((1 << 61) - 1)).cast("decimal(38,0)")).alias("digest")]


def _write(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("compression", "zstd").partitionBy(RANGE).parquet(path)


def store_extract(rows: DataFrame, path: str, ranges: int = RANGES, together: bool = False) -> None:
    """Replace ``path`` with the rows (policy key and extract columns), and the digests of their policies and ranges.

    Extracts to be compared need the same number of ``ranges``; take more for larger ones.
    ``together``: each task has rows of a few ranges already, so they aren't shuffled.
    """
    spark = rows.sparkSession
    stored = rows.select(*POLICY, *COLUMNS, _range(ranges).alias(RANGE))
    _write(stored if together else stored.hint("rebalance", RANGE), f"{path}/rows")
    # Nulls are skipped by the hash, so each value also says whether it is there.
    row = F.xxhash64(*[x for c in COLUMNS for x in (F.col(c), F.col(c).isNull())])
    policies = spark.read.schema(stored.schema).parquet(f"{path}/rows").groupBy(RANGE, *POLICY).agg(*_digest(row))
    _write(policies.hint("rebalance", RANGE), f"{path}/policies")
    found = spark.read.schema(policies.schema).parquet(f"{path}/policies").groupBy(RANGE).agg(*_digest(F.xxhash64(*POLICY, "n", "digest")))
    found.withColumn("ranges", F.lit(ranges)).write.mode("overwrite").parquet(f"{path}/ranges")


def _unequal(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ, or that only one side has."""
    both = a.select(*keys, "n", "digest", F.lit(1).alias("side")).unionByName(b.select(*keys, "n", "digest", F.lit(-1).alias("side")))
    return both.groupBy(*keys, "n", "digest").agg(F.sum("side").alias("side")).where("side <> 0").select(*keys).distinct()


def differing_ranges(spark: SparkSession, original: str, copy: str) -> list[int]:
    a, b = (spark.read.parquet(f"{path}/ranges") for path in (original, copy))
    if a.select("ranges").union(b.select("ranges")).distinct().count() > 1:
        raise ValueError("the extracts were stored with different numbers of ranges")
    return sorted(r[0] for r in _unequal(a, b, [RANGE]).collect())  # one number a range


def compare_extracts(spark: SparkSession, original: str, copy: str) -> DataFrame:
    """Policies that differ: ``rows_missing`` from the copy and ``rows_extra`` in it, repeated rows counted."""
    ranges = differing_ranges(spark, original, copy)
    text = ", ".join(f"{c} string" for c in (*POLICY, *COLUMNS))

    def part(path: str, name: str, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, {RANGE} int").parquet(f"{path}/{name}").where(F.col(RANGE).isin(ranges))

    digests = "sub_id string, corp_ent_cd string, n long, digest decimal(38,0)"
    policies = _unequal(part(original, "policies", digests), part(copy, "policies", digests), [RANGE, *POLICY])
    sides = part(original, "rows", text).withColumn("side", F.lit(1)).unionByName(part(copy, "rows", text).withColumn("side", F.lit(-1)))
    rows = sides.join(policies, [RANGE, *POLICY], "left_semi")
    counted = rows.groupBy(*POLICY, *COLUMNS).agg(F.sum("side").alias("more"))
    found = counted.groupBy(*POLICY).agg(F.sum(F.greatest("more", F.lit(0))).alias("rows_missing"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("rows_extra"))
    return found.where("rows_missing + rows_extra > 0")
