"""Rule jobs: fixed and table-driven rule sets, passes, traces, failures and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from canopy.operators.mapping import OutCol
from canopy.operators.rules import order_rules
from canopy.plans import enrollment as E
from canopy.plans.example_rules import END_DATE_RULES, FAMILY_RULES, STATE_FROM_CHILDREN_RULES
from canopy.plans.extract_jobs import EXTRACT_GROUP, rule_book, ruled_records, source_rows


def _p(field: str, name: str | None = None) -> OutCol:
    return OutCol(name or field, "policy", field)


def _m(field: str, name: str | None = None) -> OutCol:
    return OutCol(name or field, "member", field)


def _c(field: str, name: str | None = None) -> OutCol:
    return OutCol(name or field, "coverage", field)


def _policy_total(col: str = "members"):
    """Firings recorded on a policy and all of its members and coverages."""
    return F.size("rulesTriggered") + F.aggregate(
        F.col(col),
        F.lit(0),
        lambda acc, m: acc + F.size(m["rulesTriggered"]) + F.aggregate(m["coverages"], F.lit(0), lambda a, c: a + F.size(c["rulesTriggered"])),
    )


def _coverage_count(col: str = "members"):
    return F.aggregate(F.col(col), F.lit(0), lambda acc, m: acc + F.size(m["coverages"]))


def rules_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed end-date rules on every policy in isolation; one row per coverage."""
    records = E.records_from_flat(source_rows(spark, data_dir))
    ruled = E.apply_rules(records, END_DATE_RULES, group=None)
    layout = [
        _p("subscriberID", "sub_id"),
        _p("corporationEntityCode", "corp_ent_cd"),
        _m("memberNumber", "mbr_nbr"),
        _c("coverageEndDateSource", "covrg_end_dt"),
        _c("coverageEndDateTarget"),
        OutCol("fired", "coverage", "rulesTriggered", join_list=True),
    ]
    return E.leaf_columns(ruled, layout)


def rules_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member and coverage rules with ancestors in scope; one row per coverage."""
    records = E.records_from_flat(source_rows(spark, data_dir))
    ruled = E.apply_rules(records, FAMILY_RULES, group=None)
    layout = [
        _p("subscriberID", "sub_id"),
        _p("corporationEntityCode", "corp_ent_cd"),
        _m("memberNumber", "mbr_nbr"),
        _m("relationshipCodeSource", "relshp_cd"),
        _c("policyFamilyComponentCode", "plcy_fam_compnt_cd"),
        _m("relationshipCodeTarget"),
        _c("coverageCode"),
    ]
    return E.leaf_columns(ruled, layout)


def rules_over_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """A policy field decided from its descendants; one row per policy."""
    records = E.records_from_flat(source_rows(spark, data_dir))
    ruled = E.apply_rules(records, STATE_FROM_CHILDREN_RULES, group=None)
    open_count = F.aggregate(
        F.col("members"),
        F.lit(0),
        lambda acc, m: acc + F.size(F.filter(m["coverages"], lambda c: c["coverageEndDateSource"].isNull())),
    )
    return ruled.select(
        F.col("subscriberID").alias("sub_id"),
        F.col("corporationEntityCode").alias("corp_ent_cd"),
        open_count.cast(LongType()).alias("open_coverages"),
        F.array_contains("rulesTriggered", "P_STATE").alias("fired"),
        "grpState",
    )


def rules_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only rule group ``other`` runs; one row per policy with its firings."""
    ruled = ruled_records(source_rows(spark, data_dir), rule_book(spark, data_dir), group="other")
    return ruled.select(
        F.col("subscriberID").alias("sub_id"),
        F.col("corporationEntityCode").alias("corp_ent_cd"),
        "grpState",
        "memberID",
        "memberGID",
        _policy_total().alias("rules_fired"),
    )


def rules_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule passes repeated until a pass fires nothing; one row per coverage."""
    ruled = ruled_records(source_rows(spark, data_dir), rule_book(spark, data_dir), passes=None)
    layout = [
        _p("subscriberID", "sub_id"),
        _p("corporationEntityCode", "corp_ent_cd"),
        _m("memberNumber", "mbr_nbr"),
        _c("paidThruDate", "pd_thru_dt"),
        _c("payThruDate"),
        _c("pendThruDate"),
        _p("ruleError"),
        _p("firingPasses", "firing_passes"),
    ]
    return E.leaf_columns(ruled, layout)


def rules_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the rules that fired on each row's policy, member and coverage, in order."""
    ruled = ruled_records(source_rows(spark, data_dir), rule_book(spark, data_dir))
    layout = [
        _p("subscriberID", "sub_id"),
        _p("corporationEntityCode", "corp_ent_cd"),
        _m("memberNumber", "mbr_nbr"),
        _c("coverageEffectiveDate", "covrg_eff_dt"),
        _p("rulesTriggered", "policy_trace"),
        _m("rulesTriggered", "member_trace"),
        _c("rulesTriggered", "coverage_trace"),
    ]
    return E.leaf_columns(ruled, layout)


def rules_error_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy: the failed rule, coverages, and how many payThruDate / maritalStatus were set."""
    ruled = ruled_records(source_rows(spark, data_dir), rule_book(spark, data_dir))
    pay_set = F.aggregate(
        F.col("members"), F.lit(0), lambda acc, m: acc + F.size(F.filter(m["coverages"], lambda c: c["payThruDate"].isNotNull()))
    )
    marital_set = F.size(F.filter("members", lambda m: m["maritalStatus"].isNotNull()))
    return ruled.select(
        F.col("subscriberID").alias("sub_id"),
        F.col("corporationEntityCode").alias("corp_ent_cd"),
        "ruleError",
        _coverage_count().cast(LongType()).alias("coverages"),
        pay_set.cast(LongType()).alias("pay_set"),
        marital_set.cast(LongType()).alias("marital_set"),
    )


TARGET_LAYOUT = [
    _p("subscriberID", "sub_id"),
    _p("corporationEntityCode", "corp_ent_cd"),
    _m("memberNumber", "mbr_nbr"),
    _p("memberID"),
    _p("memberGID"),
    _p("grpState"),
    _m("middleInitial"),
    _m("relationshipCodeTarget"),
    _m("maritalStatus"),
    _c("coverageCode"),
    _c("subGroup"),
    _c("coverageEndDateTarget"),
    _c("payThruDate"),
    _c("pendThruDate"),
    _p("ruleError"),
]


def rules_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules read from the rule table at run time; target fields per coverage row."""
    ruled = ruled_records(source_rows(spark, data_dir), rule_book(spark, data_dir))
    return E.leaf_columns(ruled, TARGET_LAYOUT)


def firing_events() -> F.Column:
    """Per entity, one struct per firing: level, rule and the coverage's grp_nbr (null above coverages)."""
    none = F.lit(None).cast(StringType())

    def events(trace, level: str, grp) -> F.Column:
        return F.transform(trace, lambda r: F.struct(F.lit(level).alias("level"), r.alias("rule"), grp.alias("grp")))

    return F.concat(
        events(F.col("rulesTriggered"), "policy", none),
        F.flatten(
            F.transform(
                "members",
                lambda m: F.concat(
                    events(m["rulesTriggered"], "member", none),
                    F.flatten(F.transform(m["coverages"], lambda c: events(c["rulesTriggered"], "coverage", c["grpID"]))),
                ),
            )
        ),
    )


def all_firings(ruled: DataFrame, with_key: str | None = None) -> DataFrame:
    """One row per firing: level, rule_name and the coverage's grp_nbr (null above coverages).

    ``with_key`` names a root column to carry along.
    """
    keep = [with_key] if with_key else []
    out = ruled.select(*keep, F.explode(firing_events()).alias("f"))
    return out.select(*keep, "f.level", F.col("f.rule").alias("rule_name"), F.col("f.grp").alias("grp_nbr"))


REPORT_SCHEMA = StructType(
    [StructField("rule_name", StringType()), StructField("level", StringType()), StructField("position", IntegerType())]
)


def rule_report(spark: SparkSession, ruled: DataFrame, rules) -> DataFrame:
    """Firings and failures per rule, including rules that never fired.

    Firings count nodes (two identical coverage rows are two coverages);
    failures count the nodes where the rule's required date check failed;
    policies_failed counts the policies it gave an error. Firings and the
    entity's failure become one stream of events, summed in one aggregation
    that combines map-side, so the rules are evaluated once.
    """
    fired = F.transform(
        firing_events(),
        lambda e: F.struct(e["rule"].alias("rule_name"), F.lit(1).alias("f"), F.lit(0).alias("x"), F.lit(0).alias("p")),
    )
    failed = F.when(
        F.col("ruleError").isNotNull(),
        F.array(F.struct(F.col("ruleError").alias("rule_name"), F.lit(0).alias("f"), F.col("ruleFailures").alias("x"), F.lit(1).alias("p"))),
    ).otherwise(F.array().cast("array<struct<rule_name:string,f:int,x:int,p:int>>"))
    events = ruled.select(F.inline(F.concat(fired, failed)))
    totals = events.groupBy("rule_name").agg(
        F.sum("f").alias("firings"), F.sum("x").alias("failures"), F.sum("p").alias("policies_failed")
    )
    catalog = spark.createDataFrame([(r.name, r.level, i) for i, r in enumerate(rules)], REPORT_SCHEMA)
    # The catalog holds one row per rule of a fixed rule table: a bounded broadcast.
    out = F.broadcast(catalog).join(totals, "rule_name", "left")
    return out.select(
        "rule_name",
        "level",
        F.coalesce("firings", F.lit(0)).cast(LongType()).alias("firings"),
        F.coalesce("failures", F.lit(0)).cast(LongType()).alias("failures"),
        F.coalesce("policies_failed", F.lit(0)).cast(LongType()).alias("policies_failed"),
    )


def rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run report: firings, failures and failed policies per enabled rule of group extract."""
    flat = source_rows(spark, data_dir)
    records = E.records_from_flat(flat)
    rules = order_rules(E.rules_from_table(rule_book(spark, data_dir), records), EXTRACT_GROUP)
    ruled = E.apply_rules(records, rules, EXTRACT_GROUP)
    return rule_report(spark, ruled, rules)


def rule_firings_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage-level firings per employer group and rule (partial aggregation absorbs the hot group)."""
    ruled = ruled_records(source_rows(spark, data_dir), rule_book(spark, data_dir))
    fired = all_firings(ruled).where(F.col("level") == "coverage")
    return fired.groupBy("grp_nbr", "rule_name").agg(F.count(F.lit(1)).alias("firings"))


def _python_rule_pass(spark: SparkSession, data_dir: str, with_index: bool) -> DataFrame:
    from canopy.operators.entities import map_entities as run_per_entity
    from canopy.operators.rule_function import rule_pass
    from canopy.operators.rules import load_rule_table

    records = E.ENGINE.prepare(E.records_from_flat(source_rows(spark, data_dir)))
    E.rules_from_table(rule_book(spark, data_dir), records)  # rejects unknown fields before any row runs
    rows = sorted(
        (r for r in load_rule_table(rule_book(spark, data_dir)) if r.enabled and r.rule_group == EXTRACT_GROUP),
        key=lambda r: (-r.priority, r.rule_name),
    )
    model = E.RULE_MODEL

    if with_index:
        def fn(entity: dict, index: int) -> dict:
            return rule_pass(entity, rows, model)
    else:
        def fn(entity: dict) -> dict:
            return rule_pass(entity, rows, model)

    return run_per_entity(records, fn, error_field=model.error, with_index=with_index)


def map_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule pass as a Python function over whole policies; same rows as rules_from_table."""
    return E.leaf_columns(_python_rule_pass(spark, data_dir, with_index=False), TARGET_LAYOUT)


def map_entities_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same function, also told its partition index; one row per policy."""
    ruled = _python_rule_pass(spark, data_dir, with_index=True)
    return ruled.select(
        F.col("subscriberID").alias("sub_id"),
        F.col("corporationEntityCode").alias("corp_ent_cd"),
        "partition_index",
        _coverage_count().cast(LongType()).alias("coverages"),
        "ruleError",
    )
