"""Health-plan enrollment: the domain configuration of the generic operators.

A policy (``sub_id``, ``corp_ent_cd``) holds members, and a member holds
coverages. The flat enrollment table has one row per member coverage; member
and policy fields repeat on every row. A member is one distinct combination of
the policy key and the 13 member columns (nulls equal, values byte-exact), so
a member whose rows disagree, for example after a move, becomes two members.

The extract keeps every input row: repeated rows become repeated coverages,
and a row with all coverage fields null is still a coverage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from canopy.operators.hierarchy import Hierarchy, Level, flatten, nest
from canopy.operators.mapping import LevelRecord, Null, OutCol, RecordSpec, Trace, leaf_array, map_records, placeholder_children, project_leaves
from canopy.operators.rules import Rule, RuleEngine, RuleModel, compile_rule_table, load_rule_table

# The 24 columns of the flat enrollment table, in table order.
SOURCE_COLUMNS = (
    "grp_nbr", "sub_id", "plcy_fam_compnt_cd", "mbr_nbr", "lst_nm", "fst_nm", "mid_nm", "dob",
    "relshp_cd", "gndr_cd", "covrg_eff_dt", "covrg_end_dt", "pd_thru_dt", "postl_addr_ln_1_nm",
    "postl_addr_ln_2_nm", "cty_nm", "st_cd", "zip_cd", "hom_phn_nbr", "sect_nbr", "corp_ent_cd",
    "src_sys_nm", "qlfy_hlth_pln_id", "lob_cd",
)
SOURCE_SCHEMA = StructType([StructField(c, StringType(), True) for c in SOURCE_COLUMNS])

POLICY_KEYS = ("sub_id", "corp_ent_cd")
MEMBER_COLUMNS = (
    "mbr_nbr", "lst_nm", "fst_nm", "mid_nm", "dob", "relshp_cd", "gndr_cd", "postl_addr_ln_1_nm",
    "postl_addr_ln_2_nm", "cty_nm", "st_cd", "zip_cd", "hom_phn_nbr",
)
COVERAGE_COLUMNS = ("grp_nbr", "plcy_fam_compnt_cd", "covrg_eff_dt", "covrg_end_dt", "pd_thru_dt", "sect_nbr")
ADDRESS_COLUMNS = ("postl_addr_ln_1_nm", "postl_addr_ln_2_nm", "cty_nm", "st_cd", "zip_cd")
DATE_COLUMNS = ("dob", "covrg_eff_dt", "covrg_end_dt", "pd_thru_dt")
OPEN_END = "9999-12-31"

HIERARCHY = Hierarchy(
    (
        Level("policy", POLICY_KEYS, "members"),
        Level("member", MEMBER_COLUMNS, "coverages"),
        Level("coverage", COVERAGE_COLUMNS, None),
    )
)

PROVIDER_FIELDS = [f"provider{i}" for i in range(1, 9)]

# Record fields per level, in record order, with their sources.
POLICY_RECORD = (
    ("subscriberID", "sub_id"),
    ("corporationEntityCode", "corp_ent_cd"),
    ("memberID", Null()),
    ("memberGID", Null()),
    ("grpState", Null()),
    ("rulesTriggered", Trace()),
)
MEMBER_RECORD = (
    ("memberNumber", "mbr_nbr"),
    ("memberNumberTarget", "mbr_nbr"),
    ("lastName", "lst_nm"),
    ("firstName", "fst_nm"),
    ("middleName", "mid_nm"),
    ("middleInitial", Null()),
    ("birthDate", "dob"),
    ("relationshipCodeSource", "relshp_cd"),
    ("relationshipCodeTarget", Null()),
    ("gender", "gndr_cd"),
    ("maritalStatus", Null()),
    ("socialSecurityNumber", Null()),
    ("homePhoneNumber", "hom_phn_nbr"),
    ("workPhoneNumber", Null()),
    ("homeAddress1", "postl_addr_ln_1_nm"),
    ("homeAddress2", "postl_addr_ln_2_nm"),
    ("homeCity", "cty_nm"),
    ("homeState", "st_cd"),
    ("homeZipCd", "zip_cd"),
    ("rulesTriggered", Trace()),
)
COVERAGE_RECORD = (
    ("grpID", "grp_nbr"),
    ("groupNumberSource", "grp_nbr"),
    ("sectionNumberSource", "sect_nbr"),
    ("policyFamilyComponentCode", "plcy_fam_compnt_cd"),
    ("coverageCode", Null()),
    ("subGroup", Null()),
    ("coverageEffectiveDate", "covrg_eff_dt"),
    ("coverageEndDateSource", "covrg_end_dt"),
    ("coverageEndDateTarget", Null()),
    ("paidThruDate", "pd_thru_dt"),
    ("payThruDate", Null()),
    ("pendThruDate", Null()),
    ("primaryDentistContactID", Null()),
    ("rulesTriggered", Trace()),
)

TARGETS = {
    "policy": ("memberID", "memberGID", "grpState"),
    "member": ("middleInitial", "relationshipCodeTarget", "maritalStatus", "socialSecurityNumber", "workPhoneNumber"),
    "coverage": ("coverageCode", "subGroup", "coverageEndDateTarget", "payThruDate", "pendThruDate", "primaryDentistContactID"),
}

RECORD_SPEC = RecordSpec(
    (
        LevelRecord(POLICY_RECORD, "members", TARGETS["policy"]),
        LevelRecord(MEMBER_RECORD, "coverages", TARGETS["member"]),
        LevelRecord(COVERAGE_RECORD, None, TARGETS["coverage"]),
    )
)

RECORD_LEVELS = (("policy", "members"), ("member", "coverages"), ("coverage", None))
RULE_MODEL = RuleModel(levels=RECORD_LEVELS, targets=TARGETS)
ENGINE = RuleEngine(RULE_MODEL)

# The extract layout: 28 columns in order; memberID ends in three spaces and
# memberNumberTarget in one.
EXTRACT_LAYOUT = [
    OutCol("grpID", "coverage", "grpID"),
    OutCol("memberGID", "policy", "memberGID"),
    OutCol("memberID", "policy", "memberID", pad=3),
    OutCol("coverageCode", "coverage", "coverageCode"),
    OutCol("memberNumberTarget", "member", "memberNumberTarget", pad=1),
    OutCol("lastName", "member", "lastName"),
    OutCol("firstName", "member", "firstName"),
    OutCol("middleInitial", "member", "middleInitial"),
    OutCol("birthDate", "member", "birthDate"),
    OutCol("maritalStatus", "member", "maritalStatus"),
    OutCol("socialSecurityNumber", "member", "socialSecurityNumber"),
    OutCol("relationshipCodeTarget", "member", "relationshipCodeTarget"),
    OutCol("gender", "member", "gender"),
    OutCol("coverageEffectiveDate", "coverage", "coverageEffectiveDate"),
    OutCol("coverageEndDateTarget", "coverage", "coverageEndDateTarget"),
    OutCol("paidThruDate", "coverage", "paidThruDate"),
    OutCol("homeAddress1", "member", "homeAddress1"),
    OutCol("homeAddress2", "member", "homeAddress2"),
    OutCol("homeCity", "member", "homeCity"),
    OutCol("homeState", "member", "homeState"),
    OutCol("homeZipCd", "member", "homeZipCd"),
    OutCol("homePhoneNumber", "member", "homePhoneNumber"),
    OutCol("workPhoneNumber", "member", "workPhoneNumber"),
    OutCol("subGroup", "coverage", "subGroup"),
    OutCol("primaryDentistContactID", "coverage", "primaryDentistContactID"),
    OutCol("grpState", "policy", "grpState"),
    OutCol("payThruDate", "coverage", "payThruDate"),
    OutCol("pendThruDate", "coverage", "pendThruDate"),
]
EXTRACT_COLUMNS = [c.name for c in EXTRACT_LAYOUT]
EXTRACT_SCHEMA = StructType([StructField(c, StringType(), True) for c in EXTRACT_COLUMNS])

# The audit layout: 38 columns with source values, targets and each level's
# rule trace joined by ','.
AUDIT_LAYOUT = [
    OutCol("subscriberID", "policy", "subscriberID"),
    OutCol("corporationEntityCode", "policy", "corporationEntityCode"),
    OutCol("grpState", "policy", "grpState"),
    OutCol("memberID", "policy", "memberID", pad=3),
    OutCol("memberGID", "policy", "memberGID"),
    OutCol("rulesTriggeredPolicy", "policy", "rulesTriggered", join_list=True),
    OutCol("memberNumber", "member", "memberNumber"),
    OutCol("lastName", "member", "lastName"),
    OutCol("firstName", "member", "firstName"),
    OutCol("middleName", "member", "middleName"),
    OutCol("middleInitial", "member", "middleInitial"),
    OutCol("birthDate", "member", "birthDate"),
    OutCol("relationshipCodeTarget", "member", "relationshipCodeTarget"),
    OutCol("relationshipCodeSource", "member", "relationshipCodeSource"),
    OutCol("gender", "member", "gender"),
    OutCol("homePhoneNumber", "member", "homePhoneNumber"),
    OutCol("workPhoneNumber", "member", "workPhoneNumber"),
    OutCol("homeAddress1", "member", "homeAddress1"),
    OutCol("homeCity", "member", "homeCity"),
    OutCol("homeState", "member", "homeState"),
    OutCol("homeZipCd", "member", "homeZipCd"),
    OutCol("socialSecurityNumber", "member", "socialSecurityNumber"),
    OutCol("maritalStatus", "member", "maritalStatus"),
    OutCol("coverageCode", "coverage", "coverageCode"),
    OutCol("coverageEffectiveDate", "coverage", "coverageEffectiveDate"),
    OutCol("coverageEndDateSource", "coverage", "coverageEndDateSource"),
    OutCol("coverageEndDateTarget", "coverage", "coverageEndDateTarget"),
    OutCol("paidThruDate", "coverage", "paidThruDate"),
    OutCol("payThruDate", "coverage", "payThruDate"),
    OutCol("pendThruDate", "coverage", "pendThruDate"),
    OutCol("rulesTriggeredCoverage", "coverage", "rulesTriggered", join_list=True),
    OutCol("grpID", "coverage", "grpID"),
    OutCol("policyFamilyComponentCode", "coverage", "policyFamilyComponentCode"),
    OutCol("groupNumberSource", "coverage", "groupNumberSource"),
    OutCol("sectionNumberSource", "coverage", "sectionNumberSource"),
    OutCol("primaryDentistContactID", "coverage", "primaryDentistContactID"),
    OutCol("memberNumberTarget", "member", "memberNumberTarget", pad=1),
    OutCol("rulesTriggeredMember", "member", "rulesTriggered", join_list=True),
]


def conform_source(df: DataFrame) -> DataFrame:
    """Select the 24 enrollment columns in table order, as text."""
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[c]).cast(StringType()).alias(c) for c in SOURCE_COLUMNS])


def with_record_columns(df: DataFrame) -> DataFrame:
    """The 24 enrollment columns found by name in any case and order; the three that records don't use may be missing."""
    found = {c.lower() for c in df.columns}
    unused = set(SOURCE_COLUMNS) - set(HIERARCHY.all_columns())
    if missing := sorted(set(SOURCE_COLUMNS) - unused - found):
        raise ValueError(f"the input lacks the columns {', '.join(missing)}")
    return conform_source(df.withColumns({c: F.lit(None).cast(StringType()) for c in sorted(unused - found)}))


def nest_policies(flat: DataFrame, shuffle: bool = True) -> DataFrame:
    """Nest flat enrollment rows into policies > members > coverages (one shuffle,
    none when the rows come from a table bucketed by the policy key)."""
    return nest(flat, HIERARCHY, shuffle=shuffle)


def nest_members(flat: DataFrame) -> DataFrame:
    """Nest one level: one row per member with the sorted list of its coverages."""
    return nest(flat, HIERARCHY, depth=1)


def flatten_policies(nested: DataFrame, outer: bool = False) -> DataFrame:
    """Flatten nested policies back to one row per coverage (21 columns)."""
    return flatten(nested, HIERARCHY, outer=outer)


def to_records(nested: DataFrame, providers: bool = False) -> DataFrame:
    """Map nested policies onto policy, member and coverage records.

    With ``providers`` every coverage also gets its own placeholder list of one
    provider whose eight fields are null (never read by the extract).
    """
    records = map_records(nested, HIERARCHY, RECORD_SPEC)
    if providers:
        records = records.withColumn(
            "members",
            F.transform(
                "members",
                lambda m: m.withField(
                    "coverages",
                    F.transform(m["coverages"], lambda c: c.withField("providers", placeholder_children(PROVIDER_FIELDS))),
                ),
            ),
        )
    return records


def records_from_flat(flat: DataFrame, providers: bool = False, shuffle: bool = True) -> DataFrame:
    """Nest flat rows and map them onto records."""
    return to_records(nest_policies(flat, shuffle=shuffle), providers=providers)


def rules_from_table(rule_book: DataFrame, records: DataFrame) -> list[Rule]:
    """Compile the enabled rules of a rule table against the record schema."""
    return compile_rule_table(load_rule_table(rule_book), RULE_MODEL, records.schema)


def apply_rules(records: DataFrame, rules: list[Rule], group: str | None, passes: int | None = 1) -> DataFrame:
    """Run rule passes over the records; see ``canopy.operators.rules``."""
    return ENGINE.apply(records, rules, group=group, passes=passes)


def extract_rows(records: DataFrame) -> DataFrame:
    """Flatten records to the 28-column extract, one row per coverage."""
    return project_leaves(records, list(RECORD_LEVELS), EXTRACT_LAYOUT)


def audit_rows(records: DataFrame) -> DataFrame:
    """Flatten records to the 38-column audit layout, one row per coverage."""
    return project_leaves(records, list(RECORD_LEVELS), AUDIT_LAYOUT)


def leaf_columns(records: DataFrame, layout: list[OutCol]) -> DataFrame:
    """Flatten records to any layout of record fields, one row per coverage."""
    return project_leaves(records, list(RECORD_LEVELS), layout)


def run_extract(flat: DataFrame, rule_book: DataFrame, group: str = "extract", passes: int | None = 1) -> DataFrame:
    """Flat enrollment rows -> nested records -> rules -> 28-column extract rows."""
    records = records_from_flat(conform_source(flat))
    rules = rules_from_table(rule_book, records)
    return extract_rows(apply_rules(records, rules, group, passes))


def extract_array(records: DataFrame) -> DataFrame:
    """Per policy: its key and the array of its extract rows (kept per policy in stores)."""
    return records.select(
        F.col("subscriberID").alias("sub_id"),
        F.col("corporationEntityCode").alias("corp_ent_cd"),
        leaf_array(list(RECORD_LEVELS), EXTRACT_LAYOUT).alias("rows"),
    )


def records_per_delivery(rows: DataFrame, delivery_id: str = "delivery_id", shuffle: bool = True) -> DataFrame:
    """Records of the policies formed by each delivery's rows.

    The column ``delivery_id`` (any extra key, such as a delivery id or a
    before/after tag) joins the policy key, so equal policies under different
    values stay separate entities. Rows dealt to tasks by that column already need
    no ``shuffle``.
    """
    by_delivery = Hierarchy((Level("policy", (delivery_id, *POLICY_KEYS), "members"), *HIERARCHY.levels[1:]))
    nested = nest(rows.select(delivery_id, *SOURCE_COLUMNS), by_delivery, shuffle=shuffle)
    return map_records(nested, by_delivery, RECORD_SPEC, extra_root=[delivery_id])


def record_schema(providers: bool = True) -> StructType:
    """The declared schema of policy records, every leaf text, lists of child records.

    With ``providers`` each coverage also declares its list of providers.
    """
    from pyspark.sql.types import ArrayType

    def level(fields, extra=()):
        out = []
        for name, src in fields:
            dtype = ArrayType(StringType()) if isinstance(src, Trace) else StringType()
            out.append(StructField(name, dtype, True))
        return StructType(out + list(extra))

    provider = StructType([StructField(f, StringType(), True) for f in PROVIDER_FIELDS])
    coverage = level(COVERAGE_RECORD, [StructField("providers", ArrayType(provider), True)] if providers else [])
    member = level(MEMBER_RECORD, [StructField("coverages", ArrayType(coverage), True)])
    return level(POLICY_RECORD, [StructField("members", ArrayType(member), True)])
