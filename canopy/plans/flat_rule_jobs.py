"""The extract by rules over flat rows: for policies of any size and rule books of any length.

One policy may cover all staff of an employer, and every employer group or home
area may have rules of its own. Nothing here gathers a policy in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.scalar import suffix
from canopy.operators.flat_rules import apply_flat, rule_steps
from canopy.operators.mapping import Null
from canopy.plans import enrollment as E
from canopy.plans.extract_jobs import EXTRACT_GROUP
from canopy.sinks import write_delimited

POLICY = ("subscriberID", "corporationEntityCode")


def flat_records(flat: DataFrame) -> DataFrame:
    """Enrollment rows with the fields of their policy, member and coverage records as columns."""
    fields = (*E.POLICY_RECORD, *E.MEMBER_RECORD, *E.COVERAGE_RECORD)
    return flat.select(*[F.col(source).alias(name) if isinstance(source, str) else F.lit(None).cast("string").alias(name) for name, source in fields if isinstance(source, (str, Null))])


def ruled_rows(flat: DataFrame, rule_table: DataFrame, group: str = EXTRACT_GROUP) -> DataFrame:
    """All record fields of every row after one pass of ``group``, with the policy's ``ruleError``."""
    schema = E.record_schema(providers=False)
    steps = rule_steps(rule_table, E.RULE_MODEL, schema, group)
    return apply_flat(flat_records(E.conform_source(flat)), steps, E.RULE_MODEL, schema, POLICY)


def extract_any_policy_size(flat: DataFrame, rule_table: DataFrame) -> DataFrame:
    """The 28-column extract, the same rows as from nested policies."""
    rows = ruled_rows(flat, rule_table)
    return rows.select(*[(suffix(c.field, c.pad) if c.pad else F.col(c.field)).alias(c.name) for c in E.EXTRACT_LAYOUT])


def write_extract_any_policy_size(flat: DataFrame, rule_table: DataFrame, output_dir: str) -> None:
    """Replace ``output_dir`` with the extract as ';'-separated files."""
    write_delimited(extract_any_policy_size(flat, rule_table), output_dir)


def area_and_group_values(flat: DataFrame, rule_table: DataFrame) -> DataFrame:
    """What rules for single employer groups and home areas set: subgroup and dentist contact of every row."""
    source = {"sub_id": "subscriberID", "corp_ent_cd": "corporationEntityCode", "mbr_nbr": "memberNumber", "grp_nbr": "groupNumberSource", "zip_cd": "homeZipCd"}
    return ruled_rows(flat, rule_table).select(*[F.col(field).alias(name) for name, field in source.items()], "subGroup", "primaryDentistContactID", "ruleError")
