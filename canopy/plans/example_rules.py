"""Small fixed rule sets, invented to show what the rule engine expresses.

They are not read from a rule table: they are written directly as rules over
the enrollment records, each condition and assignment a Spark column
expression of the node's scope.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from canopy.operators.rules import Rule
from canopy.plans.enrollment import OPEN_END

# Open-ended coverages get the open-end date; the others keep their source end date.
END_DATE_RULES = [
    Rule(
        name="C_OPEN_END",
        level="coverage",
        priority=70,
        when=lambda s: s["coverageEndDateSource"].isNull(),
        set=(("coverageEndDateTarget", lambda s: F.lit(OPEN_END)),),
        reads=frozenset({"coverageEndDateSource"}),
    ),
    Rule(
        name="C_COPY_END",
        level="coverage",
        priority=60,
        when=lambda s: s["coverageEndDateSource"].isNotNull(),
        set=(("coverageEndDateTarget", lambda s: s["coverageEndDateSource"]),),
        reads=frozenset({"coverageEndDateSource"}),
    ),
]

# Spouses get relationship code 02; their component-A coverages get coverage
# code FAM, a coverage rule reading its member's (ancestor's) field.
FAMILY_RULES = [
    Rule(
        name="M_REL",
        level="member",
        priority=2,
        when=lambda s: s["relationshipCodeSource"] == F.lit("SP"),
        set=(("relationshipCodeTarget", lambda s: F.lit("02")),),
        reads=frozenset({"relationshipCodeSource"}),
    ),
    Rule(
        name="C_FAMILY",
        level="coverage",
        priority=1,
        when=lambda s: (s["relationshipCodeTarget"] == F.lit("02")) & (s["policyFamilyComponentCode"] == F.lit("A")),
        set=(("coverageCode", lambda s: F.lit("FAM")),),
        reads=frozenset({"relationshipCodeTarget", "policyFamilyComponentCode"}),
    ),
]

# A policy with any open-ended coverage gets the least home state of its
# members: a policy field decided from its descendants.
STATE_FROM_CHILDREN_RULES = [
    Rule(
        name="P_STATE",
        level="policy",
        priority=40,
        when=lambda s: F.exists(s.descendants("coverage"), lambda c: c["coverageEndDateSource"].isNull()),
        set=(("grpState", lambda s: F.array_min(F.transform(s.children(), lambda m: m["homeState"]))),),
    ),
]
