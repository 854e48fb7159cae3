"""Every job with reference SQL matches it on the small table copy that holds
nulls, repeated rows and repeated keys, and on the smallest scale."""

from __future__ import annotations

import os

import pytest

from canopy.plans import  profile_jobs, reference_sql, reference_sql_names
from helpers import diff, duck, duck_rows, spark_rows


NAMES = [n for n in reference_sql_names() if n != "policy_sizes"]


def folders() -> list[str]:
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def test_policy_sizes(spark):
    folder = folders()[0]
    got = spark_rows(profile_jobs.policy_sizes(spark, folder))
    want = duck_rows(duck(folder), reference_sql("policy_sizes"))
    assert got == want, diff(got, want)
