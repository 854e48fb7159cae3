"""Overlapping coverage, what was known on which day, and members in ranges of days, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from canopy.operators.periods import overlaps
from canopy.plans import feed_audit_jobs, feed_jobs, member_count_jobs, period_jobs
from canopy.plans.extract_jobs import source_rows
from helpers import data_dir
from test_reference_sql import folders


def test_overlaps_equal_the_sets_of_every_day(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["a", "b", None]), draw.choice("GHIJ"), first, first + draw.randint(0, 9)) for first in (draw.randint(0, 400) for _ in range(150))]
    rows += [("many", f"G{i % 3}", 5 * i, 5 * i + 6) for i in range(3000)]  # a member with very many periods
    covering = defaultdict(set)
    for key, group, first, last in rows:
        for day in range(first, last + 1):
            covering[key, day].add(group)
    got = {}
    found = overlaps(spark.createDataFrame(rows, "k string, g string, first int, last int"), ["k"], "g", "first", "last").collect()
    for r in found:
        for day in range(r["first"], r["last"] + 1):
            assert (r["k"], day) not in got
            got[r["k"], day] = r["members"]
    assert got == {at: sorted(groups) for at, groups in covering.items() if len(groups) > 1}
    after = {(r["k"], r["first"]): r["members"] for r in found}
    assert all(after.get((r["k"], r["last"] + 1)) != r["members"] for r in found)  # no run is cut


@pytest.mark.parametrize("folder", folders(), ids=lambda f: f.rsplit("/", 1)[1])
def test_history_gives_what_was_known_on_any_day(spark, folder):
    history = [tuple(r) for r in feed_audit_jobs.coverage_history(spark, folder).collect()]
    feed, snapshot = feed_jobs.deliveries(spark, folder), source_rows(spark, folder)
    days = [r[0] for r in feed.select(F.to_date("received_at")).distinct().orderBy(F.to_date("received_at")).collect()]
    for day in [days[0] - dt.timedelta(1), days[len(days) // 3], days[2 * len(days) // 3], days[-1]]:
        rows = feed_jobs.current_state(snapshot, feed.where(F.to_date("received_at") <= F.lit(day)), feed_jobs.FEED, feed_jobs.SOURCE)
        spans = period_jobs.continuous_spans(period_jobs.covered_days(rows), period_jobs.COMPONENT, "first", "last")
        want = {(*r[:4], r[4], r[5]) for r in spans.select(*period_jobs.COMPONENT, F.date_from_unix_date("first"), F.date_from_unix_date("last")).collect()}
        known = [h[:6] for h in history if (h[6] is None or h[6] <= day) and (h[7] is None or day <= h[7])]
        assert len(known) == len(set(known)) and set(known) == want
    assert any(h[6] for h in history) and any(h[7] for h in history)


@pytest.mark.parametrize("folder", folders(), ids=lambda f: f.rsplit("/", 1)[1])
def test_member_changes_equal_comparing_the_rows_of_every_day(spark, folder):
    feed = [r.asDict() for r in feed_jobs.deliveries(spark, folder).collect()]

    def policy(r):
        return r["sub_id"], r["corp_ent_cd"]

    snapshot, sent = defaultdict(list), defaultdict(list)
    for r in source_rows(spark, folder).collect():
        snapshot[policy(r)].append(r.asDict())
    for r in feed:
        sent[policy(r), r["sent_at"], r["delivery_id"], r["change_kind"]].append(r)
    received = defaultdict(list)
    for delivery, rows in sent.items():
        received[delivery[0]].append((min(r["received_at"] for r in rows).date(), delivery[1:]))

    def held(rows):
        members = defaultdict(lambda: defaultdict(set))
        for r in rows:
            if r["mbr_nbr"] is not None:
                for c in fields:
                    members[r["mbr_nbr"]][c].add(r[c])
                members[r["mbr_nbr"]]["coverages"].add(tuple(r[c] for c in coverage))
        return members

    fields = ["lst_nm", "fst_nm", "mid_nm", "dob", "relshp_cd", "gndr_cd", "postl_addr_ln_1_nm", "postl_addr_ln_2_nm", "cty_nm", "st_cd", "zip_cd", "hom_phn_nbr"]
    coverage = ["grp_nbr", "plcy_fam_compnt_cd", "covrg_eff_dt", "covrg_end_dt", "pd_thru_dt", "sect_nbr"]
    want = []
    for key, arrivals in received.items():
        before = held(snapshot[key])
        for day in sorted({d for d, _ in arrivals}):
            best = max(delivery for d, delivery in arrivals if d <= day)
            after = held(sent[key, *best] if best[2] == "FULL" else [])
            for number in before.keys() | after.keys():
                if number in before and number in after:
                    differing = tuple(c for c in [*fields, "coverages"] if before[number][c] != after[number][c])
                    want += [(day, *key, number, "changed", differing)] if differing else []
                else:
                    want.append((day, *key, number, "added" if number in after else "removed", ()))
            before = after
    got = [(*r[:5], tuple(r[5])) for r in feed_audit_jobs.member_changes(spark, folder).collect()]
    assert Counter(got) == Counter(want) and {r[4] for r in got} == {"added", "removed", "changed"}


def test_members_of_ranges_come_from_stored_days(spark, tmp_path):
    folder, store = data_dir("sf0.01"), f"{tmp_path}/days"
    feed = feed_jobs.deliveries(spark, folder)
    middle = dt.datetime(2026, 8, 15, tzinfo=dt.timezone.utc)
    member_count_jobs.add_days(feed.where(F.col("received_at") < F.lit(middle)), store)
    early = spark.read.parquet(store).inputFiles()
    got = member_count_jobs.distinct_members_any_range(spark, folder, store).collect()
    assert set(early) < set(spark.read.parquet(store).inputFiles())
    rows = feed.select(F.to_date("received_at"), "sub_id", "corp_ent_cd", "mbr_nbr").distinct().collect()
    last_days = {r[0] for r in rows}
    assert len(got) == 4 * len(last_days) == len({(r["last_day"], r["days"]) for r in got})
    for r in got:
        assert r["first_day"] == r["last_day"] - dt.timedelta(r["days"] - 1)
        exact = len({x[1:] for x in rows if x[3] is not None and r["first_day"] <= x[0] <= r["last_day"]})
        assert abs(r["members_approx"] - exact) <= max(5, 0.05 * exact)
