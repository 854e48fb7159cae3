"""Nesting round trips, edge cases of lists, landing-line parsing and the sinks."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from canopy.operators.hierarchy import flatten_level
from canopy.plans import enrollment as E
from canopy.plans.extract_jobs import landing_rows
from canopy.sinks import read_delimited_back, text_lines, write_delimited
from canopy.sources.catalog import check_identifier, render_sql
from canopy.sources.delimited import read_delimited
from canopy.sources.landing import LandingLayout, header_report, parse_lines
from helpers import spark_rows

COLS = list(E.SOURCE_COLUMNS)


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_flatten_after_nest_returns_the_same_rows(spark):
    for name in ("sf0.001", "odd"):
        path = folder(name)
        if not os.path.isdir(path):
            continue
        flat = E.conform_source(spark.read.parquet(os.path.join(path, "member_coverages.parquet")))
        used = [c for c in COLS if c in E.HIERARCHY.all_columns()]
        back = E.flatten_policies(E.nest_policies(flat)).select(*used)
        assert spark_rows(back) == spark_rows(flat.select(*used))


def test_members_split_on_any_difference_and_keep_repeats(spark):
    rows = [
        {"sub_id": "S", "corp_ent_cd": "C", "mbr_nbr": "M1", "cty_nm": "A"},
        {"sub_id": "S", "corp_ent_cd": "C", "mbr_nbr": "M1", "cty_nm": "B"},  # moved: second member
        {"sub_id": "S", "corp_ent_cd": "C", "mbr_nbr": "M2"},
        {"sub_id": "S", "corp_ent_cd": "C", "mbr_nbr": "M2"},  # identical row: two coverages
        {"sub_id": "S", "corp_ent_cd": "D", "mbr_nbr": "M1"},  # second entity code: second policy
    ]
    df = spark.createDataFrame([tuple(r.get(c) for c in COLS) for r in rows], E.SOURCE_SCHEMA)
    nested = {r["corp_ent_cd"]: r for r in E.nest_policies(df).collect()}
    assert set(nested) == {"C", "D"}
    members = nested["C"]["members"]
    assert len(members) == 3
    assert sorted(len(m["coverages"]) for m in members) == [1, 1, 2]
    all_null = [c for m in members for c in m["coverages"]]
    assert all(all(v is None for v in c) for c in all_null)  # all-null coverages are kept


def test_null_and_empty_lists_vanish_unless_outer(spark):
    df = spark.createDataFrame([(1, None), (2, []), (3, ["a", "b"])], "k int, xs array<string>")
    assert sorted(tuple(r) for r in flatten_level(df, "xs").collect()) == [(3, "a"), (3, "b")]
    outer = sorted((r[0], r[1] or "") for r in flatten_level(df, "xs", outer=True).collect())
    assert outer == [(1, ""), (2, ""), (3, "a"), (3, "b")]


# -- landing lines -------------------------------------------------------------------

LAYOUT = LandingLayout(E.SOURCE_COLUMNS)


def parse_by_hand(line: str, n: int):
    """Brute-force reading of one landing line: ('skip'|'data'|'bad', fields, reason, count)."""
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    if line == "" or line == LAYOUT.header:
        return ("skip", None, None, None)
    fields, i, L = [], 0, len(line)
    while True:
        if i < L and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= L:
                    return ("bad", None, "quote", None)
                if line[j] == '"':
                    if j + 1 < L and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i < L and line[i] != ";":
                return ("bad", None, "quote", None)
        else:
            j = line.find(";", i)
            j = L if j < 0 else j
            raw = line[i:j]
            fields.append(None if raw == "" else raw)
            i = j
        if i >= L:
            break
        i += 1
        if i == L:
            fields.append(None)
            break
    if len(fields) != n:
        return ("bad", None, "field_count", len(fields))
    return ("data", fields, None, None)


def check_lines(spark, lines_df):
    good, bad = parse_lines(lines_df, LAYOUT)
    want_good, want_bad = set(), set()
    for r in lines_df.collect():
        kind, fields, reason, count = parse_by_hand(r["line"], len(COLS))
        if kind == "data":
            want_good.add((r["file_name"], r["line_no"], *fields))
        elif kind == "bad":
            want_bad.add((r["file_name"], r["line_no"], r["line"], reason, count))
    assert {tuple(x) for x in good.collect()} == want_good
    assert {tuple(x) for x in bad.collect()} == want_bad


def test_landing_parse_matches_a_hand_parser(spark):
    for name in ("sf0.01", "odd"):
        path = os.path.join(folder(name), "landing_lines.parquet")
        if os.path.exists(path):
            check_lines(spark, spark.read.parquet(path))


def test_landing_parse_edge_lines(spark):
    # Made-up lines for the test: quoting, byte-order mark, CR endings, bad quotes.
    ok = ["G1", "S1", "A", "M1", 'O"Neil', "Ann", "", "2000-01-01", "SB", "F", "2020-01-01", "", "2020-02-01",
          "1 Main St; Apt 2", "", "City", "ST", "00501", "", "0001", "C1", "SYS", "", ""]

    def quoted(v):
        return '"' + v.replace('"', '""') + '"' if (";" in v or '"' in v) else v

    good_line = ";".join(quoted(v) for v in ok)
    lines = [
        ("f", 1, "\ufeff" + LAYOUT.header + "\r"),
        ("f", 2, good_line + "\r"),
        ("f", 3, ""),
        ("f", 4, LAYOUT.header),
        ("f", 5, good_line.replace("SYS", '""')),
        ("f", 6, good_line + ";extra"),
        ("f", 7, '"open;' + good_line),
        ("f", 8, '"ab"c;' + good_line),
        ("f", 9, "\r"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    check_lines(spark, df)
    good, bad = parse_lines(df, LAYOUT)
    got = {r["line_no"]: r for r in good.collect()}
    assert got[2]["lst_nm"] == 'O"Neil' and got[2]["postl_addr_ln_1_nm"] == "1 Main St; Apt 2"
    assert got[2]["mid_nm"] is None and got[5]["src_sys_nm"] == ""
    assert {r["line_no"]: r["reason"] for r in bad.collect()} == {6: "field_count", 7: "quote", 8: "quote"}
    report = header_report(df, LAYOUT).collect()[0]
    assert (report["has_bom"], report["header_ok"], report["extra_headers"]) == (True, True, 1)
    assert (report["crlf_lines"], report["blank_lines"], report["data_lines"], report["bad_lines"]) == (3, 2, 2, 3)


def test_landing_extract_keeps_every_accepted_line(spark):
    from canopy.plans.extract_jobs import enrollment_extract_from_landing

    good, _ = landing_rows(spark, folder("sf0.01"))
    assert enrollment_extract_from_landing(spark, folder("sf0.01")).count() == good.count()


# -- sinks and sources ------------------------------------------------------------------


def test_csv_round_trip_keeps_values_exact(spark):
    # Made-up values for the test: separators, quotes, padding, empty strings, zeros.
    data = [("M1   ", "a;b", 'say "hi"', "", None, "00501"), (" x", "", None, "ü", "  ", "0")]
    df = spark.createDataFrame(data, "a string, b string, c string, d string, e string, f string")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_delimited(df, out + "/csv")
    back = read_delimited_back(spark, out + "/csv", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(data, key=str)
    raw = "".join(open(f, encoding="utf-8").read() for f in glob.glob(out + "/csv/*.csv"))
    assert "M1   ;" in raw  # trailing spaces written, not trimmed
    again = read_delimited(spark, out + "/csv", df.schema)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(data, key=str)


def test_text_lines_format(spark):
    df = spark.createDataFrame([("a", None, "b c ")], "x string, y string, z string")
    assert text_lines(df).collect()[0]["value"] == "[a,null,b c ]"


def test_sql_template_rendering():
    text = "SELECT a -- note\n\nFROM $DATABASE.t\nWHERE x IN (SELECT x FROM $DATABASE.t) AND j = '$.k'\n"
    out = render_sql(text, "db_1")
    assert out.splitlines() == ["SELECT a -- note", "FROM db_1.t", "WHERE x IN (SELECT x FROM db_1.t) AND j = '$.k'"]
    for bad in ("db-1", "db; DROP", "", "a.b"):
        try:
            check_identifier(bad)
        except ValueError:
            continue
        raise AssertionError(f"accepted {bad!r}")


def test_extract_columns_and_padding(spark):
    from canopy.plans.extract_jobs import enrollment_extract

    out = enrollment_extract(spark, folder("sf0.001"))
    assert out.columns == E.EXTRACT_COLUMNS
    row = out.where(F.col("memberID").isNotNull()).first()
    assert row["memberID"].endswith("   ")
    empty = spark.createDataFrame([], E.SOURCE_SCHEMA)
    from canopy.plans.extract_jobs import rule_book, ruled_records

    none = E.extract_rows(ruled_records(empty, rule_book(spark, folder("sf0.001"))))
    assert none.count() == 0 and none.columns == E.EXTRACT_COLUMNS


def test_json_snapshot_round_trip_and_conformed_schema(spark):
    from canopy.plans.hierarchy_jobs import conform_schema, sink_json_snapshot

    d = folder("sf0.001")
    records = E.records_from_flat(E.conform_source(spark.read.parquet(os.path.join(d, "member_coverages.parquet"))), providers=True)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/json"
    back = sink_json_snapshot(spark, d, path)
    files = [os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")]
    lines = sum(len(r[0].encode()) + 1 for r in spark.read.text(path).collect())
    assert sum(map(os.path.getsize, files)) < lines / 5  # every line repeats all field names
    assert spark_rows(back) == spark_rows(records.to(E.record_schema(providers=True)))
    conformed = conform_schema(spark, d)
    assert conformed.schema.simpleString() == E.record_schema(providers=True).simpleString()
    first = conformed.first()
    assert first["members"][0]["coverages"][0]["providers"] is None


def test_record_spec_with_constant_defaults(spark):
    from pyspark.sql.types import IntegerType

    from canopy.operators.hierarchy import Hierarchy, Level, nest
    from canopy.operators.mapping import Const, LevelRecord, Null, RecordSpec, Trace, map_records

    # A small two-level hierarchy whose leaves start with zero counters.
    h = Hierarchy((Level("order", ("o",), "lines"), Level("line", ("l", "q"), None)))
    spec = RecordSpec(
        (
            LevelRecord((("orderId", "o"), ("note", Null()), ("trace", Trace())), "lines"),
            LevelRecord((("lineId", "l"), ("lineRef", "l"), ("qty", "q"), ("retries", Const(0, IntegerType())))),
        )
    )
    df = spark.createDataFrame([("A", "1", "5"), ("A", "2", None), ("B", "1", "7")], "o string, l string, q string")
    out = {r["orderId"]: r for r in map_records(nest(df, h), h, spec).collect()}
    assert out["A"]["note"] is None and out["A"]["trace"] == []
    assert [(x["lineId"], x["lineRef"], x["qty"], x["retries"]) for x in out["A"]["lines"]] == [("1", "1", "5", 0), ("2", "2", None, 0)]


def test_query_file_runs_against_a_named_database(spark):
    from canopy.sources.catalog import read_catalog_table, read_sql

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS enroll_t LOCATION '{scratch}/db'")
    rows = [("S1", "C1"), ("S1", "C1"), ("S2", "C1"), ("S1", "C2")]
    spark.createDataFrame(rows, "sub_id string, corp_ent_cd string").write.mode("overwrite").saveAsTable("enroll_t.member_coverages")
    query = os.path.join(scratch, "q.sql")
    with open(query, "w", encoding="utf-8") as fh:
        fh.write(
            "SELECT sub_id, corp_ent_cd,\n\n  count(*) AS coverages -- per policy\n"
            "FROM $DATABASE.member_coverages\n"
            "WHERE sub_id IN (SELECT sub_id FROM $DATABASE.member_coverages) AND '$.k' <> ''\n"
            "GROUP BY sub_id, corp_ent_cd\n"
        )
    got = sorted(tuple(r) for r in read_sql(spark, query, "enroll_t").collect())
    assert got == [("S1", "C1", 2), ("S1", "C2", 1), ("S2", "C1", 1)]
    assert read_catalog_table(spark, "enroll_t", "member_coverages").count() == 4
    try:
        read_sql(spark, query, "enroll_t; DROP TABLE x")
    except ValueError:
        pass
    else:
        raise AssertionError("a malformed database name was accepted")


def test_bucketed_source_nests_without_a_shuffle(spark):
    from canopy.operators.hierarchy import write_bucketed

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS bucketed_t LOCATION '{scratch}/db'")
    flat = E.conform_source(spark.read.parquet(os.path.join(folder("sf0.001"), "member_coverages.parquet")))
    write_bucketed(flat, E.HIERARCHY, "bucketed_t.member_coverages", 8)
    stored = spark.table("bucketed_t.member_coverages")
    nested = E.nest_policies(stored, shuffle=False)
    plan = nested._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert spark_rows(nested) == spark_rows(E.nest_policies(flat))
