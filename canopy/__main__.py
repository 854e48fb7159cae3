"""Command line: run an enrollment job and write its outputs.

    python -m canopy extract --data DIR --out DIR
    python -m canopy extract --database NAME --out DIR [--bucketed | --query FILE]
    python -m canopy extract --data DIR --csv DIR --out DIR
    python -m canopy extract-from-landing --data DIR --out DIR --quarantine DIR
    python -m canopy quarantine --data DIR --valid DIR --quarantine DIR
    python -m canopy incremental --data DIR --out DIR --terminated DIR
    python -m canopy reconcile --data DIR --unmatched DIR

Every output folder is replaced, so a rerun after a stop never appends.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="canopy")
    sub = parser.add_subparsers(dest="job", required=True)
    ex = sub.add_parser("extract", help="the 28-column extract as ';'-separated files")
    src = ex.add_mutually_exclusive_group(required=True)
    src.add_argument("--data", help="folder holding member_coverages and rule_book")
    src.add_argument("--database", help="catalog database holding member_coverages and rule_book")
    ex.add_argument("--out", required=True)
    ex.add_argument("--bucketed", action="store_true", help="the catalog table is bucketed by the policy key")
    ex.add_argument("--query", help="query file run against the database; $DATABASE in it stands for the name")
    ex.add_argument("--csv", help="folder of ';'-separated enrollment files, read instead of member_coverages")
    land = sub.add_parser("extract-from-landing", help="the extract from ';'-separated landing lines")
    land.add_argument("--data", required=True)
    land.add_argument("--out", required=True)
    land.add_argument("--quarantine", required=True)
    q = sub.add_parser("quarantine", help="split rows into valid and malformed with reasons")
    q.add_argument("--data", required=True)
    q.add_argument("--valid", required=True)
    q.add_argument("--quarantine", required=True)
    inc = sub.add_parser("incremental", help="extract rows of policies the delivery feed replaced")
    inc.add_argument("--data", required=True)
    inc.add_argument("--out", required=True)
    inc.add_argument("--terminated", required=True)
    rec = sub.add_parser("reconcile", help="fail unless the extract holds one row per input row of every policy")
    rec.add_argument("--data", required=True)
    rec.add_argument("--unmatched", required=True, help="folder for the policies that don't match")
    args = parser.parse_args(argv)
    if args.job == "extract" and (args.query and not args.database or args.csv and not args.data):
        parser.error("--query needs --database, and --csv needs --data")

    from pyspark.sql import SparkSession

    from canopy.plans import extract_jobs, feed_jobs
    from canopy.sinks import write_delimited

    spark = SparkSession.builder.appName(f"canopy-{args.job}").getOrCreate()
    if args.job == "extract":
        if args.query:
            extract_jobs.write_query_extract(spark, args.database, args.query, args.out)
        elif args.csv:
            extract_jobs.write_csv_extract(spark, args.csv, args.data, args.out)
        elif args.database:
            write_delimited(extract_jobs.catalog_extract(spark, args.database, args.bucketed), args.out)
        else:
            extract_jobs.write_enrollment_extract(spark, args.data, args.out)
    elif args.job == "extract-from-landing":
        extract_jobs.write_enrollment_extract_from_landing(spark, args.data, args.out, args.quarantine)
    elif args.job == "quarantine":
        extract_jobs.write_quarantine_rows(spark, args.data, args.valid, args.quarantine)
    elif args.job == "incremental":
        feed_jobs.write_incremental_extract(spark, args.data, args.out, args.terminated)
    else:
        extract_jobs.assert_reconciled(extract_jobs.extract_reconciliation(spark, args.data), args.unmatched)
    return 0


if __name__ == "__main__":
    sys.exit(main())
