"""Enrollment extract jobs: the whole job, its layouts, checks and sinks.

Each job takes a SparkSession and the folder holding the enrollment tables
(``member_coverages``, ``rule_book``, ...) and returns a DataFrame; the
``write_*`` entry points also write their outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from canopy.functions.scalar import is_valid_date, suffix
from canopy.operators.mapping import OutCol
from canopy.operators.quality import fill_defaults as fill_column_defaults
from canopy.operators.quality import quarantine
from canopy.plans import enrollment as E
from canopy.session import read_table, work_dir
from canopy.sinks import read_delimited_back, write_delimited, write_table, write_text
from canopy.sources.landing import LandingLayout, parse_lines

EXTRACT_GROUP = "extract"
LANDING_LAYOUT = LandingLayout(E.SOURCE_COLUMNS)


def source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat enrollment rows, 24 text columns in table order."""
    return E.conform_source(read_table(spark, data_dir, "member_coverages"))


def rule_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_book")


def ruled_records(flat: DataFrame, rules_table: DataFrame, group: str = EXTRACT_GROUP, passes: int | None = 1) -> DataFrame:
    """Nested records after the rule passes of ``group``."""
    records = E.records_from_flat(flat)
    rules = E.rules_from_table(rules_table, records)
    return E.apply_rules(records, rules, group, passes)


# -- the whole job -----------------------------------------------------------


def enrollment_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28-column per-coverage extract after one pass of rule group ``extract``."""
    return E.extract_rows(ruled_records(source_rows(spark, data_dir), rule_book(spark, data_dir)))


def write_enrollment_extract(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Entry point: read the tables in ``data_dir`` and replace ``output_dir`` with the extract."""
    write_delimited(enrollment_extract(spark, data_dir), output_dir)


def catalog_extract(spark: SparkSession, database: str, bucketed: bool = False) -> DataFrame:
    """The extract over ``database.member_coverages`` and ``database.rule_book`` in the catalog.

    ``bucketed``: the table is stored bucketed by the policy key (see
    ``canopy.operators.hierarchy.write_bucketed``), so nesting needs no shuffle.
    """
    from canopy.sources.catalog import read_catalog_table

    flat = E.conform_source(read_catalog_table(spark, database, "member_coverages"))
    records = E.records_from_flat(flat, shuffle=not bucketed)
    rules = E.rules_from_table(read_catalog_table(spark, database, "rule_book"), records)
    return E.extract_rows(E.apply_rules(records, rules, EXTRACT_GROUP))


def write_query_extract(spark: SparkSession, database: str, query_file: str, output_dir: str) -> None:
    """Entry point: run a query file against ``database`` and replace ``output_dir`` with the extract of its rows.

    The rules come from ``database.rule_book``. A column that records need and
    the query lacks fails the run before the earlier output is touched.
    """
    from canopy.sources.catalog import read_catalog_table, read_sql

    rows = E.with_record_columns(read_sql(spark, query_file, database))
    write_delimited(E.run_extract(rows, read_catalog_table(spark, database, "rule_book"), EXTRACT_GROUP), output_dir)


def write_csv_extract(spark: SparkSession, input_dir: str, data_dir: str, output_dir: str) -> None:
    """Entry point: the extract of ';'-separated enrollment files with a header, with the rules in ``data_dir``."""
    from canopy.sources.delimited import read_delimited

    rows = read_delimited(spark, input_dir, E.SOURCE_SCHEMA)
    write_delimited(E.run_extract(rows, rule_book(spark, data_dir), EXTRACT_GROUP), output_dir)


def landing_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with file_name, line_no and 24 text columns; quarantined lines)."""
    return parse_lines(read_table(spark, data_dir, "landing_lines"), LANDING_LAYOUT)


def enrollment_extract_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract built from the parsed landing files instead of the table."""
    good, _ = landing_rows(spark, data_dir)
    flat = good.select(*E.SOURCE_COLUMNS)
    return E.extract_rows(ruled_records(flat, rule_book(spark, data_dir)))


def write_enrollment_extract_from_landing(spark: SparkSession, data_dir: str, output_dir: str, quarantine_dir: str) -> None:
    """Write the landing extract and, separately, the quarantined lines with their reasons."""
    good, bad = landing_rows(spark, data_dir)
    extract = E.extract_rows(ruled_records(good.select(*E.SOURCE_COLUMNS), rule_book(spark, data_dir)))
    write_delimited(extract, output_dir)
    bad.write.mode("overwrite").parquet(quarantine_dir)


# -- layouts -------------------------------------------------------------------


def project_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records flattened onto the extract layout with no rule run: every target stays null."""
    records = E.records_from_flat(source_rows(spark, data_dir))
    return E.extract_rows(records)


def project_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """38-column audit layout with source values, targets and traces after one pass."""
    return E.audit_rows(ruled_records(source_rows(spark, data_dir), rule_book(spark, data_dir)))


def suffix_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers with their fixed trailing spaces: three after sub_id, one after mbr_nbr."""
    flat = source_rows(spark, data_dir)
    return flat.select(
        "sub_id",
        "mbr_nbr",
        suffix("sub_id", 3).alias("sub_id_padded"),
        suffix("mbr_nbr", 1).alias("mbr_nbr_padded"),
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """A null family component code becomes the default 0.0, cast to the column's text type."""
    return fill_column_defaults(source_rows(spark, data_dir), {"plcy_fam_compnt_cd": 0.0})


def row_checks() -> list[tuple[str, object]]:
    """Checks that set a row aside before the rules run, in reason order."""
    def bad_date(c: str):
        return F.col(c).isNotNull() & ~is_valid_date(F.col(c))

    return [
        ("family_code_null", F.col("plcy_fam_compnt_cd").isNull()),
        ("member_number_null", F.col("mbr_nbr").isNull()),
        ("birth_date_invalid", bad_date("dob")),
        ("effective_date_invalid", bad_date("covrg_eff_dt")),
        ("end_date_invalid", bad_date("covrg_end_dt")),
        ("paid_date_invalid", bad_date("pd_thru_dt")),
    ]


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enrollment row with its reasons (codes in check order) and a valid flag."""
    return quarantine(source_rows(spark, data_dir), row_checks())


def write_quarantine_rows(spark: SparkSession, data_dir: str, valid_dir: str, quarantine_dir: str) -> None:
    """Write valid rows and quarantined rows (with reasons) to separate outputs."""
    rows = quarantine_rows(spark, data_dir)
    rows.where("valid").drop("reasons", "valid").write.mode("overwrite").parquet(valid_dir)
    rows.where("NOT valid").drop("valid").write.mode("overwrite").parquet(quarantine_dir)


# -- reconciliation -------------------------------------------------------------

KEYED_EXTRACT = [OutCol("__sub_id", "policy", "subscriberID"), OutCol("__corp_ent_cd", "policy", "corporationEntityCode")] + E.EXTRACT_LAYOUT


def reconcile(flat: DataFrame, keyed_extract: DataFrame) -> DataFrame:
    """Per policy: input rows, extract rows, and whether they match, counted in one aggregation."""
    given = flat.select("sub_id", "corp_ent_cd", F.lit(1).alias("given"), F.lit(0).alias("made"))
    made = keyed_extract.select(F.col("__sub_id").alias("sub_id"), F.col("__corp_ent_cd").alias("corp_ent_cd"), F.lit(0).alias("given"), F.lit(1).alias("made"))
    counted = given.unionByName(made).groupBy("sub_id", "corp_ent_cd").agg(F.sum("given").alias("input_rows"), F.sum("made").alias("extract_rows"))
    return counted.withColumn("matched", F.col("input_rows") == F.col("extract_rows"))


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the extract holds one row per input row of every policy."""
    flat = source_rows(spark, data_dir)
    return reconcile(flat, E.leaf_columns(ruled_records(flat, rule_book(spark, data_dir)), KEYED_EXTRACT))


def assert_reconciled(report: DataFrame, unmatched_dir: str) -> None:
    """Write all unmatched policies to ``unmatched_dir`` and fail the run if there are any."""
    report.where(~F.col("matched")).write.mode("overwrite").parquet(unmatched_dir)
    n = report.sparkSession.read.parquet(unmatched_dir).count()
    if n:
        raise RuntimeError(f"the extract does not match its input for {n} policies, listed in {unmatched_dir}")


# -- sinks -----------------------------------------------------------------------


def sink_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the extract as ';'-separated files with a header, then read them back."""
    path = output_dir or work_dir(spark, "extract-csv")
    write_delimited(enrollment_extract(spark, data_dir), path)
    return read_delimited_back(spark, path, E.EXTRACT_SCHEMA)


def sink_text(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one bracketed text line per extract row, then read the lines back."""
    path = output_dir or work_dir(spark, "extract-text")
    write_text(enrollment_extract(spark, data_dir), path)
    return spark.read.text(path).select(F.col("value").cast(StringType()).alias("value"))


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` in the session catalog, stored below the shared folder."""
    from canopy.sources.catalog import check_identifier

    check_identifier(database)
    if not spark.catalog.databaseExists(database):
        location = work_dir(spark, f"warehouse-{database}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def sink_table(spark: SparkSession, data_dir: str, table: str = "canopy_out.enrollment_extract") -> DataFrame:
    """Overwrite a catalog table with the extract and read it back."""
    database, _, name = table.rpartition(".")
    if database:
        ensure_database(spark, database)
    write_table(enrollment_extract(spark, data_dir), table)
    return spark.table(table)


# -- landing files -----------------------------------------------------------------


def landing_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed landing data lines parsed into the 24 text columns, keyed by file and line."""
    good, _ = landing_rows(spark, data_dir)
    return good


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed landing lines with the reason (quote or field_count) and the field count."""
    _, bad = landing_rows(spark, data_dir)
    return bad


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: byte-order mark, header, repeated headers, line endings and line counts."""
    from canopy.sources.landing import header_report

    return header_report(read_table(spark, data_dir, "landing_lines"), LANDING_LAYOUT)
