"""Catalog sources: templated SQL files and tables in a database chosen at run time."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

PLACEHOLDER = "$DATABASE"
_IDENTIFIER = re.compile(r"[A-Za-z0-9_]+")


def check_identifier(name: str) -> str:
    """Accept only plain identifiers (letters, digits, underscore)."""
    if not isinstance(name, str) or not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def render_sql(text: str, database: str) -> str:
    """Replace every ``$DATABASE`` with the database name.

    Line breaks are kept, so a ``--`` comment ends at its line; empty lines are
    dropped; any other ``$`` text is left alone. The name is checked first.
    """
    check_identifier(database)
    lines = [ln for ln in text.splitlines() if ln.strip() != ""]
    body = "\n".join(ln.replace(PLACEHOLDER, database) for ln in lines)
    return body.rstrip().rstrip(";")


def read_sql(spark: SparkSession, query_file: str, database: str) -> DataFrame:
    """Run a query file, in any store that Spark reads, against ``database``."""
    check_identifier(database)
    text = spark.read.text(query_file, wholetext=True).first()[0]
    return spark.sql(render_sql(text, database))


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read ``database.table`` from the session catalog."""
    return spark.table(f"`{check_identifier(database)}`.`{check_identifier(table)}`")
