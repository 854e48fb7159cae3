"""People who are enrolled under several member numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.scalar import is_valid_date
from canopy.operators.linking import components, one_error_links

PERSON = ("mbr_nbr", "lst_nm", "fst_nm", "dob")


def member_identities(rows: DataFrame) -> DataFrame:
    """The different member numbers, names and birth dates in enrollment rows, where all are known and the date is valid."""
    return rows.select(*PERSON).dropna().where(is_valid_date(F.col("dob"))).distinct()


def same_person(identities: DataFrame) -> DataFrame:
    """People with several member numbers: ``dob``, their ``mbr_nbrs`` and the number of ``records``.

    Records are of one person if they share the birth date and their names are equal
    or one typing error apart, directly or through others. Case and spaces within
    first and last name don't matter.
    """
    name = F.lower(F.concat_ws(" ", F.replace("fst_nm", F.lit(" "), F.lit("")), F.replace("lst_nm", F.lit(" "), F.lit(""))))
    records = identities.select(*PERSON).distinct().withColumn("name", name)
    least = components(one_error_links(records.select("dob", "name").distinct(), "dob", "name"), "dob").withColumnRenamed("node", "name")
    people = records.join(least, ["dob", "name"], "left").groupBy("dob", F.coalesce("least", "name").alias("person"))
    found = people.agg(F.sort_array(F.collect_set("mbr_nbr")).alias("mbr_nbrs"), F.count("*").alias("records"))
    return found.where(F.size("mbr_nbrs") > 1).select("dob", "mbr_nbrs", "records")
