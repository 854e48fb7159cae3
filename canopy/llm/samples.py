"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """CRC-32 of the key as text, modulo ``folds``."""
    return (F.crc32(key.cast("string").cast("binary")) % folds).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, each: int, usable: Column | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Up to ``each`` documents of label 0 and of label 1: ``key``, ``text``, ``label``, ``weight`` and ``place``.

    Documents are taken in the order of a hash of their key, so the same ones
    every time; ``place`` is the position in that order among those of the label, from 1.
    ``weight`` is how many labelled documents each stands for.
    ``usable`` is a condition on the columns of ``labels``. Fewer than 2 x
    ``each`` keys are joined to the texts.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
    known = known if usable is None else known.where(usable)
    known = known.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    ordered = [F.xxhash64("_key"), F.col("_key")]
    taken = [known.where(F.col("label") == v).orderBy(*ordered).limit(each).withColumn("weight", F.lit(max(1.0, counts.get(v, 0) / each))) for v in (0.0, 1.0)]
    place = F.dense_rank().over(Window.partitionBy("label").orderBy(*ordered))
    chosen = F.broadcast(taken[0].unionByName(taken[1]).withColumn("place", place))
    return docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(chosen, F.col("key") == F.col("_key")).select("key", "text", "label", "weight", "place")
