"""From raw documents to training sequences, in stages that each read what the last one wrote.

Toxic documents go, then exact copies, then all but one of each group of near
copies; the rest is mixed by source to target weights and packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import exact_dedup, mixing, packing, simhash, toxicity
from canopy.llm.jobs import SIMHASH_DISTANCE, SIMHASH_WIDTH, table
from canopy.llm.tokens import tokenizer_file
from canopy.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not reject; null and empty texts stay."""
    model = toxicity.fit(table(spark, sf_dir), table(spark, sf_dir, "labels"))
    scored = model(docs.select(F.struct("*").alias("row"), F.col("text")), "score")
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id; null texts are equal to empty ones."""
    return exact_dedup.exact_duplicates(docs).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return simhash.without_near_duplicates(docs, SIMHASH_WIDTH, SIMHASH_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of its source takes it."""
    mixed = mixing.mix(docs)
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, packed into sequences of 4096 tokens, with their token ids."""
    return packing.pack(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored in the shared folder."""
    folder, docs = work_dir(spark, "pipeline"), table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
