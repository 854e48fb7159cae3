"""The operators applied to the tables of a corpus folder.

Each job takes a session and the folder that holds ``documents.parquet`` (and
``labels.parquet``) and returns a row for every document, or for every piece of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import collocations, exact_dedup, mixing, packing, quality, repeated_text, secret_scan, sharding, simhash, token_store, toxicity
from canopy.llm.tokens import tokenizer_file
from canopy.session import work_dir

#: Words in a shingle and differing bits for near-duplicates by SimHash.
SIMHASH_WIDTH, SIMHASH_DISTANCE = 4, 4

SHARDS = 40


def table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack(table(spark, folder), tokenizer_file())


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text: counts of the basic kinds, a digest of their spans, and the spans of all kinds."""
    docs = table(spark, folder)
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    basic = ("assign", "access", "hex")

    def written(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, basic), F.sha2(written(F.filter("found", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text, with the documents held out from fitting marked."""
    scored = quality.score(table(spark, folder), table(spark, folder, "labels"), keep=("doc_id",))
    return scored.select("row.doc_id", "held_out", "score", "predicted")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, folder), SIMHASH_WIDTH, SIMHASH_DISTANCE)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mix(table(spark, folder), keep=("doc_id",))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text, with the documents held out from fitting marked."""
    scored = toxicity.score(table(spark, folder), table(spark, folder, "labels"), keep=("doc_id",))
    return scored.select("row.doc_id", "held_out", "score", "predicted")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, and its shard if one more is added."""
    return sharding.assign_shards(table(spark, folder), SHARDS)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, bit-packed, and read them back."""
    path = work_dir(spark, "tokens")
    token_store.write_tokens(table(spark, folder), path, tokenizer_file())
    return token_store.read_documents(spark, path)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and whether it is the one that stays."""
    found = exact_dedup.exact_duplicates(table(spark, folder).select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept", F.col("digest").alias("text_sha256"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words go together most."""
    return collocations.collocations(table(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps when passages that stand earlier in the corpus are removed."""
    found = repeated_text.without_repeats(table(spark, folder))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
