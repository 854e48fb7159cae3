"""Exact duplicates, found by a stream that remembers every text it has seen.

Documents are landed in the shared folder and read from there as a stream. Its
keyed state lives on disk (RocksDB) and never expires. For the digest of every
normalised text it holds the smallest document id, the place of that row in the
landed table, and the number of rows. Documents that arrive later, in another
run over the same folders, meet the same state. Where a digest was hit more than
once, the whole texts are compared before rows count as copies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.session import work_dir

#: Keep the state on disk, and let files grow with it: set aside in advance, they take megabytes for each partition.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: A group of copies is dealt over up to so many parts, one for each so many rows.
PARTS, PART_ROWS = 16, 100


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def land(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text", digest: Column | None = None) -> None:
    """Append documents to the landed table: all their columns as ``row``, ``id``, ``digest``, and ``place``, which names the landing and the row in it.

    ``digest`` is over the normalised text; SHA-256 unless given.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("id"), (F.sha2(normalised(F.col(text_column)), 256) if digest is None else digest).alias("digest"))
    place = F.concat_ws("-", F.lit(uuid.uuid4().hex[:8]), F.monotonically_increasing_id())
    rows.withColumn("place", place).write.mode("append").parquet(f"{folder}/landed")


def remember(spark: SparkSession, folder: str) -> DataFrame:
    """Stream what was landed since the last call through the state; return one row a digest.

    Columns: ``digest``, ``keep_id`` (smallest id), ``keep_place`` and ``copies``.
    A run that stops half-way goes on from its checkpoint when called again.
    """
    landed = spark.readStream.schema(spark.read.parquet(f"{folder}/landed").schema).parquet(f"{folder}/landed")
    # Rows without an id come last; place alone decides among them.
    seen = landed.groupBy("digest").agg(F.min("id").alias("keep_id"), F.coalesce(F.min_by("place", "id"), F.min("place")).alias("keep_place"), F.count("*").alias("copies"))

    def keep(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/seen/batch={batch}")  # its own folder: a repeated batch replaces itself

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        seen.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state").foreachBatch(keep).trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    newest = F.max_by(F.struct("keep_id", "keep_place", "copies"), "batch").alias("last")
    return spark.read.schema("digest string, keep_id long, keep_place string, copies long, batch int").parquet(f"{folder}/seen").groupBy("digest").agg(newest).select("digest", "last.*")


def duplicates(spark: SparkSession, folder: str, text_column: str = "text") -> DataFrame:
    """Every landed row with ``keep_id``, ``keep_place`` and ``copies`` of its group of equal texts."""
    groups = remember(spark, folder)
    landed = spark.read.parquet(f"{folder}/landed").withColumn("_part", F.pmod(F.xxhash64("place"), F.lit(PARTS)))
    # Only groups with copies are looked up, by digest and part, so that a large group is dealt over many tasks.
    repeated = groups.where("copies > 1").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    hits = landed.select("digest", "_part", "id", "place", normalised(F.col("row")[text_column]).alias("text")).join(repeated, ["digest", "_part"])
    share = F.least(F.lit(PARTS), F.ceil(F.col("copies") / PART_ROWS)).cast("long")
    hits.select("digest", "id", "place", "text", "keep_place", share.alias("parts"), F.pmod("_part", share).alias("part")).write.mode("overwrite").parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")
    # The text that stays is sent to every part of its group; small groups have one.
    first = hits.where("place = keep_place").select("digest", F.col("text").alias("first_text"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    mixed = hits.join(first, ["digest", "part"]).where("text <> first_text").select("digest").distinct()
    alone = F.col("copies").isNull()
    found = landed.join(repeated, ["digest", "_part"], "left").drop("_part").withColumns({"keep_id": F.when(alone, F.col("id")).otherwise(F.col("keep_id")), "keep_place": F.coalesce("keep_place", "place"), "copies": F.coalesce("copies", F.lit(1).cast("long"))})
    if mixed.isEmpty():
        return found
    # Different texts share a digest: their rows are grouped by the texts themselves.
    split = hits.join(mixed, "digest", "left_semi")
    own = split.groupBy("digest", "text").agg(F.min("id").alias("own_id"), F.coalesce(F.min_by("place", "id"), F.min("place")).alias("own_place"), F.count("*").alias("own_copies"))
    own = split.select("digest", "text", "place").join(own, ["digest", "text"]).select("place", "own_id", "own_place", "own_copies")
    right = {"keep_id": F.when(F.col("own_copies").isNull(), F.col("keep_id")).otherwise(F.col("own_id")), "keep_place": F.coalesce("own_place", "keep_place"), "copies": F.coalesce("own_copies", "copies")}
    return found.join(own, "place", "left").withColumns(right).drop("own_id", "own_place", "own_copies")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` (as ``row``) with its ``digest``, ``keep_id``, ``copies`` and whether it is the one ``kept``.

    Texts are equal if they are after normalising white space; null is empty. Of
    equal texts the row with the smallest id is kept; of repeated ids, and if no
    row has an id, just one of them. An empty table gives no rows.
    """
    folder = work_dir(docs.sparkSession, "exact-dedup")
    land(docs, folder, id_column, text_column)
    found = duplicates(docs.sparkSession, folder, text_column)
    return found.select("row", "id", "digest", "keep_id", "copies", (F.col("place") == F.col("keep_place")).alias("kept"))
