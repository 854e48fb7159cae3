"""A stored table of nested entities kept current from a change feed.

Plain Parquet has no in-place MERGE, so the store is log-structured: every
merge appends one version row per entity it changes, stamped with the winning
delivery's (sent time, id) and its number of rows, and readers keep, per key,
the version with the greatest stamp. A terminated entity gets a tombstone.

A delivery may arrive in parts. The rows of winning deliveries are therefore
kept beside the versions; when more rows of the stored winner come in, the
entity is built again from all of them. Merging is order-independent and
idempotent: replaying a delivery, merging batches in another order or retrying
a micro-batch after a crash all end in the same current table.

Everything is stored by hash bucket of the key, so a merge opens only the
buckets that its batch touches. A bucket is written by as many tasks as its size
asks for. ``compact`` writes a new generation of the store, with more buckets if
it has outgrown them; it counts only once it is complete.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canopy.operators.feed import FeedSpec, winner_rows, winners
from canopy.session import checkpoint_root, path_exists

STAMP_SENT = "win_sent"
STAMP_ID = "win_id"
STAMP_ROWS = "win_rows"
DELETED = "deleted"
BUCKET = "key_bucket"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def newest_generation(spark: SparkSession, path: str, last_part: str) -> int:
    """Number of the newest complete generation below ``path``, -1 without one; ``last_part`` is written last."""
    n = 0
    while path_exists(spark, f"{path}/{n:06d}/{last_part}/_SUCCESS"):
        n += 1
    return n - 1


def write_buckets(rows: DataFrame, path: str, mode: str) -> None:
    """Write rows by bucket. Spark gives each task a fair size: it splits large buckets and joins small ones."""
    rows.hint("rebalance", BUCKET).write.mode(mode).partitionBy(BUCKET).parquet(path)


class EntityStore:
    """Nested entities keyed by ``keys``, stored as Parquet at ``path`` (a shared folder).

    ``buckets`` is for a new store; an existing one keeps the number it was written with.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 16):
        checkpoint_root(spark)
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.buckets = buckets

    def _folder(self, generation: int | None = None) -> str:
        n = newest_generation(self.spark, self.path, "entities") if generation is None else generation
        return f"{self.path}/{n:06d}"

    def _bucket(self, buckets: int) -> Column:
        """The key's bucket; its column carries the number of buckets into the stored schema."""
        return bucket_of(self.keys, buckets).alias(BUCKET, metadata={"buckets": buckets})

    def stored_buckets(self) -> int:
        return self.spark.read.parquet(f"{self._folder()}/schema").schema[BUCKET].metadata.get("buckets", self.buckets)

    def seed(self, entities: DataFrame) -> None:
        """Replace the store with ``entities`` (keys plus payload), none of them from the feed."""
        seeded = entities.select(
            "*",
            F.lit(None).cast("timestamp").alias(STAMP_SENT),
            F.lit(None).cast("long").alias(STAMP_ID),
            F.lit(0).cast("long").alias(STAMP_ROWS),
            F.lit(False).alias(DELETED),
            self._bucket(self.buckets),
        )
        folder = self._folder(newest_generation(self.spark, self.path, "entities") + 1)
        seeded.limit(0).write.mode("overwrite").parquet(f"{folder}/schema")
        write_buckets(seeded, f"{folder}/entities", "overwrite")

    def exists(self) -> bool:
        """Whether the store has been seeded (so a restarted job resumes instead of re-seeding)."""
        return newest_generation(self.spark, self.path, "entities") >= 0

    def versions(self, buckets: list[int] | None = None) -> DataFrame:
        folder = self._folder()
        stored = self.spark.read.schema(self.spark.read.parquet(f"{folder}/schema").schema).parquet(f"{folder}/entities")
        return stored if buckets is None else stored.where(F.col(BUCKET).isin(buckets))

    def latest(self) -> DataFrame:
        """The newest version of every key, tombstones included.

        It is found from keys and stamps, combined map-side, so a key with very
        many versions does not load one task. The entities are then picked by
        their place in the stored files and never sorted, however large they
        are. A seed version (null stamp) loses to any delivered version.
        """
        versions = self.versions()
        place = [BUCKET, "__file", "__row"]
        placed = versions.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
        newest = placed.groupBy(*self.keys).agg(F.max(F.struct(self._stamp().alias("stamp"), *place)).alias("__v"))
        picked = placed.join(newest.select(*[F.col("__v")[c].alias(c) for c in place]).hint("shuffle_hash"), place, "left_semi")
        return picked.select(*self.keys, *[c for c in versions.columns if c not in self.keys])

    @staticmethod
    def _stamp() -> Column:
        return F.struct(F.col(STAMP_SENT).isNotNull().alias("delivered"), F.col(STAMP_SENT).alias("sent"), F.col(STAMP_ID).alias("id"), F.col(STAMP_ROWS).alias("rows"))

    def current(self) -> DataFrame:
        """Live entities: the newest version of each key unless it is a tombstone."""
        return self.latest().where(~F.col(DELETED)).drop(DELETED, BUCKET, STAMP_ROWS)

    def merge(self, feed: DataFrame, spec: FeedSpec, build: Callable[[DataFrame], DataFrame]) -> None:
        """Merge one batch of the feed: insert, replace and delete entities by key.

        ``build`` turns the distinct rows of winning FULL deliveries into
        entities: keys plus payload, one row per key. A delivery older than the
        stored winner changes nothing; more rows of that winner are added to it.
        """
        feed = feed.persist()
        try:
            self._merge(feed, spec, build)
        finally:
            feed.unpersist()

    def _merge(self, feed: DataFrame, spec: FeedSpec, build: Callable[[DataFrame], DataFrame]) -> None:
        buckets = self.stored_buckets()
        best = winners(feed, spec).withColumn(BUCKET, bucket_of(self.keys, buckets)).checkpoint(eager=True)
        touched = sorted(r[0] for r in best.select(BUCKET).distinct().collect())
        if not touched:
            return
        folder = self._folder()
        # Only keys and stamps are read to compare, not the nested entities.
        stored = self.versions(touched).groupBy(*self.keys).agg(F.max(self._stamp()).alias("stored"))
        stored = stored.select(*[F.col(k).alias(f"__{k}") for k in self.keys], "stored")
        ahead = best.join(stored, [best[k].eqNullSafe(stored[f"__{k}"]) for k in self.keys], "left")
        order = F.struct("win_sent", "win_id"), F.struct("stored.sent", "stored.id")
        undelivered = F.coalesce(~F.col("stored.delivered"), F.lit(True))
        ahead = ahead.where(undelivered | (order[0] >= order[1])).select(
            *[best[k] for k in self.keys], BUCKET, "win_id", "win_sent", "win_kind", F.when(~undelivered & (order[0] == order[1]), F.col("stored.rows")).alias("had")
        ).checkpoint(eager=True)

        full = ahead.where(F.col("win_kind") == spec.full)
        kept = [c for c in feed.columns if c not in (spec.id, spec.sent, spec.received, spec.kind)]
        arrived = winner_rows(feed, spec, full).select(*kept, F.col(spec.id).cast("long").alias("win_id"), F.col(spec.sent).alias("win_sent"), bucket_of(self.keys, buckets).alias(BUCKET)).distinct()
        write_buckets(arrived, f"{folder}/rows", "append")
        rows = self._rows(folder, arrived.schema, touched).join(full.select(*self.keys, "win_id", "win_sent"), [*self.keys, "win_id", "win_sent"], "left_semi").select(*kept).distinct()
        counts = rows.groupBy(*self.keys).agg(F.count("*").alias(STAMP_ROWS))
        grown = full.join(counts, self.keys).where(F.col("had").isNull() | (F.col(STAMP_ROWS) > F.col("had"))).checkpoint(eager=True)

        built = build(rows.join(grown.select(*self.keys), self.keys, "left_semi"))
        payload = [c for c in built.columns if c not in self.keys]
        schema = self.versions().schema
        stamps = [F.col("win_sent").alias(STAMP_SENT), F.col("win_id").cast("long").alias(STAMP_ID)]
        replaced = built.join(grown, self.keys).select(*self.keys, *payload, *stamps, STAMP_ROWS, F.lit(False).alias(DELETED), BUCKET)
        ended = ahead.where((F.col("win_kind") == spec.term) & F.col("had").isNull()).select(
            *self.keys, *[F.lit(None).cast(schema[c].dataType).alias(c) for c in payload], *stamps, F.lit(0).cast("long").alias(STAMP_ROWS), F.lit(True).alias(DELETED), BUCKET
        )
        write_buckets(replaced.unionByName(ended).select(*schema.fieldNames()), f"{folder}/entities", "append")

    def _rows(self, folder: str, schema: StructType, buckets: list[int]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{folder}/rows").where(F.col(BUCKET).isin(buckets))

    def compact(self, buckets: int | None = None) -> None:
        """Write a new generation with the newest versions only (tombstones kept, so late replays stay ignored).

        ``buckets``: their new number, for a store that has grown. Readers and merges
        use the new generation once its last part is complete; a stop before that
        leaves the store as it was. Earlier generations may then be removed.
        """
        old, bucket = self._folder(), self._bucket(buckets or self.stored_buckets())
        new = self._folder(newest_generation(self.spark, self.path, "entities") + 1)
        columns = [bucket if c == BUCKET else F.col(c) for c in self.versions().columns]
        latest = self.latest().select(*columns).checkpoint(eager=True)
        self.spark.read.parquet(f"{old}/schema").select(*columns).write.mode("overwrite").parquet(f"{new}/schema")
        if path_exists(self.spark, f"{old}/rows/_SUCCESS"):
            stamps = latest.select(*self.keys, F.col(STAMP_ID).alias("win_id"), F.col(STAMP_SENT).alias("win_sent"))
            rows = self.spark.read.parquet(f"{old}/rows").join(stamps, [*self.keys, "win_id", "win_sent"], "left_semi").distinct()
            write_buckets(rows.withColumn(BUCKET, bucket), f"{new}/rows", "overwrite")
        write_buckets(latest, f"{new}/entities", "overwrite")
