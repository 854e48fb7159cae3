"""Hard negatives for training embeddings: rows of another label that lie close to an anchor.

Anchors are taken in slabs of bounded size, and each slab meets all rows in tiles.
The inner products of a tile are exact integers, multiplied by Strassen's
recursion: seven products of quarters instead of eight, with zeros added where a
side is odd. Every task holds only the best few rows for each anchor; these are
merged between tiles and, at the end, between tasks.

A slab takes two passes. The first finds each anchor's nearest rows of its own
label. Their scores set the windows in which the second looks for negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.arrow import batches_of
from canopy.session import work_dir

#: Numbers in the vectors of one slab of anchors (16 MB), and rows in a tile.
SLAB_VALUES, TILE_ROWS = 1 << 21, 2048

#: Sides up to this length are multiplied directly.
LEAF = 32

#: Stands for no score; products never get this low.
NONE = -(1 << 63) + 1


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of int64 matrices. Sums that pass 64 bits on the way wrap around and come back, so the result is exact if it fits."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    if m % 2 or k % 2 or n % 2:
        return multiply(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1, p2, p3 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    p4, p5 = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    p6, p7 = multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


class Best(NamedTuple):
    """The best rows found for each place: parallel arrays of places, scores and row ids."""

    place: np.ndarray
    score: np.ndarray
    row: np.ndarray

    def merged(self, other: Best, most: int) -> Best:
        """The first ``most`` of both for each place: higher scores first, then smaller ids."""
        place, score, row = (np.concatenate(pair) for pair in zip(self, other, strict=True))
        order = np.lexsort((row, -score, place))
        place, score, row = place[order], score[order], row[order]
        kept = np.arange(len(place)) - np.searchsorted(place, place) < most
        return Best(place[kept], score[kept], row[kept])


EMPTY = Best(*(np.zeros(0, np.int64) for _ in range(3)))


def best_of(scores: np.ndarray, ids: np.ndarray, places: np.ndarray, most: int) -> Best:
    """From a tile with a row for each of ``places``: its entries that can be among the first ``most``."""
    if scores.shape[1] > most:
        cut = np.partition(scores, scores.shape[1] - most, axis=1)[:, -most]
        at, column = np.nonzero((scores >= cut[:, None]) & (scores > NONE))
    else:
        at, column = np.nonzero(scores > NONE)
    return Best(places[at], scores[at, column], ids[column])


class Slab(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _slab(batch: pa.RecordBatch | pa.Table, width: int) -> Slab:
    table = pa.Table.from_batches([batch]) if isinstance(batch, pa.RecordBatch) else batch
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return Slab(table["id"].to_numpy(), table["label"].to_numpy(), values.reshape(-1, width))


def whole_vectors(rows: DataFrame, is_anchor: Column, scale: int, key: str, vector: str, label: str) -> tuple[DataFrame, int]:
    """The usable rows with integer vectors of one width: ``id``, ``label``, ``vector`` and ``is_anchor``; and that width."""
    width = max(1, rows.agg(F.max(F.size(vector))).first()[0] or 1)
    most = math.isqrt((1 << 62) // width)
    scaled = F.transform(F.col(vector), lambda x: x.cast("double") * scale)
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & F.forall(scaled, lambda x: F.coalesce(F.abs(x) < most, F.lit(False)))
    padded = F.slice(F.concat(F.transform(scaled, lambda x: F.floor(x)), F.array_repeat(F.lit(0).cast("long"), width)), 1, width)
    found = rows.where(usable).select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), padded.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    return found, width


def _search(rows: DataFrame, width: int, most: int, slab: Slab, tile_scores) -> DataFrame:
    """The first ``most`` rows for each place: ``place``, ``score``, ``row`` and ``rank``.

    ``tile_scores(slab, tile, products)`` gives (places, scores) for a tile of rows,
    ``NONE`` where a row is no match.
    """
    shared = rows.sparkSession.sparkContext.broadcast(slab)
    schema = pa.schema([("place", pa.int64()), ("score", pa.int64()), ("row", pa.int64())])

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slab, best = shared.value, EMPTY
        for batch in batches:
            for i in range(0, batch.num_rows, TILE_ROWS):
                tile = _slab(batch.slice(i, TILE_ROWS), width)
                for places, scores in tile_scores(slab, tile, multiply(slab.vectors, tile.vectors.T)):
                    best = best.merged(best_of(scores, tile.ids, places, most), most)
        yield from batches_of(zip(*(x.tolist() for x in best), strict=True), schema)

    found = rows.select("id", "label", "vector").mapInArrow(tiles, "place long, score long, row long")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Up to ``negatives`` hard negatives for every anchor and each of its up to ``positives`` nearest rows of its label.

    Vectors are multiplied by ``scale`` and rounded down; a score is the inner product
    with the anchor. A negative has another label and a score within ``window``, in
    percent of the positive's. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, label or vector, or with a component that is null, not finite,
    or so large that products could pass 64 bits, take no part. Shorter vectors end in
    zeros. Rows with the anchor's own id are not its positives; repeated rows count
    each. Without anchors, positives or negatives there are no rows.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "hard-negatives")
    found, width = whole_vectors(rows, is_anchor, scale, key, vector, label)
    anchors = found.where("is_anchor")
    slabs = max(1, -(-anchors.count() * width // SLAB_VALUES))
    anchors.withColumn("slab", F.pmod(F.xxhash64("id"), F.lit(slabs))).write.parquet(f"{folder}/anchors")
    low, high = window

    def same_label(slab: Slab, tile: Slab, products: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        match = (slab.labels[:, None] == tile.labels) & (slab.ids[:, None] != tile.ids)
        yield np.arange(len(slab.ids)), np.where(match, products, NONE)

    for number in range(slabs):
        slab = _slab(spark.read.parquet(f"{folder}/anchors").where(F.col("slab") == number).select("id", "label", "vector").toArrow(), width)
        near = sorted(tuple(r) for r in _search(found, width, positives, slab, same_label).select("place", "rank", "row", "score").collect())  # a few for each anchor of the slab
        groups = [[i for i, (_, rank, *_) in enumerate(near) if rank == wanted] for wanted in range(1, positives + 1)]
        bounds = [(place, -(-low * score // 100), high * score // 100) for place, _, _, score in near]

        def in_window(slab: Slab, tile: Slab, products: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            other = slab.labels[:, None] != tile.labels
            for group in filter(None, groups):
                at, least, most = (np.array(x, np.int64) for x in zip(*(bounds[i] for i in group), strict=True))
                scores = products[at]
                yield np.array(group, np.int64), np.where(other[at] & (scores >= least[:, None]) & (scores <= most[:, None]), scores, NONE)

        pairs = spark.createDataFrame([(i, int(slab.ids[place]), row, score) for i, (place, _, row, score) in enumerate(near)], "place long, anchor_id long, positive_id long, positive_score long")
        hard = _search(found, width, negatives, slab, in_window).join(F.broadcast(pairs), "place")
        hard.select("anchor_id", "positive_id", "rank", F.col("row").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{folder}/found/slab={number}")
    return spark.read.parquet(f"{folder}/found").drop("slab")
