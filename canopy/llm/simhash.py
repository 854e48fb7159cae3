"""Near-duplicates by SimHash fingerprints, found at the anchors of a covering code.

Comparing all fingerprints is quadratic, so they meet at anchors. Of the 64 bits,
three parts of 21 or 22 are taken. Fingerprints that differ in at most 5 bits
differ in at most one bit in some part. The anchors of a part are the 4096 words
of the binary Golay code of length 23, which has a word within 3 bits of
everything (its covering radius). A fingerprint goes to every anchor within 4
bits of its part, the radius plus the difference allowed there. The anchor within
3 bits is its home; whoever is one bit away from it there is at that anchor too,
so comparing what is at home at an anchor with all that came to it misses nothing.

An anchor with very many fingerprints is divided into cells. The bits outside the
anchor's part are cut into two pieces more than the bits that may differ, so two
pieces of any linked fingerprints are equal, and they meet in the cell of these two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.arrow import batches_of
from canopy.llm.components import components
from canopy.llm.shingles import shingle_hashes
from canopy.session import work_dir

#: Generator polynomial of the binary Golay code of length 23: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY, LENGTH, CHECK_BITS, RADIUS = 0b110001110101, 23, 11, 3

#: First bit and width of each part of a fingerprint.
PARTS = ((0, 21), (21, 21), (42, 22))

#: Fingerprints that differ in more bits may differ by two in every part.
MOST_DISTANCE = 5

#: Fingerprints compared by one task at a time; a fuller anchor or cell is split into blocks of this size.
BLOCK = 20_000


def fingerprint(text: str | None, width: int) -> int:
    """Signed 64-bit SimHash: a bit is set if more than half of the text's shingle hashes have it; 0 without words."""
    hashes = shingle_hashes(text, width)
    if not len(hashes):
        return 0
    ones = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, width: int) -> Column:
    @F.pandas_udf("long")
    def made(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, width) for x in texts], dtype="int64")

    return made(text)


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each word by the generator: equal for words that a code word sets apart."""
    rest = words.astype(np.int64)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY << (bit - CHECK_BITS)), rest)
    return rest


def steps_to_anchors() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the changes of up to 4 bits that lead to a code word: home first, then the others; and how many."""
    changes = np.array([sum(1 << b for b in bits) for n in range(RADIUS + 2) for bits in combinations(range(LENGTH), n)])
    to = syndromes(changes)
    order = np.argsort(to, kind="stable")
    counts = np.bincount(to, minlength=1 << CHECK_BITS)
    table = np.full((len(counts), counts.max()), -1)
    table[to[order], np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)] = changes[order]
    return table, counts


def at_anchors(nodes: DataFrame) -> DataFrame:
    """Every fingerprint (``bits``) once for each anchor it goes to, ``home`` at the nearest of each part."""
    schema = pa.schema([("anchor", pa.int32()), ("home", pa.bool_()), ("bits", pa.int64())])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = steps_to_anchors()
        for batch in batches:
            bits = batch.column(0).to_numpy()
            for k, (first, width) in enumerate(PARTS):
                word = (bits.view(np.uint64) >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
                kind = syndromes(word)
                row = np.repeat(np.arange(len(word)), counts[kind])
                turn = np.arange(len(row)) - np.repeat(np.cumsum(counts[kind]) - counts[kind], counts[kind])
                code = (word[row] ^ table[kind[row], turn]) >> CHECK_BITS  # the rest of a code word follows from these bits
                anchor = (k << (LENGTH - CHECK_BITS)) + code
                yield pa.record_batch([pa.array(x, t) for x, t in zip((anchor, turn == 0, bits[row]), schema.types, strict=True)], schema=schema)

    return nodes.select("bits").mapInArrow(placed, "anchor int, home boolean, bits long")


def joined(home: np.ndarray, bits: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that hold together what the close pairs at one anchor connect: one less than the members of each connected set."""
    group = np.arange(len(bits))
    unsigned = bits.view(np.uint64)  # of signed numbers, bitwise_count takes the absolute value
    for i in np.flatnonzero(home):
        near = group[np.bitwise_count(unsigned ^ unsigned[i]) <= distance]
        if len(near) > 1 and (near != near[0]).any():
            found = np.unique(near)
            group[np.isin(group, found)] = found[0]
    for i in np.flatnonzero(group != np.arange(len(bits))):
        yield int(bits[i]), int(bits[group[i]])


def cells(distance: int) -> Column:
    """The cells in which fingerprints at one anchor meet: for each two pieces, their bits."""
    found = F.lit(None)
    for k, (first, width) in enumerate(PARTS):
        outside = [b for b in range(64) if not first <= b < first + width]
        pieces = [sum(1 << b for b in outside[i :: distance + 2]) for i in range(distance + 2)]
        masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(pieces, 2)]
        of_part = F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(mask).cast("long"))) for i, mask in enumerate(masks)))
        found = F.when(F.shiftright("anchor", LENGTH - CHECK_BITS) == k, of_part).otherwise(found)
    return found


def links(nodes: DataFrame, distance: int, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that connect every two fingerprints within ``distance`` bits, directly or through others.

    An anchor is divided into cells if it has so many fingerprints that splitting
    it into blocks would copy each of them more often.
    """
    if not 0 <= distance <= MOST_DISTANCE:
        raise ValueError(f"distance must be from 0 to {MOST_DISTANCE}")
    placed, copies = at_anchors(nodes), comb(distance + 2, 2)
    # A row for each of the 12,288 anchors at most.
    sizes = [(r["anchor"], r["count"]) for r in placed.groupBy("anchor").count().collect()]
    blocks = nodes.sparkSession.createDataFrame([(anchor, -(-n // block)) for anchor, n in sizes], "anchor int, blocks int")
    known = placed.join(F.broadcast(blocks), "anchor")
    found = compared(known.where(F.col("blocks") <= copies).withColumn("cell", F.lit(0).cast("long")), distance)
    if any(n > copies * block for _, n in sizes):
        dealt = known.where(F.col("blocks") > copies).select("anchor", F.explode(cells(distance)).alias("cell"), "home", "bits")
        full = dealt.groupBy("anchor", "cell").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
        found = found.unionByName(compared(dealt.join(full, ["anchor", "cell"]), distance))
    return found


def compared(placed: DataFrame, distance: int) -> DataFrame:
    """Links among the fingerprints of each ``anchor`` and ``cell``, every two of its ``blocks`` apart."""
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = placed.select("anchor", "cell", "home", "bits", own.alias("own"), other.alias("other"))
    dealt = dealt.select("anchor", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "home", "bits")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[int, int]]:
            held: list[np.ndarray] = []  # columns of the last group, which may go on in the next batch
            for batch in batches:
                columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                if held:
                    columns = [np.concatenate(x) for x in zip(held, columns, strict=True)]
                cuts = np.flatnonzero(np.any([x[1:] != x[:-1] for x in columns[:4]], axis=0)) + 1
                for start, end in zip([0, *cuts[:-1]], cuts, strict=False):
                    yield from group(columns, start, end)
                held = [c[cuts[-1] if len(cuts) else 0 :] for c in columns]
            if held:
                yield from group(held, 0, len(held[0]))

        def group(columns: list[np.ndarray], start: int, end: int) -> Iterator[tuple[int, int]]:
            return joined(columns[4][start:end], columns[5][start:end], distance)

        yield from batches_of(found(), schema)

    together = ["anchor", "cell", "i", "j"]
    return dealt.repartition(*together).sortWithinPartitions(*together).mapInArrow(linked, "a long, b long")


def fingerprinted(docs: DataFrame, width: int, distance: int, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``bits`` and ``text_hash`` of every row; and for each fingerprint ``bits``, its ``component`` and that one's ``component_id``."""
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "simhash")
    docs.select(docs[id_column].cast("long").alias("doc_id"), fingerprint_of(docs[text_column], width).alias("bits"), F.xxhash64(docs[text_column]).alias("text_hash")).write.parquet(f"{folder}/fingerprints")
    made = spark.read.parquet(f"{folder}/fingerprints")
    made.groupBy("bits").agg(F.min("doc_id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    connected = distinct.join(components(links(distinct, distance)), F.col("bits") == F.col("node")).select("bits", "component", "first")
    least = connected.groupBy("component").agg(F.min("first").alias("least"))
    named = distinct.join(connected.join(least, "component").select("bits", "component", "least"), "bits", "left")
    return made, named.select("bits", F.coalesce("component", "bits").alias("component"), F.coalesce("least", "first").alias("component_id"))


def near_duplicates(docs: DataFrame, width: int, distance: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` of every row.

    Shingles have ``width`` words; texts are linked if their fingerprints differ
    in at most ``distance`` bits (5 at most), and a component's id is the smallest
    document id reachable over links. Equal fingerprints count as one, so copies
    are never paired. Null and empty texts have fingerprint 0. Rows with a null
    id are in a component if another row has their fingerprint; else it is null.
    """
    made, named = fingerprinted(docs, width, distance, id_column, text_column)
    return made.join(named, "bits").select("doc_id", F.col("bits").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, width: int, distance: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row of each component: that with the smallest id.

    Rows without an id come last in this order. Different texts that repeat an id
    are judged each for itself; rows equal in id and text count as one.
    """
    made, named = fingerprinted(docs, width, distance, id_column, text_column)
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    # One row a fingerprint before the join, however many texts share it.
    firsts = made.groupBy("bits").agg(F.min(order).alias("first")).join(named, "bits")
    kept = firsts.groupBy("component").agg(F.min("first").alias("first")).select(F.concat_ws(":", "first.id", "first.hash").alias("key"))
    rows = docs.select(F.struct("*").alias("row"), F.concat_ws(":", docs[id_column].cast("long"), F.xxhash64(docs[text_column])).alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
