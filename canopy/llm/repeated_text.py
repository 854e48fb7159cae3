"""Text that occurs again, removed after sorting suffixes in blocks and buckets.

Two suffixes repeat each other if their first ``length`` bytes are equal. Sorting
every suffix of a corpus by so many bytes would take many times its size. So the
suffixes at a difference cover are ranked first: at positions whose remainder is
in a small set that holds two members at every distance. Any two equal strings of
``length`` bytes have such a position at the same offset near their beginning, and
the text from there on is equal. Suffixes that reach no rank held by several
positions can't repeat, and only the text around the others is kept for sorting.

Suffixes are then sorted one range of buckets at a time, so that the sorted data
stay small beside the corpus. For ties over the whole length, only which of them
comes first in the corpus matters, so digests stand for the strings: 64 bits, and
32 of another kind to tell apart strings that share them.

The corpus lies in blocks of whole documents in ascending order of id. Within a
block equal strings are merged before they are sent; a string that very many
documents hold reaches its bucket once for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.arrow import batches_of, rows
from canopy.session import work_dir

#: Difference covers: every distance is a difference of two members modulo the key.
COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (1, 5, 11, 24, 25, 27), 57: (0, 1, 3, 13, 32, 36, 43, 52)}

#: A block is closed by the document that brings it to so many bytes.
BLOCK_BYTES = 1 << 21

#: Suffixes sorted together in one bucket, about, and ranges in which the buckets take turns.
BUCKET_SUFFIXES, TURNS = 1 << 20, 3

#: Removes the shuffled data of each step once its result is written.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TEXT = pa.schema([("block", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("data", pa.binary())])


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = a * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h += b
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(32)
    return h


def digests(data: bytes, length: int) -> np.ndarray:
    """A 64-bit digest of the ``length`` >= 8 bytes from every position that has so many after it."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    h, size = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)), 8
    while size < length:
        step = min(size, length - size)
        h, size = _mixed(h[:-step], h[step:]), size + step
    return h


def checks(data: bytes, length: int, at: np.ndarray) -> np.ndarray:
    """32 bits of a polynomial over the ``length`` bytes from each position in ``at``."""

    def powers(base: int) -> np.ndarray:
        found = np.full(len(data), base, np.uint64)
        found[:1] = 1
        return np.multiply.accumulate(found)

    base = 0xD1342543DE82EF95
    sums = np.cumsum(np.frombuffer(data, np.uint8) * powers(base))
    sums = np.concatenate((np.zeros(1, np.uint64), sums))
    # Divided by the power of its first byte, a string gives the same wherever it stands.
    return (((sums[at + length] - sums[at]) * powers(pow(base, -1, 1 << 64))[at]) >> np.uint64(32)).astype(np.uint32)


def positions(ends: list[int], length: int) -> np.ndarray:
    """Whether ``length`` bytes from each position stay inside their text."""
    whole, start = np.ones(ends[-1] if ends else 0, bool), 0
    for end in ends:
        whole[max(start, end - length + 1) : end] = False
        start = end
    return whole


def grouped(h: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal strings stand together, earlier ones first, and whether each equals the one before it."""
    order = np.argsort(h, kind="stable")
    same = h[order][1:] == h[order][:-1]
    if (same & (c[order][1:] != c[order][:-1])).any():
        order = np.lexsort((c, h))
        same = (h[order][1:] == h[order][:-1]) & (c[order][1:] == c[order][:-1])
    return order, np.concatenate((np.zeros(min(1, len(h)), bool), same))


class Strings:
    """The different strings of ``length`` bytes in a block: their places, in order of digest, and the buckets they fall into."""

    def __init__(self, data: bytes, ends: list[int], length: int, cover: int, buckets: int, turns: range):
        """``cover``: the modulus of the cover whose positions count; 0 for all. ``turns``: the buckets that count."""
        wanted = positions(ends, length)
        if cover:
            members = np.zeros(cover, bool)
            members[list(COVERS[cover])] = True
            wanted &= np.resize(members, len(wanted)) if len(wanted) else wanted
        at = np.flatnonzero(wanted)
        h = digests(data, length)[at]
        width = (1 << 64) // buckets + 1
        if len(turns) < buckets:
            mine = (h >= np.uint64(turns.start * width)) & (h <= np.uint64(min(turns.stop * width, 1 << 64) - 1))
            at, h = at[mine], h[mine]
        c = np.zeros(len(at), np.uint32) if cover else checks(data, length, at)
        order, same = grouped(h, c)
        self.at, self.same = at[order], same
        self.h, self.c = h[order][~same], c[order][~same]
        cuts = np.searchsorted(self.h, np.array([b * width for b in turns], np.uint64)).tolist() + [len(self.h)]
        self.buckets = [(b, i, j) for b, (i, j) in zip(turns, pairwise(cuts), strict=True) if i < j]

    def held(self, replies: list[dict] | None) -> np.ndarray:
        """The replies on the different strings (see ``compared``), for each place."""
        found, bits = np.zeros(len(self.h), bool), {r["bucket"]: r["bits"] for r in replies or ()}
        for bucket, i, j in self.buckets:
            found[i:j] = np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=j - i)
        return found[np.cumsum(~self.same) - 1] if len(self.at) else np.zeros(0, bool)


def compared(blocks: DataFrame, length: int, cover: int, buckets: int, turns: range) -> DataFrame:
    """For the strings of every block a reply from each bucket: ``block``, ``bucket`` and ``bits``, one for each different string.

    A bit says that another block has the string: any, at the positions of a ``cover``; else an earlier one.
    """
    sent_schema = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("h", pa.binary()), ("c", pa.binary())])
    reply_schema = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("bits", pa.binary())])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[tuple]:
            for block, ends, data in rows(batches, 1):
                found = Strings(data, ends, length, cover, buckets, turns)
                for bucket, i, j in found.buckets:
                    yield bucket, block, found.h[i:j].tobytes(), b"" if cover else found.c[i:j].tobytes()

        yield from batches_of(made(), sent_schema, 64)

    def replied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[tuple]:
            for bucket, group in groupby(rows(batches, 64), key=lambda r: r[0]):
                names, hs, cs = zip(*((block, np.frombuffer(h, np.uint64), np.frombuffer(c, np.uint32)) for _, block, h, c in group), strict=True)
                h = np.concatenate(hs)
                order, same = grouped(h, np.zeros(len(h), np.uint32) if cover else np.concatenate(cs))
                if cover:
                    same = same | np.append(same[1:], False)
                flags = np.zeros(len(h), bool)
                flags[order] = same
                for block, part in zip(names, np.split(flags, np.cumsum([len(x) for x in hs])[:-1]), strict=True):
                    yield block, bucket, np.packbits(part).tobytes()

        yield from batches_of(made(), reply_schema, 500)

    dealt = blocks.select("block", "ends", "data").mapInArrow(sent, "bucket long, block long, h binary, c binary")
    return dealt.repartition("bucket").sortWithinPartitions("bucket", "block").mapInArrow(replied, "block long, bucket long, bits binary")


def _with_replies(blocks: DataFrame, replies: DataFrame) -> DataFrame:
    return blocks.join(replies.groupBy("block").agg(F.collect_list(F.struct("bucket", "bits")).alias("replies")), "block", "left")


def _runs(covered: np.ndarray) -> tuple[list[int], list[int]]:
    """First positions, and the positions after the last, of the runs of true values."""
    edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0))
    return edges[::2].tolist(), edges[1::2].tolist()


def _spread(at: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie from ``before`` positions before one in ``at`` to ``after`` behind it."""
    change = np.bincount(np.maximum(at - before, 0), minlength=size + 1)[: size + 1] - np.bincount(np.minimum(at + after + 1, size), minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def stored_blocks(docs: DataFrame, path: str, id_column: str, text_column: str) -> DataFrame:
    """Documents in ascending order of id, written in blocks: ``block``, ``ids``, ``ends`` and ``data`` (UTF-8)."""
    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("data", pa.binary())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[tuple]:
            number, ids, ends, parts, total = TaskContext.get().partitionId() << 32, [], [], [], 0
            for doc_id, text in rows(batches, 100):
                total += len(text)
                ids.append(doc_id), ends.append(total), parts.append(text)
                if total >= BLOCK_BYTES:
                    yield number, ids, ends, b"".join(parts)
                    number, ids, ends, parts, total = number + 1, [], [], [], 0
            if ids:
                yield number, ids, ends, b"".join(parts)

        yield from batches_of(made(), schema, 1)

    ordered = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(blocks, "block long, ids array<long>, ends array<long>, data binary").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def suspects(blocks: DataFrame, replies: DataFrame, length: int, cover: int, buckets: int) -> DataFrame:
    """The text around suffixes that reach a shared rank: ``block``, ``data``, and where its parts end in it and start in the block."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[tuple]:
            for block, ends, data, found in rows(batches, 1):
                strings = Strings(data, ends, length - cover + 1, cover, buckets, range(buckets))
                shared = strings.held(found)
                first = np.maximum.accumulate(np.where(strings.same, 0, np.arange(len(shared))))
                again = np.bincount(first, minlength=len(shared))[first] > 1 if len(shared) else shared
                near = _spread(strings.at[shared | again], cover - 1, 0, len(data)) & positions(ends, length)
                starts, stops = _runs(near)
                stops = [stop + length - 1 for stop in stops]
                if starts:
                    yield block, starts, np.cumsum(np.subtract(stops, starts)).tolist(), b"".join(data[i:j] for i, j in zip(starts, stops, strict=True))

        yield from batches_of(made(), TEXT, 1)

    return _with_replies(blocks, replies).select("block", "ends", "data", "replies").mapInArrow(cut, "block long, starts array<long>, ends array<long>, data binary")


def removals(suspected: DataFrame, replies: DataFrame, length: int, buckets: int) -> DataFrame:
    """For every block the runs of bytes to remove: ``block``, ``cuts`` and ``stops``."""
    schema = pa.schema([("block", pa.int64()), ("cuts", pa.list_(pa.int64())), ("stops", pa.list_(pa.int64()))])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[tuple]:
            for block, starts, ends, data, told in rows(batches, 1):
                strings = Strings(data, ends, length, 0, buckets, range(buckets))
                at = strings.at[strings.same | strings.held(told)]
                part = np.searchsorted(ends, at, side="right")
                at = at + (np.array(starts) - np.concatenate(([0], ends[:-1])).astype(np.int64))[part]
                if len(at):
                    low = int(at.min())
                    cuts, stops = _runs(_spread(at - low, 0, length - 1, int(at.max()) - low + length))
                    yield block, [c + low for c in cuts], [s + low for s in stops]

        yield from batches_of(made(), schema, 200)

    return _with_replies(suspected, replies).select("block", "starts", "ends", "data", "replies").mapInArrow(found, "block long, cuts array<long>, stops array<long>")


@contextmanager
def _cleaning_up(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_UP, before)


def without_repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the text that stands earlier: ``id``, ``n_bytes``, ``kept`` (the remaining bytes) and the removed ``spans``.

    A byte is removed if a string of ``length`` >= 15 bytes around it also starts
    earlier, in a document of smaller id or before in the same one; overlaps count.
    Strings are judged on the texts as given and don't cross documents. ``spans`` are
    byte ranges, end exclusive. Null texts are empty. Documents without an id come
    first; those with equal ids follow each other by text. A task holds about 60 times
    the larger of a block and the longest text.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "repeated-text")
    cover = max(v for v in COVERS if v * 5 <= length * 3)

    def stored(rows_: DataFrame, name: str) -> DataFrame:
        rows_.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def share(blocks: DataFrame, members: Callable[[int], int]) -> int:
        size = blocks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
        return max(1, members(size) // BUCKET_SUFFIXES)

    with _cleaning_up(spark):
        blocks = stored_blocks(docs, f"{folder}/blocks", id_column, text_column)
        buckets = share(blocks, lambda size: size * len(COVERS[cover]) // cover)
        ranks = stored(compared(blocks, length - cover + 1, cover, buckets, range(buckets)), "ranks")
        suspected = stored(suspects(blocks, ranks, length, cover, buckets), "suspects")
        each = -(-share(suspected, lambda size: size) // TURNS)
        buckets = each * TURNS
        for turn in range(TURNS):
            stored(compared(suspected, length, 0, buckets, range(turn * each, (turn + 1) * each)), f"repeats/turn={turn}")
        removed = stored(removals(suspected, spark.read.parquet(f"{folder}/repeats"), length, buckets), "removed")

    schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[tuple]:
            for ids, ends, data, cuts, stops in rows(batches, 1):
                start, cuts, stops = 0, np.array(cuts or [], np.int64), np.array(stops or [], np.int64)
                for doc_id, end in zip(ids, ends, strict=True):
                    i, j = np.searchsorted(stops, start, side="right"), np.searchsorted(cuts, end)
                    own = [(max(a, start), min(b, end)) for a, b in zip(cuts[i:j].tolist(), stops[i:j].tolist(), strict=True)] if start < end else []
                    edges = [start, *(x for span in own for x in span), end]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    yield doc_id, end - start, kept, [{"start": a - start, "end": b - start} for a, b in own]
                    start = end

        yield from batches_of(made(), schema, 200)

    return blocks.join(removed, "block", "left").select("ids", "ends", "data", "cuts", "stops").mapInArrow(documents, "id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>")
