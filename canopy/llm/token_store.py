"""Token ids of a corpus in bit-packed blocks.

Every id takes the fewest bits that hold the vocabulary. A stored table has one
row for each block of whole documents: the packed ids, and for each document
its id and where it begins in the block, so that one document, or any run of
ids, is unpacked without reading what stands before it. Blocks lie in ascending
order of document id: ``shard``, then ``block``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.arrow import batches_of, rows
from canopy.llm.tokens import END_ID, word_encoder

#: A block is closed by the document that brings it to this many ids.
BLOCK_IDS = 1 << 16

BLOCKS = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("data", pa.binary())])


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each (at most 32), lowest bit first; 8 ids take ``width`` bytes."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(lanes), width), np.uint8)
    for i in range(8):
        byte, shift = divmod(i * width, 8)
        value = lanes[:, i] << np.uint64(shift)
        for k in range((shift + width + 7) // 8):
            out[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()


def unpack_bits(data: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids from position ``start`` to ``stop`` of packed ``data``."""
    first = start // 8
    raw = np.frombuffer(data, np.uint8)[first * width : -(-stop // 8) * width].reshape(-1, width).astype(np.uint64)
    out = np.zeros((len(raw), 8), np.uint32)
    for i in range(8):
        byte, shift = divmod(i * width, 8)
        value = raw[:, byte].copy()
        for k in range(1, (shift + width + 7) // 8):
            value |= raw[:, byte + k] << np.uint64(8 * k)
        out[:, i] = (value >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return out.reshape(-1)[start - first * 8 : stop - first * 8]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode whole texts (null: empty), end each with an end id, and write them to the new folder ``path``.

    ``tokenizer`` is the content of a tokenizer file. Null ids come first;
    repeated ids are kept, ordered by text. An empty table writes an empty one.
    """
    file = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(file.value), TaskContext.get().partitionId()
        width = (encoder.tokenizer.get_vocab_size() - 1).bit_length()
        end = END_ID.to_bytes(4, "little")

        def made() -> Iterator[tuple]:
            names, ends, parts, total, block = [], [], [], 0, 0
            for doc_id, text in rows(batches):
                ids = encoder.encode(text) + end
                total += len(ids) // 4
                names.append(doc_id), ends.append(total), parts.append(ids)
                if total >= BLOCK_IDS:
                    yield shard, block, width, names, ends, pack_bits(np.frombuffer(b"".join(parts), "<u4"), width)
                    names, ends, parts, total, block = [], [], [], 0, block + 1
            if names:
                yield shard, block, width, names, ends, pack_bits(np.frombuffer(b"".join(parts), "<u4"), width)

        yield from batches_of(made(), BLOCKS, 16)

    ordered = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(blocks, "shard int, block int, bits int, doc_ids array<long>, ends array<long>, data binary").write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document from its unpacked ids: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    stored = spark.read.parquet(path)
    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("doc_id", pa.int64()), ("within", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[tuple]:
            for shard, block, bits, names, ends, data in rows(batches, 1):
                ids, start = memoryview(unpack_bits(data, bits, 0, ends[-1]).astype("<u4").tobytes()), 0
                for doc_id, end in zip(names, ends, strict=True):
                    yield shard, block, doc_id, start, end - start, zlib.crc32(ids[4 * start : 4 * end])
                    start = end

        yield from batches_of(made(), schema)

    # One row a block, numbered shard by shard: blocks before it in its shard, and shards before that.
    sizes = stored.select("shard", "block", F.element_at("ends", -1).alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("ids").alias("ids")).select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("block_start", F.coalesce(F.sum("ids").over(inside), F.lit(0))).join(shards, "shard").select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("base"))
    found = stored.mapInArrow(documents, "shard int, block int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["shard", "block"]).select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def read_ids(spark: SparkSession, path: str, doc_id: int) -> list[int]:
    """The ids of one document, unpacked from its block alone."""
    found = spark.read.parquet(path).where(F.array_contains("doc_ids", F.lit(doc_id).cast("long"))).select("bits", F.array_position("doc_ids", F.lit(doc_id).cast("long")).alias("at"), "ends", "data").first()
    if found is None:
        raise KeyError(doc_id)
    start = found["ends"][found["at"] - 2] if found["at"] > 1 else 0
    return unpack_bits(bytes(found["data"]), found["bits"], start, found["ends"][found["at"] - 1]).tolist()
