"""Packing documents into training sequences of a fixed number of tokens.

Harmonic packing: a class of pieces is named by how many of them fill a
sequence. A piece of class k is at most capacity / k long, and a sequence of
that class is full when it holds k pieces, whatever their exact lengths. No
lengths need comparing across the corpus, so every task fills its own sequences
and nothing is shuffled.

A document is cut so that its pieces nearly fill their slots. What a task has
left in unfilled sequences at its end is laid end to end and cut at the
capacity, and the last stretch at powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from canopy.llm.arrow import batches_of, rows
from canopy.llm.tokens import END_ID, word_encoder

#: A piece stays whole if at most this part of its slot is left empty ...
SLACK = 1 / 32
#: ... or if it is shorter than this many tokens.
SHORT = 64

BYTES = 4  # of one token id


def slots(capacity: int) -> list[int]:
    """Slot length for every piece length from 0 to ``capacity``: the shortest one that holds the piece.

    Classes are 1 to 16 pieces a sequence, then about an eighth more each.
    """
    counts, k = [], 1
    while k <= capacity:
        counts.append(k)
        k += max(1, k // 8) if k >= 16 else 1
    lengths = sorted({capacity // k for k in counts} | {1})
    out, at = [], 0
    for n in range(capacity + 1):
        at += n > lengths[at]
        out.append(lengths[at])
    return out


class HarmonicPacker:
    """Fills the sequences of one task; keeps at most one open sequence for each class in memory."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id, self.slot = capacity, first_id, slots(capacity)
        lengths = sorted(set(self.slot))
        self.shorter = dict(zip(lengths[1:], lengths, strict=False))
        self.open: dict[int, list[tuple]] = {}

    def cut(self, length: int) -> Iterator[tuple[int, int]]:
        """(piece length, slot length) of the pieces of a document of ``length`` tokens."""
        while length:
            slot = self.slot[min(length, self.capacity)]
            if length >= SHORT and slot - length > SLACK * slot:
                slot = self.shorter[slot]  # the piece fills it, and the rest goes elsewhere
            yield min(length, slot), slot
            length -= min(length, slot)

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Take a document; yield the pieces of the sequences that it fills."""
        start, total = 0, len(ids) // BYTES
        for length, slot in self.cut(total):
            held = self.open.setdefault(slot, [])
            held.append((doc_id, start, ids[start * BYTES : (start + length) * BYTES], total))
            start += length
            if len(held) == self.capacity // slot:
                yield from self.sequence(self.open.pop(slot))

    def finish(self) -> Iterator[tuple]:
        """Yield the rest, without padding."""
        rest = [piece for _, held in sorted(self.open.items(), reverse=True) for piece in held]
        left = sum(len(p[2]) for p in rest) // BYTES
        rest.reverse()
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            held = []
            while room:
                doc_id, start, ids, total = rest.pop()
                n = min(room, len(ids) // BYTES)
                held.append((doc_id, start, ids[: n * BYTES], total))
                if n * BYTES < len(ids):
                    rest.append((doc_id, start + n, ids[n * BYTES :], total))
                room -= n
            yield from self.sequence(held)

    def sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // BYTES
            yield doc_id, start, length, zlib.crc32(ids), total, self.next_id, offset, ids
            offset += length
        self.next_id += 1


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document: where it starts in the document and where it lies in a sequence.

    ``tokenizer`` is the content of a tokenizer file. Every document gets an end
    id, so a null or empty text gives one piece of one token. Rows are packed as
    they come: repeated rows and null ids are packed like any other. ``ids``
    (with ``with_ids``) holds a piece's ids as little-endian 32-bit integers;
    a sequence is the pieces of one ``sequence_id`` in the order of ``offset``.
    An empty table gives no rows.
    """
    fields = [("doc_id", pa.int64())] + [(n, pa.int64()) for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    schema = pa.schema(fields + [("ids", pa.binary())] * with_ids)
    file = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = END_ID.to_bytes(BYTES, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(file.value), HarmonicPacker(capacity, TaskContext.get().partitionId() << 40)

        def pieces() -> Iterator[tuple]:
            for doc_id, text in rows(batches):
                yield from packer.add(doc_id, encoder.encode(text) + end)
            yield from packer.finish()

        yield from batches_of((p[: len(schema)] for p in pieces()), schema)

    out = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids binary" * with_ids
    return docs.select(docs[id_column].cast("long"), docs[text_column]).mapInArrow(packed, out)
