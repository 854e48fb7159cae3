"""Phrases whose words go together, mined from a dictionary of text chunks.

Every piece of text is parsed into chunks that begin and end where its own words
say so: at runs of words whose hash is a multiple of ``EVERY``. Neighbouring
chunks share that run, one word less than the longest phrase, so that each
phrase lies whole in the chunk in which it starts and is counted there alone.
Passages that occur again give the same chunks. The dictionary holds each
different chunk once, with the number of times it was parsed, and phrases are
counted in it with that weight.

A phrase can only be frequent if the shorter ones in it are. Before longer phrases
are counted, the frequent shorter ones are noted in a bitmap of fixed size. It may
let a rare phrase through, which its own count then removes, but never hides one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.arrow import rows
from canopy.session import work_dir

#: One run of words in so many ends a chunk.
EVERY = 16

#: Bits of the map of frequent phrases: 2 MB, whatever the size of the corpus.
MAP_BITS = 1 << 24

#: Texts are worked on together up to about so many bytes.
TOGETHER = 1 << 21

#: A to Z as a to z, tabs as spaces, and what ends a piece as line feeds.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)

#: An odd factor and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    found = np.full(1 << bits, base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


class Words:
    """The words of many pieces of text at once, and 64-bit digests of runs of them.

    ``data`` has spaces between words and a line feed after each piece; ``langs`` is
    the language of every piece, which the digests depend on.
    """

    def __init__(self, data: bytes, langs: np.ndarray):
        raw, bits = np.frombuffer(data, np.uint8), max(22, len(data).bit_length())
        edges = np.flatnonzero(np.diff((raw != 32) & (raw != 10), prepend=False, append=False))
        self.data, self.starts, self.ends = data, edges[::2], edges[1::2]
        self.piece = np.searchsorted(np.flatnonzero(raw == 10), self.starts)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * _powers(FACTOR, bits)[: len(raw)])))
        own = (sums[self.ends] - sums[self.starts]) * _powers(INVERSE, bits)[self.starts]
        own = (own ^ (own >> np.uint64(32)) ^ langs[self.piece]) * np.uint64(FACTOR)
        self.own = own ^ (own >> np.uint64(29))

    def runs(self, size: int) -> np.ndarray:
        """The digest of the ``size`` words from each word on, as far as there are so many."""
        count = max(0, len(self.own) - size + 1)
        found = self.own[:count]
        for i in range(1, size):
            found = found * np.uint64(FACTOR) + self.own[i : i + count]
        return found

    def whole(self, size: int) -> np.ndarray:
        """Whether these words are all in one piece."""
        count = max(0, len(self.own) - size + 1)
        return self.piece[:count] == self.piece[size - 1 :][:count]

    def written(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The text from each first to its last word."""
        return pa.array([self.data[i:j] for i, j in zip(self.starts[first].tolist(), self.ends[last].tolist(), strict=True)], pa.binary())


def _language(name: str) -> int:
    return xxhash.xxh64_intdigest(name)


def _together(entries: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Entries (of which the last part is text) in groups of about ``TOGETHER`` bytes."""
    held, size = [], 0
    for entry in entries:
        held.append(entry)
        size += len(entry[-1]) + 1
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def parse(texts: list[tuple[str, bytes]], overlap: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The chunks of some texts, each given with its language: which text each is from, whether it ends its piece, and its words.

    A chunk that doesn't end its piece shares its last ``overlap`` words with the next one.
    """
    plain = [text.translate(PLAIN) + b"\n" for _, text in texts]
    plain = [b" ".join(filter(None, text.split(b" "))) if b"  " in text else text for text in plain]
    data = b"".join(plain)
    pieces = np.array([text.count(b"\n") for text in plain])
    words = Words(data, np.repeat(np.array([_language(lang) for lang, _ in texts], np.uint64), pieces))
    count, opens = len(words.own), np.diff(words.piece, prepend=-1) > 0
    begins = opens.copy()
    ends_here = (words.runs(overlap) >> np.uint64(20)) % np.uint64(EVERY) == 0
    begins[: len(ends_here)] |= ends_here & words.whole(overlap)
    first = np.flatnonzero(begins)
    following = np.append(first[1:], count)
    ends = np.append(opens, True)[following]
    last = np.where(ends, following, following + overlap) - 1
    return np.repeat(np.arange(len(texts)), pieces)[words.piece[first]], ends, words.written(first, last)


def dictionary(texts: DataFrame, overlap: int) -> DataFrame:
    """Every different chunk of ``texts`` (``lang``, ``text``) once: ``lang``, ``ends``, ``chunk`` and the number of ``copies``."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _together(rows(batches)):
            source, ends, chunks = parse(group, overlap)
            yield pa.record_batch([pa.array([lang for lang, _ in group], pa.string()).take(pa.array(source)), pa.array(ends), chunks], ["lang", "ends", "chunk"])

    chunks = texts.select("lang", F.col("text").cast("binary")).mapInArrow(parsed, "lang string, ends boolean, chunk binary")
    return chunks.groupBy("lang", "ends", "chunk").agg(F.count("*").alias("copies"))


def phrase_counts(chunks: DataFrame, overlap: int, shortest: int, longest: int, frequent: Broadcast | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` for the phrases of ``shortest`` to ``longest`` words in the dictionary.

    ``frequent``: a map of frequent phrases (see ``frequency_map``) of one word less
    than ``shortest``; phrases that hold one outside of it are left out.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _together(rows(batches)):
            langs, ends, copies, texts = zip(*group, strict=True)
            words = Words(b"\n".join(texts) + b"\n", np.array([_language(x) for x in langs], np.uint64))
            after = np.searchsorted(words.piece, words.piece, side="right") - np.arange(len(words.piece))
            good = np.array(ends)[words.piece] | (after > overlap)  # where a phrase of this chunk may start
            weights, langs = np.array(copies, np.float64), pa.array(langs, pa.string())
            known = None if frequent is None else _in_map(frequent.value, words.runs(shortest - 1))
            for size in range(shortest, longest + 1):
                digests, whole = words.runs(size), words.whole(size)
                count = len(digests)
                good = good[:count] & whole
                if known is not None:
                    good &= known[:count] & known[size - shortest + 1 :][:count]
                at = np.flatnonzero(good)
                _, first, same = np.unique(digests[at], return_index=True, return_inverse=True)
                f = np.bincount(same, weights[words.piece[at]], len(first)).astype(np.int64)
                yield pa.record_batch([langs.take(pa.array(words.piece[at[first]])), words.written(at[first], at[first] + size - 1), pa.array(f)], ["lang", "phrase", "f"])

    found = chunks.select("lang", "ends", "copies", "chunk").mapInArrow(counted, "lang string, phrase binary, f long")
    return found.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).withColumn("phrase", F.col("phrase").cast("string"))


def _in_map(bitmap: bytes, digests: np.ndarray) -> np.ndarray:
    slots = digests % np.uint64(MAP_BITS)
    return np.frombuffer(bitmap, np.uint8)[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 > 0


def frequency_map(phrases: DataFrame, size: int) -> Broadcast:
    """A bitmap of ``MAP_BITS`` in which the slot of every one of ``phrases``, all of ``size`` words, is set."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _together(rows(batches)):
            words = Words(b"\n".join(phrase for _, phrase in group) + b"\n", np.array([_language(lang) for lang, _ in group], np.uint64))
            yield pa.record_batch([pa.array((words.runs(size)[words.whole(size)] % np.uint64(MAP_BITS)).astype(np.int64))], ["slot"])

    found = phrases.select("lang", F.col("phrase").cast("binary")).mapInArrow(slots, "slot long")
    parts = found.groupBy(F.expr("slot div 8").alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(slot % 8 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(MAP_BITS // 8, np.uint8)
    bitmap[parts["byte"].to_numpy()] = parts["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bitmap.tobytes())


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, absorbed: int = 100, first: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``first`` phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Phrases have 2 to ``longest`` words, don't cross punctuation or line ends, and
    occur ``a`` >= ``least`` times. ``score`` is 1000 times how much more often the
    two parts of a phrase (``l`` and ``r`` times in all) stand together than they
    would by chance among ``n`` words, at the cut where that is least. A phrase
    inside a longer one that occurs at least ``absorbed`` percent as often is left
    out. Letters A to Z count as lower case. Null texts are empty, a null language
    is ``und``; repeated rows count each time; without frequent phrases there are no rows.
    """
    spark, overlap = docs.sparkSession, longest - 1
    folder = work_dir(spark, "collocations")

    def stored(found: DataFrame, name: str) -> DataFrame:
        found.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    chunks = stored(dictionary(texts, overlap), "chunks")
    words = stored(phrase_counts(chunks, overlap, 1, 1), "words")
    totals = stored(words.groupBy("lang").agg(F.sum("f").alias("n")), "totals")
    frequent = F.col("f") >= least
    pairs = stored(phrase_counts(chunks, overlap, 2, 2, frequency_map(words.where(frequent), 1)).where(frequent), "pairs")
    known = words.where(frequent).unionByName(pairs)
    if longest > 2:
        known = known.unionByName(stored(phrase_counts(chunks, overlap, 3, longest, frequency_map(pairs, 2)).where(frequent), "longer"))

    split = F.split("phrase", " ")
    candidates = known.withColumns({"words": split, "size": F.size(split)}).where("size > 1")
    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(k.alias("cut"), _joined(F.col("words"), F.lit(1), k).alias("left"), _joined(F.col("words"), k + 1, F.col("size") - k).alias("right")))
    parts = candidates.select("lang", "phrase", F.col("f").alias("a"), F.inline(cuts))
    for side, name in (("left", "l"), ("right", "r")):
        parts = parts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(19,0)").alias(c) for c in ("a", "n", "l", "r")}
    scored = parts.join(totals, "lang").select("*", F.struct(*exact.values()).alias("x")).withColumn("score", F.expr("(x.a * x.n * 1000) div (x.l * x.r)"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    inside = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: _joined(F.col("words"), i, n))))
    longer = candidates.where("size > 2").select("lang", F.explode(inside).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = best.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
