"""Document fingerprints that show how much of a text is in another of any length.

A fingerprint keeps every shingle hash below a fixed fraction of the range, so
long texts keep more than short ones, and what two texts share is kept in both.
So that short texts keep enough, at least the ``LEAST`` lowest hashes stay. The
limit below which a fingerprint is complete is its first number; two of them are
compared, or merged, below the smaller limit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from canopy.llm.shingles import shingle_hashes

WIDTH = 5  # words in a shingle
FRACTION = 1 / 4  # all that is left of a short text beside a long one, so 40 words must still keep several hashes
LEAST = 64
TOP = 2**32 - 1


def sketch(text: str | None) -> str:
    """Hexadecimal numbers of 8 digits: the limit, then the text's distinct hashes up to it, ascending."""
    hashes = np.unique(shingle_hashes(text, WIDTH) >> np.uint64(32))
    count = max(int(np.searchsorted(hashes, int(TOP * FRACTION), "right")), LEAST)
    limit = TOP if count >= len(hashes) else max(int(TOP * FRACTION), int(hashes[count - 1]))
    return _written(limit, hashes[:count])


def _written(limit: int, hashes: np.ndarray) -> str:
    return np.concatenate(([limit], hashes)).astype(">u4").tobytes().hex()


def _read(fingerprint: str) -> tuple[int, np.ndarray]:
    numbers = np.frombuffer(bytes.fromhex(fingerprint), ">u4")
    return int(numbers[0]), numbers[1:]


def merge(a: str, b: str) -> str:
    """Fingerprint of two texts taken together."""
    (limit_a, hashes_a), (limit_b, hashes_b) = _read(a), _read(b)
    limit, both = min(limit_a, limit_b), np.union1d(hashes_a, hashes_b)
    return _written(limit, both[both <= limit])


def containment(a: str | None, b: str | None) -> float | None:
    """Estimated share of the smaller text's shingles that the larger one has, from 0 to 1; null if either is null.

    Equal fingerprints give 1; a text without words is in no other.
    """
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    (limit_a, hashes_a), (limit_b, hashes_b) = _read(a), _read(b)
    limit = min(limit_a, limit_b)
    hashes_a, hashes_b = hashes_a[hashes_a <= limit], hashes_b[hashes_b <= limit]
    least = min(len(hashes_a), len(hashes_b))
    return len(np.intersect1d(hashes_a, hashes_b, assume_unique=True)) / least if least else 0.0


def fingerprints_of(near: Sequence[tuple[str, str]] = (), **texts: Column) -> Column:
    """A struct with the fingerprint of each text column under the name given for it; null counts as empty.

    For every pair of names in ``near`` it also has their ``containment``, as ``near_<second name>``.
    A text that also stands in the row before, in any of the columns, is not read again.
    Texts are taken from a batch a few at a time, so long ones don't pile up.
    """
    names = list(texts)
    fields = [(name, pa.string()) for name in names] + [(f"near_{b}", pa.float64()) for _, b in near]

    @F.arrow_udf(", ".join(f"{name} {'string' if kind == pa.string() else 'double'}" for name, kind in fields))
    def made(rows: pa.Array) -> pa.Array:
        known: dict[str, str] = {}
        parts = [pa.array([], pa.struct(fields))]
        for at in range(0, len(rows), 100):
            found = []
            for row in zip(*(column.to_pylist() for column in rows.slice(at, 100).flatten()), strict=True):
                known = {text: known.get(text) or sketch(text) for text in row}
                of = dict(zip(names, (known[text] for text in row)))
                found.append(of | {f"near_{b}": containment(of[a], of[b]) for a, b in near})
            parts.append(pa.array(found, pa.struct(fields)))
        return pa.concat_arrays(parts)

    return made(F.struct(*(F.coalesce(text, F.lit("")).alias(name) for name, text in texts.items())))


def likeness(a: Column, b: Column) -> Column:
    """``containment`` of two fingerprint columns."""

    @F.pandas_udf("double")
    def estimated(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([containment(x, y) for x, y in zip(ones, others, strict=True)], dtype="float64")

    return estimated(a, b)
