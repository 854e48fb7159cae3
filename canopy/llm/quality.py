"""Quality of texts by a small convolutional network over their bytes.

A text is read in overlapping chunks of 8 bytes, one every 4 bytes, to its end.
Each byte is a learned vector, and learned filters look at every chunk. Of each
filter the strongest response in the whole text counts, and these maxima are
combined into one probability. Written in numpy; fitted on the driver on a
bounded sample, applied to whole texts in the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.samples import fold, labelled_sample

STEP = 4  # bytes between chunks, which are twice as long
VECTOR, FILTERS = 6, 24

#: Documents of each label that the network is fitted on, at most, and passes over them.
SAMPLE, PASSES, BATCH = 1000, 12, 32

#: Bytes whose responses are held in memory at a time.
HELD = 1 << 20


def _padded(text: str | None) -> np.ndarray:
    """The text's bytes and at least one step of zeros, in whole steps, two at least."""
    data = (text or "").encode()
    out = np.zeros(STEP * max(2, -(-len(data) // STEP) + 1), np.uint8)
    out[: len(data)] = np.frombuffer(data, np.uint8)
    return out


@dataclass
class ByteNetwork:
    vectors: np.ndarray  # byte x VECTOR
    filters: np.ndarray  # 2 x (STEP * VECTOR) x FILTERS: first and second half of a chunk
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, seed: int) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        made = (draw.normal(0, 0.5, (256, VECTOR)), draw.normal(0, 0.2, (2, STEP * VECTOR, FILTERS)), np.zeros(FILTERS), draw.normal(0, 0.2, FILTERS), np.zeros(1))
        return cls(*(x.astype(np.float32) for x in made))

    def parts(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.offsets, self.weights, self.bias]

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Each filter's response to the chunk that begins at every step but the last."""
        steps = self.vectors[data].reshape(-1, STEP * VECTOR)
        return (steps @ self.filters[0])[:-1] + (steps @ self.filters[1])[1:]

    def strongest(self, data: np.ndarray) -> np.ndarray:
        """Largest response of each filter anywhere in one text of any length."""
        found = np.full(FILTERS, -np.inf, np.float32)
        for i in range(0, len(data) - STEP, HELD):
            np.maximum(found, self.responses(data[i : i + HELD + STEP]).max(axis=0), out=found)
        return found

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        found = np.empty((len(texts), FILTERS), np.float32)
        held: list[np.ndarray] = []
        size, done = 0, 0
        for i, text in enumerate(texts):
            data = _padded(text)
            if len(data) > HELD:
                found[i] = self.strongest(data)
                data = data[:0]
            held.append(data)
            size += len(data)
            if size >= HELD // 4 or i == len(texts) - 1:
                self._pool(held, found[done : i + 1])
                held, size, done = [], 0, i + 1
        return 1 / (1 + np.exp(-(np.tanh(found + self.offsets) @ self.weights + self.bias[0]).astype(np.float64)))

    def _pool(self, texts: list[np.ndarray], out: np.ndarray) -> None:
        """Maxima of several texts, whose bytes are read in one go."""
        own = [i for i, x in enumerate(texts) if len(x)]
        if own:
            ends = np.cumsum([len(texts[i]) // STEP for i in own])
            found = self.responses(np.concatenate([texts[i] for i in own]))
            found[ends[:-1] - 1] = -np.inf  # chunks over two texts
            out[own] = np.maximum.reduceat(found, np.concatenate(([0], ends[:-1])), axis=0)


def train(texts: list[str], labels: np.ndarray, weights: np.ndarray, seed: int = 3) -> ByteNetwork:
    """Fit by gradient steps (Adam) on small batches; only the strongest chunk of each filter passes a gradient on."""
    net, draw = ByteNetwork.new(seed), np.random.default_rng(seed)
    data = [_padded(t) for t in texts]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parts()]
    turn, span = 0, np.arange(2 * STEP)
    for k in range(PASSES):
        order = draw.permutation(len(data))
        for batch in (order[i : i + BATCH] for i in range(0, len(order), BATCH)):
            at, top = np.empty((len(batch), FILTERS), np.int64), np.empty((len(batch), FILTERS), np.float32)
            for row, i in enumerate(batch):
                found = net.responses(data[i])
                at[row] = found.argmax(axis=0)
                top[row] = found[at[row], np.arange(FILTERS)]
            chunks = np.stack([data[i][at[row][:, None] * STEP + span] for row, i in enumerate(batch)])  # text x filter x byte
            active = np.tanh(top + net.offsets)
            error = (1 / (1 + np.exp(-(active @ net.weights + net.bias[0]))) - labels[batch]) * weights[batch] / weights[batch].sum()
            back = error[:, None] * net.weights * (1 - active**2)
            seen = net.vectors[chunks].reshape(len(batch), FILTERS, 2, STEP * VECTOR)
            to_filters = np.einsum("bf,bfhd->hdf", back, seen)
            to_vectors = np.zeros_like(net.vectors)
            through = back[:, :, None, None] * net.filters.transpose(2, 0, 1)[None]
            np.add.at(to_vectors, chunks, through.reshape(len(batch), FILTERS, 2 * STEP, VECTOR))
            turn += 1
            rate = 0.02 * (1 - k / PASSES) + 0.001
            for part, slope, (mean, square) in zip(net.parts(), (to_vectors, to_filters, back.sum(axis=0), active.T @ error, error.sum(keepdims=True)), moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                part -= (rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-7)).astype(np.float32)
    return net


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, key: str = "doc_id", text: str = "text") -> ByteNetwork | float:
    """The network for the labels ``quality``, from up to ``SAMPLE`` documents of each label, collected on the driver.

    If there are not both labels, their mean (0.5 without any) instead.
    """
    sample = labelled_sample(docs, labels, "quality", SAMPLE, usable, key, text).orderBy("key", "text").toPandas()
    if sample["label"].nunique() < 2:
        return float(sample["label"].mean()) if len(sample) else 0.5
    return train(list(sample["text"]), sample["label"].to_numpy(np.float32), sample["weight"].to_numpy(np.float32))


def score_of(text: Column, model: ByteNetwork | float) -> Column:
    """Probability that a text is of good quality."""
    if isinstance(model, float):
        return F.lit(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities(list(texts)))

    return scored(text)


THRESHOLD = 0.3

#: Every fifth document is held out to measure the classifier.
FOLDS, HELD_OUT = 5, 0


def score(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """``row`` (the columns ``keep`` of ``docs``), ``held_out``, ``score`` and ``predicted`` for every row.

    Documents held out are never learned from. Null texts score as empty ones;
    repeated rows score alike.
    """
    model = fit(docs, labels, fold(F.col(key), FOLDS) != HELD_OUT, key, text)
    rows = docs.select(F.struct(*keep).alias("row"), F.coalesce(fold(F.col(key), FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), score_of(F.col(text), model).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
