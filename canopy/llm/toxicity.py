"""Toxicity of texts: boosted trees over dense features, calibrated to a probability.

A short list of insults is extended by word stems that labelled toxic texts use
and clean ones do not, which covers other languages and inflected forms. Texts
are described by how dense these words are, how close they stand to the second
person, and by rates of capitals, punctuation and disguised spelling. Gradient-
boosted trees turn this into a margin, and isotonic regression on documents that
the trees have not seen turns the margin into a probability.

The labelled sample is dealt into parts. Stems and trees that describe or judge
a part of it are learned from the other parts, whatever the number of labels.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
import regex
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.samples import fold, labelled_sample
from canopy.session import work_dir

#: Common English insults.
INSULTS = frozenset("clown disgusting dumb idiot jerk loser moron pathetic scum stupid trash ugly worthless".split())

#: Second person in English, German, French and Spanish.
YOU = frozenset("you your yours du dich dir dein deine tu te toi ton ta vous votre usted tú ti".split())

#: Digits and signs that stand for letters in disguised spelling.
DISGUISES = str.maketrans("013457@$!*", "oieastasi*")

#: Documents of each label that the model is fitted on, at most.
SAMPLE = 4000

#: Parts that the sample is dealt into, each with an equal share of each label.
PARTS = 4

#: Letters of the stems that are learned, how many documents must have one, how many times as frequent
#: it must be in toxic texts, and how many stems are kept at most.
STEM, STEM_DOCS, STEM_RATIO, STEMS = 4, 4, 4, 2000

FEATURES = ("insults", "stem_weight", "strong_stems", "near_you", "disguised", "capitals", "punctuation", "any_insult")

WORD = regex.compile(r"[\p{L}\p{N}@$!*]+")


def describe(text: str | None, stems: dict[str, float]) -> tuple[float, ...]:
    """The features of a whole text; zeros for null and empty ones."""
    text = text or ""
    words = WORD.findall(text.lower())
    insults = near = disguised = 0
    weight = strongest = 0.0
    last_you = last_bad = -100
    for i, raw in enumerate(words):
        word = raw if raw.isalnum() else raw.strip("!*@$")
        bad = word in INSULTS
        if not bad and not word.isalpha() and word and word.translate(DISGUISES) in INSULTS:
            bad, disguised = True, disguised + 1
        insults += bad
        stem = stems.get(word[:STEM], 0.0)
        weight += stem
        if stem > 2:
            strongest += 1
        if word in YOU:
            last_you = i
            near += i - last_bad <= 5
        if bad or stem > 2:
            last_bad = i
            near += i - last_you <= 5
    n, length = max(1, len(words)), max(1, len(text))
    capitals = sum(map(str.isupper, text)) if not text.islower() else 0
    marks = sum(map(text.count, "!?*#$%&@"))
    return insults / n, weight / n, strongest / n, near / n, disguised / n, capitals / length, marks / length, float(insults)


def features_of(text: Column, part: Column, stems: dict[int, dict[str, float]]) -> Column:
    """The features of a text, with the stems that ``stems`` holds for its part."""

    @F.pandas_udf(", ".join(f"{f} double" for f in FEATURES))
    def made(texts: pd.Series, parts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([describe(x, stems.get(i, {})) for x, i in zip(texts, parts, strict=True)], columns=list(FEATURES), dtype="float64")

    return made(text, part)


def learn_stems(sample: DataFrame) -> dict[int, dict[str, float]]:
    """Word beginnings that are over ``STEM_RATIO`` times as frequent in toxic texts as in clean ones, with the log of that ratio.

    Given for each part of the sample, learned from the other parts, and under
    ``PARTS``, learned from all.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: dict[tuple, Counter] = defaultdict(Counter)
        docs: dict[tuple, Counter] = defaultdict(Counter)
        for frame in frames:
            for text, label, part in zip(frame["text"], frame["label"], frame["part"], strict=True):
                found = Counter(w[:STEM] for w in WORD.findall(text.lower()))
                uses[part, label].update(found)
                docs[part, label].update(found.keys())
        for (part, label), stems in uses.items():
            made = {"part": part, "stem": list(stems), "toxic": label == 1, "uses": list(stems.values()), "docs": [docs[part, label][x] for x in stems]}
            yield pd.DataFrame(made).astype({"part": "int32", "stem": "str", "uses": "int64", "docs": "int64"})

    found = sample.select("text", "label", "part").mapInPandas(counted, "part int, stem string, toxic boolean, uses long, docs long")
    learners = F.filter(F.sequence(F.lit(0), F.lit(PARTS)), lambda i: i != F.col("part"))

    def total(column: str, toxic: bool) -> Column:
        return F.sum(F.when(F.col("toxic") == toxic, F.col(column)).otherwise(0))

    found = found.withColumn("learner", F.explode(learners)).groupBy("learner", "stem").agg(total("uses", True).alias("bad"), total("uses", False).alias("good"), total("docs", True).alias("docs"))
    own = Window.partitionBy("learner")
    ratio = ((F.col("bad") + 0.1) / (F.sum("bad").over(own) + 1)) / ((F.col("good") + 1) / (F.sum("good").over(own) + 1))
    found = found.withColumn("ratio", ratio).where((F.col("docs") >= STEM_DOCS) & (F.col("ratio") > STEM_RATIO))
    found = found.withColumn("place", F.row_number().over(own.orderBy(F.col("bad").desc(), "stem"))).where(F.col("place") <= STEMS)
    out: dict[int, dict[str, float]] = defaultdict(dict)
    for r in found.select("learner", "stem", "ratio").collect():
        out[r["learner"]][r["stem"]] = math.log(r["ratio"])
    return dict(out)


def described(rows: DataFrame, text: str, part: Column, stems: dict[int, dict[str, float]]) -> DataFrame:
    """``rows`` with the features of the column ``text`` as ``_vector``."""
    made = rows.withColumn("_features", features_of(F.col(text), part, stems))
    made = made.withColumns({f"_{f}": F.col("_features")[f] for f in FEATURES}).drop("_features")
    return VectorAssembler(inputCols=[f"_{f}" for f in FEATURES], outputCol="_vector").transform(made).drop(*(f"_{f}" for f in FEATURES))


def boosted(train: DataFrame) -> GBTClassificationModel:
    return GBTClassifier(featuresCol="_vector", weightCol="weight", maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(train)


def margins(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("_margin", vector_to_array("rawPrediction")[1]).drop("rawPrediction", "probability", "prediction")


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, key: str = "doc_id", text: str = "text") -> Callable[[DataFrame, str], DataFrame]:
    """Fit on up to ``SAMPLE`` labelled documents of each kind; return a function that adds a score.

    ``usable`` is a condition on the columns of ``labels``. The trees learn from
    documents described by the stems of the other parts, and the calibration from
    margins given by the trees of the other parts. The returned function takes a
    DataFrame with a text column ``text`` and the name of the new column: a
    probability from 0 to 1. If the sample lacks toxic or clean documents, nothing
    can be learned: a text with a known insult scores 1, any other 0.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "toxicity")
    # A shift by the label keeps two single documents of different labels in different parts.
    part = ((F.col("place") + F.col("label")) % PARTS).cast("int")
    labelled_sample(docs, labels, "toxic", SAMPLE, usable, key, text).withColumn("part", part).write.parquet(f"{path}/sample")
    sample = spark.read.parquet(f"{path}/sample")
    if sample.select("label").distinct().count() < 2:
        known = vector_to_array("_vector")[FEATURES.index("any_insult")] > 0
        return lambda rows, name: described(rows, text, F.lit(PARTS), {}).withColumn(name, known.cast("double")).drop("_vector")
    stems = learn_stems(sample)
    described(sample, "text", F.col("part"), stems).select("part", "label", "weight", "_vector").write.parquet(f"{path}/described")
    train = spark.read.parquet(f"{path}/described").coalesce(1)  # a few numbers for each document of the sample
    judges = [boosted(train.where(F.col("part") != i)) for i in range(PARTS)]
    trees = boosted(train)
    unseen = reduce(DataFrame.unionByName, [margins(judge, train.where(F.col("part") == i)) for i, judge in enumerate(judges)])
    level = IsotonicRegression(featuresCol="_margin", weightCol="weight", predictionCol="_score").fit(unseen)
    final = {PARTS: stems.get(PARTS, {})}
    return lambda rows, name: level.transform(margins(trees, described(rows, text, F.lit(PARTS), final))).withColumnRenamed("_score", name).drop("_vector", "_margin")


#: From this score on a text counts as toxic.
THRESHOLD = 0.3

#: Every fourth document is held out to measure the classifier.
FOLDS, HELD_OUT = 4, 2


def score(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """``row`` (the columns ``keep`` of ``docs``), ``held_out``, ``score`` and ``predicted`` for every row.

    Documents held out are never learned from. Null and empty texts get the score
    of a text without words; repeated rows score alike.
    """
    model = fit(docs, labels, fold(F.col(key), FOLDS) != HELD_OUT, key, text)
    rows = docs.select(F.struct(*keep).alias("row"), F.coalesce(fold(F.col(key), FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    return model(rows, "score").select("row", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
