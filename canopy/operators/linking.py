"""Texts that are at most one typing error apart, and everything linked through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import checkpoint_root, work_dir


def _one_error(a: Column, b: Column) -> Column:
    """Whether one character added, missing or replaced, or two neighbours swapped, turn ``a`` into ``b``."""

    def swapped(i: Column) -> Column:
        return F.concat(a.substr(F.lit(1), i - 1), a.substr(i + 1, F.lit(1)), a.substr(i, F.lit(1)), a.substr(i + 2, F.length(a))) == b

    apart = F.levenshtein(a, b, 2)
    return (apart == 1) | ((apart == 2) & (F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped))


def unharmed_parts(text: Column) -> Column:
    """The two to four parts of a text of which any text one error apart has one as well.

    An error touches at most two neighbouring characters, so it leaves the first or
    the last characters alone if these are under half of the text. A longer text also
    has the parts that a text with one character less is known by.
    """
    n = F.length(text)

    def size(length: Column) -> Column:
        return F.greatest(F.floor((length - 1) / 2), F.lit(0)).cast("int")

    sizes = F.array_distinct(F.array(size(n), size(n - 1)))
    ends = F.transform(sizes, lambda k: F.array(F.concat(F.lit("<"), text.substr(F.lit(1), k)), F.concat(F.lit(">"), text.substr(n - k + 1, k))))
    return F.flatten(ends)


def one_error_links(names: DataFrame, block: str, name: str, crowd: int = 50) -> DataFrame:
    """Links (``block``, ``a``, ``b``) between all texts of equal ``block`` that are one error apart.

    An error is a character added, missing or replaced, or two neighbours swapped.
    Texts are compared where they share an unharmed part. If more than ``crowd`` do,
    only those are compared that are equal once a character is left out of one or
    both, so the work doesn't grow with the square of a crowd.
    """
    text = F.col(name)
    without = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(name))))
    written = names.select(block, name, F.explode(unharmed_parts(text)).alias("part")).repartition(block, "part")
    crowded = F.count("*").over(Window.partitionBy(block, "part")) > crowd
    keys = F.when(F.col("crowded"), F.array_distinct(F.array_append(without, text))).otherwise(F.array(F.lit("")))
    # Dealt by block and part already, so the keys aren't shuffled.
    shared = written.withColumn("crowded", crowded).select(block, "part", name, F.explode(keys).alias("key")).groupBy(block, "part", "key").agg(F.collect_set(name).alias("texts"))
    pairs = F.flatten(F.transform("texts", lambda a: F.transform(F.filter("texts", lambda b: (a < b) & _one_error(a, b)), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return shared.where(F.size("texts") > 1).select(block, F.inline(pairs)).distinct()


def _least_reached(links):
    """Every text in ``links`` with the least one that can be reached from it."""
    towards: dict[str, str] = {}

    def least(x: str) -> str:
        while towards.setdefault(x, x) != x:
            towards[x] = x = towards[towards[x]]
        return x

    for a, b in links:
        a, b = sorted((least(a), least(b)))
        towards[b] = a
    return [(x, least(x)) for x in towards]


def components(links: DataFrame, block: str, together: int = 10_000) -> DataFrame:
    """For every text in ``links``: ``block``, ``node`` and ``least``, the least text that can be reached from it.

    A block of up to ``together`` links is followed at once; larger ones are spread
    over tasks and followed in rounds.
    """
    spark = links.sparkSession
    path = work_dir(spark, "links")
    links.write.parquet(path)
    links = spark.read.parquet(path)
    large = links.groupBy(block).count().where(F.col("count") > together).select(block)
    large = spark.createDataFrame(large.collect(), large.schema)  # at most one in ``together`` links
    reached = F.udf(_least_reached, "array<struct<node:string,least:string>>", useArrow=False)
    listed = links.join(F.broadcast(large), block, "left_anti").groupBy(block).agg(F.collect_list(F.struct("a", "b")).alias("links"))
    found = listed.select(block, F.inline(reached("links")))
    return found if large.isEmpty() else found.unionByName(_components_in_rounds(links.join(F.broadcast(large), block, "left_semi"), block))


def _components_in_rounds(links: DataFrame, block: str) -> DataFrame:
    """``components`` for blocks of any size.

    Each round takes the least label among neighbours, then that label's own label,
    so that labels travel twice as far every time. A round ends in the shared
    checkpoint folder; the last one changes nothing.
    """
    checkpoint_root(links.sparkSession)
    both = links.select(block, "a", "b").unionByName(links.select(block, F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint(eager=True)
    labels = both.groupBy(block, F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("least")).checkpoint(eager=True)
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), [block, "b"]).groupBy(block, F.col("a").alias("node")).agg(F.min("least").alias("near"))
        further = labels.select(block, F.col("node").alias("least"), F.col("least").alias("further"))
        found = labels.join(near, [block, "node"]).join(further, [block, "least"])
        found = found.select(block, "node", F.least("least", "near", "further").alias("new"), "least").checkpoint(eager=True)
        changed = not found.where("new <> least").isEmpty()
        labels = found.select(block, "node", F.col("new").alias("least"))
        if not changed:
            return labels
