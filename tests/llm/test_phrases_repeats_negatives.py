"""Collocations, repeated text and hard negatives against plain Python versions.

All texts and vectors are made up for the tests; some are odd on purpose.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from canopy.llm import collocations, hard_negatives, repeated_text


def prose(draw: random.Random, n: int, vocabulary: int = 30) -> str:
    return " ".join(f"w{int(draw.paretovariate(1)) % vocabulary}" + draw.choice(["", "", "", ",", ".\n"]) for _ in range(n))


def plain_collocations(docs, longest, least, absorbed, first):
    counts, out = defaultdict(Counter), []
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = {p[i:j] for p, c in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * c >= absorbed * f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:first])]
    return sorted(out)


@pytest.mark.parametrize("absorbed, first", [(100, 2000), (80, 7)])
def test_collocations_equal_counting_every_phrase(spark, absorbed, first):
    draw = random.Random(5)
    copied = prose(draw, 80)
    docs = [(draw.choice(["en", "en", "en", "fr", None]), prose(draw, draw.randint(0, 120))) for _ in range(150)] + [("en", copied)] * 40
    docs += [("en", None), ("en", ""), (None, "Été\x85été ÉTÉ A B a b\tA  b"), ("x", " \t.,"), ("fr", "a b " * 3000)]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "lang string, text string, phrase string, f int").repartition(5)
    got = collocations.collocations(table, least=9, absorbed=absorbed, first=first)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(docs, 5, 9, absorbed, first)
    assert collocations.collocations(table.limit(0)).count() == 0


def test_chunks_hold_every_phrase_once():
    texts = [("en", prose(random.Random(i), 3000).replace(",", "").replace(".\n", "").encode()) for i in range(2)]
    found = Counter()
    for source, ends, chunk in zip(*collocations.parse(texts, 4), strict=True):
        words = chunk.as_py().split()
        found.update((int(source), *words[i : i + 5]) for i in range(len(words) if ends else len(words) - 4))
    assert found == Counter((n, *words[i : i + 5]) for n, (_, text) in enumerate(texts) for words in [text.split()] for i in range(len(words)))
    assert len(collocations.parse(texts, 4)[0]) > 100


def plain_repeats(docs, length):
    seen, out = set(), []
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, (d[1] or "").encode())):
        data, removed = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                removed.update(range(i, i + length))
            seen.add(string)
        spans, at = [], 0
        while at < len(data):
            end = at
            while end in removed:
                end += 1
            if end > at:
                spans.append((at, end))
            at = max(end, at + 1)
        out.append((doc_id, len(data), bytes(b for i, b in enumerate(data) if i not in removed), spans))
    return out


@pytest.mark.parametrize("length", [15, 40, 100])
def test_repeats_equal_comparing_every_string(spark, monkeypatch, length):
    monkeypatch.setattr(repeated_text, "BUCKET_SUFFIXES", 3000)
    draw = random.Random(length)
    letters = lambda n: "".join(draw.choice("abcdefghé ") for _ in range(n))
    passages = [letters(draw.randint(length - 3, 3 * length)) for _ in range(12)]
    docs = [(i, letters(draw.randint(0, 300)) + "".join(draw.choice(passages) + letters(draw.choice([0, 1, 50])) for _ in range(draw.randint(0, 4)))) for i in range(120)]
    docs += [(300, "x" * 3000), (301, "xy" * 700), (302, None), (303, ""), (304, docs[5][1]), (304, docs[5][1]), (None, letters(500)), (None, passages[0]), (305, passages[1][:-1])]
    docs += [(400 + i, passages[2] + passages[3]) for i in range(60)]
    table = spark.createDataFrame([(*d, 0, "clash") for d in docs], "doc_id long, text string, block int, data string").repartition(4)
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 5000)
    got = [(r["id"], r["n_bytes"], bytes(r["kept"]), [tuple(s) for s in r["spans"]]) for r in repeated_text.without_repeats(table, length).collect()]
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], r[2], r[3])
    assert sorted(got, key=key) == sorted(plain_repeats(docs, length), key=key)
    assert repeated_text.without_repeats(table.limit(0), length).count() == 0


def test_strings_with_one_digest_are_told_apart():
    h, c = np.array([7, 7, 7, 3, 7], np.uint64), np.array([1, 2, 1, 5, 2], np.uint32)
    order, same = repeated_text.grouped(h, c)
    assert order.tolist() == [3, 0, 2, 1, 4] and same.tolist() == [False, False, True, False, True]
    data = b"one and the same passage" * 2 + b"."
    found = repeated_text.checks(data, 24, np.arange(26))
    assert found[0] == found[24] and len(set(found.tolist())) == 25


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 70, 101), (128, 64, 200), (5, 300, 40)])
def test_matrix_products_are_exact(shape):
    draw, (m, k, n) = np.random.default_rng(3), shape
    a, b = draw.integers(-(1 << 27), 1 << 27, (m, k)), draw.integers(-(1 << 27), 1 << 27, (k, n))
    assert (hard_negatives.multiply(a, b) == (a.astype(object) @ b.astype(object)).astype(np.int64)).all()


def plain_negatives(rows, positives, negatives, low, high):
    usable = [(i, label, np.floor(np.array(v, float) * 256).astype(int)) for i, v, label in rows if None not in (i, v, label) and None not in v and np.isfinite(v).all() and max(map(abs, v)) < 1e6]
    width, out = max(len(v) for _, v, _ in rows if v), []
    usable = [(i, label, np.pad(v, (0, width - len(v)))) for i, label, v in usable]
    for anchor, own, a in usable:
        if anchor % 10 == 0:
            scores = sorted(((-int(a @ v), i, label) for i, label, v in usable))
            near = [(i, -s) for s, i, label in scores if label == own and i != anchor][:positives]
            for i, score in near:
                hard = [(j, -s) for s, j, label in scores if label != own and low * score <= -100 * s <= high * score][:negatives]
                out += [(anchor, i, rank + 1, j, score, s) for rank, (j, s) in enumerate(hard)]
    return sorted(out)


def test_hard_negatives_equal_comparing_every_pair(spark, monkeypatch):
    draw = random.Random(11)
    rows = [(i, [round(draw.gauss(0.2, 1) * 4) / 4 for _ in range(9)], draw.choice([0, 0, 0, 1, 2])) for i in range(400)]  # coarse values make ties
    rows += [(400, None, 1), (410, [1.0] * 9, None), (420, [1.0, None] + [0.0] * 7, 1), (430, [float("nan")] * 9, 1), (440, [float("inf")] * 9, 1), (450, [1e30] * 9, 0), (460, [1.0, 2.0], 0), (470, [0.0] * 9, 1), (480, [1.0] * 9, 99), (None, [1.0] * 9, 0), (20, rows[20][1], 0)]
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], "vec_id long, embedding array<float>, label int, id int, place string").repartition(5)
    is_anchor = F.col("vec_id") % 10 == 0
    monkeypatch.setattr(hard_negatives, "SLAB_VALUES", 200)
    got = sorted(tuple(r) for r in hard_negatives.hard_negatives(table, is_anchor).collect())
    assert got == plain_negatives(rows, 5, 10, 30, 90) and len(got) > 500
    assert hard_negatives.hard_negatives(table.limit(0), is_anchor).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0
