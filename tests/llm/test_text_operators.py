"""Text-corpus operators against plain Python versions, on small rows that include odd ones.

All documents, secrets and insults here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from math import comb, log

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from canopy.llm import exact_dedup, mixing, packing, quality, secret_scan, sharding, simhash, sketch, token_store, toxicity
from canopy.llm.components import components
from canopy.llm.tokens import END_ID, WordEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, source string, size string, score string"  # the last two clash with added names


def words(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(1, 7))) for _ in range(n))


ROWS = [
    (1, words(300, 1), "a", "x", None), (2, words(300, 1), "a", None, None), (3, words(299, 1) + " changed", None, None, None),
    (4, None, "b", None, None), (5, "", "b", None, None), (6, " \t\n", None, None, None), (7, words(9000, 7), "a", None, None),
    (8, "Émile's  naïve\tcafé, 日本 token = 'Abcdef123456789'", "b", None, None), (8, "same id", "b", None, None), (9, "same row", "c", None, None),
    (9, "same row", "c", None, None), (None, "no id", "c", None, None), (None, "no id", "c", None, None), (10, "one", "a", None, None), (11, words(40, 3), "b", None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3, "text").cache()


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(tokenizer_file())


def ids_of(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]


def test_encoding_by_words_equals_encoding_whole_texts(encoder):
    draw = random.Random(4)
    parts = ["don't", "I'LL", "x's'", "É.", "J̌", "a~b", "<|endoftext|>", "<|ENDOFTEXT|>", "<|EndOfText|>", "Σς", "12²", "!!", "　", "\x1c", " ", "\n", "ŉ", "word,", "WORD"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 9)))
        assert encoder.encode(text) == np.array(ids_of(encoder, text)[:-1], "<u4").tobytes(), repr(text)


def test_packed_pieces_restore_every_document_with_little_padding(spark, docs, encoder):
    pieces = packing.pack(docs, tokenizer_file(), with_ids=True).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        texts[p["doc_id"]].append((p["start"], bytes(p["ids"])))
        assert zlib.crc32(p["ids"]) == p["ids_crc32"] and len(p["ids"]) == 4 * p["length"]
    for held in sequences.values():
        assert [o for o, _ in sorted(held)] == [sum(n for _, n in sorted(held)[:i]) for i in range(len(held))]
    sizes = [sum(n for _, n in held) for held in sequences.values()]
    assert max(sizes) <= 4096 and sum(4096 - n for n in sizes if n & (n - 1)) < 0.04 * sum(sizes)
    for doc_id in (1, 4, 7, 10):
        text = next(r[1] for r in ROWS if r[0] == doc_id)
        assert b"".join(x for _, x in sorted(texts[doc_id])) == np.array(ids_of(encoder, text), "<u4").tobytes()
    assert sum(sizes) == sum(len(ids_of(encoder, r[1])) for r in ROWS)
    assert packing.pack(docs.limit(0), tokenizer_file()).count() == 0


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1003, np.uint64)
    data = token_store.pack_bits(ids, width)
    assert len(data) == -(-1003 // 8) * width
    assert (token_store.unpack_bits(data, width, 0, 1003) == ids).all() and (token_store.unpack_bits(data, width, 501, 530) == ids[501:530]).all()


def test_stored_tokens_read_back_in_order_of_ids(spark, docs, encoder, tmp_path):
    token_store.write_tokens(docs, f"{tmp_path}/t", tokenizer_file())
    got = sorted(token_store.read_documents(spark, f"{tmp_path}/t").collect(), key=lambda r: r["start"])
    want, start = [], 0
    for doc_id, text in sorted(((r[0], r[1]) for r in ROWS), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = ids_of(encoder, text)
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want
    assert token_store.read_ids(spark, f"{tmp_path}/t", 7) == ids_of(encoder, ROWS[6][1])
    token_store.write_tokens(docs.limit(0), f"{tmp_path}/none", tokenizer_file())
    assert token_store.read_documents(spark, f"{tmp_path}/none").count() == 0


def test_secret_spans_equal_those_of_every_rule_run_alone(spark):
    draw = random.Random(5)
    parts = ["token", "secret", "API_key", "PASSWD", "=", ":", " ", "'", "AKIA", "ABC123DEF456ZZ", "0123456789abcdef", "deadbeef", "abcdefghijkl", "é", "-----BEGIN ", "PRIVATE KEY-----", "ghp_", "x" * 36, "ſecret"]
    texts = [None, ""] + ["".join(draw.choice(parts) for _ in range(draw.randint(1, 9))) for _ in range(2000)]

    def alone(text):
        found = [(m.start(), i, m.end(), r.kind) for i, r in enumerate(secret_scan.RULES) for m in re.finditer(r.pattern, text or "", re.ASCII) if len(m[r.group]) >= r.least]
        return [(kind, start, end) for start, _, end, kind in sorted(found)]

    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", secret_scan.secret_spans(F.col("text")).alias("found")).collect()
    assert all([tuple(s) for s in r["found"]] == alone(texts[r["i"]]) for r in rows)
    steps, marks = secret_scan.compile_patterns(tuple(r.pattern for r in secret_scan.RULES))
    assert len(steps) < 600 and steps.shape[1] == 256 and set(np.unique(marks)) > {0, 1, 2, 4}
    assert len(np.unique(np.column_stack((marks, steps)), axis=0)) == len(steps)  # no two states do the same
    long = "token=secret:" + "A" * 500_000 + " token:" + " " * 500_000 + "a secret=" + "token:" * 50_000  # heads inside earlier matches, and far from their values
    assert list(secret_scan.scanner(secret_scan.RULES).spans(long)) == alone(long)


def plain_fingerprint(text, width):
    parts = [w.decode() for w in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())]
    grams = [" ".join(parts[i : i + width]) for i in range(max(1, len(parts) - width + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_comparing_everything(spark, docs):
    near = [(100 + i, words(300, 1) + " end" * (i % 3) + f" {i}", None, None, None) for i in range(40)]
    rows = ROWS + near
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), 4, 4).collect()
    prints = [plain_fingerprint(r[1], 4) for r in rows]
    assert Counter((r["doc_id"], r["fingerprint"] % 2**64) for r in got) == Counter((r[0], p) for r, p in zip(rows, prints, strict=True))
    group = {p: {p} for p in prints}
    for p in group:
        for q in list(group):
            if (p ^ q).bit_count() <= 4 and group[p] is not group[q]:
                group[p] |= group[q]
                for x in group[q]:
                    group[x] = group[p]
    for r in got:
        members = [d[0] for d, p in zip(rows, prints, strict=True) if p in group[r["fingerprint"] % 2**64] and d[0] is not None]
        assert r["component_id"] == min(members, default=None)
    assert simhash.near_duplicates(docs.limit(0), 4, 4).count() == 0


@pytest.mark.parametrize("distance", [0, 4, 5])
def test_full_anchors_lose_no_link(spark, distance):
    draw = random.Random(distance)
    centers, prints = [draw.getrandbits(64) for _ in range(40)], set()
    for center in centers:
        for _ in range(60):
            found = center
            for _ in range(draw.randint(0, 9)):
                found ^= 1 << draw.randrange(64)
            prints.add(found - (found >> 63 << 64))
    nodes, order = spark.createDataFrame([(p,) for p in prints], "bits long").repartition(4), np.array(sorted(prints))
    copies = comb(distance + 2, 2)
    assert simhash.at_anchors(nodes).groupBy("anchor").count().where(F.col("count") > 2 * copies).count()  # divided into cells with blocks of 2

    def groups(pairs):
        leader = {p: p for p in prints}

        def top(p):
            while leader[p] != p:
                p = leader[p]
            return p

        for a, b in pairs:
            assert (a ^ b) % 2**64
            leader[max(top(a), top(b))] = min(top(a), top(b))
        return {p: top(p) for p in prints}

    near = ((int(order[i]), int(q)) for i in range(len(order)) for q in order[i + 1 :][np.bitwise_count(order[i + 1 :].view(np.uint64) ^ order[i : i + 1].view(np.uint64)) <= distance])
    want = groups(near)
    for block in (2, simhash.BLOCK):
        assert groups((r["a"], r["b"]) for r in simhash.links(nodes, distance, block).collect()) == want


def test_one_row_of_each_near_duplicate_group_stays(spark, docs):
    rows = [(20, words(300, 1), "a", None, None), (21, words(200, 8), "a", None, None), (20, words(200, 9), "a", "other text, same id", None)]
    rows += [(None, words(200, 9) + " x", None, None, None), (None, words(100, 5), None, None, None), (None, words(100, 5), None, "copy", None)]
    both = docs.unionByName(spark.createDataFrame(rows, SCHEMA))
    kept = simhash.without_near_duplicates(both, 4, 4)
    assert kept.columns == both.columns
    found = Counter((r["doc_id"], r["text"]) for r in kept.collect())
    # Of the first text and its copies row 1 stays; both texts of id 8 stay, and the new text of id 20.
    texts = {(r[0], r[1]) for r in ROWS if r[0] not in (2, 3, 5, 6)}
    assert found == Counter(texts | {(21, words(200, 8)), (20, words(200, 9)), (None, words(100, 5))})


def test_anchors_join_all_fingerprints_within_the_distance(spark):
    draw = np.random.default_rng(6)
    base = draw.integers(-(2**63), 2**63, 400)
    flipped = [int(np.int64(b) ^ np.bitwise_or.reduce(np.left_shift(np.int64(1), draw.choice(64, n, replace=False)))) for b in base for n in (4, 5)]
    nodes = spark.createDataFrame([(int(x),) for x in set(base.tolist()) | set(flipped)], "bits long")
    for distance, joined in ((4, 800), (5, 1200)):
        assert components(simhash.links(nodes, distance)).count() == joined
    with pytest.raises(ValueError):
        simhash.links(nodes, 6)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5, 5)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(201)} | {1000 + i: 1000 for i in range(300)}


def test_exact_duplicates_keep_one_row_of_each_text(docs):
    got = exact_dedup.exact_duplicates(docs).collect()
    same = defaultdict(list)
    for r in ROWS:
        same[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    assert len(got) == len(ROWS) and sum(r["kept"] for r in got) == len(same)
    for r in got:
        text = re.sub(r"[\x20\x09-\x0D]+", " ", r["row"]["text"] or "")
        assert (r["keep_id"], r["copies"]) == (min((x for x in same[text] if x is not None), default=None), len(same[text]))
        assert r["digest"] == hashlib.sha256(text.encode()).hexdigest() and (not r["kept"] or r["id"] == r["keep_id"])
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_large_groups_of_copies_are_dealt_over_parts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "PART_ROWS", 10)
    rows = [(i, "one  text" if i % 2 else "one text") for i in range(2, 500)] + [(1, "alone"), (600, "a pair"), (601, "a pair")]
    got = {r["id"]: (r["keep_id"], r["copies"], r["kept"]) for r in exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: (2, 498, i == 2) for i in range(2, 500)} | {1: (1, 1, True), 600: (600, 2, True), 601: (600, 2, False)}


def test_toxicity_features_of_plain_sentences():
    """Made-up insults: one plain, one disguised, each near a second person."""
    text, words = "You are an idiot! The 1d1ot left.", 7
    marks, capitals = text.count("!") / len(text), sum(map(str.isupper, text)) / len(text)
    assert toxicity.describe(text, {}) == (2 / words, 0, 0, 2 / words, 1 / words, capitals, marks, 2)
    stem = {"calm": 3.0}
    assert toxicity.describe("Calm days, you", stem) == (0, 3 / 3, 1 / 3, 1 / 3, 0, 1 / 14, 0, 0)
    assert set(toxicity.describe(None, stem)) == set(toxicity.describe("", stem)) == {0}


def test_state_remembers_earlier_documents_and_tells_colliding_texts_apart(spark, tmp_path):
    rows = [(5, "aa"), (3, "bb"), (4, "aa"), (9, "ccc"), (2, "bb"), (1, "aa")]
    for part in (rows[:3], rows[3:]):
        # Texts of one length share this digest.
        exact_dedup.land(spark.createDataFrame(part, "doc_id long, text string"), str(tmp_path), digest=F.length("text").cast("string"))
        seen = {r["digest"]: (r["keep_id"], r["copies"]) for r in exact_dedup.remember(spark, str(tmp_path)).collect()}
    assert seen == {"2": (1, 5), "3": (9, 1)}
    got = {r["id"]: (r["keep_id"], r["copies"], r["place"] == r["keep_place"]) for r in exact_dedup.duplicates(spark, str(tmp_path)).collect()}
    assert got == {1: (1, 3, True), 4: (1, 3, False), 5: (1, 3, False), 2: (2, 2, True), 3: (2, 2, False), 9: (9, 1, True)}


def test_mix_reaches_targets_in_whole_copies(spark, docs):
    draw = random.Random(8)
    rows = [(i, words(draw.randint(0, 60), i), draw.choice(["a", "a", "a", "b", None, "Z"]), None, None) for i in range(3000)]
    mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA))
    got = mixed.select("row.*", F.col("size").alias("n_words"), "source_size", "target", "copies").collect()
    assert got and Counter(tuple(r) for r in got) == Counter(tuple(r) for r in mixed.select("row.*", "size", "source_size", "target", "copies").collect())
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        assert r["n_words"] == len((r["text"] or "").split()) and 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["n_words"]
        taken[r["source"]] += r["n_words"] * r["copies"]
        targets[r["source"]] = r["target"]
    # Water-filling by repeated sharing.
    weights = dict(zip(["Z", "a", "b", None], [3, 1, 2, 3], strict=True))
    want, free, left = {}, set(weights), 1.5 * sum(sizes.values())
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * sizes[s]} or free
        want |= {s: min(share[s], 2 * sizes[s]) for s in full}
        left -= sum(want[s] for s in full)
        free = free - full
    assert targets == pytest.approx(want) and all(abs(taken[s] - want[s]) < 0.03 * want[s] for s in want)
    assert mixing.mix(docs).count() == len(ROWS) and mixing.mix(docs.limit(0)).count() == 0


def test_mix_moves_texts_once(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/docs")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for large tables
    try:
        lines = mixing.mix(spark.read.parquet(f"{tmp_path}/docs"))._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moved = [line for line, below in pairwise(lines) if "Exchange" in line and re.search(r"\brow#|AS row#", below)]
    assert len(moved) == 1, "\n".join(lines)
    assert not any("Filter" in line and "regexp" in line for line in lines)  # words are counted once


def test_jump_hash_equals_jumping_key_by_key():
    def shard(key, shards):
        at, ahead = -1, 0
        while ahead < shards:
            at = ahead
            key = (key * 2862933555777941757 + 1) % 2**64
            ahead = int((at + 1) * (2**31 / ((key >> 33) + 1)))
        return at

    keys = [0, 1, 2**64 - 1, *(random.Random(2).getrandbits(64) for _ in range(3000))]
    for shards in (1, 2, 40, 1000):
        assert sharding.jump_hash(np.array(keys, np.uint64), shards).tolist() == [shard(k, shards) for k in keys]


def test_jump_hash_moves_rows_only_to_the_new_shard(docs):
    keys = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    before = sharding.jump_hash(keys, 1)
    for n in range(2, 60):
        after = sharding.jump_hash(keys, n)
        assert (after[after != before] == n - 1).all() and abs((after == n - 1).mean() * n - 1) < 0.3
        before = after
    got = sharding.assign_shards(docs, 3).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter((r[0], len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in ROWS)
    assert sharding.assign_shards(docs.limit(0), 3).count() == 0


def test_sketches_estimate_containment_and_merge():
    long, other = words(8000, 1), words(8000, 2)
    part = " ".join(long.split()[:4000])
    assert sketch.containment(sketch.sketch(long), sketch.sketch(long)) == 1
    assert abs(sketch.containment(sketch.sketch(long), sketch.sketch(part + " " + other)) - 0.5) < 0.15
    assert sketch.containment(sketch.sketch(part), sketch.sketch(long)) > 0.95
    assert sketch.containment(sketch.sketch(long), sketch.sketch(other)) < 0.02
    assert sketch.containment(sketch.sketch(part), sketch.merge(sketch.sketch(long), sketch.sketch(other))) > 0.95
    assert sketch.containment(sketch.sketch(""), sketch.sketch(None)) == 1 and sketch.containment(sketch.sketch(""), sketch.sketch("a b")) == 0
    assert sketch.containment(None, sketch.sketch("a")) is None


@pytest.mark.parametrize(("length", "error"), [(40, 0.16), (100, 0.1), (200, 0.07)])
def test_sketches_find_short_texts_in_very_long_ones(length, error):
    long = words(20_000, 5).split()
    whole, errors = sketch.sketch(" ".join(long)), []
    for start in range(0, 20_000, 200):
        part = long[start : start + length]
        assert sketch.containment(sketch.sketch(" ".join(part)), whole) == 1
        half = part[: length // 2 + 2] + words(length // 2 - 2, start + 10).split()
        errors.append(abs(sketch.containment(sketch.sketch(" ".join(half)), whole) - 0.5))
    assert np.mean(errors) < error


def labelled(spark, kind):
    """Made-up documents: every third one is toxic, or of poor quality."""
    rows, labels = [], []
    for i in range(600):
        bad = i % 3 == 0
        text = words(60, i)
        if bad:
            text = text.upper().replace(" ", "!! ") if kind == "quality" else text[:99] + " you idiot vokkel" + "abcdef"[i % 6] + text[99:] + " stupid"
        rows.append((i, text, "a", None, None))
        labels.append((i, int(not bad) if kind == "quality" else 1, int(bad)))
    return spark.createDataFrame(rows + [(None, None, None, None, None), (700, "", None, None, None)], SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(("module", "kind", "label"), [(quality, "quality", "quality"), (toxicity, "toxicity", "toxic")])
def test_classifiers_on_held_out_documents(spark, module, kind, label):
    rows, labels = labelled(spark, kind)
    got = module.score(rows, labels).select("row.doc_id", "held_out", F.col("score").alias("p"), "predicted").collect()
    want = {r["doc_id"]: r[label] for r in labels.collect()}
    held = [r for r in got if r["held_out"] and r["doc_id"] in want]
    assert len(got) == 602 and all(0 <= r["p"] <= 1 and r["predicted"] == (r["p"] >= 0.3) for r in got)
    assert len(held) > 80 and sum(r["predicted"] == want[r["doc_id"]] for r in held) > 0.95 * len(held)
    assert module.score(rows, labels.limit(0)).count() == 602 and module.score(rows.limit(0), labels).count() == 0


def test_toxicity_learns_from_few_labels(spark):
    """Made-up documents: clean ones have a word of the insult list, toxic ones only a word that is not on it."""

    def made(ids):
        return spark.createDataFrame([(i, words(60, i) + (" you vokkel vokkel" if i % 3 == 0 else " take the trash out")) for i in ids], "doc_id long, text string")

    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(36)], "doc_id long, toxic int")
    scored = toxicity.fit(made(range(36)), labels)(made(range(100, 160)), "p").collect()
    assert {r["doc_id"]: r["p"] >= toxicity.THRESHOLD for r in scored} == {i: i % 3 == 0 for i in range(100, 160)}


def test_toxicity_is_learned_from_any_number_of_labels(spark):
    """Made-up documents; with one label of each kind there is still a model, with one kind only the insult list."""
    rows = spark.createDataFrame([(0, "you idiot"), (1, "a calm day"), (2, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    assert all(0 <= r["p"] <= 1 for r in toxicity.fit(rows, labels)(rows, "p").collect())
    assert {r["doc_id"]: r["p"] for r in toxicity.fit(rows, labels.where("toxic = 0"))(rows, "p").collect()} == {0: 1, 1: 0, 2: 0, 3: 0}


def test_stems_of_a_part_are_learned_from_the_other_parts(spark):
    """Made-up documents: a plain count for every part, and for all parts together."""
    texts = [(" ".join(["vokkel"] * (i % 3) + [f"drimm{i % 2}"] * (i % 5) + ["calm", "day"]), float(i % 2), i % toxicity.PARTS if i < 30 else 0) for i in range(60)]
    got = toxicity.learn_stems(spark.createDataFrame(texts, "text string, label double, part int"))
    for left_out in range(toxicity.PARTS + 1):
        uses = {0.0: Counter(), 1.0: Counter()}
        docs = Counter()
        for text, label, part in texts:
            if part != left_out:
                uses[label].update(w[:4] for w in text.split())
                docs.update({w[:4] for w in text.split()} if label else ())
        bad, good = uses[1.0], uses[0.0]
        ratio = {s: ((bad[s] + 0.1) / (bad.total() + 1)) / ((good[s] + 1) / (good.total() + 1)) for s in docs if docs[s] >= 4}
        assert got.get(left_out, {}) == pytest.approx({s: log(r) for s, r in ratio.items() if r > 4})
