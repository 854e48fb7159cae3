"""Jobs over a corpus folder, against plain Python over the same texts."""

from __future__ import annotations

import hashlib
import re

from canopy.llm import jobs
from helpers import data_dir

BASIC = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
)


def test_secret_report_of_every_document(spark):
    folder = data_dir("sf0.01")
    got = {r["doc_id"]: r for r in jobs.secrets(spark, folder).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in jobs.table(spark, folder).collect()}
    assert got.keys() == texts.keys() and any(r["n_assign"] for r in got.values())
    for doc_id, text in texts.items():
        found = [(m.start(), i, m.end(), kind) for i, (kind, pattern, group, least) in enumerate(BASIC) for m in pattern.finditer(text) if len(m[group]) >= least]
        spans = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        row = got[doc_id]
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest() and set(filter(None, spans.split(","))) <= set(row["spans"].split(","))
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(f[3] == kind for f in found) for kind, *_ in BASIC]
