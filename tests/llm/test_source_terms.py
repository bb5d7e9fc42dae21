"""Differences between sources against a plain count.  All texts are made up for the test."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabflow.llm import source_terms as st
from tabflow.llm.jobs import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_comparison(rows, min_docs=10, top=10):
    """All results from the definition: every term of every pair of sources."""
    count, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(UPPER) for t in TERM.findall(text or "")]
        count[lang, source].update(terms)
        docs[lang].update(set(terms))
        sources[lang].add(source)
    out = []

    def diff(p, q):
        return (p - q) ** 2 // (p + q)

    def add(lang, source, part, values, limit=None):
        order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:limit]
        out.extend((lang, source, part, item, v, k) for k, (item, v) in enumerate(order, 1))

    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        by_source = {s: shares(count[lang, s]) for s in names}
        whole = shares(sum((count[lang, s] for s in names), Counter()))
        for s, p in by_source.items():
            add(lang, s, "pair", {r: sum(diff(p[t], q[t]) for t in kept)
                                  for r, q in by_source.items() if r != s})
            add(lang, s, "term", {t: diff(p[t], whole[t]) for t in kept
                                  if count[lang, s][t] and p[t] > whole[t]}, top)
    return sorted(out)


def test_counts_passed_on_in_parts_add_up(monkeypatch):
    monkeypatch.setattr(st, "WORDS_HELD", 3)
    texts = ["b a a", "a c", "", "é d a", "E e"]
    batch = pa.record_batch({"lang": ["en"] * 5, "source": ["s", "s", "s", "t", "t"], "text": texts})
    parts = list(st.count_words(iter([batch, batch])))
    sums = Counter()
    for r in pa.Table.from_batches(parts).to_pylist():
        sums[r["source"], r["term"]] += np.array([r["count"], r["docs"]])
    assert len(parts) > 2 and {k: tuple(v) for k, v in sums.items()} == {
        ("s", "a"): (6, 4), ("s", "b"): (2, 2), ("s", "c"): (2, 2), ("t", "a"): (2, 2), ("t", "d"): (2, 2),
        ("t", "e"): (4, 2), ("t", "é"): (2, 2)}


def test_differences_equal_a_plain_count(spark, tmp_path):
    rng = np.random.default_rng(5)
    pool = ["The", "the", "Éa", "éa", "naïve", "x y", "b-c", "_d_", "e1f", "İ", "\U0001f600z"]
    pool += [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60)]
    weight = 1 / np.arange(1, len(pool) + 1)
    rows = [(" ".join(rng.choice(pool, rng.integers(0, 40), p=weight / weight.sum())),
             str(rng.choice(["en", "de"], p=[.8, .2])), f"s{int(rng.integers(0, 9) ** 2 / 9)}")
            for _ in range(400)]
    rows += [(None, "en", "nothing"), ("", None, None), ("the the", None, "é"), ("1 2", "fr", "only")]
    rows += rows[:30]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                  "text string, lang string, source string, value int, item string")
    frame.repartition(6).write.parquet(str(tmp_path / "documents.parquet"))
    got = source_divergence(spark, str(tmp_path))
    assert sorted(tuple(r) for r in got.collect()) == plain_comparison(rows)
    assert {r[2] for r in plain_comparison(rows)} == {"pair", "term"}
    assert st.compare_sources(frame.where("value > 1")).count() == 0


def test_long_text_and_large_counts(spark):
    row = [("many words " * 200_000, "en", "a"), ("word", "en", "b")]
    frame = spark.createDataFrame(row, "text string, lang string, source string")
    got = [tuple(r) for r in st.compare_sources(frame, min_docs=1).collect()]
    assert sorted(got) == plain_comparison(row, min_docs=1)
    counts = [(7 * 10 ** 11, 9 * 10 ** 13, 10 ** 8), (0, 10 ** 14, 3), (5, 5, 1)]
    found = spark.createDataFrame(counts, "c long, n long, v long").select(
        "c", "n", "v", st.share(F.col("c"), F.col("n"), F.col("v")).alias("p"))
    assert all(r["p"] == 1 + 10 ** 9 * (r["c"] + 2) // (r["n"] + 2 * r["v"]) for r in found.collect())
