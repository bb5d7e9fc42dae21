"""Byte model, language, toxicity and similarity of texts.  All texts are made up."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabflow.llm import byte_model
from tabflow.llm.byte_model import Trie, score_documents
from tabflow.llm.language import Direction, predict_language
from tabflow.llm.shingle_join import _meeting, _prefix, join_similar, shingles
from tabflow.llm.toxicity import score_toxicity

WORDS = {"en": "the of and to in that was his with for this not are but from have".split(),
         "de": "der die und das nicht ein ist auch mit sich auf dem für wird über".split()}


def texts(rng, count, size=40):
    langs = [("en", "de")[k % 2] for k in range(count)]
    return [(k, " ".join(rng.choice(WORDS[lang], size)), lang) for k, lang in enumerate(langs)]


def test_trie_gives_a_probability_distribution():
    contexts = Counter()
    for word in (b"ab", b"abc", b"b"):
        spelled = b" " + word + b" "
        for at in range(1, len(spelled)):
            for order in range(min(at, 5) + 1):
                context = int.from_bytes(spelled[at - order:at], "big")
                contexts[(order << 40 | context) << 8 | spelled[at]] += 1
    trie = Trie(np.array(list(contexts)), np.array(list(contexts.values())))
    short = [bytes(w) for w in ([], *([a] for a in b"abcxyz"), *([a, b] for a in b"abc"
                                                                for b in b"abc"))]
    chance = 10 ** trie.score(short + [b"abc"])
    assert 0.5 < chance.sum() <= 1 + 1e-9 and chance.min() > 0
    assert trie.score([b"ab"])[0] > trie.score([b"xy"])[0]


def test_scores_count_tokens_and_beat_word_counts(spark):
    rng = np.random.default_rng(1)
    rows = texts(rng, 200) + [(200, None, "en"), (201, "", None), (202, "Zweifel\tFÜR  the\n", "de")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in score_documents(frame, F.col("doc_id") % 5 != 0).collect()}
    tokens = {k: (t or "").encode().lower().split() + [b""] for k, t, _ in rows}
    counts = Counter(w for k, words in tokens.items() if k % 5 for w in words)
    total, distinct = counts.total(), len(counts)
    for k, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert math.isclose(got[k]["base_score"], base, rel_tol=1e-9)
        assert got[k]["n_known"] == sum(counts[w] > 0 for w in words)
        assert (got[k]["n_tokens"], got[k]["train_tokens"]) == (len(words), total)
        assert got[k]["held_out"] == (k % 5 == 0) and got[k]["score"] < 0
    held = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert score_documents(frame.where("doc_id < 0"), F.lit(True)).count() == 0
    assert score_documents(frame, F.lit(False)).where("score < 0").count() == len(rows)


def test_network_gradients_match_differences():
    rng = np.random.default_rng(4)
    layer, data = Direction(rng, 3), rng.integers(1, 5, (6, 2)).astype(np.uint8)
    weight = rng.standard_normal((6, 2, 3)).astype(np.float32)
    kept: list = []
    layer.run(data, kept)
    slopes = layer.gradients(data, kept, weight)
    for values, slope in zip((layer.table, layer.inner), slopes):
        for at in [(1, 2), (2, 7), (2, 0)]:
            before, losses = values[at], []
            for step in (0.01, -0.01):
                values[at] = before + step
                losses.append(float((layer.run(data) * weight).sum()))
            values[at] = before
            assert abs((losses[0] - losses[1]) / 0.02 - slope[at]) < 0.02


def test_language_of_held_out_texts(spark):
    rows = texts(np.random.default_rng(2), 120) + [(500, None, "en"), (501, "12 34", "de"),
                                                  (502, "the of and was " * 3000, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in predict_language(frame, F.col("doc_id") % 3 != 1).collect()}
    right = [got[k]["lang_pred"] == lang for k, _, lang in rows[:120] if k % 3 == 1]
    assert np.mean(right) > 0.95
    assert got[500]["lang_pred"] == got[501]["lang_pred"] == "und" and got[502]["lang_pred"] == "en"
    assert predict_language(frame, F.lit(False)).where("lang_pred <> 'und'").count() == 0
    assert predict_language(frame.where("doc_id < 0"), F.lit(True)).count() == 0


def test_toxicity_of_held_out_texts(spark):
    rows = [(k, t + (" blorf" if k % 4 == 0 else ""), "old") for k, t, _ in
            texts(np.random.default_rng(3), 240)] + [(900, None, ""), (901, "", "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(240)] + [(1, None)],
                                   "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in
           score_toxicity(frame, labels, F.col("doc_id") % 3 != 1).collect()}
    held = [k for k in range(240) if k % 3 == 1]
    assert np.mean([got[k]["predicted"] == (k % 4 == 0) for k in held]) > 0.95
    assert got[900]["score"] == got[901]["score"] < 0.5
    none = score_toxicity(frame, labels.where("doc_id < 0"), F.lit(True)).select("score").distinct()
    assert [r[0] for r in none.collect()] == [0.5]


def test_similar_texts_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = [(k, " ".join(rng.choice(vocabulary, rng.integers(3, 90)))) for k in range(80)]
    for k in range(120):  # near copies with one to four words changed
        words = rows[rng.integers(0, 80)][1].split()
        for at in rng.integers(0, len(words), rng.integers(1, 5)):
            words[at] = "changed"
        rows.append((100 + k, " ".join(words)))
    rows += [(300, None), (301, " \n"), (302, "One two"), (303, "one  TWO"), (304, rows[0][1])]
    got = {r["doc_id"]: r for r in
           join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}

    def parts(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()

    sets = {k: parts(t) for k, t in rows}
    reach = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in links:
            reach[a] = reach[b] = min(reach[a], reach[b])
    assert {k: r["component_id"] for k, r in got.items()} == reach
    assert {k: r["n_shingles"] for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    assert len(links) > 20 and len(shingles("a b c d e f")) == 2


def test_pairs_at_the_threshold_are_found(spark):
    rng, rows, want = np.random.default_rng(11), [], {}
    for k in range(0, 300, 2):  # texts of single-use words: n shingles, of which the copy lacks the last
        n = int(rng.integers(5, 400))
        shared = -(-80 * n // 100) - int(rng.integers(0, 2))
        if rng.random() < 0.5:  # both have words of their own
            n = shared + int(rng.integers(0, shared // 8 + 2))
        own = int(rng.integers(0, shared // 8 + 2))
        words = [f"w{k}x{i}" for i in range(n + 4)]
        copy = words[:shared + 4] + [f"v{k}x{i}" for i in range(own)]
        rows += [(k, " ".join(words)), (k + 1, " ".join(copy))]
        want |= {k: k, k + 1: k if 100 * shared >= 80 * (n + own) else k + 1}
    got = join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert 30 < sum(a != b for a, b in want.items()) < 120


def test_sets_meet_only_if_their_prefixes_allow_a_match():
    def met(one: int, other: int, shared: int) -> int:
        sets = [range(_prefix(one, 80)), range(-_prefix(other, 80) + shared, shared)]
        rows = pa.table({"name": [1, 2], "n": [one, other], "guest": [False, True],
                         "tokens": [list(s) for s in sets]})
        return _meeting(80)((pa.scalar(7),), rows).num_rows

    # two sets of 400 reach 80% with 356 in common; 309 stand behind the prefix of 91
    assert [met(400, 400, k) for k in (46, 47, 91)] == [0, 2, 2]
    assert [met(400, 320, k) for k in (10, 11)] == [0, 2] and met(400, 319, 70) == 0


def test_words_with_equal_checksums_differ():
    # made-up words that a 32-bit checksum cannot tell apart
    one, other = "a b c d gnyijstj e f g h i", "a b c d etislvlf e f g h i"
    assert len(np.intersect1d(shingles(one), shingles(other))) == 1
    assert len(shingles("a b gnyijstj c d a b etislvlf c d")) == 6


def test_scores_stay_with_their_documents_when_files_are_split_anew(spark, tmp_path):
    rows = texts(np.random.default_rng(7), 200, 12)
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    frame.repartition(12).write.parquet(str(tmp_path / "docs"))
    docs, name = spark.read.parquet(str(tmp_path / "docs")), "spark.sql.files.minPartitionNum"
    want = {r["doc_id"]: r for r in score_documents(docs, F.col("doc_id") % 5 != 0).collect()}
    lazy = score_documents(docs, F.col("doc_id") % 5 != 0)
    spark.conf.set(name, "3")
    try:
        got = {r["doc_id"]: r for r in lazy.collect()}
    finally:
        spark.conf.unset(name)
    assert got.keys() == want.keys() == {r[0] for r in rows}
    assert all(np.allclose(got[k][3:], want[k][3:]) and got[k][:3] == want[k][:3] for k in got)


def test_similar_texts_of_an_empty_table(spark):
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_scores_do_not_depend_on_what_tasks_hold(spark, monkeypatch):
    rows = texts(np.random.default_rng(6), 60) + [(60, "derthe undwas xyz thefor", "en"), (65, "", "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")

    def scores():
        found = score_documents(frame, F.col("doc_id") % 5 != 0).collect()
        return [r["score"] for r in sorted(found, key=lambda r: r["doc_id"])]

    whole = scores()
    for held in (20, 300):
        monkeypatch.setattr(byte_model, "ARCS_HELD", held)
        assert np.allclose(scores(), whole, rtol=1e-9)


def test_every_byte_is_predicted_from_running_text(spark):
    rows = texts(np.random.default_rng(8), 30, 12) + [(30, "the und xyz über", "en"), (35, None, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    spelled = {k: b" " * 5 + b"".join(w + b" " for w in (t or "").encode().lower().split()) + b" "
               for k, t, _ in rows}
    seen: dict[bytes, Counter] = {}
    for k, data in spelled.items():
        for at in range(5, len(data) if k % 5 else 0):
            for order in range(6):
                seen.setdefault(data[at - order:at], Counter())[data[at]] += 1

    def cost(context, byte):
        total, ruled_out = 0.0, set()
        for order in range(5, -1, -1):
            after = seen.get(context[5 - order:], {})
            left = {b: n for b, n in after.items() if b not in ruled_out}
            if byte in left:
                return total + math.log10((2 * left[byte] - 1) / (2 * sum(left.values())))
            if left:
                total += math.log10(len(left) / (2 * sum(left.values())))
            ruled_out |= left.keys()
        return total - math.log10(256 - len(ruled_out))

    for r in score_documents(frame, F.col("doc_id") % 5 != 0).collect():
        data = spelled[r["doc_id"]]
        want = sum(cost(data[at - 5:at], data[at]) for at in range(5, len(data)))
        assert math.isclose(r["score"], want, rel_tol=1e-9)


def test_context_predicts_rare_words_too(spark, monkeypatch):
    frame = spark.createDataFrame(texts(np.random.default_rng(9), 40), "doc_id long, text string, "
                                                                       "lang string")

    def rows():
        found = score_documents(frame, F.col("doc_id") % 5 != 0).orderBy("doc_id").collect()
        return np.array([[r["score"], r["base_score"], r["n_known"]] for r in found])

    whole = rows()
    monkeypatch.setattr(byte_model, "COMMON_WORDS", 3)
    assert np.allclose(rows(), whole, rtol=1e-9)
