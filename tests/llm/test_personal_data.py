"""Personal data against plain regular expressions.  All texts and data are made up for the test."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.llm.jobs import document_personal_data
from tabflow.llm.personal_data import KINDS as ALL_KINDS
from tabflow.llm.personal_data import VOTES, Pattern, find_personal_data, spans, train_classifier, weigh_votes

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def counts(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        doubled = [2 * d - 9 * (d > 4) if k % 2 else d for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    return [(kind, m.start(), m.end()) for kind, pattern in KINDS.items()
            for m in re.finditer(pattern, text or "") if counts(kind, m[0])]


def found_in(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    return {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_personal_data(frame).collect()}


def test_sure_spans_equal_plain_expressions(spark):
    rng = np.random.default_rng(3)
    pieces = ["@", ".", "-", "+", " ", " ", "(", ")", "a", "_", "é", "\U0001f600", "\n", "x@y.z", "1.2.3.4",
              "+1 (017) 555-7713", "4111 1111 1111 1111", "4111111111111111", "256", "0255", "7", "%"]
    texts = ["".join(rng.choice(pieces, rng.integers(1, 14))) for _ in range(4000)]
    texts += [None, "", "a@b.c_d@e.f.@g.h", "1.2.3.4.5.6.7.8", "1.2.3.04.300", "+12345678 +1 2", "5 " * 16]
    got = found_in(spark, texts)
    assert len(got) == len(texts)
    assert sum(map(len, got.values())) > 1000
    for k, text in enumerate(texts):
        assert [s[:3] for s in got[k] if s[3]] == plain_spans(text), text


def test_long_runs_take_time_in_proportion(spark):
    runs = {"7" * 1_000_000: 0, "a" * 1_000_000: 0, "1." * 500_000: 125_000, "+1 " * 300_000: 0,
            " " * 1_000_000: 0, "x@y.z " * 100_000: 100_000, "a@b" + ".c" * 400_000: 1,
            "Anna " * 200_000: 0}
    got = found_in(spark, runs)
    assert [sum(s[3] for s in got[k]) for k in range(len(runs))] == list(runs.values())
    assert got[5][-1][:3] == ("email", 599_994, 599_999)
    assert got[6][0][:3] == ("email", 0, 800_003)


def test_votes_add_likely_spans_and_leave_plain_text_alone(spark):
    likely = ["Please call (212) 555-0147, thanks", "my card 3782-822463-10005 was lost", "Dear Mrs. Maria Keller, hi",
              "mail jane (at) host (dot) com now"]
    plain = ["Order 37828224631000 left Berlin Mitte.", "Section 212 555 0147 holds", "The Quick Brown Fox",
             "Die Neue Zeitung und der Alte Markt", "version 1.2.3", "see you (at) noon"] * 20
    got = found_in(spark, likely + plain)
    assert [[likely[k][s[1]:s[2]] for s in got[k]] for k in range(4)] == [
        ["(212) 555-0147"], ["3782-822463-10005"], ["Maria Keller"], ["jane (at) host (dot) com"]]
    assert not any(got[k] for k in range(4, len(got)))


def test_no_text_with_a_match_is_passed_over(spark):
    rng = np.random.default_rng(4)
    pieces = ["jane", " (at) ", "[at]", "(at]", ".", "(.)", "[.]", "(.]", "[.)", "host", "10", "203", "7", " "]
    texts = ["".join(rng.choice(pieces, rng.integers(3, 12))) for _ in range(6000)]
    texts += ["10(.)0(.)0[.]7", "a (at) b (dot) c", "(212) 555-0147", "3782-822463-10005", "Maria Keller"] * 2
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for k, kind in enumerate(ALL_KINDS):
        for sure in (True, False) if kind.sure else (False,):
            # the same pattern without its first look ahead
            plain = re.sub(r"^\(\?=(\[.*?\]|\\p\{Lu\})\)", "", kind.sure if sure else kind.candidate)
            want = F.regexp_extract_all("text", F.lit(plain), F.lit(0))
            got = F.transform(F.coalesce(spans(F.col("text"), k, kind, sure), F.array()), lambda s: F.substring(
                F.col("text"), s["start"] + 1, s["end"] - s["start"]))
            row = frame.agg(F.count_if(got != want), F.sum(F.size(want))).first()
            assert row[0] == 0 and (row[1] > 1 or sure), kind.name


def test_searches_do_not_look_back_at_every_character():
    for kind in ALL_KINDS:
        assert kind.signals or kind.candidate.startswith("(?="), kind.name
        assert kind.needs in ("@", "+") or kind.sure is None or not kind.sure.startswith("(?<!"), kind.name


def test_estimates_recover_labelers_of_known_quality():
    rng = np.random.default_rng(8)
    truth = rng.random(20_000) < 0.2
    says = np.stack([rng.random(20_000) < np.where(truth, hit, false)
                     for hit, false in [(.9, .05), (.8, .1), (.6, .02)]], 1)
    rows, index, count = np.unique(says, axis=0, return_inverse=True, return_counts=True)
    patterns = weigh_votes([Pattern(0, (*map(bool, r), True, True), int(n)) for r, n in zip(rows, count)])
    share = np.bincount(index.ravel(), truth) / count
    assert np.abs([p.chance for p in patterns] - share).max() < 0.1
    w = np.array(train_classifier(patterns)[0])
    score = 1 / (1 + np.exp(-(w[0] + rows @ w[1:1 + len(VOTES)] + w[-2:].sum())))
    assert ((score[index.ravel()] > 0.5) == truth).mean() > 0.95


@pytest.mark.parametrize("empty", [False, True])
def test_job_counts_and_lists_spans(spark, tmp_path, empty):
    text = "é 1.2.3.4 then a@b.org, +49 30 123456 and 4111 1111 1111 1111"
    frame = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, None, None)],
                                  "doc_id long, text string, spans string")
    frame.where(f"doc_id < {0 if empty else 5}").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, document_personal_data(spark, str(tmp_path)).collect()))
    listed = ",".join(f"{k}:{a}:{b}" for k, a, b in plain_spans(text))
    row = (1, 1, 1, 1, 1, sha256(listed.encode()).hexdigest(), listed)
    assert got == ([] if empty else [row, row, (2, 0, 0, 0, 0, sha256(b"").hexdigest(), "")])
