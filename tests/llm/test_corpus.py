"""Packing, pages, mixing, secrets and the pipeline.  Texts and credentials are made up."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabflow.llm.mixing import mix_documents
from tabflow.llm.packing import pack_lengths, pack_pieces, token_pieces
from tabflow.llm.page_wrappers import align, extract_main_text, fold_repeats, infer_wrappers, pattern_of
from tabflow.llm.secret_scan import checksum, redact_secrets, secret_spans


@pytest.fixture
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return os.environ["TOKENIZER_DIR"]


def test_pieces_hold_every_token_once(spark, tokenizer_dir):
    rows = [(1, "Some words, and numbers 123."), (2, None), (3, ""), (4, "word " * 500),
            (5, "é ﬁ <|endoftext|> 　 x"), (6, "a" * 5000), (1, "Some words")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = token_pieces(frame, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), 64)
    packed = pack_pieces(pieces, 64).collect()
    plain = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    for k, text in rows[1:6]:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in packed if r["doc_id"] == k), key=lambda r: r["piece"])
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == ids
        assert all(r["length"] == 64 for r in own[1:])
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
    ends: dict = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64


def test_long_white_space_is_tokenised(spark, tokenizer_dir):
    # made-up texts
    texts = ["a" + " " * 2_000_000 + "b", "x" + "\n" * 2_000_000, "plain text"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = token_pieces(frame, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")).collect()
    whole = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    for k, text in enumerate(texts):
        ids = b"".join(p["ids"] for p in sorted(pieces, key=lambda p: p["piece"]) if p["doc_id"] == k)
        assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text, add_special_tokens=False).ids, 0]


def test_local_search_fills_sequences():
    sizes = np.random.default_rng(1).integers(1, 900, 2000)
    sequence, offset = pack_lengths(sizes, 1000)
    fill = np.bincount(sequence, sizes)
    assert fill.max() <= 1000 and len(fill) <= -(-sizes.sum() // 1000) + 2
    assert len(set(zip(sequence, offset))) == len(sizes)


def test_main_text_without_surroundings(spark):
    def page(k, body):
        return (f"<html><body><header>Site</header><nav><ul><li><a href=/>Home {k}</a></ul></nav>"
                f"<div class='cookie-notice'>We use cookies</div>{body}<aside>More</aside>"
                f"<form><label>Mail {k}</label></form><footer>&copy; Site {k}</footer></body></html>")

    bodies = [
        (f"<article><header><h1>Title {k}</h1></header><p>First <b>bold</b>\n &amp; more<br>line"
         f"<p>Second {k}<script>var t='</p>'</script><ul><li>One<li>Two</ul>"
         f"<section class=comments><p>Nice!</section></article>",
         f"Title {k}\nFirst bold & more line\nSecond {k}\nOne\nTwo") for k in range(6)]
    rows = [(k, "http://a.example.com/x", page(k, b)) for k, (b, _) in enumerate(bodies)]
    plain = [(10 + k, "http://b.example.com/", f"<div>Fixed words</div><div class=text><p>Text {k}</div>"
              f"<div><a href=/>Link {k}</a></div>") for k in range(5)]
    odd = [(20, None, None), (21, "no address", ""), (22, None, "<p>5 < 6 &lt;b&gt;<!-- open")]
    frame = spark.createDataFrame(rows + plain + odd, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(frame).collect()}
    assert {k: got[k] for k in range(6)} == {k: want for k, (_, want) in enumerate(bodies)}
    assert {k: got[k] for k in range(10, 15)} == {10 + k: f"Text {k}" for k in range(5)}
    assert (got[20], got[21], got[22]) == ("", "", "5 < 6 <b>")
    pattern = {r["host"]: r["pattern"] for r in infer_wrappers(frame).collect()}["a.example.com"]
    assert "(html/body/article/ul/li #)+" in pattern and "html/body/article/header/h1 #" in pattern


def test_repeated_notice_inside_an_article(spark):
    # made-up pages
    rows = [(k, "http://a.example.com/", f"<article><h1 class=t><a href=/>Title {k}</a></h1><p>Text {k}"
             f"<div class=zq7>Read our terms</div><p class=own>Also {k}</p>"
             f"<ul class=xy><li><a href=/>Link {k}</a></ul></article>") for k in range(5)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(frame).collect()}
    assert got == {k: f"Title {k}\nText {k}\nAlso {k}" for k in range(5)}


def test_slots_tell_equal_paths_apart(spark):
    # made-up pages: the same path holds a fixed line first and a text of the page's own later
    rows = [(k, "http://a.example.com/", f"<div>Read more of us</div><ul>{'<li>x' + str(k) * (k % 3 + 1)}</ul>"
             + "<h3>Part</h3><p>Words</p>" * (k % 4) * (k % 2) + f"<div>Own words {k}</div>") for k in range(12)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"].split("\n") for r in extract_main_text(frame).collect()}
    assert all(text[-1] == f"Own words {k}" and "Read more of us" not in text for k, text in got.items())


def test_wrapper_matches_every_page_it_was_aligned_with():
    rng = np.random.default_rng(2)
    for _ in range(300):
        pages = [list(rng.choice(list("abcd"), rng.integers(1, 9))) for _ in range(rng.integers(2, 5))]
        wrapper, _ = fold_repeats(pages[0])
        for page in pages[1:]:
            wrapper = align(wrapper, fold_repeats(page)[0])
        pattern = re.compile(pattern_of(wrapper).replace(" #", "").replace(" ", ""))
        assert all(pattern.fullmatch("".join(page)) for page in pages), (pattern, pages)
    assert fold_repeats(list("abbcabc"))[1] == [0, 1, 1, 2, 0, 1, 2]


def test_layout_names_do_not_hide_articles(spark):
    # made-up pages
    wanted = "<h2 id=search-algorithms>Searching</h2><section id=related-work><p id=notice>Text</p></section>"
    extra = "<div class='share-buttons'>Share</div><article class=comment-body><p>Nice!</article>"
    around = ["<div class='page with-sidebar'><article>{}</article></div>", "<form><article>{}</article></form>",
              "<div class='no-sidebar has-header'><main>{}</main></div>", "<div id=sidebar-left><main>{}</main></div>",
              "<article class='post no-comments'>{}</article><div class=comments><article>Me too</article></div>"]
    rows = [(k, f"http://h{k}.example.com/", page.format(wanted + extra), "x", "y")
            for k, page in enumerate(around)]
    frame = spark.createDataFrame(
        rows, "page_id long, url string, html string, page_template string, template_host string")
    got = extract_main_text(frame).collect()
    assert [r["text"] for r in sorted(got, key=lambda r: r["page_id"])] == ["Searching\nText"] * len(around)
    assert {(r["page_template"], r["template_host"]) for r in got} == {("x", "y")}


def test_notices_of_many_templates_on_one_host(spark):
    # made-up pages: twelve templates with a notice each, behind more than 400 blocks
    rows = [(k, "http://a.example.com/", f"<div class=text>{''.join(f'<p>Text {k} {n}' for n in range(401))}"
             f"</div><div>{'Only here' if k == 48 else f'Notice {k % 12}'}</div>") for k in range(49)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(frame).collect()}
    assert len(got) == 49 and not any("Notice" in text for text in got.values())
    assert {k for k, text in got.items() if text.count("\n") != 400} == {48}
    assert got[48].endswith("\nOnly here")


def test_mix_approaches_smoothed_shares(spark):
    rows = [(k, "word " * 10, "en" if k % 10 else "de", "big" if k % 4 else f"s{k % 8}", 1)
            for k in range(4000)] + [(9001, None, None, None, 1), (9002, "", "xx", "big", 1)]
    frame = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, tokens int")
    got = mix_documents(frame, share=0.6).toPandas()
    weighted = (got.tokens * got.weight).groupby(got.source).sum()
    want = got.groupby("source").tokens.sum() ** 0.7
    assert np.allclose(weighted / weighted.sum(), want / want.sum(), atol=1e-4)
    assert abs((got.tokens * got.probability).sum() / got.tokens.sum() - 0.6) < 0.01
    assert abs(got.tokens[got.kept].sum() / got.tokens.sum() - 0.6) < 0.05
    assert len(got) == len(rows) and mix_documents(frame.where("doc_id < 0")).count() == 0


def test_mix_meets_given_targets(spark):
    rng, marks = np.random.default_rng(4), ["", " copyright", " a@b.org", " | x | y |"]
    rows = [(k, "word " * int(rng.integers(1, 30)) + str(rng.choice(marks, p=[.7, .1, .1, .1])),
             str(rng.choice(["en", "de", "fi", "sv", "hu"], p=[.6, .2, .1, .05, .05])),
             str(rng.choice(["web", "books", "code"], p=[.8, .1, .1])), 1, "x") for k in range(5000)]
    frame = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, own int, mix_source string")
    targets = {"source": {"web": 0.4, "books": 0.4, "code": 0.2}, "lang": {"fi": 0.3, "hu": 0.2},
               "topic": {"legal": 0.25, "contact": 0.0}}
    got = mix_documents(frame, targets=targets).toPandas()
    assert set(got.own) == {1} and set(got.mix_source) == {"x"}
    for column, wanted in targets.items():
        weight = (got.tokens * got.weight).groupby(got[column]).sum()
        for kind, share in wanted.items():
            assert abs(weight[kind] / weight.sum() - share) < 1e-4
    with pytest.warns(UserWarning, match="cannot meet"):
        mix_documents(frame.where("lang = 'en' or source = 'web'"), targets={
            "source": {"books": 0.9}, "lang": {"de": 0.9}})


def test_secrets_and_their_checks():
    body = "a1B2" * 7 + "xy"
    good = "ghp_" + body + checksum(body)
    text = f"İ password: 'abcdefgh' toKen=short AKIA{'Q' * 12} {'0f' * 16} {good} ghp_{'z' * 36}"
    found = [(kind, text[start:end]) for start, end, kind in secret_spans(text)]
    assert found == [("assign", "password: 'abcdefgh"), ("access", "AKIA" + "Q" * 12),
                     ("hex", "0f" * 16), ("github", good)]
    assert secret_spans(None) == secret_spans("") == secret_spans("the ſecret=abcdefghij") == []


def test_redaction_joins_overlaps(spark):
    rows = [("x secret=" + "0a" * 20 + " y",), (None,), ("clean",)]
    got = [r[0] for r in redact_secrets(spark.createDataFrame(rows, "text string")).collect()]
    assert got == ["x [secret] y", None, "clean"]


def test_pipeline_packs_clean_documents(spark, odd_dir, tokenizer_dir):
    import corpus_pipeline
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = corpus_pipeline.saved(stage(spark, docs, odd_dir), "test-stage")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    assert corpus_pipeline.pack_sequences(spark, docs, odd_dir).where("length > 2048").count() == 0
