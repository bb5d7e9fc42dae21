"""Main text of web pages, found with wrappers that are inferred for each host.

Pages of one host come from one template.  A wrapper is a regular expression without
alternatives that all pages of a host match: slots for text on certain paths, in order, of which
some may be missing and groups may repeat.  It starts as one page and is aligned with one outline
after another.  What only some pages have becomes optional, and groups that follow each other
alike become one that repeats.

Each block of a page then fills a slot.  Texts are counted for each slot over all pages of the host:
slots that hold repeated texts and links alone belong to the template, whatever stands on the same
path elsewhere.  In an article this concerns elements with a class or id of their own, such as
notices; its plain paragraphs, lists and titles always stay.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.html_blocks import Block, read_blocks
from tabflow.llm.storage import free_name, saved

MERGED_AT_ONCE = 200  # wrappers of a host that are aligned in one task
OUTLINES_HELD = 10_000  # outlines that a task remembers, so that it passes each on once
LONGEST_GROUP = 6     # blocks that may repeat as one group
SAME_ON = 3           # different pages that must have a text before it counts as repeated
MOSTLY = 0.95         # share of a slot's blocks that are repeated or linked if it is the template's

ARTICLE = frozenset("article main".split())
#: Elements that never hold the main text, wherever they stand.
ASIDE = frozenset("""head nav footer aside form button select menu dialog noscript template object
svg canvas audio video""".split())
#: Words in class and id names of what surrounds an article.
SURROUNDINGS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo
promotion banner cookie cookies consent gdpr notice notices alert popup modal overlay newsletter
subscribe signup login sidebar sidebars rail widget widgets menu menus nav navbar navigation
breadcrumb breadcrumbs pagination pager header masthead topbar footer copyright comment comments
disqus respond reply replies discussion share sharing social related recommended recommendations
hidden toolbar search""".split())
#: Words that may stand beside them, as in "sidebar-left"; any other changes the meaning, as in
#: "no-sidebar" and "related-work".
PARTS = frozenset("""area bar block body bottom box btn button buttons card cards column container content
desktop fixed footer form global group header icons inline inner item items left link links list main mobile
module outer panel post posts primary right secondary section site slot title top unit wrap wrapper""".split())
WORDS, DIGITS = re.compile(r"[a-z]+"), re.compile("(?<!/h)(?<!^h)[0-9]+")
TITLES = frozenset("h1 h2".split())


def is_surrounding(name: str) -> bool:
    """Whether a class or id names something around an article."""
    words = set(WORDS.findall(name))
    return bool(words & SURROUNDINGS) and words <= SURROUNDINGS | PARTS


def is_article(tag: str, names: list[str]) -> bool:
    """Whether an element holds main text; reader comments are often articles of their own."""
    return (tag in ARTICLE or "main" in names) and not any(map(is_surrounding, names))


@lru_cache(maxsize=1 << 14)
def place_of(path: str) -> str:
    """Where a path leads: into an ``article``, the ``body`` beside it, or the ``frame``.

    Elements around an article are often named after what else they hold, or are a form for the
    whole page.  So there only plain names count, such as "sidebar", and forms do not.
    """
    steps = [(tag, names.split(".") if names else []) for tag, _, names in (
        step.partition(".") for step in path.split("/"))]
    first = next((k for k, step in enumerate(steps) if is_article(*step)), None)
    for k, (tag, names) in enumerate(steps):
        outside = first is not None and k < first
        if "hidden" in names or tag in ASIDE and not (outside and tag == "form"):
            return "frame"
        if tag == "header" and (first is None or outside):
            return "frame"
        if tag not in ("html", "body") and any(
                name in SURROUNDINGS if outside else is_surrounding(name) for name in names):
            return "frame"
    return "body" if first is None else "article"


@lru_cache(maxsize=1 << 14)
def may_be_template(path: str) -> bool:
    """Whether the other pages of a host decide on a path, and not its names alone."""
    place, steps = place_of(path), [step.partition(".") for step in path.split("/")]
    if place != "article":
        return place == "body"
    inner = max(k for k, (tag, _, names) in enumerate(steps)
                if tag in ARTICLE or "main" in names.split("."))
    return steps[-1][0] not in TITLES and any(names for _, _, names in steps[inner + 1:])


class Slot(NamedTuple):
    """A place for text in a wrapper: its path, whether pages may lack it, and the repeated groups that
    begin here, by their number of slots."""

    path: str
    optional: bool = False
    groups: tuple[int, ...] = ()


def fold_repeats(paths: list[str]) -> tuple[list[Slot], list[int]]:
    """The slots of a page, with repeated groups once, and the number of each block's slot.

    Shorter groups are folded first, so lists may stand in groups that repeat as well.
    """
    slots = [(path, frozenset()) for path in paths]
    place = list(range(len(paths)))
    for size in range(1, LONGEST_GROUP + 1):
        out: list[tuple[str, frozenset]] = []
        moved = []
        for slot in slots:
            out.append(slot)
            moved.append(len(out) - 1)
            before, tail = out[-2 * size:-size], out[-size:]
            if len(before) == size and [p for p, _ in before] == [p for p, _ in tail]:
                del out[-size:]
                for k in range(size):
                    path, groups = before[k]
                    moved[-size + k] = len(out) - size + k
                    out[-size + k] = path, groups | tail[k][1] | ({size} if k == 0 else frozenset())
        slots, place = out, [moved[k] for k in place]
    return [Slot(path, False, tuple(sorted(groups))) for path, groups in slots], place


def untangle(slots: list[Slot]) -> list[Slot]:
    """Join groups that overlap without one lying in the other, with all their slots optional."""
    spans, loose = {(k, k + size) for k, slot in enumerate(slots) for size in slot.groups}, set()
    while crossing := next(((a, b) for a in spans for b in spans if a[0] < b[0] < a[1] < b[1]), None):
        a, b = crossing
        spans = spans - {a, b} | {(a[0], b[1])}
        loose.update(range(a[0], b[1]))
    return [Slot(slot.path, slot.optional or k in loose, tuple(sorted(end - k for first, end in spans if first == k)))
            for k, slot in enumerate(slots)]


def align(wrapper: list[Slot], page: list[Slot]) -> list[Slot]:
    """The wrapper that matches all it matched before, and the page as well.

    Slots on equal paths in the same order are one; what only one of the two has becomes optional.
    """
    matcher = SequenceMatcher(None, [s.path for s in wrapper], [s.path for s in page], False)
    out: list[Slot] = []
    sides, places = (wrapper, page), ([0] * len(wrapper), [0] * len(page))
    origins: list[list[tuple[int, int]]] = []
    for what, a, b, c, d in matcher.get_opcodes():
        steps = ([((0, i), (1, j)) for i, j in zip(range(a, b), range(c, d))] if what == "equal"
                 else [((0, i),) for i in range(a, b)] + [((1, j),) for j in range(c, d)])
        for step in steps:
            for side, k in step:
                places[side][k] = len(origins)
            origins.append(list(step))
    for number, step in enumerate(origins):
        # groups grow with the slots that came into them
        groups = {places[side][k + size - 1] - number + 1 for side, k in step for size in sides[side][k].groups}
        first = [sides[side][k] for side, k in step]
        out.append(Slot(first[0].path, len(step) == 1 or any(s.optional for s in first), tuple(sorted(groups))))
    return untangle(out)


def pattern_of(wrapper: list[Slot]) -> str:
    """A wrapper as a regular expression over paths, in which ``#`` stands for text."""

    def parts(first: int, end: int, within: int) -> list[str]:
        out, k = [], first
        while k < end:
            slot = wrapper[k]
            size = max((g for g in slot.groups if k + g <= end and (k > first or g < within)), default=0)
            if size:
                sign = "*" if slot.optional and size == 1 else "+"
                out.append(f"({' '.join(parts(k, k + size, size))}){sign}")
            else:
                out.append(f"({slot.path} #)?" if slot.optional and not (k == first and within == 1)
                           else f"{slot.path} #")
            k += size or 1
        return out

    return " ".join(parts(0, len(wrapper), len(wrapper) + 1))


def to_json(wrapper: list[Slot]) -> str:
    return json.dumps(wrapper)


def from_json(text: str) -> list[Slot]:
    return [Slot(path, optional, tuple(groups)) for path, optional, groups in json.loads(text)]


def step_names(blocks: list[Block]) -> list[str]:
    """Paths of blocks for alignment: numbers in class and id names differ from page to page."""
    return [DIGITS.sub("0", b.path) for b in blocks]


@lru_cache(maxsize=256)
def _slots_by_outline(wrapper: str, outline: tuple[str, ...]) -> list[int]:
    known = [slot.path for slot in from_json(wrapper)]
    found = [known.index(path) if path in known else -1 for path in outline]
    for a, b, size in SequenceMatcher(None, known, outline, False).get_matching_blocks():
        found[b:b + size] = range(a, a + size)
    return found


def locate(wrapper: str | None, blocks: list[Block]) -> list[int]:
    """The slot of the wrapper that each block of a page fills, -1 for none."""
    if wrapper is None:
        return [-1] * len(blocks)
    slots, place = fold_repeats(step_names(blocks))
    found = _slots_by_outline(wrapper, tuple(slot.path for slot in slots))
    return [found[k] for k in place]


def checksum(text: str) -> int:
    return crc32(text.encode("utf-8", "replace"))


def main_text(blocks: list[Block], slots: list[int], template: dict[int, frozenset[int]]) -> str:
    """The text in a page's article, or in its body if it has no article, without the template.

    ``slots`` has the slot of each block, and ``template`` the repeated texts of each slot that belongs
    to the template, as checksums.  An article that consists of them alone is kept.
    """
    found: dict[str, list[tuple[Block, int]]] = {"article": [], "body": [], "frame": []}
    for block, slot in zip(blocks, slots, strict=True):
        found[place_of(block.path)].append((block, slot))
    own = [b for b, slot in found["article"] or found["body"] if slot not in template
           or not may_be_template(b.path) or not (b.linked or checksum(b.text) in template[slot])]
    return "\n".join(b.text for b in own or [b for b, _ in found["article"]])


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different outlines of the pages of each host, each as a wrapper of its own."""
    seen: set[tuple[str, str]] = set()
    for batch in batches:
        new = {}
        for host, html in zip(*(batch.column(c).to_pylist() for c in ("host", "html")), strict=True):
            found = host, to_json(fold_repeats(step_names(read_blocks(html)))[0])
            if found not in seen:
                new[found] = None
        seen = seen | new.keys() if len(seen) < OUTLINES_HELD else set(new)
        hosts, outlines = zip(*new) if new else ((), ())
        yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(outlines, pa.string())],
                              ["host", "wrapper"])


def _merge(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """One wrapper from several of a host, the shortest first."""
    first, *others = sorted(rows.column("wrapper").to_pylist(), key=lambda w: (len(w), w))
    wrapper = from_json(first)
    for other in others:
        wrapper = align(wrapper, from_json(other))
    return pa.table({"host": pa.array([key[0].as_py()], pa.string()), "wrapper": [to_json(wrapper)]})


def _align_hosts(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` from all pages of each host.

    Pages with the same outline count once.  A host with many outlines is aligned in parts, and then
    their wrappers, until one is left.
    """
    rows = saved(pages.mapInArrow(_outlines, "host string, wrapper string").distinct(), "page-outlines")
    while True:
        parts = rows.groupBy("host").agg(F.count("*").alias("n"))
        if (parts.agg(F.max("n")).first()[0] or 1) == 1:
            return rows
        part = F.pmod(F.hash("wrapper"), F.ceil(F.col("n") / MERGED_AT_ONCE)).alias("part")
        rows = saved(rows.join(parts, "host").select("host", "wrapper", part).groupBy("host", "part")
                     .applyInArrow(_merge, "host string, wrapper string"), "page-wrappers")


def _undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each page that may belong to the template, with checksums of their texts."""
    for batch in batches:
        found: dict[str, list] = {"host": [], "slot": [], "text": [], "linked": [], "page": []}
        for host, html, wrapper in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "wrapper")),
                                       strict=True):
            blocks = read_blocks(html)
            page = checksum("\n".join(b.text for b in blocks))
            if not any(may_be_template(b.path) for b in blocks):
                continue
            for b, slot in zip(blocks, locate(wrapper, blocks), strict=True):
                if may_be_template(b.path):
                    row = (host, slot, checksum(b.text), b.linked, page)
                    for column, value in zip(found.values(), row, strict=True):
                        column.append(value)
        yield pa.record_batch([pa.array(found[c], kind) for c, kind in (
            ("host", pa.string()), ("slot", pa.int64()), ("text", pa.int64()),
            ("linked", pa.bool_()), ("page", pa.int64()))], list(found))


def find_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The ``wrapper`` of each ``host`` and its ``template``: the texts that repeat, by slot (JSON).

    A slot is the template's if nearly all its texts are repeated or links.  Pages with equal texts
    count once, so copies of an article do not make it a template.
    """
    hosted = pages.select(_host(url_col).alias("host"), F.col(html_col).alias("html"))
    wrappers = _align_hosts(hosted)
    texts = (hosted.join(wrappers, "host")
             .mapInArrow(_undecided, "host string, slot long, text long, linked boolean, page long")
             .groupBy("host", "slot", "text", "page").agg(F.min("linked").alias("linked"))
             .groupBy("host", "slot", "text")
             .agg(F.count("*").alias("n"), F.min("linked").alias("linked")))
    repeated = F.col("n") >= SAME_ON
    known = F.when(F.col("linked") | repeated, F.col("n")).otherwise(0)
    templates = (texts.groupBy("host", "slot")
                 .agg((F.sum(known) / F.sum("n")).alias("share"),
                      F.collect_list(F.when(repeated, F.col("text"))).alias("texts"))
                 .where(F.col("share") >= MOSTLY).groupBy("host")
                 .agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("slot", "texts"))))
                      .alias("template")))
    return wrappers.join(templates, "host")


def _host(url: str):
    """The host of an address in lower case; empty for nulls and for what is no address."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")),
                                    r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One readable wrapper per host, ``host`` and ``pattern``, that all its pages match."""
    wrappers = _align_hosts(pages.select(_host(url_col).alias("host"), F.col(html_col).alias("html")))

    @F.arrow_udf("string")
    def pattern(found: pa.Array) -> pa.Array:
        return pa.array([pattern_of(from_json(w)) for w in found.to_pylist()], pa.string())

    return wrappers.select("host", pattern("wrapper").alias("pattern"))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add the main text of every page as ``text``; a column of that name is replaced.

    Character references are decoded, white space inside a block becomes one space, and the
    blocks are joined by line breaks in page order.  Nothing is cut off.

    A null or empty page has an empty text, and so has a page of menus alone.  Pages without a
    usable address share a template.  Repeated rows are read one by one, other columns are
    kept, and an empty table gives an empty table.
    """
    templates = saved(find_templates(pages, url_col, html_col), "page-templates")

    @F.arrow_udf("string")
    def read(html: pa.Array, wrappers: pa.Array, templates: pa.Array) -> pa.Array:
        known: dict[str | None, dict[int, frozenset[int]]] = {None: {}}
        out = []
        for page, wrapper, template in zip(*(x.to_pylist() for x in (html, wrappers, templates)), strict=True):
            if template not in known:
                known[template] = {int(k): frozenset(v) for k, v in json.loads(template).items()}
            blocks = read_blocks(page)
            out.append(main_text(blocks, locate(wrapper, blocks), known[template]))
        return pa.array(out, pa.string())

    host, wrapper, template = (free_name(pages, c) for c in ("template_host", "page_wrapper", "page_template"))
    found = templates.select(F.col("host").alias(host), F.col("wrapper").alias(wrapper),
                             F.col("template").alias(template))
    return (pages.join(found, _host(url_col) == F.col(host), "left")
            .withColumn("text", read(F.col(html_col), F.col(wrapper), F.col(template)))
            .drop(host, wrapper, template))
