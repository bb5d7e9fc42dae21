"""How far the sources of a language differ in their words.

Each source of a language gets a smoothed share for every common term.  Two sources are compared
by the sum, over all terms, of the squared difference of their shares over their sum; and each
source by the terms that it uses more than its language as a whole.  Shares are integers
(billionths), so results are exact and the same on any cluster.

Most terms occur in few sources, and many terms have the same counts.  So the rows of nonzero
shares, one for each term, with the sources in order, go into a frequent-pattern tree, in which
rows that start alike share a path.  Each node then corrects the sum of its source and of every
source above it once for all terms that pass, while terms that a source does not use are counted
from totals.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.storage import saved

BILLION = 1_000_000_000
WORDS_HELD = 500_000   # distinct words that a task counts before it passes them on

#: Letters as they are counted: A to Z in lower case, bytes beyond ASCII as they are, others parted.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32
                for c in range(256))

COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                    ("count", pa.int64()), ("docs", pa.int64())])


def words(text: str) -> list[bytes]:
    """Runs of letters of a text, as UTF-8."""
    return text.encode().translate(LETTERS).split()


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word by language and source, added up within a task."""
    held: dict[tuple, tuple[Counter, Counter]] = {}
    size = 0

    def rows() -> pa.RecordBatch:
        columns: list[list] = [[] for _ in COUNTS]
        for (lang, source), (count, docs) in held.items():
            for column, values in zip(columns, ([lang] * len(count), [source] * len(count), count,
                                                count.values(), map(docs.__getitem__, count))):
                column += values
        types = pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()
        arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
        arrays[2] = arrays[2].cast(pa.string())
        return pa.record_batch(arrays, COUNTS)

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in range(3))):
            count, docs = held.setdefault((lang, source), (Counter(), Counter()))
            size -= len(count)
            found = words(text)
            count.update(found)
            docs.update(set(found))
            size += len(count)
            if size >= WORDS_HELD:
                yield rows()
                held, size = {}, 0
    if size:
        yield rows()


def share(count: Column, total: Column, terms: Column) -> Column:
    """One plus the whole billionths of (count + 2) / (total + 2 * terms).

    The quotient is found three digits at a time, so it is exact for totals up to 10 ** 15.
    """
    whole = total + 2 * terms

    def digits(state: Column, _: Column) -> Column:
        scaled = state["rest"] * 1000
        return F.struct((state["quotient"] * 1000 + F.call_function("div", scaled, whole))
                        .alias("quotient"), F.pmod(scaled, whole).alias("rest"))

    start = F.struct(F.lit(0).cast("long").alias("quotient"), (count + 2).alias("rest"))
    return F.aggregate(F.array(*[F.lit(k) for k in range(3)]), start, digits,
                       lambda state: state["quotient"] + 1)


def difference(p: Column, q: Column) -> Column:
    """Squared difference of two shares over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def pair_corrections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that two sources share change in the sum of their differences.

    Reads rows of ``lang``, ``items`` and ``times`` in order; items are structs of source, share and
    the share of an absent term.  Each batch of rows is a tree: a node begins where a row differs from
    the one before in this or an earlier item, and ends where the next one begins.  It adds, for each
    node above, the correction of both times the terms that pass.
    """

    def diff(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    for batch in batches:
        if not len(batch):
            continue
        items = batch.column(1)
        fields = dict(zip((f.name for f in items.type.value_type), items.flatten().flatten()))
        names = fields["source"].dictionary_encode()
        langs = batch.column(0).dictionary_encode()
        size = np.diff(items.offsets.to_numpy())
        depths = np.arange(size.max())
        at = np.cumsum(size)[:, None] - size[:, None] + depths     # each row's items in the flat arrays
        at[depths >= size[:, None]] = -1
        source, p, p0 = (np.append(v.to_numpy(), -1)[at] for v in (
            names.indices, fields["share"], fields["absent"]))
        lang = langs.indices.to_numpy().astype(np.int64)
        begins = np.ones(at.shape, bool)
        begins[1:] = np.logical_or.accumulate(
            (source[1:] != source[:-1]) | (p[1:] != p[:-1]) | (lang[1:] != lang[:-1])[:, None], axis=1)
        passed = np.append(0, np.cumsum(batch.column(2).to_numpy()))

        keys, values = [], []
        for depth in depths[1:]:
            first = np.flatnonzero(begins[:, depth])
            times = np.diff(passed[np.append(first, len(batch))])
            nodes, times = first[at[first, depth] >= 0], times[at[first, depth] >= 0]
            own, own0 = p[nodes, depth, None], p0[nodes, depth, None]
            up, up0 = p[nodes, :depth], p0[nodes, :depth]
            change = diff(own, up) - diff(own, up0) - diff(own0, up) + diff(own0, up0)
            keys.append(((lang[nodes, None] * len(names.dictionary) + source[nodes, :depth])
                         * len(names.dictionary) + source[nodes, depth, None]).ravel())
            values.append((times[:, None] * change).ravel())
        pairs, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.zeros(len(pairs), np.int64)
        np.add.at(sums, place, np.concatenate(values))
        pairs, other = np.divmod(pairs, len(names.dictionary))
        pairs, one = np.divmod(pairs, len(names.dictionary))
        yield pa.record_batch({"lang": langs.dictionary.take(pa.array(pairs)),
                               "source": names.dictionary.take(pa.array(one)),
                               "item": names.dictionary.take(pa.array(other)), "value": sums})


def compare_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Differences of all sources of each language, and the terms that mark each source.

    ``docs`` holds ``text``, ``lang`` and ``source``; nulls count as empty.  A language keeps the terms
    that at least ``min_docs`` of its documents hold.  Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``: part ``pair`` has every other source of the language, part ``term`` the ``top``
    terms with a higher share than in the language.  Ties are ranked by the bytes of the item.  A source
    without terms is compared too; without any kept terms all differences are 0.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(count_words, "lang string, source string, term string, count long, "
                                            "docs long")
    # Counts of a term meet once: the second grouping uses the placement of the first.
    sources = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    terms = saved(sources.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("count"),
        F.sort_array(F.collect_list(F.struct("source", "count"))).alias("uses"))
        .where(F.col("docs") >= min_docs).select("lang", "term", "count", "uses"), "common-terms")
    uses = terms.select("lang", "term", F.col("count").alias("lang_count"), F.explode("uses").alias("use"))
    uses = uses.select("lang", "term", "lang_count", "use.source", "use.count")

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total"))
    zero = F.lit(0).cast("long")
    groups = saved(
        texts.select("lang", "source").distinct()
        .join(uses.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"],
              "left").join(langs, "lang", "left")
        .select("lang", "source", F.coalesce("terms", zero).alias("terms"),
                F.coalesce("lang_total", zero).alias("lang_total"), F.coalesce("total", zero).alias("total"))
        .withColumn("absent", F.when(F.col("terms") > 0, share(zero, F.col("total"), F.col("terms")))),
        "source-totals")
    shares = saved(uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "absent",
        share(F.col("count"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("lang_share")), "term-shares")

    marks = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        difference(F.col("share"), F.col("lang_share")).alias("value"))
    return ranked(pair_differences(groups, shares)).unionByName(ranked(marks).where(F.col("rank") <= top))


def pair_differences(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The summed difference of every two sources of a language, in both directions."""
    rows = (shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(
        F.struct("source", "share", "absent"))).alias("items")).where(F.size("items") > 1)
        .groupBy("lang", "items").agg(F.count("*").alias("times")))
    rows = saved(rows, "term-rows").repartitionByRange("lang", "items").sortWithinPartitions("lang", "items")
    both = rows.mapInArrow(pair_corrections, "lang string, source string, item string, value long")
    both = both.unionByName(both.select("lang", F.col("item").alias("source"),
                                        F.col("source").alias("item"), "value"))
    # Terms of one source compared with another that lacks them: equal shares are taken together.
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other"))
    single = (shares.groupBy("lang", "source", "share", "absent").agg(F.count("*").alias("times"))
              .join(others, "lang").where(F.col("source") != F.col("item"))
              .groupBy("lang", "source", "item").agg(F.sum(F.col("times") * (
                  difference(F.col("share"), F.col("other")) -
                  difference(F.col("absent"), F.col("other")))).alias("value")))
    single = single.unionByName(single.select("lang", F.col("item").alias("source"),
                                              F.col("source").alias("item"), "value"))
    none = groups.select("lang", "source", "terms", "absent").join(others, "lang").where(
        F.col("source") != F.col("item")).select("lang", "source", "item", F.coalesce(
            F.col("terms") * difference(F.col("absent"), F.col("other")),
            F.lit(0).cast("long")).alias("value"))
    return none.unionByName(single).unionByName(both).groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")).withColumn("part", F.lit("pair"))


def ranked(items: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return items.select("lang", "source", "part", "item", "value",
                        F.row_number().over(order).alias("rank"))
