"""Sampling of documents so that sources, languages and topics approach target shares.

Every document belongs to a cell of source, language and topic.  Iterative proportional
fitting finds one factor for each source, language and topic, such that the weighted tokens
have the wanted totals in all three.  A document is then kept with a probability
proportional to its weight.

Languages and topics are short lists, while there may be any number of sources.  Their factors
stay in a table: each pass of the fitting is one aggregation over the sources, and only totals by
language and topic reach the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.storage import free_name, saved

OTHER = "other"
#: Topics by what marks them in a text; the first that fits counts.
TOPICS = (
    ("legal", r"(?i)\blicen[sc]e|copyright|warranty|all rights reserved"),
    ("contact", r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z]"),
    ("table", r"\|[^|\n]*\|[^|\n]*\|"),
)
SMOOTHING = 0.7       # targets are shares of the corpus to this power: rare kinds gain
PASSES, CLOSE = 60, 1e-6
FAR = 0.01            # a share this far from its target after all passes is reported


def topic_of(text: Column) -> Column:
    """The topic of a text by ``TOPICS``; texts that fit none, and nulls, are ``other``."""
    found = F.lit(OTHER)
    for name, pattern in reversed(TOPICS):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def _one_of(value: Column, names: tuple[str, ...]) -> Column:
    """The place of a value in a list; the place after the last for any other, or null."""
    place = F.lit(len(names))
    for k, name in enumerate(names):
        place = F.when(value == name, k).otherwise(place)
    return place


def _wanted(totals: np.ndarray, kinds: tuple, given: Mapping[str | None, float]) -> np.ndarray:
    """Target shares: those given, and for other kinds their smoothed share of what is left."""
    listed = np.array([kind in given for kind in kinds])
    smooth = np.where((totals > 0) & ~listed, np.maximum(totals, 0) ** SMOOTHING, 0)
    left = max(0.0, 1 - sum(given.values()))
    wanted = smooth * left / max(smooth.sum(), 1e-300) + np.array([given.get(k, 0.0) for k in kinds])
    return wanted / max(wanted.sum(), 1e-300)


def _source_targets(sources: DataFrame, given: Mapping[str | None, float]) -> DataFrame:
    """Add the target share ``wanted`` of each source with tokens, by the same rule."""
    keys = {"" if name is None else f"={name}": float(share) for name, share in given.items()}
    listed = sources.sparkSession.createDataFrame(list(keys.items()), "mix_source string, given double")
    found = sources.join(listed, "mix_source", "left").withColumn(
        "smooth", F.when(F.col("given").isNull(), F.pow("tokens", F.lit(SMOOTHING))).otherwise(0.0))
    sums = found.where("tokens > 0").agg(F.sum("smooth"), F.sum("given")).first()
    left = max(0.0, 1 - sum(keys.values())) if sums[0] else 0.0
    whole = left + (sums[1] or 0.0)
    return found.withColumn("wanted", (F.coalesce("given", F.col("smooth") * (left / (sums[0] or 1.0))))
                            / (whole or 1.0)).drop("given", "smooth")


def _ratio(wanted: np.ndarray, found: np.ndarray) -> np.ndarray:
    return np.divide(wanted, found, out=np.ones_like(found), where=found > 0)


def _fit(sources: DataFrame, languages: tuple, targets: Mapping[str, Mapping]) -> tuple[np.ndarray, Column]:
    """Factors of the language and topic cells, and each source's factor as an expression.

    ``sources`` has the tokens of each source by cell, in the array ``n``, and its share ``wanted``.
    """
    width, cells = len(TOPICS) + 1, (len(languages) + 1) * (len(TOPICS) + 1)
    sums = [F.sum(F.col("n")[k]).alias(f"c{k}") for k in range(cells)]
    totals = np.array([float(x or 0) for x in sources.agg(*sums).first()]).reshape(-1, width)
    by_lang = _wanted(totals.sum(axis=1), (*languages, None), targets.get("lang", {}))
    by_topic = _wanted(totals.sum(axis=0), (*(name for name, _ in TOPICS), OTHER), targets.get("topic", {}))
    factor, away = np.ones_like(totals), 0.0
    for _ in range(PASSES):
        # factors go in as one array, so Spark compiles the first pass alone
        values = F.zip_with("n", F.lit(factor.ravel()), lambda n, x: n * x)
        own = F.coalesce(F.try_divide("wanted", F.aggregate(values, F.lit(0.0), lambda a, b: a + b)), F.lit(0.0))
        if not totals.sum():
            break
        found = np.array([float(x) for x in sources.where("tokens > 0").select(
            values.alias("v"), own.alias("own")).agg(*(F.sum(F.col("v")[k] * F.col("own"))
                                                       for k in range(cells))).first()]).reshape(-1, width)
        away = max(abs(found.sum(axis=1) - by_lang).max(), abs(found.sum(axis=0) - by_topic).max())
        if away < CLOSE:
            break
        lang = _ratio(by_lang, found.sum(axis=1))[:, None]
        factor = factor * lang * _ratio(by_topic, (found * lang).sum(axis=0))
    if away > FAR:
        warnings.warn(f"the documents cannot meet all targets: a share stays {away:.3f} away", stacklevel=3)
    return factor, own


def _scale(cells: DataFrame, share: float) -> float:
    """What to multiply weights by so that ``share`` of all tokens is kept, none above once."""
    low, high = -40.0, 40.0
    for _ in range(5):
        steps = np.linspace(low, high, 33)
        kept = cells.agg(*(F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("weight") * 2.0**s))
                           for s in steps), F.sum("tokens")).first()
        if not kept[-1]:
            return 1.0
        above = [k for k in range(len(steps)) if kept[k] >= share * kept[-1] * (1 - 1e-9)]
        at = max(above[0] if above else len(steps) - 1, 1)
        low, high = steps[at - 1], steps[at]
    return float(2.0**high)


def mix_documents(docs: DataFrame, share: float = 0.8,
                  targets: Mapping[str, Mapping[str | None, float]] | None = None,
                  languages: tuple[str, ...] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                  seed: int = 7) -> DataFrame:
    """Weigh every document for a mix, and draw a sample that keeps ``share`` of the tokens.

    ``targets`` holds shares of the tokens for ``source``, ``lang`` and ``topic``, each by value, with
    None for nulls.  Kinds without a given share divide what is left; without any targets, rare kinds
    gain a little.  Targets that no weights can meet are approached, with a warning.  ``languages`` are
    those that get a factor of their own, by default all in the table.

    Returns all columns of ``docs`` and ``topic``, ``tokens`` (words), ``weight`` (1 for the
    corpus as it is, higher for kinds that should gain), ``probability`` and ``kept``; columns
    of ``docs`` with these names are replaced.  No document is taken twice, so kinds that are
    too rare for their target are kept whole.

    The draw depends on the id alone: equal ids are kept or left together, and a second run
    gives the same sample.  Null sources form a kind of their own, and so do languages that are
    null or not listed together.  Null and empty texts have no tokens; they get the weight of their
    kind, or 1 if it has no tokens at all.  An empty table gives an empty table.
    """
    text = F.col(text_col)
    words = F.when(F.length(F.trim(text)) > 0, F.size(F.split(F.trim(text), r"\s+"))).otherwise(0)
    if languages is None:
        languages = tuple(r[0] for r in docs.select(lang_col).where(F.col(lang_col).isNotNull())
                          .distinct().orderBy(lang_col).collect())
    width, cells = len(TOPICS) + 1, (len(languages) + 1) * (len(TOPICS) + 1)
    topics = tuple(name for name, _ in TOPICS)

    def cell(topic: str) -> Column:
        return _one_of(F.col(lang_col), languages) * width + _one_of(F.col(topic), topics)

    source = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    docs = docs.withColumns({"topic": topic_of(text), "tokens": words.cast("long")})
    sources = saved(
        docs.select(source.alias("mix_source"), cell("topic").alias("cell"), "tokens")
        .groupBy("mix_source").agg(
            F.sum("tokens").cast("double").alias("tokens"),
            F.array(*(F.sum(F.when(F.col("cell") == k, F.col("tokens")).otherwise(0))
                      .cast("double") for k in range(cells))).alias("n")), "mixing")
    targets = targets or {}
    sources = saved(_source_targets(sources, targets.get("source", {})), "mixing")
    factor, own = _fit(sources, languages, targets)
    total = sources.agg(F.sum("tokens")).first()[0] or 0.0
    factors = F.array(*(F.lit(float(x)) for x in factor.ravel()))
    owned = saved(sources.select("mix_source", "n", F.when(F.col("tokens") > 0, own * total)
                                 .alias("own")), "mixing")
    weighted = owned.select(F.posexplode("n").alias("cell", "tokens"), "own").select(
        "tokens", (F.col("own") * factors[F.col("cell")]).alias("weight")).where("tokens > 0")
    scale = _scale(weighted, share)
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 32)) / float(1 << 32)
    key, factor_of = free_name(docs, "mix_source"), free_name(docs, "source_factor")
    return (docs.withColumn(key, source)
            .join(owned.select(F.col("mix_source").alias(key), F.col("own").alias(factor_of)), key, "left")
            .withColumn("weight", F.coalesce(F.col(factor_of) * factors[cell("topic")], F.lit(1.0)))
            .withColumn("probability", F.least(F.lit(1.0), F.col("weight") * scale))
            .withColumn("kept", chance < F.col("probability")).drop(key, factor_of))
