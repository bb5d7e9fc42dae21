"""Personal data in whole texts: addresses, numbers and names.

Addresses and numbers of a well-formed kind are found by pattern and check, and always count.
Others are only likely: a phone number without country code, a short card number, an address
spelled out against robots, a name.  Three labelers vote on each candidate: its exact form, a list
of known parts (issuers, country codes, domains, given names), and the words before it.  No
labeler is right all the time.  Expectation-maximisation over the counts of all votes estimates
how far each can be trusted for each kind, and a logistic regression, trained on the resulting
probabilities, decides on single spans by votes and surroundings.

All work on texts is done with column expressions.  What reaches Spark's driver are the counts of
distinct votes, of which there are at most ``2 * len(KINDS) * 2 ** len(SIGNS)``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from math import exp, log
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.storage import saved

BEFORE = 40   # characters in front of a candidate that the context labeler reads

MAILBOX = "[A-Za-z0-9._%+-]"
LABEL = "[A-Za-z0-9-]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
TITLES = "mrs?|ms|dr|prof|herr|frau|monsieur|madame|señora?"
GIVEN_NAMES = """
    Alexander Alice Andrea Andreas Anna Antoine Antonio Barbara Bernard Camille Carlos Carmen Catherine
    Charles Charlotte Christine Christopher Claire Claudia Daniel David Diego Elena Elizabeth Emily Emma
    Felix Fernando Francisco Frank George Hannah Hans Heinrich Helen Isabel Jacques James Javier Jean
    Jennifer Jessica John Jorge Joseph Juan Julia Karen Karl Klaus Laura Linda Lucas Luis Manuel Marcel
    Margaret Maria Marie Martin Mary Matthew Michael Michel Miguel Monika Nicolas Nicole Oliver Pablo
    Patricia Patrick Paul Pedro Peter Philippe Pierre Rachel Richard Robert Sabine Sandra Sarah Sebastian
    Sophie Stefan Stephen Susan Thomas Ursula William Wolfgang""".split()


def digits(text: Column) -> Column:
    return F.translate(text, " ().-+", "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def luhn(match: Column) -> Column:
    """Whether a match has at most 19 digits, of which the last is the checksum of the others."""

    def value(number: Column, k: Column) -> Column:
        digit = F.substring(number, F.length(number) - k + 1, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return F.when(k % 2 == 0, doubled).otherwise(digit)

    return let(digits(match), lambda number: F.when(F.length(number) <= 19, F.aggregate(
        F.sequence(F.lit(1), F.length(number)), F.lit(0),
        lambda total, k: total + value(number, k)) % 10 == 0).otherwise(False))


def anything(_: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what surely is some, and what may be."""

    name: str
    candidate: str                                # pattern of what may be some
    form: Callable[[Column], Column]              # votes of the three labelers
    known: str
    context: str
    sure: str | None = None                       # pattern of what is some if the check holds
    check: Callable[[Column], Column] = anything
    needs: str = ""                               # text without this character holds no sure ones
    signals: tuple[str, ...] = ()                 # text with none of these holds no candidate, if any are given


# Patterns start where a run of their characters starts, and give nothing back, so they take time in
# proportion to the text; \G lets a match follow another one directly.  A pattern that looks back first
# looks for its first character, so that a search passes over all others quickly.
KINDS = (
    Kind("email", rf"(?<!{MAILBOX}){MAILBOX}{{1,64}}+ ?[(\[]at[)\]] ?{LABEL}{{1,63}}+"
                  rf"(?: ?(?:\.|[(\[]dot[)\]]) ?{LABEL}{{1,63}}+){{1,5}}+",
         form=lambda m: m.rlike("[A-Za-z]{2,}$"),
         known=r"(?i)[.)\]] ?(?:com|org|net|edu|gov|info|io|de|fr|es|it|eu|uk)$",
         context=r"(?i)mail|contact|write|reach|correo|courriel|schreib",
         sure=rf"(?:\G|(?<!{MAILBOX})){MAILBOX}++@{LABEL}++(?:\.{LABEL}++)++", needs="@",
         signals=("at)", "at]")),
    Kind("ip", r"(?<![0-9.])[0-9]{1,3}+(?:[\[(]\.[\])][0-9]{1,3}+){3}(?![0-9])",
         form=lambda m: ~m.rlike("(?<![0-9])0[0-9]"),
         known=r"^(?!(?:0|10|127|22[4-9]|2[3-5][0-9])\b)",
         context=r"(?i)\b(?:ip|host|server|login|client)\b",
         sure=r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         check=lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), needs=".",
         signals=("(.", "[.")),
    Kind("card", r"(?=[0-9])(?<![0-9]|[0-9][ -])[0-9](?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])",
         form=luhn,
         known=r"^(?:4|5[1-5]|2[2-7]|3[4-7]|6011|65)",
         context=r"(?i)card|visa|payment|tarjeta|carte|karte",
         sure=r"[0-9](?:[ -]?[0-9]){15,}+",
         check=luhn),
    Kind("phone", r"(?=[(0-9])(?<![0-9+(.-]|[0-9)][ .-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9]|[.-][0-9])",
         form=lambda m: m.rlike(r"^\+|^\(?[2-9]"),
         known=r"^\+(?:1|7|2[07]|3[0-69]|4|5[1-8]|6[0-6]|8[1246]|9[0-58])|^\([0-9]{3}\)",
         context=r"(?i)tel|phone|call|mobile|fax|llam|appel|anruf",
         sure=r"\+[0-9][ ().0-9-]+[0-9]",
         check=lambda m: F.length(digits(m)).between(8, 15), needs="+"),
    Kind("name", r"(?=\p{Lu})" rf"(?<![\p{{L}}\p{{N}}])(?!(?i:Dear|{TITLES})\b)" r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}+(?![\p{L}\p{N}])",
         form=lambda m: m.rlike(r"^\S{3,12} \S{3,15}$"),
         known=rf"^(?:{'|'.join(GIVEN_NAMES)})\b",
         context=rf"(?i)(?:\b(?:{TITLES})\.?"
                 r"|\b(?:dear|name|called|signed|sincerely|regards)[:,]?(?: is)?)\s*$"),
)
#: What is known of a candidate: the votes of form, list and context, and two signs of a span of its own.
SIGNS = ("form", "known", "context", "ends", "starts")
VOTES = SIGNS[:3]


def running_sums(values: Column) -> Column:
    """Sum of each array element and all before it, in a logarithmic number of passes."""

    def add(sums: Column, step: Column) -> Column:
        return F.transform(sums, lambda x, i: x + F.coalesce(
            F.get(sums, i - F.call_function("shiftleft", F.lit(1), step)), F.lit(0)))

    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(passes, values, lambda sums, step: add(sums, step))


def spans(text: Column, order: int, kind: Kind, sure: bool) -> Column:
    """Matches of one pattern of a kind with their places and signs.

    Places are in code points.  They follow from the lengths of all matches and of what lies between.
    """
    pattern = kind.sure if sure else kind.candidate

    def describe(split: Column) -> Column:
        found, between = split["found"], split["between"]

        def span(match: Column, i: Column, ends: Column) -> Column:
            end, before = F.get(ends, i), F.get(between, i)
            near = F.right(before, F.lit(BEFORE))
            return F.struct(
                F.lit(order).alias("kind"), (end - F.length(match)).alias("start"), end.alias("end"),
                (kind.check(match) if sure else F.lit(False)).alias("sure"),
                F.lit(not sure).alias("open"), kind.form(match).alias("form"),
                match.rlike(kind.known).alias("known"), near.rlike(kind.context).alias("context"),
                F.get(between, i + 1).rlike(r"^(?:$|[\s.,;:!?)\]\"'])").alias("ends"),
                near.rlike(r"(?:^|[\s:(\[\"'])$").alias("starts"))

        lengths = F.transform(found, lambda m, i: F.length(m) + F.length(F.get(between, i)))
        return let(running_sums(lengths), lambda ends: F.transform(
            found, lambda m, i: span(m, i, ends)))

    split = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                     F.split(text, pattern, -1).alias("between"))
    needed = ((kind.needs,) if kind.needs else ()) if sure else kind.signals
    present = text.rlike(pattern)
    if needed:
        present = reduce(or_, map(text.contains, needed)) & present
    return F.when(present, let(split, describe))


def candidates(text: Column) -> Column:
    """All spans of a text that are or may be personal data, by kind; null or empty texts have none."""
    parts = [spans(text, k, kind, sure) for k, kind in enumerate(KINDS)
             for sure in (True, False) if kind.sure or not sure]
    return F.flatten(F.filter(F.array(*parts), lambda part: part.isNotNull()))


@dataclass(frozen=True)
class Pattern:
    """Candidates of one group that have the same signs, and how many there are.

    What a kind's pattern for sure ones finds is a group, what its other pattern finds another.
    """

    group: int
    signs: tuple[bool, ...]
    count: int
    chance: float = 0.5     # that they are personal data


def weigh_votes(patterns: list[Pattern], rounds: int = 50) -> list[Pattern]:
    """Estimate by expectation-maximisation how likely candidates are personal data.

    A labeler is described by how often it says yes to personal data and to other text, for each group.
    Estimates start from labelers that are right more often than not.  Twenty imagined candidates, one of
    them personal data, keep small groups near that start, where all three labelers must agree.
    """
    votes = range(len(VOTES))
    patterns = [replace(p, chance=(1 + sum(p.signs[v] for v in votes)) / (2 + len(VOTES)))
                for p in patterns]
    for _ in range(rounds):
        chances = {}
        for group in {p.group for p in patterns}:
            rows = [p for p in patterns if p.group == group]
            yes = sum(p.count * p.chance for p in rows)
            no = sum(p.count * (1 - p.chance) for p in rows)
            hit = [(sum(p.count * p.chance for p in rows if p.signs[v]) + 14) / (yes + 20) for v in votes]
            false = [(sum(p.count * (1 - p.chance) for p in rows if p.signs[v]) + 2) / (no + 20)
                     for v in votes]
            chances[group] = (yes + 1) / (yes + no + 20), hit, false
        for k, p in enumerate(patterns):
            share, hit, false = chances[p.group]
            odds = log(share / (1 - share)) + sum(
                log(hit[v] / false[v]) if p.signs[v] else log((1 - hit[v]) / (1 - false[v])) for v in votes)
            patterns[k] = replace(p, chance=1 / (1 + exp(-max(-30.0, min(30.0, odds)))))
    return patterns


def train_classifier(patterns: list[Pattern], rounds: int = 400) -> list[list[float]]:
    """Weights of a logistic regression on the estimated chances: for each group a constant and one a sign.

    Patterns count by the square root of their candidates, so that common text does not drown rare finds.
    """
    weights = []
    for group in range(2 * len(KINDS)):
        rows = [((1.0, *map(float, p.signs)), p.count ** 0.5, p.chance) for p in patterns if p.group == group]
        w, total = [-2.0, *[0.0] * len(SIGNS)], sum(n for _, n, _ in rows) or 1.0
        for _ in range(rounds):
            slope = [0.0] * len(w)
            for x, n, chance in rows:
                error = n / total * (1 / (1 + exp(-sum(a * b for a, b in zip(w, x)))) - chance)
                slope = [s + error * b for s, b in zip(slope, x)]
            w = [a - 2 * (s + 0.001 * a) for a, s in zip(w, slope)]
        weights.append(w)
    return weights


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       threshold: float = 0.5) -> DataFrame:
    """``key`` and ``spans`` of every row of ``docs``: structs of kind, start, end, sure and score.

    Spans are ordered by kind, as listed in ``KINDS``, then start; the end is exclusive.  Sure ones are all
    listed, others if their score reaches ``threshold``.  A well-formed number that fails its check is never
    listed.  Spans of one pattern do not overlap.  Null and empty texts have no spans, repeated rows are
    kept, and an empty table gives an empty one.
    """
    found = saved(docs.select(F.col(key).alias("key"), F.coalesce(
        candidates(F.col(text)), F.array()).alias("found")), "personal-data-candidates")
    counts = found.select(F.explode("found").alias("f")).select("f.*").groupBy("kind", "open", *SIGNS).count()
    patterns = weigh_votes([Pattern(2 * r["kind"] + r["open"], tuple(r[s] for s in SIGNS), r["count"])
                            for r in counts.orderBy("kind", "open", *SIGNS).collect()])
    weights = F.array(*[F.array(*[F.lit(w) for w in row]) for row in train_classifier(patterns)])
    names = F.array(*[F.lit(kind.name) for kind in KINDS])

    def score(span: Column) -> Column:
        row = F.get(weights, span["kind"] * 2 + span["open"].cast("int"))
        total = F.get(row, F.lit(0))
        for k, sign in enumerate(SIGNS, 1):
            total = total + F.when(span[sign], F.get(row, F.lit(k))).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    scored = F.transform("found", lambda s: F.struct(
        s["kind"].alias("order"), s["start"].alias("start"), s["end"].alias("end"),
        s["sure"].alias("sure"), s["open"].alias("open"), score(s).alias("score")))
    listed = F.sort_array(F.filter(scored, lambda s: s["sure"] | s["open"] & (s["score"] >= threshold)))
    return found.select(F.col("key").alias(key), F.transform(listed, lambda s: F.struct(
        F.get(names, s["order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["sure"].alias("sure"), s["score"].alias("score"))).alias("spans"))
