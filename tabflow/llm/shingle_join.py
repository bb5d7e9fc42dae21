"""Documents that share most of their word shingles, found by an exact similarity join.

Similar documents are put into small groups, and each group keeps the union of its members'
shingles.  How much of a document lies in that union bounds its overlap with every member,
so only groups whose bound reaches the threshold are opened and compared one by one.

Which documents and groups meet at all follows from the prefix rule: two sets that are
similar enough share some of the first shingles of each, in any order that is the same for
all sets.  The order here begins with rare shingles, so common passages seldom make documents
meet, and a longer prefix asks for more than one shared shingle (see ``_prefix``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tabflow.llm.components import connected_components
from tabflow.llm.storage import saved

SLOTS = 1 << 20        # counters that tell rare shingles from common ones
SEGMENT = 1 << 12      # counters that travel in one row
GROUP_SETS = 512       # sets in a group, and sets compared with it in one task
ID_SLOTS = 1 << 24     # bits that mark which documents are compared at all
EXTRA = 40             # the prefix is longer than it must be by one in so many shingles

_STEP, _TURN, _SHIFT = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F,
                                              0x165667B19E3779F9))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``width`` words.

    Words stand between ASCII white space, with A-Z in lower case.  A shorter text is one
    shingle, and a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * _STEP + hashed[k:k + len(total)]
    return np.unique(_mixed(total))


def _name(tokens: np.ndarray) -> int:
    """A 64-bit name of a set: equal sets have equal names."""
    return int(_mixed(tokens * _TURN + _SHIFT).sum(dtype=np.uint64).astype(np.int64))


def _measure(width: int):
    """Size and name of each document's set; at the end, this task's counts of shingles."""
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("name", pa.int64()),
                        ("segment", pa.int32()), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            sizes, names = [], []
            for text in batch.column("text").to_pylist():
                tokens = shingles(text, width)
                sizes.append(len(tokens))
                names.append(_name(tokens) if len(tokens) else None)
                np.add.at(counts, (tokens % np.uint64(SLOTS)).astype(np.int64), 1)
            none = pa.nulls(len(batch))
            yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()),
                                   pa.array(names, pa.int64()), none.cast(pa.int32()),
                                   none.cast(pa.binary())], schema=schema)
        parts = np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32).reshape(-1, SEGMENT)
        none = pa.nulls(len(parts), pa.int64())
        yield pa.record_batch([none, none, none, pa.array(range(len(parts)), pa.int32()),
                               pa.array([p.tobytes() for p in parts], pa.binary())],
                              schema=schema)

    return run


def _add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
            ) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SEGMENT, np.int64)
    for batch in batches:
        for part in batch.column("counts").to_pylist():
            total += np.frombuffer(part, np.int32)
    yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()),
                           pa.array([total.tobytes()], pa.binary())], ["segment", "counts"])


def _prefix(size: int, percent: int) -> int:
    """How many of a set's shingles make up its prefix.

    A similar set shares at least ``percent`` of the shingles, so all but the rest could miss.
    With ``m`` more shingles than that, the prefixes share ``m``, or what the smaller set has.
    """
    return size - (percent * size + 99) // 100 + 1 + size // EXTRA


def _prefixes(width: int, percent: int, common):
    """The prefix of each distinct set: its rarest shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, seen = common.value, set()
        for batch in batches:
            names, found = [], []
            for text in batch.column("text").to_pylist():
                tokens = shingles(text, width)
                if not len(tokens) or (name := _name(tokens)) in seen:
                    continue
                seen.add(name)
                order = np.argsort(rank[(tokens % np.uint64(SLOTS)).astype(np.int64)],
                                   kind="stable")
                size = _prefix(len(tokens), percent)
                found.append(tokens[order[:size]].view(np.int64))
                names.append(np.full(size, name))
            if names:
                yield pa.record_batch([np.concatenate(found), np.concatenate(names)],
                                      ["token", "name"])

    return run


def _listed(ids: DataFrame, spark: SparkSession):
    """A test for rows whose id may be in ``ids``: never wrong about an id that is.

    The ids are marked in a bitmap of fixed size, which grows no further with the table.
    """
    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(ID_SLOTS)) + 1

    parts = (ids.groupBy(F.bitmap_bucket_number(slot("id")).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot("id"))).alias("bits")).toArrow())
    marks = np.zeros((ID_SLOTS // 32768, 4096), np.uint8)
    for part, bits in zip(*(parts.column(c).to_pylist() for c in ("part", "bits")), strict=True):
        marks[part - 1] = np.frombuffer(bits, np.uint8)
    shared = spark.sparkContext.broadcast(marks.ravel())

    @F.arrow_udf("boolean")
    def marked(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy(zero_copy_only=False) - 1
        return pa.array((shared.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return marked(slot("id"))


class _Group:
    """Members of a group, with the union of their shingles and who has each of them."""

    def __init__(self, sets: list[np.ndarray]):
        self.count = len(sets)
        self.union, slot = np.unique(np.concatenate(sets), return_inverse=True)
        member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        self.holder = member[np.argsort(slot, kind="stable")]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(slot, minlength=len(self.union)))])

    def within(self, tokens: np.ndarray) -> np.ndarray:
        """Places in the union of those shingles that any member has."""
        at = np.minimum(np.searchsorted(self.union, tokens), len(self.union) - 1)
        return at[self.union[at] == tokens]

    def overlaps(self, places: np.ndarray) -> np.ndarray:
        """How many of the shingles at these places each member has."""
        length = self.first[places + 1] - self.first[places]
        begin = np.repeat(self.first[places] - np.cumsum(length) + length, length)
        return np.bincount(self.holder[begin + np.arange(length.sum())], minlength=self.count)


def _meeting(percent: int):
    schema = pa.schema([("name", pa.int64()), ("block", pa.int64()), ("guest", pa.bool_())])

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """Sets of a task whose prefix has enough in common with that of a fitting partner."""
        rows = rows.sort_by([("guest", "ascending"), ("name", "ascending")])
        guest = rows.column("guest").to_numpy()
        size, count = rows.column("n").to_numpy(), int((~guest).sum())
        rest = size - _prefix(size, percent)
        kept = np.zeros(len(size), bool)
        if count:
            sets = [np.array(t, np.int64) for t in rows.column("tokens").to_pylist()]
            group = _Group(sets[:count])
            for k, tokens in enumerate(sets):
                shared = group.overlaps(group.within(tokens))
                own, other = size[k], size[:count]
                # of the set whose prefix ends first, only the rest may have more in common
                most = shared + np.maximum(rest[k], rest[:count])
                fits = ((shared > 0) & (most * (100 + percent) >= (own + other) * percent)
                        & (np.minimum(own, other) * 100 >= np.maximum(own, other) * percent))
                fits[k:k + 1] = False
                kept[:count] |= fits
                kept[k] |= fits.any()
        at = np.flatnonzero(kept)
        return pa.table([rows.column("name").take(at), pa.array(np.full(len(at), key[0].as_py())),
                         pa.array(guest[at])], schema=schema)

    return run


def _open_groups(width: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """Links between a group's members, and between them and the other sets of this task."""
        found: dict[tuple[bool, int], np.ndarray] = {}
        for guest, name, text in zip(*(rows.column(c).to_pylist() for c in
                                       ("guest", "name", "text")), strict=True):
            if (guest, name) not in found:
                tokens = shingles(text, width)
                if _name(tokens) == name:  # else another text with the same id
                    found[guest, name] = tokens
        order = sorted(found)
        names, sets = [name for _, name in order], [found[key] for key in order]
        count = sum(not guest for guest, _ in order)
        if not count:
            return schema.empty_table()
        sizes = np.array([len(s) for s in sets])
        opened = _Group(sets[:count])
        group = np.arange(count)  # members known to be connected have the same number

        def similar(shared, a, b):
            return 100 * shared >= percent * (sizes[a] + sizes[b] - shared)

        links = []
        for k, tokens in enumerate(sets):
            others = k if k < count else count
            if not others:
                continue
            at = opened.within(tokens)
            if 100 * len(at) < percent * len(tokens):
                continue  # not even the whole group holds enough of this set
            if (group[:others] == group[0]).all():
                shared = len(np.intersect1d(tokens, sets[0], assume_unique=True))
                if similar(shared, k, 0):  # linked to one of them is connected to all
                    links.append((names[k], names[0]))
                    if k < count:
                        group[k] = group[0]
                    continue
            shared = opened.overlaps(at)
            found = np.flatnonzero(similar(shared[:others], k, np.arange(others)))
            for one in found[np.unique(group[found], return_index=True)[1]]:
                links.append((names[k], names[one]))
                if k < count:
                    group[group == group[one]] = group[k]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=schema)

    return run


def _groups(index: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Which groups each set takes part in: columns ``name``, ``block`` and ``guest``.

    ``index`` has the shared shingles of each set's prefix with their number of uses, and
    ``sizes`` the size ``n`` of each set.  A set belongs to the group of its most used shingle,
    which most near copies have in common.  It also meets each group that comes before its own,
    if enough of its prefix and a set of fitting size are there.
    """
    home = F.max(F.struct("uses", "token"))
    part = F.pmod(F.hash("name"), F.ceil(F.col("home.uses") / GROUP_SETS))
    sets = saved(index.groupBy("name").agg(home.alias("home"), F.collect_list("token").alias("tokens"))
                 .join(sizes, "name")
                 .select("name", "n", "tokens", F.xxhash64("home.token", part).alias("group")),
                 "shingle-join")
    token, own = Window.partitionBy("token"), Window.partitionBy("token", "group")
    placed = (sets.select("name", "n", "group", F.explode("tokens").alias("token"))
              .repartition("token")  # serves both windows
              .withColumn("sets", F.count("*").over(own))
              .withColumn("least", F.min("n").over(own)).withColumn("most", F.max("n").over(own))
              .withColumn("others", F.collect_set(
                  F.struct(F.col("group").alias("other"), "least", "most")).over(token)))

    def needed(size: str) -> Column:
        """Least number of shared shingles in the prefixes of a set and one of another size."""
        rest = F.greatest("n", size) * (percent / 100 - 1 / EXTRA) + 1  # at most, see _meeting
        return (F.col("n") + F.col(size)) * percent / (100 + percent) - rest

    met = saved(placed.select("name", "n", "group", "sets", F.inline("others"))
                .where("other < group or (other = group and sets > 1)")
                .where((F.col("most") * 100 >= F.col("n") * percent)
                       & (F.col("least") * percent <= F.col("n") * 100))
                .groupBy("name", "n", "group", "other")
                .agg(F.count("*").alias("shared"), F.min("least").alias("least"), F.max("most").alias("most"))
                .where((F.col("shared") >= 1 + F.floor(F.col("n") * percent / (100 * EXTRA)))
                       & (F.col("shared") >= F.least(needed("least"), needed("most"))))
                .select("name", "group", "other"), "shingle-join")
    guests = met.where("other < group").select("name", F.col("other").alias("group"))
    # a group that many sets meet is compared with them in several tasks
    blocks = guests.groupBy("group").agg(F.ceil(F.count("*") / GROUP_SETS).alias("blocks"))
    block = F.xxhash64("group", "part").alias("block")
    visits = (guests.join(blocks, "group").withColumn("part", F.pmod(F.hash("name"), "blocks"))
              .select("name", block, F.lit(True).alias("guest")))
    alike = met.where("other = group").select("name", F.lit(True).alias("alike"))
    stays = (sets.select("name", "group").join(alike, "name", "left").join(blocks, "group", "left")
             .where("alike or blocks is not null")
             .withColumn("part", F.explode(F.expr("sequence(0L, coalesce(blocks, 1L) - 1)")))
             .select("name", block, F.lit(False).alias("guest")))
    return (visits.union(stays).join(sets.select("name", "n", "tokens"), "name")
            .groupBy("block").applyInArrow(_meeting(percent),
                                           "name long, block long, guest boolean"))


def join_similar(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Connect documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest id reachable over links, its own included).  No link is
    missed.  Equal sets are compared once.

    A null text, or one without words, has an empty set and links with nothing; a text of
    fewer than ``width`` words is a single shingle.  Repeated rows link like any equal texts,
    rows without an id take no part in links of others and get a null ``component_id``, other
    columns are ignored, and an empty table gives an empty table.

    Shingles and sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    measured = saved(rows.mapInArrow(_measure(width), "id long, n long, name long, segment int, "
                                                      "counts binary"), "shingle-join")
    counts = (measured.where("segment is not null").select("segment", "counts").groupBy("segment")
              .applyInArrow(_add_up, "segment int, counts binary").toArrow().sort_by("segment"))
    total = np.frombuffer(b"".join(counts.column("counts").to_pylist()), np.int64)
    total = total if len(total) else np.zeros(SLOTS, np.int64)
    rank = np.log2(total / max(total.mean(), 1) + 1).round().astype(np.int8)
    known = measured.where("segment is null").select("id", "n", "name")

    index = (rows.where("id is not null").select("text")
             .mapInArrow(_prefixes(width, percent, spark.sparkContext.broadcast(rank)),
                         "token long, name long"))
    one = Window.partitionBy("token")
    shared = saved(index.withColumn("low", F.min("name").over(one))
                   .withColumn("high", F.max("name").over(one))
                   .withColumn("uses", F.count("*").over(one)).where("low <> high")
                   .select("token", "name", "uses").distinct(), "shingle-join")
    first = known.where("id is not null and name is not null").groupBy("name").agg(
        F.min("id").alias("id"), F.min("n").alias("n"))
    blocks = (_groups(shared, first.select("name", "n"), percent).groupBy("name")
              .agg(F.collect_list(F.struct("block", "guest")).alias("groups")))
    wanted = saved(blocks.join(first, "name").select("id", "name", "groups"), "shingle-join")
    links = (rows.where(_listed(wanted, spark)).join(wanted, "id")
             .select("name", "text", F.inline("groups"))
             .groupBy("block").applyInArrow(_open_groups(width, percent), "a long, b long"))
    links = saved(links, "shingle-join")

    ends = first.select("name", "id")
    by_id = (links.join(ends.toDF("a", "x"), "a").join(ends.toDF("b", "y"), "b")
             .select(F.col("x").alias("a"), F.col("y").alias("b")))
    components = connected_components(by_id)
    classes = (first.join(components, first["id"] == components["node"], "left")
               .select("name", F.coalesce("component", "id").alias("component_id")))
    return (known.join(classes, "name", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
                    .alias("component_id")))
