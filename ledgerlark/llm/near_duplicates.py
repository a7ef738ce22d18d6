"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch holds its K smallest. Documents
with equal shingle sets are one class from the start. For the others:

1. Inverted lists map a retained value to the classes that hold it. Two similar sketches share so
   many values that they still share one among the few rarest of each, so only those are listed,
   and text that many documents quote makes no long lists.
2. Every class is compared with the head of its lists, the class whose values are the most usual:
   of a group of edited copies, that is the original. The K smallest values of both sketches
   together estimate the similarity and filter these pairs; the full shingle sets decide.
3. A class linked to the head is done with that list unless others, not linked to it, are near
   enough to matter: the Jaccard distance is a metric. What remains of a list is compared in
   blocks of bounded size, which return only as many links as connect them.

Links are joined into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm import words as W
from ledgerlark.llm.components import connected_components
from ledgerlark.llm.storage import extended, stored, table

#: Values in a sketch.
SKETCH = 64
#: Standard errors by which a pair at the threshold may fall short in a sketch.
ERRORS = 4.5
#: Classes of a list that are compared with each other, or with as many others, in one place.
BLOCK = 512


def _shingle_sets(part: W.TextSlice, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text of a slice.

    A text with fewer words than a shingle has one, its whole sequence; one without words none.
    """
    found = W.find_words(part, fold_case=True)
    count = W.per_row(found.rows, part.rows)
    first, hashes = W.windows(found, size)
    ends = np.cumsum(W.per_row(found.rows[first], part.rows))
    start = np.cumsum(count) - count
    for row in range(part.rows):
        if count[row] >= size:
            some = hashes[ends[row] - count[row] + size - 1:ends[row]]
        elif count[row]:
            whole = np.uint64(count[row])
            for word in found.hashes[start[row]:start[row] + count[row]]:
                whole = W.mix(np.array([whole]) * np.uint64(3) + word)[0]
            some = np.array([whole], dtype=np.uint64)
        else:
            some = hashes[:0]
        yield np.unique(some.view(np.int64))


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set."""
    values = shingles.view(np.uint64)
    parts = np.array([values.sum(dtype=np.uint64), np.bitwise_xor.reduce(W.mix(values)),
                      len(values)], dtype=np.uint64)
    return int(W.mix(W.mix(W.mix(parts[:1]) + parts[1:2]) + parts[2:]).view(np.int64)[0])


def sketch_texts(docs: DataFrame, size: int, text: str = "text") -> DataFrame:
    """Add ``n_shingles``, ``set_id`` and ``sketch`` to each row."""
    place = docs.columns.index(text)
    schema = extended(docs, n_shingles="long", set_id="long", sketch="array<long>")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.text_slices(batch.column(place)):
                counts, names, sketches = [], [], []
                for shingles in _shingle_sets(part, size):
                    counts.append(len(shingles))
                    names.append(_set_id(shingles))
                    sketches.append(shingles[:SKETCH])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(part.first_row, part.rows).columns,
                     pa.array(counts, pa.int64()), pa.array(names, pa.int64()),
                     pa.array(sketches, pa.list_(pa.int64()))], names=schema.names)

    return docs.mapInArrow(run, schema)


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    """``set_id`` and the packed shingle set of each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.text_slices(batch.column(0)):
                sets = list(_shingle_sets(part, size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s) for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], names=["set_id", "shingles"])

    return docs.select("text").mapInArrow(run, "set_id long, shingles binary")


def _similarities(pairs: DataFrame) -> DataFrame:
    """Exact sizes of intersection and union of the packed sets ``left`` and ``right``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, total = [], []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a = np.frombuffer(left.as_buffer(), dtype=np.int64)
                b = np.frombuffer(right.as_buffer(), dtype=np.int64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                common.append(shared)
                total.append(len(a) + len(b) - shared)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(common, pa.int64()),
                 pa.array(total, pa.int64())], names=["a", "b", "common", "total"])

    return pairs.select("a", "b", "left", "right").mapInArrow(
        run, "a long, b long, common long, total long")


def _slack(share: float) -> float:
    """How far the similarity seen in a sketch may fall below the true one."""
    return ERRORS * (share * (1 - share) / SKETCH) ** 0.5


def _rare_lists(classes: DataFrame, share: float) -> DataFrame:
    """Inverted lists over the rarest retained values: ``value``, ``set_id``, ``usual``.

    ``usual`` says how many classes hold the values of this one.

    Sketches of a similar pair share at least ``least`` values. Ordered alike, two sets that share
    so many also share one among their first ``size - least + 1``. Values of one class only come
    first in that order but make no list, so they just use up places.
    """
    values = classes.select("set_id", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    size = F.col("held")
    # A sketch that holds a whole set shares all that a similar one has, but for what is cut off there.
    cut = F.greatest(F.lit(0), F.floor(size / share) - SKETCH)
    least = F.when(size < SKETCH, F.ceil(size * share) - cut).otherwise(
        F.lit(int(SKETCH * (share - _slack(share)))))
    shared = values.join(common, "value").groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("shared"))
    places = shared.join(classes.select("set_id", F.size("sketch").alias("held")), "set_id").select(
        "set_id", "shared",
        F.aggregate("shared", F.lit(0).cast("long"), lambda n, x: n + x["holders"]).alias("usual"),
        (size - least + 1 - (size - F.size("shared"))).cast("int").alias("places"))
    return places.where("places > 0").select(
        "set_id", "usual", F.explode(F.slice("shared", F.lit(1), F.col("places"))).alias("entry")
    ).select(F.col("entry.value").alias("value"), "set_id", "usual")


def _estimate(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Add the similarity that the K smallest values of both sketches show."""
    left = classes.select(F.col("set_id").alias("a"), F.col("sketch").alias("of_a"),
                          F.col("n_shingles").alias("n_a"))
    right = classes.select(F.col("set_id").alias("b"), F.col("sketch").alias("of_b"),
                           F.col("n_shingles").alias("n_b"))
    smallest = F.slice(F.sort_array(F.array_union("of_a", "of_b")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("of_a", "of_b"), "smallest"))
    ratio = F.least("n_a", "n_b") / F.greatest("n_a", "n_b")
    return pairs.join(left, "a").join(right, "b").withColumn("smallest", smallest).select(
        "a", "b", (common / F.size("smallest")).alias("seen"), ratio.alias("ratio"))


def _sets_of(wanted: DataFrame, classes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the classes named in ``wanted``, from one document of each."""
    owners = wanted.join(classes, "set_id").select(F.col("doc_id").alias("owner")).distinct()
    texts = docs.join(owners, docs["doc_id"].eqNullSafe(F.col("owner")), "left_semi")
    sets = _full_sets(texts, size).join(wanted, "set_id", "left_semi")
    return stored(wanted.sparkSession, sets.dropDuplicates(["set_id"]), "duplicate-sets")


def _judge(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int,
           percent: int) -> DataFrame:
    """Whether each pair of classes is linked, and a distance: exact for links, else a least one."""
    spark = pairs.sparkSession
    share = percent / 100
    judged = stored(spark, _estimate(pairs, classes), "duplicate-estimates")
    likely = (F.col("seen") >= share - _slack(share)) & (F.col("ratio") >= share)
    close = judged.where(likely).select("a", "b")
    wanted = close.select(F.col("a").alias("set_id")).union(close.select("b")).distinct()
    sets = _sets_of(wanted, classes, docs, size)
    both = close.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a"
                      ).join(sets.select(F.col("set_id").alias("b"),
                                         F.col("shingles").alias("right")), "b")
    linked = 100 * F.col("common") >= percent * F.col("total")
    exact = _similarities(both).select("a", "b", linked.alias("linked"),
                                       (1 - F.col("common") / F.col("total")).alias("distance"))
    most = F.least(F.lit(1.0), F.col("ratio"), F.col("seen") + _slack(0.5))
    return stored(spark, exact.unionByName(judged.where(~likely).select(
        "a", "b", F.lit(False).alias("linked"), (1 - most).alias("distance"))), "duplicate-pairs")


def _connect(names: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between similar sets, but none between sets that others already connect."""
    sizes = np.array([len(s) for s in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    group = np.arange(len(sets))
    held = np.zeros(len(values), dtype=np.int64)
    for one in range(len(sets) - 1):
        mine = places[starts[one]:starts[one] + sizes[one]]
        held[mine] = 1
        common = np.add.reduceat(held[places[starts[one + 1]:]], starts[one + 1:] - starts[one + 1])
        held[mine] = 0
        similar = 100 * common >= percent * (sizes[one] + sizes[one + 1:] - common)
        for other in np.flatnonzero(similar) + one + 1:
            if group[other] != group[one]:
                group[group == group[other]] = group[one]
                yield names[one], names[other]


def _compare_lists(lists: DataFrame, classes: DataFrame, docs: DataFrame, size: int,
                   percent: int) -> DataFrame:
    """Links within lists, compared block by block: ``a``, ``b``. Equal lists are compared once.

    Similar sets have similar sizes, so lists are first split by size. A class takes part in its own
    range of sizes and the next, where it meets the classes of both.
    """
    step = -math.log(percent / 100) * 1.0001
    span = F.floor(F.log("n_shingles") / step)
    lists = lists.join(classes.select("set_id", "n_shingles"), "set_id").withColumn(
        "span", F.explode(F.array(span, span + 1))).select(
        F.xxhash64("value", "span").alias("value"), "set_id")
    members = lists.groupBy("value").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("same"))
    once = members.where("n > 1").groupBy("n", "same").agg(F.min("value").alias("value"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = lists.join(once.select("value", blocks.alias("blocks")), "value").withColumn(
        "block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("value", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"),
        "set_id")
    sets = _sets_of(met.select("set_id").distinct(), classes, docs, size)
    sorted_in = met.join(sets, "set_id").repartition("meeting").sortWithinPartitions("meeting")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, names, held = None, [], []

        def links() -> pa.RecordBatch:
            found = list(_connect(np.array(names), held, percent)) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1)],
                names=["a", "b"])

        for batch in batches:
            for meeting, name, shingles in zip(*(batch.column(c).to_pylist() for c in (
                    "meeting", "set_id", "shingles"))):
                if meeting != now:
                    yield links()
                    now, names, held = meeting, [], []
                names.append(name)
                held.append(np.frombuffer(shingles, dtype=np.int64))
        yield links()

    return sorted_in.mapInArrow(run, "a long, b long")


def _links(classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect all similar classes, though not every pair of a group of copies."""
    spark = classes.sparkSession
    lists = stored(spark, _rare_lists(classes, percent / 100), "duplicate-lists")
    heads = lists.groupBy(F.col("value").alias("of")).agg(
        F.max(F.struct("usual", "set_id")).alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = lists.join(heads, F.col("value") == F.col("of")).select(
        "value", F.col("set_id").alias("a"), F.col("head.set_id").alias("b"))
    judged = _judge(met.where("a != b").select("a", "b").distinct(), classes, docs, size, percent)

    known = met.where("a != b").join(judged, ["a", "b"])
    nearest = known.where(~F.col("linked")).groupBy(F.col("value").alias("of")).agg(
        F.min("distance").alias("nearest"))
    reach = F.col("distance") + (1 - percent / 100)
    rest = known.join(nearest, F.col("value") == F.col("of")).where(
        ~F.col("linked") | (reach >= F.col("nearest"))).select("value", F.col("a").alias("set_id"))
    rest = stored(spark, rest, "duplicate-lists")
    return judged.where("linked").select("a", "b").unionByName(
        _compare_lists(rest, classes, docs, size, percent))


def find_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text",
                    without: tuple[str, ...] = ()) -> DataFrame:
    """Add ``n_shingles``, ``set_id``, ``component_id`` and ``kept`` to every document.

    Documents are linked when their sets of ``size``-word shingles (A-Z lower-cased) have at least
    ``percent`` percent in common. ``component_id`` is the smallest ``doc_id`` that links lead to,
    and ``kept`` marks the document that has it.

    A text with fewer words than a shingle is one shingle. A null or empty text is linked with
    nothing. Rows that repeat an id and a text are judged alike, so both may be kept. A row without
    an id joins its component; if no row of the component has an id, all of them are kept. An empty
    table stays empty. Columns named in ``without`` are left out of the result.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_shingles", "set_id", "sketch", "component_id", "kept")
    if text != "text":
        docs = docs.withColumn("text", F.col(text))
    sketched = stored(spark, sketch_texts(docs, size).drop(*without), "duplicate-sketches")
    classes = stored(spark, sketched.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")), "duplicate-classes")
    roots = connected_components(_links(classes, docs, size, percent))
    placed = classes.join(roots, classes["set_id"] == roots["node"], "left").select(
        "set_id", "doc_id", F.coalesce("root", "set_id").alias("group"))
    smallest = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(smallest, "group").select(F.col("set_id").alias("of_set"), "component_id")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return sketched.join(named, F.col("set_id") == F.col("of_set"), "left").select(
        *[c for c in sketched.columns if c != "sketch"], component.alias("component_id")).withColumn(
        "kept", F.col("component_id").isNull() | F.coalesce(
            F.col("doc_id") == F.col("component_id"), F.lit(False)))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents: three-word shingles, 85 percent in common."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return find_duplicates(docs, size=3, percent=85, without=("text",)).select(
        "doc_id", "n_shingles", "component_id", "kept")
