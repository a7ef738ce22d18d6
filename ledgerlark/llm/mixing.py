"""Mixing sources to target weights by weighted random order.

Every document gets an exponential key whose rate is its quality weight (Efraimidis and
Spirakis): sorted by key, a source lies in weighted random order, good documents first more
often. A source first goes in whole, as many times as its target holds it; the rest of the target
is filled from the front of that order by running sums of sizes.

All of it is DataFrame code. Keys are hashes, so a rerun picks the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark.llm.storage import stored, table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix against all documents, and the most often that a source may be repeated.
TOTAL = 1.5
MOST_EPOCHS = 2
#: Documents that share one running sum, about. Ranges of keys are summed first, so that a source
#: with a large part of all documents is sorted in many tasks.
RANGE = 5000
#: Quality weights are counted in steps of this size to find even ranges.
WEIGHT_STEP = 0.05


def quality_weight(text: Column) -> Column:
    """A weight from 0.05 to 1 that falls with the share of symbols in a text."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    share = symbols / F.greatest(F.length(text), F.lit(1))
    return F.greatest(1 - 4 * F.coalesce(share, F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL,
                   most: float = MOST_EPOCHS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources in code point order,
    null last, get the weights in turn and share ``total`` times all words. No target exceeds
    ``most`` times its source; the excess goes to the others by weight. In ascending order of
    the level (size against weight) at which sources fill up, those before some place are full
    and the rest share what remains, so two running sums settle all of them at once. One task
    sorts the sources, which are one row each.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    place = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy("place").rowsBetween(Window.unboundedPreceding,
                                                     Window.unboundedFollowing)
    wanted = F.sum("source_size").over(everything) * F.lit(float(total))
    remaining = F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = (sizes.withColumn("place", place).withColumn("weight", weight)
              .withColumn("limit", limit).withColumn("wanted", wanted)
              .withColumn("level", remaining / F.sum("weight").over(onward)))
    # The level rises while sources fill up and falls after them, so its peak is the common one.
    share = F.least(F.col("limit"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", share.alias("target"))


def expected_before(sort_key: Column, weight_counts: Column) -> Column:
    """How many documents of a source may be expected to have smaller keys.

    ``weight_counts`` lists how many documents (``n``) have each ``weight``: keys of one weight are
    exponential with that rate. The number never falls as keys rise.
    """
    return F.aggregate(weight_counts, F.lit(0.0), lambda total, level: total
                       + level["n"] * (1 - F.exp(-sort_key * level["weight"])))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source",
                key: str = "doc_id") -> DataFrame:
    """How often a mix to target weights holds each document.

    Returns ``doc_id`` (the key), ``text_hash``, ``source``, ``size`` in words, ``source_size``,
    ``target``, ``copies`` (0 to 2) and ``taken``, which is size times copies. The last document
    of a source is taken if that brings the source closer to its target.

    A null text has size 0 and is never taken; documents without a source form one source. Rows
    that repeat a key are ordered by their text. An empty table gives an empty mix. Only the
    three named columns are read.
    """
    body = F.col(text)
    weight = quality_weight(body)
    size = F.coalesce(F.regexp_count(body, F.lit(WORD)), F.lit(0)).cast("long")
    bits = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit("mix")), 11)
    uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
    measured = stored(docs.sparkSession, docs.select(
        F.col(key).alias("doc_id"), F.xxhash64(body).alias("text_hash"),
        F.col(source).alias("source"), size.alias("size"),
        (F.round(weight / WEIGHT_STEP) * WEIGHT_STEP).alias("weight"),
        (-F.ln(uniform) / weight).alias("sort_key")), "mix-sizes")

    levels = measured.groupBy("source", "weight").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    # Sorted, so that every reading of the plan adds up in the same order.
    totals = levels.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sort_array(F.collect_list(F.struct("weight", "n"))).alias("weight_counts"))
    targets = source_targets(totals.select("source", "source_size")).join(
        totals.select(F.col("source").alias("counted"), "weight_counts"),
        F.col("source").eqNullSafe(F.col("counted")))
    targets = targets.select(F.col("source").alias("from_source"), "source_size", "target",
                             "weight_counts")

    key_range = F.floor(expected_before(F.col("sort_key"), F.col("weight_counts")) / RANGE)
    placed = measured.join(targets, F.col("source").eqNullSafe(F.col("from_source"))).withColumn(
        "key_range", key_range).drop("weight", "weight_counts")
    earlier = Window.partitionBy("in_source").orderBy("in_range").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = placed.groupBy(F.col("source").alias("in_source"),
                            F.col("key_range").alias("in_range")).agg(F.sum("size").alias("words"))
    starts = starts.select("in_source", "in_range",
                           F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))

    within = Window.partitionBy("source", "key_range").orderBy(
        "sort_key", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    once_more = (F.col("before") + F.col("size") / 2 <= rest).cast("long")
    copies = F.when(F.col("size") > 0, F.col("epochs") + once_more).otherwise(0)
    return placed.join(starts, F.col("source").eqNullSafe(F.col("in_source"))
                       & (F.col("key_range") == F.col("in_range"))).select(
        "*", before.alias("before"), epochs.alias("epochs")).select(
        "doc_id", "text_hash", "source", "size", "source_size", "target",
        copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def repeat_by_mix(docs: DataFrame) -> DataFrame:
    """The documents that a mix takes, each row as often as the mix holds it.

    Rows that repeat both id and text are taken equally often.
    """
    copies = mix_sources(docs).where("copies > 0").groupBy(
        F.col("doc_id").alias("mixed_id"), F.col("text_hash").alias("mixed_text")).agg(
        F.max("copies").alias("mixed_copies"))
    return docs.join(copies, docs["doc_id"].eqNullSafe(F.col("mixed_id"))
                     & (F.xxhash64(docs["text"]) == F.col("mixed_text"))).withColumn(
        "mixed_copies", F.explode(F.sequence(F.lit(1), F.col("mixed_copies")))).select(
        *[docs[c] for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: words taken from each, next to its source's target."""
    return mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
