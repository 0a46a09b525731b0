"""Mix the documents of several sources to target weights, in an order that keeps the weights.

Everything is counted in words.  The documents of a source are shuffled by a hash and
laid end to end; this stream is cut into blocks of equal length.  A schedule decides
which source gives the next block: point n of the golden-ratio sequence falls into the
share of one source, and that source gives its next block.  Such points spread so evenly
that every stretch of the mix, short or long, holds the sources in nearly their shares.

The schedule is twice as long as the mix needs.  The largest gap between m golden-ratio
points is below 2 / m, so every source is sure to get all its blocks; slots of a source
that has given them are passed over, and a source's last block ends at its target.

Only DataFrame expressions are used.  A source of any size is dealt over many tasks:
positions within a source come from sums over `BUCKETS` hash buckets, ranks of slots from
sums over runs of slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
BLOCK_WORDS = 1024
BUCKETS = 4096
RUN = 1 << 14
BINS = 1 << 12
GOLDEN = 0.6180339887498949


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST) -> DataFrame:
    """(source, source_key, source_size, target, take) for every source of `sizes` (source, size).

    Sources in code point order, null last, weigh `weights`, repeating.  They share
    `share` times all words by weight; none gets more than `most` times its own words, and
    what it leaves goes to the others by weight.  `take` is the target in whole words.
    """
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("source").asc_nulls_last())
    filling = everything.orderBy("full_at", "source_key")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    whole = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    level = ((share * F.sum("source_size").over(everything)
              - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_key", F.row_number().over(order)).withColumn("weight", weight)
            .withColumn("full_at", most * F.col("source_size") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")),
                                         ignorenulls=True).over(whole))
            .withColumn("target", F.least((most * F.col("source_size")).cast("double"),
                                          F.coalesce(F.col("weight") * F.col("level"),
                                                     (most * F.col("source_size")).cast("double"))))
            .select("source", "source_key", "source_size", "target",
                    F.round("target").cast("long").alias("take")))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(position, source_key, block): which source gives which of its blocks, in mix order."""
    before = Window.partitionBy(F.lit(0)).orderBy("source_key").rowsBetween(Window.unboundedPreceding, -1)
    shares = (targets.where("take > 0")
              .select("source_key", F.ceil(F.col("take") / block_words).alias("blocks"))
              .withColumn("first", F.coalesce(F.sum("blocks").over(before), F.lit(0))))
    total = shares.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    low, high = F.col("first") / F.lit(total or 1), (F.col("first") + F.col("blocks")) / F.lit(total or 1)
    binned = (shares.withColumns({"low": low, "high": high})
              .withColumn("bin", F.explode(F.sequence(F.floor(F.col("low") * BINS),
                                                      F.floor(F.col("high") * BINS)))))
    # The run's and the slot's parts are reduced apart, so that no digits are lost in long schedules.
    run, step = F.floor(F.col("position") / RUN), F.col("position") % RUN
    point = (run * (GOLDEN * RUN % 1) % 1 + step * GOLDEN) % 1
    slots = (targets.sparkSession.range(2 * total).withColumnRenamed("id", "position")
             .select("position", run.alias("run"), point.alias("point"))
             .withColumn("bin", F.floor(F.col("point") * BINS))
             .join(binned, "bin").where("low <= point and point < high")
             .select("position", "run", "source_key", "blocks"))
    earlier = (slots.groupBy("source_key", "run").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("given", F.coalesce(F.sum("n").over(
                   Window.partitionBy("source_key").orderBy("run")
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    inside = F.row_number().over(Window.partitionBy("source_key", "run").orderBy("position"))
    return (slots.withColumn("inside", inside).join(earlier, ["source_key", "run"])
            .withColumn("block", F.col("given") + F.col("inside") - 1)
            .where("block < blocks").select("position", "source_key", "block"))


def laid_out(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """`sizes` with each document's place (`start`, in words) in its source's shuffled stream."""
    dealt = (sizes.join(targets, sizes.source.eqNullSafe(targets.source)).drop(targets.source)
             .withColumn("dice", F.xxhash64(F.lit(seed), "doc_id", "size"))
             .withColumn("bucket", F.pmod("dice", F.lit(BUCKETS))))
    bucket = ["source_key", "bucket"]
    order = Window.partitionBy(*bucket).orderBy("dice", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(*bucket).agg(F.sum("size").alias("n"))
               .withColumn("offset", F.coalesce(F.sum("n").over(
                   Window.partitionBy("source_key").orderBy("bucket")
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    return (dealt.withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0)))
            .join(offsets.drop("n"), bucket)
            .withColumn("start", F.col("offset") + F.col("before")).drop("dice", "before", "offset", "bucket"))


def mixed_pieces(placed: DataFrame, slots: DataFrame, most: int = MOST,
                 block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: (position, source_key, start, from_word, n_words), a row per piece.

    A piece is the part of one document that lies in one block.  A source that gives more
    words than it has starts again from its first document.
    """
    begin = F.col("start") + F.col("lap") * F.col("source_size")
    pieces = (placed.where("size > 0 and take > 0")
              .withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
              .withColumn("begin", begin)
              .withColumn("end", F.least(F.col("begin") + F.col("size"), "take")).where("begin < end")
              .withColumn("block", F.explode(F.sequence(
                  F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)))))
    first = F.greatest("begin", F.col("block") * block_words)
    last = F.least("end", (F.col("block") + 1) * block_words)
    return (pieces.join(slots, ["source_key", "block"])
            .select("position", "source_key", "start",
                    (first - F.col("begin")).alias("from_word"), (last - first).alias("n_words")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                    block_words: int = BLOCK_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, position) of every document of `docs`.

    `taken` counts the words that the mix takes from the document, repeats included, at
    most `MOST` times its size.  `position` is the slot of the schedule in which the mix first
    takes some, null if never: documents in this order keep the weights in every stretch.
    `doc_id` may be of any type that can be sorted; columns named in `keep` follow.  Null, empty and blank texts have size 0 and give nothing;
    a null source is a source like any other, the last one.  Repeated rows are mixed one by
    one.  The result depends on the rows alone, not on their order or partitions.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *keep), "sizes")
    targets = stored(source_targets(sizes, weights, share), "targets")
    placed = stored(laid_out(sizes, targets), "placed")
    taken = (mixed_pieces(placed, schedule(targets, block_words), MOST, block_words)
             .groupBy("source_key", "start")
             .agg(F.sum("n_words").alias("taken"), F.min("position").alias("position")))
    given = placed.where("size > 0").join(taken, ["source_key", "start"], "left")
    columns = ["doc_id", "source", "size", "source_size", "target"]
    return (given.select(*columns, F.coalesce("taken", F.lit(0)).alias("taken"), "position", *keep)
            .union(placed.where("size = 0").select(*columns, F.lit(0).cast("long"), F.lit(None).cast("long"), *keep)))
