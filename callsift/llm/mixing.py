"""Mix sources to target weights by hash thresholds, without sorting documents.

Each source gets a budget of words.  Whole copies of the source use it up as
far as they go; for the rest, the documents with the lowest hashes get one
copy more.  The hash up to which they do is found with histograms: words
summed by source and leading hash bits name the bucket in which the budget
ends, and only that bucket is looked at again with the next bits.  Larger
budgets keep what smaller ones took, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.session import fresh_output_dir
from callsift.sources.tables import read_table

WEIGHTS = (3, 1, 2)
#: Words of the mix in relation to those of all sources, and the most a source may repeat.
TOTAL_SHARE, MOST_REPEATS = 1.5, 2
#: Hash bits that a histogram resolves, and histograms until all bits are used.
STEP_BITS, STEPS = 12, 5
HASH_BITS = STEP_BITS * STEPS
#: Sources up to which their table is sent to every task; more are joined by shuffling.
BROADCAST_SOURCES = 10_000
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources share the total by weight; none gets more than twice its size,
    and what that leaves over is shared again.  So each gets the smaller of
    its limit and weight times one common level, which running sums over the
    sources by limit per weight give directly.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(MOST_REPEATS))
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything, earlier = Window.partitionBy(), by_need.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * TOTAL_SHARE
    full = F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weights = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = (total - full) / weights
    # The level is right from the first source on that stays below its limit.
    leveled = limited.withColumn("level", F.when(F.col("most") >= level * F.col("weight"), level))
    level = F.first("level", ignorenulls=True).over(by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (leveled.withColumn("level", level)
            .withColumn("target", F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
            .select("source", "source_size", "target"))


def small(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= BROADCAST_SOURCES else table


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document of (doc_id, text, source).

    Returns (doc_id, source, size, source_size, target, copies).  A null
    text has size 0; null is a source of its own.  Documents without words
    follow the rule of their source and cost nothing; a source of nothing else
    is taken once.  Rows that repeat a
    doc_id share a hash and so are taken or left together.
    """
    spark = docs.sparkSession
    folder = fresh_output_dir(spark, "mix")
    shifted = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - HASH_BITS)
    (docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
                 shifted.alias("hash")).write.parquet(f"{folder}/sizes"))
    sized = spark.read.parquet(f"{folder}/sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1).cast("long")
    (targets.withColumn("whole", whole).withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
     .withColumn("bucket", F.lit(0).cast("long")).write.parquet(f"{folder}/budget0"))
    budget = spark.read.parquet(f"{folder}/budget0")
    n = budget.count()
    for step in range(1, STEPS + 1):
        budget = refine(sized, budget, step, n)
        budget.write.parquet(f"{folder}/budget{step}")
        budget = spark.read.parquet(f"{folder}/budget{step}")
        if not budget.where("documents > 1").head(1):
            break
    # The document in which the budget ends is taken if that comes closer to the target; whole copies may leave nothing to take.
    ends = F.col("bucket") + F.when(F.col("left") * 2 >= F.col("words"), 1).otherwise(0)
    edge = F.when(F.col("left") > 0, ends * F.lit(1 << (HASH_BITS - STEP_BITS * step))).otherwise(0)
    limits = small(budget.select(F.col("source").alias("of"), "source_size", "target", "whole", edge.alias("edge")), n)
    return (sized.join(limits, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") + (F.col("hash") < F.col("edge")).cast("long")).alias("copies")))


def refine(sized: DataFrame, budget: DataFrame, step: int, n: int) -> DataFrame:
    """Follow each source's budget into the bucket of the next hash bits in which it ends.

    ``bucket`` holds the leading bits found so far, ``left`` the words still
    to take from that bucket on, ``words`` and ``documents`` what it holds.
    """
    rest = HASH_BITS - STEP_BITS * step
    known = small(budget.select(F.col("source").alias("of"), F.col("bucket").alias("inside")), n)
    next_bits = F.shiftright("hash", rest)
    histogram = (sized.join(known, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("hash", rest + STEP_BITS) == F.col("inside")))
                 .groupBy("source", next_bits.alias("at")).agg(F.sum("size").alias("words"), F.count("*").alias("documents")))
    # At most 2^STEP_BITS buckets of each source are in order here, however many documents it has.
    up_to = F.sum("words").over(Window.partitionBy("source").orderBy("at"))
    placed = (histogram.withColumn("up_to", up_to)
              .join(small(budget.select(F.col("source").alias("of"), "source_size", "target", "whole", "left"), n),
                    F.col("source").eqNullSafe(F.col("of"))))
    last = F.max("at").over(Window.partitionBy("source"))
    ends = placed.withColumn("last", last).where((F.col("up_to") > F.col("left")) | (F.col("at") == F.col("last")))
    return (ends.groupBy("source").agg(F.min_by(F.struct("source_size", "target", "whole", (F.col("left") - F.col("up_to") + F.col("words")).alias("left"),
                                                         F.col("at").alias("bucket"), "words", "documents"), "at").alias("b"))
            .select("source", "b.*"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    return mix(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, all columns kept.

    Null ids and sources count as values of their own; rows that repeat both
    are taken equally often.
    """
    taken = mix(docs).where("copies > 0").groupBy("doc_id", "source").agg(F.max("copies").cast("int").alias("copies"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & F.col("doc.source").eqNullSafe(F.col("source"))
    again = docs.select(F.struct("*").alias("doc")).join(taken.hint("merge"), same)
    return again.select(F.explode(F.array_repeat("doc", F.col("copies"))).alias("doc")).select("doc.*")
