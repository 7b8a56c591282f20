"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words.  Whole epochs of a source come first; the
part of the budget that is left is filled by Efraimidis-Spirakis sampling:
a document of weight w draws the key -ln(u) / w, and the documents with the
smallest keys are taken until their sizes fill the budget.  Better documents
have larger weights, so they come earlier on average.

The running sums over a source are made in two steps, so a source of any size
is spread over many tasks: documents are range-partitioned by (source, key),
the sizes of whole ranges are summed, and only then those within a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.llm.tables import WORD, documents, labels, saved

# Shares of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
# Words in the mix as a multiple of all words, and the most epochs of any source.
MIX_SHARE, MOST_EPOCHS = 1.5, 2.0
# Sampling weights by quality label; documents without a label lie between.
GOOD, UNKNOWN, POOR = 2.0, 1.0, 0.25
SEED = 20_240_601


def word_count(text: str = "text") -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to (source, source_size): weighted shares of the mix, none above its cap.

    A source's cap is MOST_EPOCHS times its size; what a capped source cannot
    take is reshared by weight.  With the sources in ascending order of cap
    per weight, the level (words per weight) is the largest one at which the
    sources from some point on share what the capped ones before them leave.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    place = (F.row_number().over(by_name) - 1) % len(SOURCE_WEIGHTS)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sources.withColumn("weight", F.element_at(weights, (place + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(MOST_EPOCHS))
        .withColumn("mix", F.sum("source_size").over(everything) * F.lit(MIX_SHARE))
        .withColumn("level", (F.col("mix") - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(onward))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def mix(docs: DataFrame, quality: DataFrame | None = None) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies, taken.

    ``docs`` has doc_id, source and text; ``quality`` may give labels
    (doc_id, quality 0 or 1).  Documents are taken whole, so a source's words
    differ from its target by at most half its largest document.  The keys
    depend on doc_id alone, so reruns agree.  A null source is a source of its
    own, the last; a null or empty text has size 0 and takes no words;
    repeated rows count each; an empty table gives an empty one.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    if quality is None:
        sized = sized.withColumn("weight", F.lit(UNKNOWN))
    else:
        known = quality.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("label"))
        weight = F.when(F.col("label") > 0, GOOD).when(F.col("label") == 0, POOR).otherwise(UNKNOWN)
        sized = sized.join(known, "doc_id", "left").select("doc_id", "source", "size", weight.alias("weight"))
    chance = (F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = saved(sized.select("doc_id", "source", "size", (-F.log(chance) / F.col("weight")).alias("key")), "mixing")

    order = ["key", "doc_id", "size"]
    ranged = saved(
        sized.repartitionByRange("source", *order).withColumn("range", F.spark_partition_id()), "mixing"
    )
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")))
    ranges = ranges.withColumn("before_range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    ranges = ranges.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
    ranges = ranges.select("r.source", "range", "before_range", "source_size", "target")

    within = Window.partitionBy("source", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    budget = F.col("target") - F.col("epochs") * F.col("source_size")
    middle = F.col("before_range") + F.col("running") - F.col("size") / 2
    return (
        ranged.withColumn("running", F.sum("size").over(within))
        .alias("d")
        .join(ranges.alias("r"), F.expr("d.source <=> r.source AND d.range = r.range"))
        .select("doc_id", "d.source", "size", "running", "before_range", "source_size", "target", epochs.alias("epochs"))
        .withColumn("copies", F.col("epochs") + F.when((budget > 0) & (middle <= budget), 1).otherwise(0))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mixed(docs: DataFrame, quality: DataFrame | None = None) -> DataFrame:
    """The documents of the mix, each row as often as it is taken, with all columns of ``docs``.

    Rows that share a doc_id are taken equally often: as the one of them that ``mix`` takes most.
    An empty table stays empty.
    """
    times = mix(docs, quality).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    times = times.withColumnRenamed("doc_id", "_doc_id")
    return (
        docs.join(times, docs["doc_id"].eqNullSafe(times["_doc_id"]))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))))
        .select(*docs.columns)
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix over all documents, better-labelled ones first within a source."""
    return mix(documents(spark, tables_dir), labels(spark, tables_dir)).drop("source", "copies")
