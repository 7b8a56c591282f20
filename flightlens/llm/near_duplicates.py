"""Near duplicates: an exact Jaccard join of word n-grams, and the classes that its links form.

Two documents are linked when their sets of distinct 5-word shingles have a
Jaccard similarity of 0.75 or more.  The join follows prefix filtering:

1. Each set is ordered with its rarest shingles first.  Sets that similar must
   share one of the first few, the prefix; a shingle that only one document has
   cannot be shared, so most documents have nothing to look for and drop out.
2. Sets that share a prefix shingle are compared by length, by how much can
   still be shared from that place on (positional filter), and by whether they
   have odd numbers of shingles in the same ranges of hash values (suffix
   filter: each range that differs holds a shingle that is not shared).
3. What is left is verified once per pair on the whole sets.

Thousands of near copies would give millions of pairs that say the same, so the
join runs in rounds.  First every set is compared with three others of its
lists at most (its hubs), then classes that meet in a list by a few of their sets.  At last
each list is searched for pairs that are not yet in one class; none of those is
left out, so the classes are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.blocks import ask_corpus
from flightlens.llm.tables import documents, saved
from flightlens.llm.words import find_words, mix, run_starts, runs

WORDS = 5
# Linked when PERCENT * |union| <= 100 * |intersection|.
PERCENT = 75
# The suffix filter notes for each of 256 ranges of hash values whether a set has an odd number of shingles in it.
MARKS = ["marks_0", "marks_1", "marks_2", "marks_3"]
# Documents are counted by the first 48 bits of a shingle's hash.  Shingles that agree there count together, as more
# frequent ones; that keeps the order the same in all sets and never marks a shared shingle as one document's own.
COUNTED_BITS = np.uint64(~0xFFFF & (1 << 64) - 1)
# Sets of its lists that each set is compared with at first.
HUBS = 3
ENTRY = ["set_key", "size", "place", "alone", *MARKS]


def shingle_sets(texts: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, entries before each text): each text's distinct n-word shingles, in ascending order.

    A text with fewer than n words has one shingle, its whole sequence of
    words; one without words has none.
    """
    words = find_words(texts, lower=True)
    hashes = words.hashes()
    row = np.repeat(np.arange(len(texts)), words.counts)
    inside = run_starts(words.firsts, n, len(hashes))
    found, of = [runs(hashes, n)[inside]], [row[: len(inside)][inside]]
    for text in np.flatnonzero((words.counts > 0) & (words.counts < n)):
        own = hashes[words.firsts[text] : words.firsts[text + 1]]
        found.append(runs(own, len(own)))
        of.append(np.array([text]))
    found, of = np.concatenate(found), np.concatenate(of)
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


SETS = "doc_id long, n_shingles long, set_key long, alone int, shared binary"


def described_sets(docs: DataFrame) -> DataFrame:
    """One row per document; ``shared`` is null if no other document can be similar.

    ``set_key`` identifies the set, ``alone`` counts its shingles that no other
    document has, and ``shared`` holds the others, the rarest first.
    """

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(shingle_sets(table["text"])[0] & COUNTED_BITS, return_counts=True)

    def describe(table: pa.Table, documents_with: np.ndarray) -> pa.Table:
        shingles, firsts = shingle_sets(table["text"])
        frequency = documents_with[np.unique(shingles & COUNTED_BITS, return_inverse=True)[1]]
        sizes = np.diff(firsts)
        row = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((shingles, frequency, row))
        shingles, lonely = shingles[order], np.concatenate([[0], np.cumsum(frequency == 1)])
        alone = lonely[firsts[1:]] - lonely[firsts[:-1]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
        keys = (sums[firsts[1:]] - sums[firsts[:-1]]).astype(np.int64)
        # A set with more shingles of its own than this has none in common within its prefix.
        open_ = alone < prefix_length(sizes)
        shared = [shingles[a:b].tobytes() if o else None for a, b, o in zip(firsts[:-1] + alone, firsts[1:], open_)]
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_shingles": pa.array(sizes.astype(np.int64)),
                "set_key": pa.array(keys, mask=sizes == 0),
                "alone": pa.array(alone.astype(np.int32)),
                "shared": pa.array(shared, pa.binary()),
            }
        )

    return ask_corpus(docs, keys_of, np.add, describe, SETS)


def prefix_length(sizes: np.ndarray) -> np.ndarray:
    """Shingles of which a similar set has at least one; none for an empty set."""
    return np.where(sizes > 0, sizes + (-PERCENT * sizes) // 100 + 1, 0)


def _prefix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shared shingle within a set's prefix."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            shingles, columns = [], []
            for row in batch.slice(at, 500).to_pylist():
                own = np.frombuffer(row["shared"], np.uint64)
                last = int(prefix_length(np.array([row["n_shingles"]]))[0]) - row["alone"]
                odd = np.bincount((own >> np.uint64(56)).astype(int), minlength=256) & 1
                entry = np.empty((len(ENTRY), min(last, len(own))), np.int64)
                entry[:2] = [[row["set_key"]], [row["n_shingles"]]]
                entry[2] = np.arange(row["alone"], row["alone"] + entry.shape[1])
                entry[3] = row["alone"]
                entry[4:] = np.packbits(odd.astype(np.uint8)).view(np.int64)[:, None]
                shingles.append(own[:last].view(np.int64))
                columns.append(entry)
            arrays = [pa.array(np.concatenate(shingles)), *map(pa.array, np.concatenate(columns, axis=1))]
            yield pa.RecordBatch.from_arrays(arrays, ["shingle", *ENTRY])


def _can_match(a: str, b: str, first: bool = True) -> Column:
    """Whether two sets that share a prefix shingle can be similar: length, positional and suffix filter.

    With ``first``, whether they can be if this is the first shingle that both
    have: nothing before it is shared then, and each similar pair has such a place.
    """
    field = lambda side, name: F.col(f"{side}.{name}")
    both = field(a, "size") + field(b, "size")
    needed = F.ceil(both * PERCENT / (100 + PERCENT))
    left = F.least(field(a, "size") - field(a, "place"), field(b, "size") - field(b, "place"))
    if not first:
        left += F.least(field(a, "place"), field(b, "place"))
    apart = field(a, "alone") + field(b, "alone")
    for marks in MARKS:
        apart += F.bit_count(field(a, marks).bitwiseXOR(field(b, marks)))
    short, long_ = F.least(field(a, "size"), field(b, "size")), F.greatest(field(a, "size"), field(b, "size"))
    return (short * 100 >= long_ * PERCENT) & (left >= needed) & (both - apart >= 2 * needed)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets, with whether they are similar; further columns of numbers are kept."""
    names = pairs.columns
    side = lambda s: sets.select(F.col("set_key").alias(s), F.struct("n_shingles", "shared").alias(f"{s}_set"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch["a_set"], batch["b_set"]):
                one, two = (np.frombuffer(s["shared"].as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(one, two, assume_unique=True))
                union = x["n_shingles"].as_py() + y["n_shingles"].as_py() - both
                similar.append(100 * both >= PERCENT * union)
            kept = [batch[name] for name in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(similar, pa.bool_())], [*names, "similar"])

    return pairs.join(side("a"), "a").join(side("b"), "b").select(*names, "a_set", "b_set").mapInArrow(
        check, ", ".join(f"{name} long" for name in names) + ", similar boolean"
    )


def star_links(links: DataFrame) -> DataFrame:
    """Fewer links (a, b) that join the same sets, from the links of each set with its few hubs (own, hub).

    A set keeps the link with its smallest hub, and that hub gets the links
    with the set's other hubs, which many sets have in common.
    """
    hubs = links.groupBy("own").agg(F.array_sort(F.collect_set("hub")).alias("hubs"))
    first = F.col("hubs")[0]
    rest = F.transform(F.slice("hubs", 2, HUBS), lambda hub: F.struct(first.alias("a"), hub.alias("b")))
    return hubs.select(F.inline(F.array_append(rest, F.struct(first.alias("a"), F.col("own").alias("b"))))).distinct()


def classes(links: DataFrame) -> DataFrame:
    """(set_key, class): the smallest key that links lead to, for every key in ``links`` (a, b).

    In each round a key takes the smallest label of its neighbours, then the
    label of that label; it ends when a round changes nothing.
    """
    links = saved(links.union(links.select("b", "a")).distinct().toDF("key", "other"), "classes")
    labels = saved(links.groupBy("key").agg(F.least("key", F.min("other")).alias("label")), "classes")
    while True:
        offers = links.join(labels.withColumnRenamed("key", "other"), "other").groupBy("key").agg(F.min("label").alias("offer"))
        nearer = labels.join(offers, "key").select("key", "label", F.least("label", "offer").alias("new"))
        jump = labels.select(F.col("key").alias("new"), F.col("label").alias("jump"))
        moved = saved(nearer.join(jump, "new").select("key", "label", F.least("new", "jump").alias("new")), "classes")
        labels = moved.select("key", F.col("new").alias("label"))
        if moved.where("new <> label").isEmpty():
            return labels.select(F.col("key").alias("set_key"), F.col("label").alias("class"))


def similar_classes(sets: DataFrame) -> DataFrame:
    """(set_key, class) for all sets that are similar to another one."""
    sets = sets.where("shared IS NOT NULL").groupBy("set_key").agg(
        F.any_value("n_shingles").alias("n_shingles"), F.any_value("alone").alias("alone"), F.any_value("shared").alias("shared")
    )
    sets = saved(sets, "near_duplicates")
    found = sets.mapInArrow(_prefix_rows, ", ".join(f"{c} long" for c in ["shingle", *ENTRY]))
    entry = F.struct(*ENTRY)
    lists = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"), F.min(entry).alias("x"), F.max(entry).alias("y"))
    rows = saved(found.join(lists.where("sets > 1"), "shingle").drop("sets"), "near_duplicates")

    def pair(a: str, b: str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    def placed(known: DataFrame) -> DataFrame:
        """The lists' rows with the class of their set, and that of the first set in the list."""
        out = rows.select("shingle", entry.alias("own"), "x")
        for side in ("own", "x"):
            of = known.select(F.col("set_key").alias("_key"), F.col("class").alias(f"{side}_class"))
            out = out.join(of, F.col(f"{side}.set_key") == F.col("_key"), "left").drop("_key")
            out = out.withColumn(f"{side}_class", F.coalesce(f"{side}_class", f"{side}.set_key"))
        return saved(out, "near_duplicates")

    # First, each set is compared with the first and last sets of its lists: the smallest and largest of
    # those join classes, the commonest is most alike.
    tried = rows.select(entry.alias("own"), F.explode(F.array("x", "y")).alias("hub"))
    tried = tried.where((F.col("own.set_key") != F.col("hub.set_key")) & _can_match("own", "hub", first=False))
    hubs = F.array(F.min("hub.set_key"), F.max("hub.set_key"), F.mode("hub.set_key", deterministic=True))
    tried = tried.groupBy("own.set_key").agg(hubs.alias("hubs")).select("set_key", F.explode("hubs").alias("hub"))
    once = tried.groupBy(*pair("set_key", "hub")).agg(F.min("set_key").alias("own"))  # two hubs may have chosen each other
    once = once.select(F.col("own").alias("a"), F.when(F.col("own") == F.col("a"), F.col("b")).otherwise(F.col("a")).alias("b"))
    checked = saved(verified(once, sets), "near_duplicates")
    links = saved(star_links(checked.where("similar").select(F.col("a").alias("own"), F.col("b").alias("hub"))), "near_duplicates")
    failed = checked.where("NOT similar").select(*pair("a", "b"))

    def new_pairs(found: DataFrame) -> DataFrame:
        """Each pair is verified once: those that failed before are left out."""
        return found.dropDuplicates(["a", "b"]).join(failed, ["a", "b"], "left_anti")

    # Then classes that meet in a list are compared by two sets of each, as long as that joins any.
    while True:
        lists = placed(classes(links))
        ends = lists.groupBy("shingle", F.col("own_class").alias("class")).agg(F.min("own").alias("x"), F.max("own").alias("y"))
        ends = ends.select("shingle", "class", F.explode(F.array("x", "y")).alias("own"))
        others = ends.select("shingle", F.col("class").alias("out_class"), F.col("own").alias("out"))
        met = ends.join(others, "shingle").where((F.col("class") < F.col("out_class")) & _can_match("own", "out", first=False))
        both = F.struct("own.set_key", F.col("out.set_key").alias("other"))
        met = met.groupBy("class", "out_class").agg(F.array(F.min(both), F.max(both), F.mode(both, deterministic=True)).alias("pairs"))
        checked = saved(verified(new_pairs(met.select(F.inline("pairs")).select(*pair("set_key", "other"))), sets), "near_duplicates")
        failed = failed.union(checked.where("NOT similar").select("a", "b"))
        new = checked.where("similar").select("a", "b")
        if new.isEmpty():
            break
        links = links.union(new)

    # Every list is now searched for pairs of different classes: its sets outside the first set's class, with all.
    outside = lists.where("own_class <> x_class").select("shingle", F.col("own").alias("out"), F.col("own_class").alias("out_class"))
    once = (F.col("own_class") == F.col("x_class")) | (F.col("own.set_key") < F.col("out.set_key"))  # not both ways
    rest = lists.join(outside, "shingle").where(
        (F.col("own_class") != F.col("out_class")) & once & _can_match("own", "out")
    )
    rest = rest.select(*pair("own.set_key", "out.set_key"), F.col("own_class").alias("one"), F.col("out_class").alias("two"))
    checked = saved(verified(new_pairs(rest), sets), "near_duplicates")
    # Two large classes may have very many similar pairs; one link between the classes says the same.
    return classes(links.union(checked.where("similar").select(*pair("one", "two")).distinct()))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest doc_id that links lead to, itself included.

    Equal sets are linked.  A null or empty text has no shingles and is linked
    with nothing; rows that repeat a doc_id are documents of their own; a null
    doc_id is larger than any other.
    """
    sets = saved(described_sets(docs.select("doc_id", "text")), "near_duplicates")
    joined = sets.select("doc_id", "n_shingles", "set_key").join(similar_classes(sets), "set_key", "left")
    joined = joined.withColumn("class", F.coalesce("class", "set_key"))
    smallest = joined.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    return joined.join(smallest, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its class, with all their columns."""
    found = near_duplicate_classes(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = found.select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(documents(spark, tables_dir))
