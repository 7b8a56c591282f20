"""Scoring texts with a language model kept in a log-frequency Bloom filter.

The model is a bigram model over lower-cased words; every text ends with an end
token, which is also the context of its first word.  Counts are taken over the
whole training part of the corpus.  Those of word pairs are rounded down to
powers of BASE and stored as levels: a pair of level 3 is in the filter as
(pair, 1), (pair, 2) and (pair, 3).  Probing levels until one is missing gives
the count back, never too small.

A pair's probability mixes its relative frequency with the word's own smoothed
probability (Witten-Bell): a context that had many different followers for its
count is likely to get a new one, so its pairs are trusted less.  The weight
depends on the context only, so the probabilities of all next words add up to
one at most (but for the filter's rare false hits).

The filter is the only thing that is broadcast, and at most MOST_BYTES large.
Each part of it keeps all its pairs while they fit; in a corpus with more of
them, the lowest levels are left out.  The blocks of documents ask each other
for the counts of those pairs, as they do for all words and for the number of
different followers that each word had, and round them alike.  A text's score
therefore does not depend on how full the filter is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.blocks import ask_corpus, pack_keys, pack_numbers, unpack_keys, unpack_numbers
from flightlens.llm.tables import documents, saved, text_bytes
from flightlens.llm.words import distinct, find_words, mix, slices

BASE = 1.5
PROBES = 4
MOST_BYTES = 64 << 20
LEAST_PART_BITS = 8

# Documents whose checksum leaves this remainder are held out of the counts.
PARTS, HELD_OUT = 7, 2
END = np.uint64(0x2545F4914F6CDD1D)
COUNTED_AT_ONCE = 3_000_000


def is_held_out(doc_ids: pa.Array) -> np.ndarray:
    return np.array([x is not None and zlib.crc32(str(x).encode()) % PARTS == HELD_OUT for x in doc_ids.to_pylist()], bool)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, tokens before each text): each text's words in lower case, then the end token."""
    words = find_words(texts, lower=True)
    firsts = words.firsts + np.arange(len(words.firsts))
    return np.insert(words.hashes(), words.firsts[1:], END), firsts


def contexts(tokens: np.ndarray) -> np.ndarray:
    """The token before each; the first text's first token follows an end token like all others."""
    return np.concatenate([np.array([END]), tokens[:-1]])


def follower_keys(words: np.ndarray) -> np.ndarray:
    """The key under which the corpus knows how many different tokens followed each word."""
    return mix(words ^ np.uint64(0x1B873593CC9E2D51))


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it."""
    return mix(contexts(tokens) * np.uint64(0x9E3779B97F4A7C15) + (tokens ^ np.uint64(0x5851F42D4C957F2D)))


class LogFrequencyFilter:
    """A Bloom filter in equal parts, chosen by the highest bits of an n-gram's hash."""

    def __init__(self, part_bits: int, parts: int):
        self.part_bits, self.owner_bits = part_bits, parts.bit_length() - 1  # both sizes are powers of two
        self.bits = np.zeros(parts * part_bits // 8, np.uint8)
        self.floors = np.zeros(parts, np.uint8)  # levels left out, per part
        self.words = self.tokens = 0

    @staticmethod
    def places(ngrams: np.ndarray, level: np.ndarray | int, part_bits: int) -> Iterator[np.ndarray]:
        """Places within a part of each n-gram at a level, one array per probe."""
        h = mix(ngrams + np.uint64(0x632BE59BD9B4E019) * np.asarray(level, np.uint64))
        step = mix(h) | np.uint64(1)
        for _ in range(PROBES):
            yield (h & np.uint64(part_bits - 1)).astype(np.int64)
            h = h + step

    @staticmethod
    def levels(counts: np.ndarray) -> np.ndarray:
        return 1 + np.floor(np.log(counts) / np.log(BASE) + 1e-9).astype(np.int64)

    @staticmethod
    def rounded(levels: np.ndarray) -> np.ndarray:
        """The least count of each level; level 0 is a count of 0."""
        return np.where(levels > 0, np.ceil(BASE ** (levels - 1.0) - 1e-9), 0)

    @classmethod
    def part(cls, ngrams: np.ndarray, counts: np.ndarray, part_bits: int) -> tuple[np.ndarray, int]:
        """One part's packed bits, at most a quarter of them set, and how many of the lowest levels it leaves out."""
        levels, floor = cls.levels(counts), 0
        while PROBES * np.maximum(levels - floor, 0).sum() > 0.28 * part_bits:
            floor += 1
        bits = np.zeros(part_bits, dtype=bool)
        for level in range(floor + 1, int(levels.max(initial=0)) + 1):
            for places in cls.places(ngrams[levels >= level], level, part_bits):
                bits[places] = True
        return np.packbits(bits), floor

    def parts_of(self, ngrams: np.ndarray) -> np.ndarray:
        return (ngrams >> np.uint64(64 - self.owner_bits)).astype(np.int64) if self.owner_bits else np.zeros(len(ngrams), np.int64)

    def left_out(self, ngrams: np.ndarray) -> np.ndarray:
        """Those of the n-grams whose count only the corpus can tell."""
        if not self.floors.any():
            return ngrams[:0]
        ngrams = distinct(ngrams[self.floors[self.parts_of(ngrams)] > 0])
        return ngrams[self.stored_levels(ngrams, 2)[1]]

    def counts(self, ngrams: np.ndarray) -> np.ndarray:
        """The stored count of each n-gram, rounded down to a power of BASE; 0 if it never occurred.

        It is -1 if only the corpus can tell: the n-gram's part leaves out
        levels, and at most the lowest one kept is there, as by a false hit.
        """
        level, left_out = self.stored_levels(ngrams)
        return np.where(left_out, -1, self.rounded(level))

    def stored_levels(self, ngrams: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(level of each n-gram, whether only the corpus can tell it); at most ``most`` of the levels kept are probed."""
        part = self.parts_of(ngrams)
        floor = self.floors[part].astype(np.int64)
        level = floor.copy()
        left, probed = np.arange(len(ngrams)), 0
        while len(left) and probed != most:
            there = np.arange(len(left))
            for places in self.places(ngrams[left], level[left] + 1, self.part_bits):
                at = part[left[there]] * self.part_bits + places[there]
                there = there[(self.bits[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)]
            left, probed = left[there], probed + 1
            level[left] += 1
        return level, (floor > 0) & (level <= floor + 1)


def fit_filter(docs: DataFrame) -> tuple[LogFrequencyFilter, DataFrame]:
    """Count words and pairs of all documents that are not held out, and fill the filter part by part.

    Also gives (keys, numbers), packed: how many different followers words
    have among the pairs of each part.
    """
    size = text_bytes(docs)
    parts = 1 << max(2, int(size >> 23).bit_length())
    part_bits = max(LEAST_PART_BITS, min(8 * MOST_BYTES, 1 << int(5 * size).bit_length()) // parts)
    shift = np.uint64(65 - parts.bit_length())

    def partial(held: list[np.ndarray], before: list[np.ndarray] | None = None) -> Iterator[pa.RecordBatch]:
        keys, at, counts = np.unique(np.concatenate(held), return_index=True, return_counts=True)
        words = np.concatenate(before)[at] if before else keys[:0]
        owners = (keys >> shift).astype(np.int64)
        cuts = np.flatnonzero(np.diff(owners, prepend=-1))
        spans = list(zip(cuts, [*cuts[1:], len(keys)]))
        yield pa.RecordBatch.from_pydict(
            {
                "part": pa.array(owners[cuts]),
                "pairs": pa.array([int(before is not None)] * len(spans), pa.int64()),
                "ngrams": pa.array([pack_keys(keys[a:b]) for a, b in spans], pa.binary()),
                "contexts": pa.array([pack_numbers(words[a:b]) for a, b in spans], pa.binary()),
                "counts": pa.array([pack_numbers(counts[a:b].astype("<u4")) for a, b in spans], pa.binary()),
            }
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for piece in slices(batch.filter(pa.array(~is_held_out(batch["doc_id"])))):
                held.append(token_hashes(piece["text"])[0])
                n += len(held[-1])
                if n >= COUNTED_AT_ONCE:
                    yield from partial(held)
                    yield from partial([*map(pair_hashes, held)], [*map(contexts, held)])
                    held, n = [], 0
        if n:
            yield from partial(held)
            yield from partial([*map(pair_hashes, held)], [*map(contexts, held)])

    def summed(own: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(distinct n-grams, their counts, the place of each one's first entry)."""
        every = np.concatenate([np.zeros(0, np.uint64), *(unpack_keys(x.as_py()) for x in own["ngrams"])])
        n = np.concatenate([np.zeros(0, np.uint32), *(unpack_numbers(x.as_py(), "<u4") for x in own["counts"])])
        ngrams, at, entry = np.unique(every, return_index=True, return_inverse=True)
        return ngrams, np.bincount(entry, weights=n, minlength=len(ngrams)).astype(np.int64), at

    def fill(table: pa.Table) -> pa.Table:
        words, word_counts, _ = summed(table.filter(pa.compute.equal(table["pairs"], 0)))
        own = table.filter(pa.compute.equal(table["pairs"], 1))
        pairs, pair_counts, at = summed(own)
        before = np.concatenate([np.zeros(0, np.uint64), *(unpack_numbers(x.as_py(), "<u8") for x in own["contexts"])])[at]
        keys, followers = np.unique(follower_keys(before), return_counts=True)
        bits, floor = LogFrequencyFilter.part(pairs, pair_counts, part_bits)
        return pa.table(
            {
                "part": table["part"][:1],
                "bits": [bits.tobytes()],
                "floor": [floor],
                "words": [len(words)],
                "tokens": [int(word_counts.sum())],
                "keys": [pack_keys(keys)],
                "numbers": [pack_numbers(followers.astype("<i8"))],
            }
        )

    model = LogFrequencyFilter(part_bits, parts)
    found = (
        docs.mapInArrow(count, "part long, pairs long, ngrams binary, contexts binary, counts binary")
        .groupBy("part")
        .applyInArrow(fill, "part long, bits binary, floor long, words long, tokens long, keys binary, numbers binary")
    )
    found = saved(found, "language_model")
    for row in found.drop("keys", "numbers").toLocalIterator():
        model.bits[row.part * part_bits // 8 :][: part_bits // 8] = np.frombuffer(row.bits, np.uint8)
        model.floors[row.part] = row.floor
        model.words, model.tokens = model.words + row.words, model.tokens + row.tokens
    return model, found.select("keys", "numbers")


def log_probabilities(word: np.ndarray, pair: np.ndarray, context: np.ndarray, followers: np.ndarray, total: int) -> np.ndarray:
    """log10 of each token's probability after its context, from the counts of the token, the pair and the context.

    ``followers`` is how many different tokens followed the context.
    """
    seen = np.maximum(context + followers, 1)
    new = np.where(context > 0, followers / seen, 1)
    return np.log10(np.minimum(pair, context) / seen + new * (word + 1) / total)


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def scored(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every document.

    ``base_score`` is the log10 probability under exact word counts with one
    added to each; ``score`` is the model's.  A null text counts as empty and
    has the end token only; a null doc_id is not held out.
    """
    docs = docs.select("doc_id", "text")
    model, followers = fit_filter(docs)
    total = model.tokens + model.words + 1
    shared: Broadcast[LogFrequencyFilter] = docs.sparkSession.sparkContext.broadcast(model)

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens, firsts = token_hashes(table["text"])
        learned = np.repeat(~is_held_out(table["doc_id"]), np.diff(firsts))
        pairs = pair_hashes(tokens)
        unknown = shared.value.left_out(pairs)
        words, counts = np.unique(np.append(tokens[learned], END), return_counts=True)
        counts[words == END] -= 1
        others = distinct(tokens[~learned])
        keys = distinct(np.concatenate([words, others, follower_keys(words), follower_keys(others), unknown]))
        numbers = np.zeros(len(keys), np.int64)
        numbers[np.searchsorted(keys, words)] = counts
        if len(unknown):
            own = pairs[learned]
            at = np.minimum(np.searchsorted(unknown, own), len(unknown) - 1)
            numbers[np.searchsorted(keys, unknown)] += np.bincount(at[unknown[at] == own], minlength=len(unknown))
        return keys, numbers

    def score(table: pa.Table, counts: np.ndarray) -> pa.Table:
        tokens, firsts = token_hashes(table["text"])
        words, word = np.unique(np.append(tokens, END), return_inverse=True)
        pairs, pair = np.unique(pair_hashes(tokens), return_inverse=True)
        stored = shared.value.counts(pairs)
        unknown = stored < 0
        keys = distinct(np.concatenate([words, follower_keys(words), pairs[unknown]]))
        exact = counts[np.searchsorted(keys, pairs[unknown])]
        stored[unknown] = np.where(exact > 0, LogFrequencyFilter.rounded(LogFrequencyFilter.levels(np.maximum(exact, 1))), 0)
        known, different = (counts[np.searchsorted(keys, x)] for x in (words, follower_keys(words)))
        before = np.roll(word, 1)[:-1]  # the end token comes before the first
        count = known[word[:-1]]

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, firsts[:-1])  # every text has a token

        return pa.table(
            {
                "doc_id": table["doc_id"],
                "held_out": is_held_out(table["doc_id"]),
                "n_tokens": np.diff(firsts),
                "n_known": per_text((count > 0).astype(np.int64)),
                "base_score": per_text(np.log10((count + 1) / total)),
                "score": per_text(log_probabilities(count, stored[pair], known[before], different[before], total)),
            }
        )

    return ask_corpus(docs, keys_of, np.add, score, SCORES, followers).withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model of the rest of the corpus."""
    return scored(documents(spark, tables_dir))
