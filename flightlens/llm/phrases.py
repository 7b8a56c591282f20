"""Phrase mining: runs of two to five words that stand together far more often than by chance.

Documents are dealt into blocks.  Each block has an FM-index over the numbers of
its words, in both reading directions.  A phrase is a range of rows in either
direction; adding a word narrows the range, so all phrases of a block are found
with their counts, and with the words that stand to their left and right,
without comparing texts.  The blocks' counts are summed over the corpus.

Two rounds keep the sums small.  The first counts words and word pairs; texts
are then cut wherever a pair is too rare to be part of a frequent phrase, and
only what is left is indexed.  The second counts the phrases of the indexes.
Each block learns the sums of all its phrases, and so can rate them by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.llm.blocks import ask_blocks, block_of, pack_numbers, unpack_numbers
from flightlens.llm.tables import documents, saved, text_bytes
from flightlens.llm.words import find_words, mix

LONGEST = 5  # words of a phrase
LEAST_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"

# Pieces of text end at these characters; words within a piece are parted by spaces and tabs.
BREAKS = b".,;:!?\n\v\f\r"
IS_BREAK = np.zeros(256, dtype=bool)
IS_BREAK[list(BREAKS)] = True
IN_WORD = ~IS_BREAK
IN_WORD[list(b" \t")] = False

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _and_then(state: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The state of phrases (see ``joined_key``) after one more word."""
    state = state * _STEP + key
    return state ^ (state >> np.uint64(31))


def joined_key(parts: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key for each row of several columns of keys, in order."""
    state = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        state = _and_then(state, part)
    return mix(state)


def _by_word(order: np.ndarray) -> np.ndarray:
    """Where each row goes when rows are sorted by word, rows of one word in their old order."""
    at = np.empty(len(order), np.int64)
    at[np.argsort(order, kind="stable")] = np.arange(len(order))
    return at


def _suffix_order(words: np.ndarray) -> np.ndarray:
    """Places in ascending order of the LONGEST words that start there."""
    rank, length = words.astype(np.int64), 1
    while True:
        step = min(length, LONGEST - length)
        key = rank * (rank.max() + 1) + np.append(rank[step:], np.zeros(step, np.int64))
        length += step
        if length == LONGEST:
            return np.argsort(key, kind="stable")
        rank = np.unique(key, return_inverse=True)[1]


@dataclass
class Phrases:
    """Phrases of one length in a block, a row each."""

    words: np.ndarray  # the numbers of their words, one column per word
    left: np.ndarray  # the only word that stands before the phrase; 0 if there are several or it starts a run
    right: np.ndarray


class PhraseIndex:
    """A two-way FM-index over runs of word numbers; the number 0 ends a run.

    ``before`` has the word before each place, with the places in the order of
    the words that follow.  ``after`` has the word after each place, in the
    order of the words that lead there, read backwards.  The places of a phrase
    are a range of rows in either order.
    """

    def __init__(self, before: np.ndarray, after: np.ndarray):
        self.before, self.after = before, after
        sizes = np.bincount(before, minlength=1)
        self.firsts = np.concatenate([[0], np.cumsum(sizes)])
        self.word = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)  # the word of each row
        self.longer = _by_word(after)  # the row that a place moves to when the next word is added

    @classmethod
    def build(cls, words: np.ndarray) -> PhraseIndex:
        back = words[::-1]
        return cls(words[_suffix_order(words) - 1], back[_suffix_order(back) - 1])

    def _extend(self, phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Add a word to the right of all phrases at once; ``phrase`` has the phrase of each row, or -1.

        Returns the rows where the longer phrases start, their numbers of
        places, and the phrase that each extends.
        """
        going_on = (self.after > 0) & (phrase >= 0)
        moved = np.full(len(phrase), -1, phrase.dtype)
        moved[self.longer[going_on]] = phrase[going_on]
        new = np.ones(len(phrase), dtype=bool)
        new[1:] = (moved[1:] != moved[:-1]) | (self.word[1:] != self.word[:-1])
        heads = np.flatnonzero(new)
        sizes, known = np.diff(np.append(heads, len(phrase))), moved[heads] >= 0
        return heads[known], sizes[known], moved[heads[known]]

    def _rows_of(self, heads: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The phrase of each row, from the ranges of all phrases."""
        begin, end = (np.bincount(x, minlength=len(self.word) + 1)[:-1] for x in (heads, heads + sizes))
        begun = np.cumsum(begin)
        return np.where(begun > np.cumsum(end), begun - 1, -1).astype(np.int32)

    def counts(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(keys, counts) of all phrases of 2, 3, ... LONGEST words; ``keys`` are those of the words."""
        phrase, state = self.word - 1, _and_then(np.zeros(len(keys), np.uint64), keys)
        for _ in range(2, LONGEST + 1):
            heads, sizes, shorter = self._extend(phrase)
            state = _and_then(state[shorter], keys[self.word[heads] - 1])
            yield mix(state), sizes
            phrase = self._rows_of(heads, sizes)

    def _only(self, column: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The word that fills each range of ``column``, or 0 if there are several."""
        bounds = np.stack([start, start + size], axis=1).ravel()
        column = np.append(column, 0)
        least, most = np.minimum.reduceat(column, bounds)[::2], np.maximum.reduceat(column, bounds)[::2]
        return np.where(least == most, least, 0)

    def phrases(self, chosen: Callable[[np.ndarray], np.ndarray]) -> Iterator[Phrases]:
        """The chosen phrases of 2, 3, ... LONGEST words, with their neighbours.

        ``chosen`` tells for phrases, given as rows of word numbers, which to
        take.  Only those are extended.
        """
        words = np.arange(1, len(self.firsts) - 1)[:, None]
        phrase, start, size = self.word - 1, self.firsts[1:-1], np.diff(self.firsts)[1:]
        for _ in range(2, LONGEST + 1):
            heads, sizes, shorter = self._extend(phrase)
            if not len(heads):
                return
            # In the other direction, the range of a phrase holds those of its extensions, in the order of the added word.
            order = np.lexsort((self.word[heads], shorter))
            before = np.cumsum(sizes[order]) - sizes[order]
            first = np.searchsorted(shorter[order], shorter[order])
            ended = size - np.bincount(shorter, weights=sizes, minlength=len(size)).astype(np.int64)
            offset = np.empty(len(order), np.int64)
            offset[order] = before - before[first]
            start = start[shorter] + ended[shorter] + offset
            words = np.column_stack([words[shorter], self.word[heads]])
            take = chosen(words)
            words, start, heads, size = words[take], start[take], heads[take], sizes[take]
            if not len(heads):
                return
            yield Phrases(words, self._only(self.before, start, size), self._only(self.after, heads, size))
            phrase = self._rows_of(heads, size)


def _language_keys(table: pa.Table) -> np.ndarray:
    langs = table["lang"].combine_chunks().dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()]
    return np.array(keys, np.uint64)[langs.indices.to_numpy()]


class BlockWords:
    """The words of a block's texts with their keys; words of two languages never share one."""

    def __init__(self, table: pa.Table):
        self.words = find_words(table["text"], lower=True, letters=IN_WORD)
        self.languages = _language_keys(table)
        self.text = np.repeat(np.arange(len(table)), self.words.counts)
        self.keys = mix(self.words.hashes() ^ self.languages[self.text])
        breaks = np.concatenate([[0], np.cumsum(IS_BREAK[self.words.data], dtype=np.int32)])
        # Whether a word and the next one are neighbours in one piece of text.
        self.next_to = breaks[self.words.ends[:-1]] == breaks[self.words.starts[1:]]
        self.next_to &= self.text[1:] == self.text[:-1]
        self.pairs = joined_key([self.keys[:-1], self.keys[1:]])

    def asked(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys and counts of words, pairs and languages."""
        found, counts = np.unique(np.concatenate([self.keys, self.pairs[self.next_to]]), return_counts=True)
        langs, of = np.unique(self.languages, return_inverse=True)
        totals = np.bincount(of, weights=self.words.counts, minlength=len(langs)).astype(np.int64)
        keys, counts = np.concatenate([found, langs]), np.concatenate([counts, totals])
        order = np.argsort(keys, kind="stable")
        return keys[order], counts[order]


# ``before`` and ``after`` are the index; the other columns tell of each of its words, in the order of their numbers.
INDEX = (
    "block long, before binary, after binary, keys binary, counts binary, language_words binary, "
    "words array<string>, langs array<string>"
)


def block_indexes(docs: DataFrame, size: int, least: int) -> DataFrame:
    """An index per block over the runs whose neighbouring words are frequent pairs."""

    def build(table: pa.Table, sums: np.ndarray) -> pa.Table:
        block = BlockWords(table)
        asked = block.asked()[0]
        total = lambda keys: sums[np.searchsorted(asked, keys)]
        joined = block.next_to.copy()
        joined[joined] = total(block.pairs[joined]) >= least
        kept = np.append(joined, False) | np.insert(joined, 0, False) if len(block.keys) else np.zeros(0, bool)
        keys, first, numbers = np.unique(block.keys[kept], return_index=True, return_inverse=True)
        if not len(keys):
            return pa.table({name: [] for name in INDEX_SCHEMA.names}, INDEX_SCHEMA)
        run_ends = ~np.append(joined, False)[kept]
        places = np.arange(len(numbers)) + np.cumsum(run_ends) - run_ends
        runs = np.zeros(places[-1] + 2, np.int32)
        runs[places] = numbers + 1
        index = PhraseIndex.build(runs)
        at = np.flatnonzero(kept)[first]
        data = block.words.data.tobytes()
        spelled = [data[a:b].decode() for a, b in zip(block.words.starts[at], block.words.ends[at])]
        packed = [index.before.astype("<i4"), index.after.astype("<i4"), keys, total(keys), total(block.languages[block.text[at]])]
        langs = table["lang"].combine_chunks().take(pa.array(block.text[at]))
        row = [[table["block"][0].as_py()], *([pack_numbers(x)] for x in packed), [spelled], [langs.to_pylist()]]
        return pa.table(dict(zip(INDEX_SCHEMA.names, row)), INDEX_SCHEMA)

    rows = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text", block_of(size))
    return ask_blocks(rows, size, lambda table: BlockWords(table).asked(), np.add, build, INDEX)


INDEX_SCHEMA = pa.schema(
    [("block", pa.int64())]
    + [(name, pa.binary()) for name in ("before", "after", "keys", "counts", "language_words")]
    + [(name, pa.list_(pa.string())) for name in ("words", "langs")]
)
RATED = "lang string, phrase string, a long, l long, r long, n long, score long"
RATED_SCHEMA = pa.schema([("lang", pa.string()), ("phrase", pa.string())] + [(c, pa.int64()) for c in ("a", "l", "r", "n", "score")])


class BlockPhrases:
    """A block's phrases, from its row of ``block_indexes``."""

    def __init__(self, table: pa.Table):
        cell = lambda name, kind: unpack_numbers(table[name][0].as_py(), kind)
        self.keys, self.counts, self.language_words = cell("keys", "<u8"), cell("counts", "<i8"), cell("language_words", "<i8")
        self.index = PhraseIndex(cell("before", "<i4"), cell("after", "<i4"))

    def asked(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys and counts of all its phrases."""
        keys, counts = map(np.concatenate, zip(*self.index.counts(self.keys)))
        order = np.argsort(keys)
        return keys[order], counts[order]

    def rated(self, frequent: np.ndarray, sums: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """(words, [a, l, r, n, score]) of the frequent phrases that no longer one replaces, by length.

        ``frequent`` has the keys of the phrases that are frequent in the whole corpus, ``sums`` their counts.
        """
        frequent, sums = np.append(frequent, np.uint64(2**64 - 1)), np.append(sums, 0)

        def total(words: np.ndarray) -> np.ndarray:
            """Occurrences in the whole corpus; 0 for a rare phrase."""
            if words.shape[1] == 1:
                return self.counts[words[:, 0] - 1]
            keys = joined_key([self.keys[column - 1] for column in words.T])
            at = np.minimum(np.searchsorted(frequent, keys), len(sums) - 1)
            return np.where(frequent[at] == keys, sums[at], 0)

        for phrases in self.index.phrases(lambda words: total(words) > 0):
            words, a = phrases.words, total(phrases.words)
            alone = np.ones(len(a), dtype=bool)
            if words.shape[1] < LONGEST:
                # A phrase that always has the same neighbour is only a part of a longer one.
                for side, longer in ((phrases.left, lambda w, x: [x, w]), (phrases.right, lambda w, x: [w, x])):
                    some = np.flatnonzero(side > 0)
                    alone[some] &= total(np.column_stack(longer(words[some], side[some]))) < a[some]
            words, a = words[alone], a[alone]
            if not len(a):
                continue
            n, best = self.language_words[words[:, 0] - 1], None
            for cut in range(1, words.shape[1]):
                l, r = total(words[:, :cut]), total(words[:, cut:])
                # Python's whole numbers: the products may pass 64 bits, the scores cannot.
                score = (1000 * a.astype(object) * n // (l.astype(object) * r)).astype(np.int64)
                if best is None:
                    best = [l, r, score]
                else:
                    lower = score < best[2]
                    best = [np.where(lower, new, old) for new, old in zip((l, r, score), best)]
            yield words, [a, best[0], best[1], n, best[2]]


def phrases(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """Per language the ``top`` phrases by score: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts it falls into at its
    weakest cut, ``n`` all words of the language; ``score`` is 1000 * a * n /
    (l * r), rounded down.  Phrases seen less than ``least`` times are left
    out, and so are those that only ever occur inside one longer phrase of up
    to LONGEST words.  A-Z count as a-z, phrases never reach over punctuation
    or line ends, a null text counts as empty and a null language as "und".
    Repeated rows count each time; without frequent phrases there are no rows.
    """
    size = text_bytes(docs)
    indexes = saved(block_indexes(docs, size, least), "phrases")

    def rate(table: pa.Table, frequent: np.ndarray, sums: np.ndarray) -> pa.Table:
        if not table.num_rows:
            return RATED_SCHEMA.empty_table()
        block = BlockPhrases(table)
        spelled, langs = table["words"][0].as_py(), np.array(table["langs"][0].as_py(), dtype=object)
        out = []
        for words, numbers in block.rated(frequent, sums):
            of = langs[words[:, 0] - 1]
            for lang in set(of):
                own = np.flatnonzero(of == lang)
                score = numbers[4][own]
                if len(own) > top:  # all numbers are those of the whole corpus, so no other phrase can be among the first
                    own = own[score >= np.partition(score, -top)[-top]]
                for i in own:
                    out.append((lang, " ".join(spelled[w - 1] for w in words[i]), *(int(x[i]) for x in numbers)))
        return pa.Table.from_pylist([dict(zip(RATED_SCHEMA.names, row)) for row in out], RATED_SCHEMA)

    found = ask_blocks(indexes, size, lambda table: BlockPhrases(table).asked(), np.add, rate, RATED, least=least).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = found.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language of the corpus."""
    return phrases(documents(spark, tables_dir))
