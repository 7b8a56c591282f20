"""Each corpus operator against a plain version of the same rule, on small made-up corpora."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flightlens.llm import (
    exact_dedup,
    language_model,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    token_files,
    toxicity,
    winnowing,
)
from flightlens.llm.tokens import tokenizer_file

from .rows import corpus, table


def words(text):
    return (text or "").encode().split()


def plain_ids(path, text, end):
    tokenizer = Tokenizer.from_file(path)
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def same(found, wanted):
    key = lambda row: tuple((x is None, str(x)) for x in row)
    assert sorted(map(tuple, found), key=key) == sorted(wanted, key=key)


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return table(spark, rows).cache()


def test_empty_tables(spark):
    none = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = tokenizer_file("word_bpe_49k.json")
    for found in (
        exact_dedup.exact_groups(none),
        exact_dedup.drop_exact_copies(none),
        mixing.mix(none, labels),
        mixing.mixed(none),
        near_duplicates.near_duplicate_classes(none),
        repeated_passages.without_repeated_passages(none),
        language_model.scored(none),
        packing.pack(none, path, 1),
        quality.with_quality(none, labels),
        toxicity.toxicity(none, labels),
        winnowing.with_fingerprints(none),
    ):
        assert found.count() == 0


def test_exact_copies(docs, rows):
    key = lambda t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()
    groups = collections.defaultdict(list)
    for i, text, _ in rows:
        groups[key(text)].append(i)
    found = exact_dedup.exact_groups(docs).collect()
    same([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found],
         [(i, min(ids), len(ids), k) for k, ids in groups.items() for i in ids])
    same([(r.doc_id,) for r in found if r.kept], [(min(ids),) for ids in groups.values()])
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    same(kept.select("doc_id").collect(), [(min(ids),) for ids in groups.values()])


def test_cuckoo_index_grows_and_forgets():
    index = exact_dedup.CuckooIndex(buckets=1)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    assert all(index.insert(d, i) for i, d in enumerate(digests))
    assert not index.insert(digests[5], 2) and index.delete(digests[7]) and not index.delete(digests[7])
    live = {e[0]: tuple(e[1:]) for e in index.items()}
    assert len(live) == 2999 and live[digests[5]] == (2, 2) and index.insert(digests[7], 9)


def test_index_update_withdraws_texts(spark):
    first = spark.createDataFrame([("aa" * 32, 4), ("bb" * 32, 5)], "digest string, doc_id long")
    index = exact_dedup.update_index(None, first)
    later = exact_dedup.update_index(index, first.where("doc_id = 5"), first.where("doc_id = 4").select("digest"))
    same(later.collect(), [("bb" * 32, 5, 2)])


def test_mix_meets_targets(docs, rows):
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows)
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = {r.source: r.target for r in found}
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), itertools.cycle([3, 1, 2])))
    level = max(targets[s] / weights[s] for s in sizes if targets[s] < 2 * sizes[s] - 1e-6)
    for s in sizes:
        assert math.isclose(targets[s], min(2 * sizes[s], level * weights[s]), rel_tol=1e-9)
        own = [r for r in found if r.source == s]
        assert abs(sum(r.taken for r in own) - targets[s]) <= max(r.size for r in own) / 2 + 1
        assert all(r.taken <= 2 * r.size and r.source_size == sizes[s] for r in own)
    assert sorted(found) == sorted(mixing.mix(docs).collect())


def test_near_duplicates(docs, rows):
    sets = []
    for _, text, _ in rows:
        w = words((text or "").lower().encode().decode())
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    label = [i for i, _, _ in rows]
    while True:
        before = list(label)
        for a, b in itertools.combinations(range(len(rows)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    found = near_duplicates.near_duplicate_classes(docs)
    same(found.collect(), [(i, len(s), c) for (i, _, _), s, c in zip(rows, sets, label)])
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_large_group_of_near_copies(spark):
    base = [f"w{i}" for i in range(60)]
    copies = [(i, " ".join(base[: i % 60] + [f"new{i}"] + base[i % 60 + 1 :]), "s") for i in range(300)]
    found = near_duplicates.near_duplicate_classes(table(spark, copies)).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 300


def test_repeated_passages(docs, rows):
    first: dict = {}
    for i, text, _ in rows:
        w = words(text)
        for k in range(len(w) - 12):
            gram = tuple(w[k : k + 13])
            first[gram] = min(first.get(gram, i), i)
    wanted = []
    for i, text, _ in rows:
        w, gone = words(text), set()
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < i:
                gone |= set(range(k, k + 13))
        wanted.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    same(repeated_passages.without_repeated_passages(docs).collect(), wanted)


def test_language_model(docs, rows):
    held_out = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    texts = [(i, [w.lower() for w in words(t)] + [None]) for i, t, _ in rows]
    counts = collections.Counter(w for i, ws in texts if not held_out(i) for w in ws)
    total = sum(counts.values())
    found = language_model.scored(docs).collect()
    base = lambda ws: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
    same([(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in found],
         [(i, held_out(i), len(ws), sum(counts[w] > 0 for w in ws), total, round(base(ws), 5)) for i, ws in texts])
    assert all(r.score <= 0 for r in found)
    assert np.mean([r.score / r.n_tokens for r in found]) > np.mean([r.base_score / r.n_tokens for r in found])


def test_full_filter_gives_the_same_scores(docs, monkeypatch):
    whole = {(r.doc_id, r.n_tokens): r.score for r in language_model.scored(docs).collect()}
    monkeypatch.setattr(language_model, "MOST_BYTES", 1 << 9)
    found = language_model.scored(docs).collect()
    changes = np.array([abs(r.score - whole[r.doc_id, r.n_tokens]) / r.n_tokens for r in found])
    # Only the rare false hits of a filter may differ.
    assert np.mean(changes < 1e-9) > 0.8 and changes.max() < math.log10(language_model.BASE)


def test_pairs_weigh_by_the_followers_of_their_context(docs, rows):
    texts = {(i, t): [None, *(w.lower() for w in words(t)), None] for i, t, _ in rows}
    learned = [texts[i, t] for i, t, _ in rows if zlib.crc32(str(i).encode()) % 7 != 2]
    single = collections.Counter(w for ws in learned for w in ws[1:])
    pairs = collections.Counter(p for ws in learned for p in zip(ws, ws[1:]))
    followers = collections.Counter(a for a, _ in pairs)
    total = sum(single.values()) + len(single) + 1

    def plain(a, b):
        new = followers[a] / (single[a] + followers[a]) if single[a] else 1
        return math.log10(pairs[a, b] / max(1, single[a] + followers[a]) + new * (single[b] + 1) / total)

    found = {(r.doc_id, r.text): r.score for r in language_model.scored(docs).join(docs.select("doc_id", "text"), "doc_id").collect()}
    for key, ws in texts.items():
        wanted = sum(itertools.starmap(plain, zip(ws, ws[1:])))
        # Stored counts are rounded down by less than BASE.
        assert -0.001 <= wanted - found[key] <= (len(ws) - 1) * math.log10(language_model.BASE)


def test_filter_counts_are_never_too_small():
    ngrams = np.arange(1, 2001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    counts = np.arange(1, 2001) % 50 + 1
    model = language_model.LogFrequencyFilter(1 << 18, 1)
    packed, floor = model.part(ngrams, counts, 1 << 18)
    model.bits[:], model.floors[0] = packed, floor
    stored = model.counts(ngrams)
    assert floor == 0 and (stored * language_model.BASE >= counts).all()
    assert np.mean(stored <= counts) > 0.95


def test_left_out_pairs_are_found_from_the_two_lowest_levels(monkeypatch):
    ngrams = np.arange(1, 2001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    model = language_model.LogFrequencyFilter(1 << 16, 1)
    model.bits[:], model.floors[0] = model.part(ngrams, np.arange(1, 2001) % 50 + 1, 1 << 16)
    asked = np.append(ngrams, ngrams[:100])
    wanted = sorted({int(x) for x in ngrams[model.counts(ngrams) < 0]})
    probed, places = set(), model.places
    monkeypatch.setattr(model, "places", lambda ngrams, level, bits: probed.update(np.unique(level).tolist()) or places(ngrams, level, bits))
    assert 0 < len(wanted) < 2000 and model.left_out(asked).tolist() == wanted
    assert probed == {model.floors[0] + 1, model.floors[0] + 2}


def test_hilbert_curve_visits_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    index = packing.hilbert_index(cells, 3)
    path = cells[np.argsort(index)]
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_packing_keeps_every_token_once(docs, rows):
    path = tokenizer_file("word_bpe_49k.json")
    found = packing.pack(docs, path, end_id=1, length=64).toPandas()
    whole = collections.Counter(tuple(plain_ids(path, text, 1)) for _, text, _ in rows)
    assert found.length.sum() == sum(len(ids) * n for ids, n in whole.items())
    texts = {i: plain_ids(path, text, 1) for i, text, _ in rows}
    for r in found.itertuples():
        assert np.frombuffer(r.ids, "<u4").tolist() == texts[r.doc_id][r.start : r.start + r.length]
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        size = own.length.sum()
        assert (own.offset == own.length.cumsum() - own.length).all() and size <= 64 and size & (size - 1) == 0


def test_packing_gives_ranges_equal_work(spark, monkeypatch):
    """A few long texts among many short ones (made up for the test) do not end in one range."""
    monkeypatch.setattr(packing, "RANGE_TOKENS", 8000)
    texts = [f"text {i} " + "of usual length " * 60 for i in range(400)] + [f"long {i} " + "word after word " * 3000 for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, length=256).toPandas()
    ranges = found.length.groupby(found.sequence_id // 2**32).sum()
    assert len(ranges) > 10 and ranges.max() < 3 * ranges.mean()
    pieces = found.sort_values(["doc_id", "start"]).groupby("doc_id")
    assert ((pieces.length.cumsum() - found.length).reindex(found.index) == found.start).all()
    assert (pieces.length.sum() == pieces.doc_tokens.first()).all() and len(pieces) == len(texts)


def test_token_files_round_trip(spark, docs, rows, out_dir):
    path = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{out_dir}/files", path, end_id=0)
    found = token_files.read_token_files(spark, f"{out_dir}/files").orderBy("start").collect()
    same([(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found], [(i, plain_ids(path, t, 0)) for i, t, _ in rows])
    assert [r.doc_id for r in found] == sorted(i for i, _, _ in rows)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    some = token_files.read_token_files(spark, f"{out_dir}/files", {5}).collect()
    assert some == [r for r in found if r.doc_id == 5]


def test_damaged_token_file_is_refused():
    file = token_files.FileBuilder(0)
    file.add(1, np.arange(5000, dtype=np.uint32))
    content = bytearray(file.finish())
    assert next(token_files.FileReader(memoryview(bytes(content))).documents())[0] == 1
    content[40] ^= 255
    with pytest.raises(Exception):
        list(token_files.FileReader(memoryview(bytes(content))).documents())


def test_winnowing_matches_the_rule(rows):
    texts = [t or "" for _, t, _ in rows if len(t or "") < 2000] + ["ab" * 200, "é" * 90]
    hashes, places, firsts = winnowing.chosen_hashes(pa.array(texts))
    for text, a, b in zip(texts, firsts[:-1], firsts[1:]):
        data, wanted = text.encode(), []
        grams = [data[i : i + winnowing.GRAM].ljust(winnowing.GRAM, b"\0") for i in range(max(1, len(data) - winnowing.GRAM + 1))]
        grams = [int(winnowing._gram_hashes(np.frombuffer(g, np.uint8))[0]) >> 32 for g in grams] if data else []
        for start in range(max(1, len(grams) - winnowing.HEAD_WINDOW + 1) if grams else 0):
            window = grams[start : start + (winnowing.HEAD_WINDOW if start < winnowing.HEAD else winnowing.WINDOW)]
            place = start + max(k for k, h in enumerate(window) if h == min(window))
            if not wanted or wanted[-1][1] != place:
                wanted.append((min(window), place))
        assert list(zip(hashes[a:b].tolist(), places[a:b].tolist())) == wanted


def test_shared_passages_share_a_hash():
    for turn in range(50):
        passage = "".join(chr(97 + (i * i + turn * i) % 23) for i in range(winnowing.GUARANTEED))
        texts = ["left " * 40 + passage, passage + " right" * 40, "one " * 50 + passage + " two" * 50]
        _, chosen = winnowing.fingerprints(pa.array(texts))
        assert all(winnowing.likeness(a, b) > 0 for a, b in itertools.combinations(chosen, 2))


def test_fingerprints_are_shorter_than_texts(rows):
    texts = [t for _, t, _ in rows if 500 < len(t or "") < 5000]
    found, _ = winnowing.fingerprints(pa.array(texts))
    assert sum(map(len, found)) < 0.8 * sum(len(t.encode()) for t in texts)


def test_added_columns_replace_those_of_the_same_name(spark):
    docs = spark.createDataFrame([(1, "some text", "old"), (2, None, "old")], "doc_id long, text string, fingerprint string")
    found = winnowing.with_fingerprints(docs)
    assert found.columns == ["doc_id", "text", "fingerprint"] and found.where("fingerprint = 'old'").count() == 0
    known = spark.createDataFrame([], "doc_id long, quality int")
    scored = quality.with_quality(docs.withColumnRenamed("fingerprint", "Score"), known)
    assert scored.columns == ["doc_id", "text", "score"] and [r.score for r in scored.collect()] == [0.5, 0.5]


def test_short_texts_stay_like_their_edits():
    texts = [f"{a} {b} went home late" for a, b in itertools.permutations(["early", "birds", "seldom", "river", "stones"], 2)]
    edited = [t[: len(t) - len(t) // 3] + "0123456789"[: len(t) // 3] for t in texts]
    _, chosen = winnowing.fingerprints(pa.array(texts + edited))
    assert all(winnowing.likeness(a, b) > 0 for a, b in zip(chosen, chosen[len(texts) :]))


def labelled(spark):
    """Documents with a mark that tells their label (made up for the test)."""
    rows = [(i, text, s) for i, text, s in corpus(3, 400) if i < 400]
    bad = lambda i: i % 3 == 0
    docs = table(spark, [(i, f"{t} moron {t}" if bad(i) else t, s) for i, t, s in rows])
    known = [(i, int(not bad(i)), int(bad(i))) for i in range(400)] + [(1, None, None), (None, 1, 0)]
    return docs, spark.createDataFrame(known, "doc_id long, quality int, toxic int"), bad


def test_toxicity_on_held_out_documents(spark):
    docs, known, bad = labelled(spark)
    found = toxicity.toxicity(docs, known).collect()
    unseen = [r for r in found if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert len(unseen) > 50 and np.mean([(r.toxic >= 0.5) == bad(r.doc_id) for r in unseen]) > 0.95


def test_toxicity_learns_rare_insults(spark):
    # Made up for the test: 100 invented insults, each in one of a hundred toxic documents.
    rows = [(i, f"{t} zonk{i // 2 % 100}" if i % 2 else t, s) for i, t, s in corpus(4, 8000) if i < 8000 and i % 5 != 4]
    known = spark.createDataFrame([(i, i % 2) for i, _, _ in rows], "doc_id long, toxic int")
    found = toxicity.toxicity(table(spark, rows), known).collect()
    unseen = [r for r in found if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert np.mean([(r.toxic >= 0.5) == r.doc_id % 2 for r in unseen]) > 0.9


def test_quality_on_held_out_documents(spark):
    docs, known, bad = labelled(spark)
    noisy = docs.selectExpr("doc_id", "IF(doc_id % 3 = 0, regexp_replace(text, ' ', '%% '), text) AS text", "key")
    found = quality.with_quality(noisy, known).collect()
    unseen = [r for r in found if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert np.mean([(r.score >= 0.7) != bad(r.doc_id) for r in unseen]) > 0.9
    kept = quality.good_documents(noisy, known)
    assert kept.columns == noisy.columns and 0 < kept.count() < 400
