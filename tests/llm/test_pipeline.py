"""The corpus pipeline as a whole, on rows made up for the test."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from flightlens.llm.tokens import tokenizer_file

from .rows import corpus, table


def test_pipeline_drops_poor_and_repeated_documents(spark, tmp_path):
    rows = [(i, text, source) for i, text, source in corpus(5, 300) if i < 300]
    poor = {i for i, _, _ in rows if i % 4 == 1}
    rows = [(i, f"{text} zzqx zzqx vvkj " * 3 if i in poor else text, source) for i, text, source in rows]
    twins = [(1000 + i, text, source) for i, text, source in rows[:40] if i not in poor]
    every = rows + twins
    table(spark, every).write.parquet(str(tmp_path / "documents.parquet"))
    labelled = [(i, int(i not in poor), 0) for i, _, _ in rows]
    spark.createDataFrame(labelled, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    found = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(found.doc_id)
    assert kept and not kept & {i for i, _, _ in twins}
    assert len(kept & poor) <= 0.05 * len(poor)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = {i: text for i, text, _ in every}
    for r in found.itertuples():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [1]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.start : r.start + r.length]
