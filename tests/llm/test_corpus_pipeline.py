"""Every stage of the corpus pipeline over what the stage before it kept, and the whole run."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import corpus_pipeline
from dockflow.llm import decontamination, simhash
from dockflow.llm.texts import saved

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_stages_take_effect_and_keep_the_columns(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = saved(stage(spark, docs, small_root), "stage")
        assert kept.columns == docs.columns
        assert kept.select("doc_id").subtract(docs.select("doc_id")).isEmpty()
        sizes.append(kept.count())
        if name == "near duplicates":
            groups = simhash.near_duplicates(kept).select("component_id").collect()
            assert len({g.component_id for g in groups}) == len(groups)
        if name == "repeated passages":
            before = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
            after = {r.doc_id: WORD.findall(r.text) for r in kept.collect()}
            assert after == {i: words for i, words in unrepeated(before, 35).items() if words or not before[i]}
        if name == "benchmark decontamination":
            items = spark.read.parquet(f"{small_root}/benchmark.parquet")
            assert decontamination.benchmark_matches(kept, items).isEmpty()
        docs = kept
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] >= sizes[4] > sizes[0] / 4

    sequences, tokens, wanted = defaultdict(list), Counter(), {}
    for piece in corpus_pipeline.run(spark, small_root).collect():
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        tokens[piece.doc_id] += piece.length
        wanted[piece.doc_id] = piece.doc_tokens
    assert tokens == wanted and set(wanted) == {r.doc_id for r in docs.select("doc_id").collect()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096


def unrepeated(texts: dict, window: int) -> dict:
    """Words outside all windows that start at two places, by listing every window."""
    seen = Counter(tuple(w[i : i + window]) for w in texts.values() for i in range(len(w) - window + 1))
    out = {}
    for key, words in texts.items():
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out[key] = [w for i, w in enumerate(words) if i not in gone]
    return out
