"""Operators on texts against brute force, over small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from dockflow.llm import decontamination, packing, quality, quotations, repeated_passages, simhash, suffix_dedup, toxicity
from dockflow.llm.components import connected_components
from dockflow.llm.texts import text_key

SCHEMA = "doc_id long, text string, text_key string, n_chars long"


def _words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice("xyzüé") for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: shared passages, copies, runs of one word, nulls and repeated ids.

    The extra column ``text_key`` clashes with a name that the operators use.
    """
    rng = random.Random(3)
    shared, loop = _words(rng, 60), _words(rng, 3)
    texts = [None, "", " \n\t ", "one", "same " * 50, "same " * 80, " ".join(loop * 30), "x " + " ".join(loop * 20)]
    for i in range(30):
        own = _words(rng, rng.randint(5, 150))
        cut = rng.randint(0, 25)
        texts.append("  ".join(own[:40]) + "\n" + " ".join(shared[cut : cut + 34 + i % 3]) + " " + " ".join(own[40:]))
    texts += [texts[10], texts[10], texts[12] + " end"]
    rows = [(i, t, "clash", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[9], (None, texts[11], None, None)], SCHEMA)


def _by_id(frame, *columns):
    return sorted(map(tuple, frame.select("doc_id", *columns).collect()), key=str)


def _covered(parts: list, size: int) -> list[list[bool]]:
    seen = Counter(p[i : i + size] for p in parts for i in range(len(p) - size + 1))
    marks = []
    for p in parts:
        cover = [False] * len(p)
        for i in range(len(p) - size + 1):
            if seen[p[i : i + size]] > 1:
                cover[i : i + size] = [True] * size
        marks.append(cover)
    return marks


def test_repeated_passages(docs):
    rows = docs.collect()
    parts = [tuple(re.findall(r"[^ \t-\r]+", r.text or "")) for r in rows]
    want = [(r.doc_id, len(p), sum(c), " ".join(w for w, gone in zip(p, c) if not gone))
            for r, p, c in zip(rows, parts, _covered(parts, 35))]
    kept = repeated_passages.unrepeated_texts(docs)
    got = docs.select("doc_id", text_key().alias("key")).join(kept, kept["text_key"] == text_key_of("key"))
    assert _by_id(got, "n_words", "n_removed", "kept") == sorted(want, key=str)
    cleaned = repeated_passages.without_repeated_passages(docs)
    assert cleaned.columns == docs.columns
    assert cleaned.count() == sum(not n or bool(text) or not gone for _, n, gone, text in want)


def text_key_of(column: str):
    from pyspark.sql import functions as F

    return F.col(column)


@pytest.mark.parametrize("crowd", [suffix_dedup.CROWD, 3, 1])
def test_repeated_bytes(docs, crowd):
    """Whether leads are sorted in buckets, counted by Spark, or some of each."""
    rows = docs.collect()
    parts = [(r.text or "").encode() for r in rows]
    want = [(r.doc_id, len(p), sum(c), hashlib.sha256(bytes(b for b, gone in zip(p, c) if not gone)).hexdigest())
            for r, p, c in zip(rows, parts, _covered(parts, 90))]
    kept = suffix_dedup.unrepeated_bytes(docs, 90, crowd)
    got = docs.select("doc_id", text_key().alias("key")).join(kept, kept["text_key"] == text_key_of("key"))
    got = [(r.doc_id, r.n_bytes, r.n_removed, hashlib.sha256(bytes(r.kept)).hexdigest()) for r in got.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_simhash_keeps_one_row_of_each_group(docs):
    groups = simhash.near_duplicates(docs).collect()
    assert len(groups) == docs.count()
    by_id = {r.doc_id: r.component_id for r in groups}
    assert by_id[38] == by_id[39] == by_id[10] == 10 and by_id[0] == by_id[1] == by_id[2] == 0
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(by_id.values()))


def test_simhash_groups_equal_all_pairs(spark, small_root):
    """Fingerprints from their definition, compared with each other one by one."""
    prints = {}
    for row in spark.read.parquet(f"{small_root}/documents.parquet").collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")
        words = re.findall("[^\x20\x09-\x0d]+", lowered)
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[row.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    while any(component[a] != component[b] for a, b in links):
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(spark, small_root).collect()}
    assert got == {i: (f"{prints[i]:016x}", component[i]) for i in prints}
    assert links


def test_benchmark_items(spark):
    rng = random.Random(5)
    item = " ".join(_words(rng, 40))
    edited = item.replace(" ", "  ").upper().replace("B", "C", 1)
    rows = [(1, f"before {item} after"), (2, edited), (3, " ".join(_words(rng, 60))), (4, item[: len(item) // 2]), (5, None)]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.benchmark_matches(docs, items).collect()}
    assert found == {(1, 7): 0, (2, 7): 1}
    kept = decontamination.without_benchmark_items(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]


def test_packing_is_an_exact_cover(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    ids = {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
           for r in docs.collect()}
    pieces = packing.packed(docs, path, window=64).collect()
    filled: dict[int, list] = {}
    for p in pieces:
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert len(part) == p.length and zlib.crc32(part.tobytes()) == p.ids_crc32
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    for parts in filled.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 9), (9, 2), (7, 8), (3, 3), (None, 1)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(2, 2), (4, 2), (5, 2), (9, 2), (7, 7), (8, 7)}


def test_threads_follow_nested_quotes(spark):
    # Made-up messages.
    rows = [(1, "the very first question"), (2, "> the very first question\nan answer to that"),
            (3, "Am Montag schrieb:\n> > the very FIRST  question\n> an answer to that\nthanks to all of you"),
            (4, None), (5, "> quoted from nowhere at all\nhello")]
    out = quotations.threads(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: (r.reply_to, r.conversation_id, r.depth) for r in out} == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (None, 4, 0), 5: (None, 5, 0)}
    assert {r.message_id: r.text for r in out}[3] == "thanks to all of you"


def test_repeated_texts_stay_in_their_conversations(spark):
    # Made-up messages: two conversations with the same question after different texts, and many with the same first text.
    again = "Could you explain that again?"
    rows = [(1, "the moon is made of rock"), (2, "the sun is made of plasma"), (3, f"> the moon is made of rock\n{again}"),
            (4, f"> the sun is made of plasma\n{again}"), (5, f"> > the moon is made of rock\n> {again}\nRock, I said."),
            (6, f"> > the sun is made of plasma\n> {again}\nPlasma, I said."), (7, f"> {again}\nMe too, please do so.")]
    want = {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 4, 7: 4}
    for i in range(100, 1000, 2):
        rows += [(i, "hello to everybody"), (i + 1, f"> hello to everybody\nanswer number {i}")]
        want |= {i: None, i + 1: i}
    out = quotations.threads(spark.createDataFrame(rows, "message_id long, text string").repartition(7)).collect()
    assert {r.message_id: r.reply_to for r in out} == want


def test_short_replies_are_linked(spark):
    # Made-up messages.
    rows = [(1, "Shall we meet at noon?"), (2, "> Shall we meet at noon?\nYes,\nplease"), (3, "> > Shall we meet at noon?\n> Yes,\n> please\nOk"),
            (4, "> > Yes,\n> > please\n> Ok\nBye")]
    out = quotations.threads(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: (r.reply_to, r.conversation_id) for r in out} == {1: (None, 1), 2: (1, 1), 3: (2, 1), 4: (3, 1)}


def test_operators_take_empty_tables(docs, spark):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.fit(none, labels) is None and toxicity.fit(none, labels) is None
    for frame in (repeated_passages.unrepeated_texts(none), suffix_dedup.unrepeated_bytes(none), simhash.near_duplicates(none),
                  simhash.one_per_group(none), decontamination.benchmark_matches(none, items), quality.scored(none, None),
                  toxicity.toxic_spans(none, None),
                  packing.packed(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))):
        assert frame.count() == 0


@pytest.mark.parametrize("scorer, label", [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_scores_on_held_out_labels(spark, data_dir, scorer, label):
    root = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", label)
    rows = scorer(spark, root).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r[label] for r in rows]) > 0.93


def test_toxic_documents_have_spans(spark, data_dir):
    rows = toxicity.toxicity_scores(spark, os.path.join(data_dir, "sf0.01")).where("predicted = 1").collect()
    assert rows and all(r.spans for r in rows)


def test_toxic_documents_are_found_and_clean_ones_left(spark, data_dir):
    """Held-out documents: recall and precision apart, since most documents are clean."""
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_scores(spark, root).join(labels, "doc_id").where("held_out AND toxic IS NOT NULL").collect()
    hits = sum(r.predicted == r.toxic == 1 for r in rows)
    assert hits >= 0.9 * sum(r.toxic for r in rows) and hits >= 0.9 * sum(r.predicted for r in rows)
