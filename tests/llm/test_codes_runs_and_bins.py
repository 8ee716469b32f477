"""Vector codes, periodic runs and sequence packing against brute force, with odd rows among them."""

from __future__ import annotations

import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dockflow.llm import periodic_runs, swap_packing, tokens, vector_codes


def _plain_codes(rows: list, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by measuring every part against every entry."""
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = [[math.floor(4096 * np.float32(x).item()) for x in r[1]] for r in kept]
    width = len(points[0]) // parts
    cut = [[tuple(p[i * width : (i + 1) * width]) for i in range(parts)] for p in points]
    books = [[p[i] for p in cut[:entries]] for i in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [[min(range(len(b)), key=lambda e: (distance(x, b[e]), e)) for x, b in zip(p, books)] for p in cut]
    for _ in range(rounds):
        codes = assign()
        for i, book in enumerate(books):
            for e in range(len(book)):
                own = [p[i] for p, c in zip(cut, codes) if c[i] == e]
                if own:
                    book[e] = tuple(sum(x) // len(own) for x in zip(*own))
    codes = assign()
    return {r[0]: ("".join(f"{c:02x}" for c in code), sum(distance(x, books[i][code[i]]) for i, x in enumerate(p)))
            for r, p, code in zip(kept, cut, codes)}, books


@pytest.mark.parametrize("n", [5, 400])
def test_vector_codes(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i, rng.integers(-3, 4, 8).astype(float).tolist() if i % 3 else rng.normal(size=8).tolist(), i % 4 or None, "x") for i in range(n)]
    rows += [(n, None, 1, "x"), (n + 1, [math.nan] * 8, 1, "x"), (n + 2, [None] * 8, 1, "x"), (n + 3, [math.inf] * 8, None, None),
             (n + 4, rows[0][1], 9, None), (n + 5, rows[0][1], None, None), (n + 6, [], 1, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(3)
    books, codes = vector_codes.codebooks_and_codes(frame, parts=4)
    want, want_books = _plain_codes(rows, 4, 16, 6)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want
    assert books.tolist() == [[list(e) for e in book] for book in want_books]


def test_vector_codes_of_an_empty_table(spark):
    frame = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    books, codes = vector_codes.codebooks_and_codes(frame)
    assert books is None and codes.count() == 0


def test_label_errors_and_codebook_hash(spark, data_dir):
    rows = vector_codes.vector_codes(spark, os.path.join(data_dir, "odd")).collect()
    table = {r.vec_id: r.label for r in spark.read.parquet(os.path.join(data_dir, "odd", "embeddings.parquet")).collect()}
    sums: dict = {}
    for r in rows:
        sums[table[r.vec_id]] = sums.get(table[r.vec_id], 0) + r.error
    assert rows and all(r.label_error == sums[table[r.vec_id]] for r in rows)
    assert len({r.codebooks_sha256 for r in rows}) == 1


def _plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = set()
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(q, len(words) + 1):
            if end == len(words) or words[end] != words[end - q]:
                if end - start >= max(6, 4 * q) and not any((start, end - start, d) in found for d in range(1, q)):
                    found.add((start, end - start, q))
                start = end - q + 1
    return sorted(found)


def _texts() -> list[str | None]:
    """Made-up texts that loop, at many periods, next to each other and inside each other."""
    rng = random.Random(8)
    word = lambda: rng.choice("abcde") + rng.choice(["", "", "é", "x" * 30])
    texts = [None, "", " \n\t", "a", "a " * 5, "a " * 6, "same " * 3000, ("a b " * 9 + "c ") * 40]
    for i in range(120):
        unit = [word() for _ in range(rng.choice([1, 2, 3, 4, 6, 7, 12, 31, 33, 64, 200]))]
        loop = (unit * 9)[: int(len(unit) * rng.uniform(2, 8))]
        more = [rng.choice("ab") for _ in range(rng.randint(0, 60))]
        texts.append(rng.choice([" ", "\n", " \t "]).join([word() for _ in range(rng.randint(0, 50))] + loop + more + unit * rng.randint(0, 5)))
    return texts


def test_runs_against_all_periods(spark):
    texts = _texts()
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(7, texts[7], None, None), (None, texts[20], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, nth int").repartition(4)
    found = periodic_runs.with_runs(docs)
    assert found.columns == [*docs.columns, "runs"]
    got = found.withColumn("kept", periodic_runs.without_repeats()).collect()
    assert len(got) == len(rows)
    for r in got:
        words = re.findall(r"[^ \t-\r]+", r.text or "")
        runs = _plain_runs(words)
        assert [tuple(x) for x in r.runs] == runs, r.doc_id
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert r.kept == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_run_report(spark):
    docs = spark.createDataFrame([(1, "x a b a b a b a b c c c c c c"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (2, 9, 6, 1, 6000)
    assert (got[2].n_runs, got[2].start, got[2].exponent_milli) == (0, None, None)
    assert got[2].runs_sha256 == got[2].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_swaps_empty_sequences():
    emptied = 0
    for seed in range(60):
        counts = np.bincount(np.random.default_rng(seed).integers(8, 40, 30), minlength=65)
        before = swap_packing.best_fit(counts, 64)
        after = swap_packing.swapped(before, 64)
        emptied += before.total() - after.total()
        for bins in (before, after):
            held = np.zeros(65, int)
            for contents, n in bins.items():
                assert 0 < sum(length * k for length, k in contents) <= 64
                for length, k in contents:
                    held[length] += n * k
            assert (held == counts).all()
    assert emptied > 0


def test_documents_in_few_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", "a<|endoftext|>b it's 42%", "Ünïté, (Straße)!", "İΣ Σ é", " \t a b", "word " * 300,
             *(" ".join(["some", "words"] * n) for n in range(40))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, place int")
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in enumerate(texts)}
    pieces = swap_packing.packed(docs, path, window=64).collect()
    assert sorted((p.doc_id, p.piece, p.start) for p in pieces) == [
        (i, k, 64 * k) for i in ids for k in range(-(-len(ids[i]) // 64))]
    filled: dict[int, list] = {}
    for p in pieces:
        part = ids[p.doc_id][p.start : p.start + 64]
        assert p.length == len(part) and p.ids_crc32 == zlib.crc32(part.tobytes())
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in filled.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert len(filled) <= -(-sum(map(len, ids.values())) // 64) + 1
    assert swap_packing.packed(docs.limit(0), path).count() == 0


def test_ranks_number_each_length(spark):
    cut = spark.range(1000).selectExpr("id % 3 AS length", "id AS place", "id AS own")
    ranks: dict = {}
    for r in tokens.ranked_in_length(cut, per_lot=10).collect():
        ranks.setdefault(r.length, []).append(r.rank)
    assert {k: sorted(v) for k, v in ranks.items()} == {0: list(range(334)), 1: list(range(333)), 2: list(range(333))}
