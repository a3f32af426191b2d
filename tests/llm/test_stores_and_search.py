"""Token files, whitening and lexical search against plain versions on small made-up rows."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from stagecraft.llm import lexical_search, piece_sampling, token_store, whitening
from pyspark.sql import functions as F

# Made up for these tests: marks of tokenizers, odd white space, letters that fold or combine.
TEXTS = [
    "The quick brown fox, it's 42 and WE'RE done.",
    "",
    None,
    "a<|endoftext|>b <|startoftext|> c",
    "line\none\r\n\ttabs \x0b\x0c and no-break space \x1c\x85",
    "étude étude ΟΔΟΣ İstanbul nächste ́alone",
    "你好世界 \U0001f600\U0001f600 x\x00y",
    "word " * 3000,
    "The quick brown fox, it's 42 and WE'RE done.",
]


def word_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_hold_the_tokenizer_ids_of_whole_texts(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_store, "FILE_BYTES", 200)
    rows = [(9 - i if i < 8 else None, text, "x") for i, text in enumerate(TEXTS)] + [(5, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    token_store.write_store(docs, scratch + "/store", word_file())
    found = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_store.read_store(spark, scratch + "/store").collect()]
    tokenizer = Tokenizer.from_file(word_file())
    encode = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert sorted((repr(i), ids) for i, _, ids in found) == sorted((repr(i), encode(text)) for i, text, _ in rows)
    found.sort(key=lambda row: row[1])
    assert [row[0] for row in found] == [2, 3, 4, 5, 5, 6, 7, 8, 9, None]
    assert [row[1] for row in found] == [sum(len(ids) for _, _, ids in found[:i]) for i in range(len(found))]


def test_single_documents_are_found_in_token_files(spark, scratch):
    docs = spark.createDataFrame([(i * 3, f"document {i}") for i in range(50)], "doc_id long, text string").coalesce(1)
    token_store.write_store(docs, scratch + "/store", word_file())
    dictionary = bytes(spark.read.parquet(scratch + "/store/dictionary").first()[0])
    tokenizer = Tokenizer.from_file(word_file())
    wanted = tokenizer.encode("document 7", add_special_tokens=False).ids + [1]
    readers = [token_store.Reader(row.file, dictionary) for row in spark.read.parquet(scratch + "/store/files").collect()]
    assert [ids.tolist() for reader in readers for ids in reader.find(21)] == [wanted]
    assert [ids for reader in readers for ids in reader.find(22)] == []
    with pytest.raises(ValueError, match="another dictionary"):
        token_store.Reader(spark.read.parquet(scratch + "/store/files").first().file, b"other")


def test_an_empty_table_makes_an_empty_store(spark, scratch):
    token_store.write_store(spark.createDataFrame([], "doc_id long, text string"), scratch + "/store", word_file())
    assert token_store.read_store(spark, scratch + "/store").collect() == []


def plain_whitening(x: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    centred = x - x.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-variances)[:components]
    return centred @ (axes[:, order] / np.sqrt(variances[order])), variances[order] / variances.sum()


@pytest.mark.parametrize("block_rows, task_blocks", [(1024, 16), (4, 1), (7, 2)])
def test_whitening_equals_the_plain_formula(spark, scratch, monkeypatch, block_rows, task_blocks):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", task_blocks)
    random = np.random.default_rng(3)
    x = (random.normal(size=(60, 5)) * [1, 5, 2, 9, 3] * 100 + 5000).astype(int)
    x[-1] = x[0]
    rows = [(i if i < 59 else 0, row.tolist(), 1.0) for i, row in enumerate(x)] + [(77, None, 1.0), (78, [1, 2], 1.0), (79, [], 1.0)]
    vectors = spark.createDataFrame(rows, "id long, x array<long>, whitened double")
    found = whitening.whiten(vectors, scratch + "/w", components=3).collect()
    assert len(found) == 180 and {r.n for r in found} == {60}
    wanted, explained = plain_whitening(x.astype(float), 3)
    for component in (1, 2, 3):
        mine = {r.id: r for r in found if r.component == component}
        values = np.array([mine[i].whitened for i in range(59)])
        sign = np.sign(values[1] * wanted[1, component - 1])
        assert np.allclose(values * sign, wanted[:59, component - 1], atol=1e-9)
        assert math.isclose(mine[0].explained, explained[component - 1], rel_tol=1e-9)
        assert mine[0].identity_error < 1e-9
        for i in range(59):
            assert mine[i].deviation == sum((60 * int(v) - int(s)) ** 2 for v, s in zip(x[i], x.sum(0)))


def test_whitening_without_variance_or_rows_is_empty(spark, scratch):
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "id long, x array<long>")
    assert whitening.whiten(same, scratch + "/same").collect() == []
    assert whitening.whiten(same.limit(0), scratch + "/none").collect() == []


def test_deviations_beyond_a_long_are_null(spark):
    far = spark.createDataFrame([([10**6, 0],)], "x array<long>")
    assert far.select(whitening.deviation("x", 10**4, [0, 0])).first()[0] is None
    assert far.select(whitening.deviation("x", 3, [5, 1])).first()[0] == (3 * 10**6 - 5) ** 2 + 1


def test_unusable_components_leave_a_vector_out(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan"), 1.0],), ([float("-inf"), 1.0],), (None,)]
    vectors = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in vectors.select(whitening.fixed_point(F.col("v"), 1024, 100)).collect()] == [[612, 98], None, None, None, None]


def plain_search(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]

    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, found, sum(found.values())) for doc_id, found in counted if found]
    n_docs, length = len(counted), sum(n for _, _, n in counted)
    holding = Counter(term for _, found, _ in counted for term in found)
    result = set()
    for item, text in queries:
        scores = []
        for doc_id, found, n in counted:
            m = 25 + 75 * n * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 8 * m))
                for t in terms(text) if t in found
            )
            if score > 0:
                scores.append((-score, doc_id))
        result |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return result


@pytest.mark.parametrize("block_bytes, chunk, parts", [(64 << 20, 512, 1), (2000, 3, 4)])
def test_search_equals_scoring_every_document(spark, scratch, monkeypatch, block_bytes, chunk, parts):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "CHUNK", chunk)
    monkeypatch.setattr(lexical_search.tx.slices, "__defaults__", (1000,))
    monkeypatch.setattr(lexical_search, "QUERIES", 12 // parts)
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(80)] + ["Étude", "naïve"]
    odds = 1 / np.arange(1, len(words) + 1)
    made = [" ".join(random.choice(words, random.integers(1, 60), p=odds / odds.sum())) for _ in range(300)]
    docs = [(i, text) for i, text in enumerate(made)] + [(300 + i, made[i]) for i in range(40)] + [(900, None), (901, "--- !"), (902, "W3 w3-W5_w7")]
    queries = [(i, " ".join(random.choice(words, 8))) for i in range(9)] + [(9, "w0 w0 w1"), (10, None), (11, "unheard of")]
    frame = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([(*row, "x") for row in queries], "item_id int, text string, rank string")
    found = lexical_search.best_documents(frame, asked, scratch + "/index", k=4).collect()
    assert {tuple(row) for row in found} == plain_search(docs, queries, 4)
    assert len(found) == len(set(found))


def test_search_without_documents_or_queries_is_empty(spark, scratch):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert lexical_search.best_documents(docs.limit(0), asked, scratch + "/a").collect() == []
    assert lexical_search.best_documents(docs, asked.limit(0), scratch + "/b").collect() == []
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert lexical_search.best_documents(blank, asked, scratch + "/c").collect() == []


def test_sampled_pieces_keep_null_characters(spark):
    texts = ["\x00 ", "\x00 \x00\x00", "a\x00b a\x00c a", "\x00"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = docs.withColumn("pieces", piece_sampling.sampled_pieces("text", "doc_id", model))
    assert [r[0] for r in coded.orderBy("doc_id").select(piece_sampling.decoded_text("pieces", model)).collect()] == texts
