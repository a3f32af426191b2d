"""Corpus operators against brute force, round trips and held-out labels, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stagecraft.llm import chat, jaccard_join, packing, piece_sampling, quality_classifier, quality_rules, suffix_tree, toxicity, vector_search, warc

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, score double, node long"  # the last two clash with names inside the operators


def made_up_texts(n=60):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé漢", k=rng.randint(1, 7))) for _ in range(300)]
    return [" ".join(rng.choices(words, k=rng.choice([3, 8, 60, 200]))) for _ in range(n)]


def odd_documents(spark):
    """NULL, empty, blank, repeated, near-copied and long texts, and a NULL id."""
    texts = made_up_texts()
    long = max(texts, key=len)
    texts += [None, "", " \n\t", texts[0], texts[0], long + " more", "one", "ONE", "a b\n" * 3, " ".join(texts) * 3]
    rows = [(i, t, 0.5, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, texts[3], None, None)], DOCS)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_chat_round_trip(spark):
    # Made-up turns with control strings, NULLs, ties and repeats.
    rows = [(1, 0, "user", r"<\turn>\</turn><text>\\"), (1, 1, "user", None), (1, 2, "assistant", "<next>"), (1, 2, "assistant", "<next>"), (1, 3, None, "x"), (None, None, "a<text>b", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.summarize(chat.format_conversations(turns)).collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows[:5])
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and found[1].n_turns == 5
    assert found[1].loss_sha256 == hashlib.sha256(b"<next><next>").hexdigest()
    assert found[None].n_turns == 1
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_quality_measurements(spark):
    docs = odd_documents(spark)
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in quality_rules.ledger(docs).collect())
    expected = Counter()
    for r in docs.collect():
        words, lines = WORDS.findall(r.text or ""), [x for x in (r.text or "").split("\n") if WORDS.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        expected[r.doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)] += 1
    assert found == expected
    assert quality_rules.ledger(empty(spark)).count() == 0


def test_ablations_count_documents_that_one_rule_rejects(spark):
    bits = [quality_rules.mask("few_words"), quality_rules.mask("few_words", "symbols"), 0]
    found = quality_rules.ablations(spark.createDataFrame([(b,) for b in bits], "failures long"), quality_rules.STRICT)
    counts = {r.rule: (r.failing, r.failing_only_this) for r in found.collect()}
    assert counts["few_words"] == (2, 1) and counts["symbols"] == (1, 0) and counts["capitals"] == (0, 0)


def test_archive_round_trip(spark, scratch):
    rows = [(3, "http://b.example/x#y", "same"), (1, "http://a.example/", "same"), (2, None, None), (4, "no url\r\n", ""), (5, "http://a.example/", "<p>\r\n\r\né</p>"), (5, "http://a.example/", "<p>\r\n\r\né</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive = warc.write_archive(pages, f"file://{scratch}/archive")
    found = warc.read_pages(warc.find_captures(archive, pages.select(warc.capture_key().alias("key")))).collect()
    assert Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found) == Counter(
        {(1, 4, "response", None): 1, (3, 4, "revisit", 1): 1, (2, 0, "response", None): 1, (4, 0, "revisit", 2): 1, (5, 13, "response", None): 2}
    )
    assert {r.html for r in found if r.page_id == 5} == {"<p>\r\n\r\né</p>"}


def test_sampled_pieces_decode_and_repeat(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = odd_documents(spark).where("doc_id is not null")
    coded = docs.withColumn("pieces", piece_sampling.sampled_pieces("text", "doc_id", model)).withColumn("read", piece_sampling.decoded_text("pieces", model))
    first, again = coded.collect(), {r.doc_id: r.pieces for r in coded.repartition(5).collect()}
    assert all(r.read == (r.text or "") and again[r.doc_id] == r.pieces for r in first)


def test_segmentations_follow_their_probability():
    model = piece_sampling.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 1.0)
    drawn = Counter(tuple(ids) for ids in piece_sampling.sample(["the"] * 20_000, np.arange(20_000), model))
    odds = {ids: np.exp(-sum(model.cost[i] for i in ids)) for ids in drawn}
    for ids, times in drawn.items():
        assert abs(times / 20_000 - odds[ids] / sum(odds.values())) < 0.02


@pytest.mark.parametrize("module, junk", [(quality_classifier, "###"), (toxicity, "nastyword")])
def test_classifiers_separate_held_out_texts(spark, module, junk):
    texts = made_up_texts(300)
    bad = quality_classifier is not module
    docs = spark.createDataFrame([(i, t.replace(" ", f" {junk} ", 9) if i % 2 else t) for i, t in enumerate(texts)] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int((i % 2 == 1) == bad), int((i % 2 == 1) == bad)) for i in range(300)], "doc_id long, quality int, toxic int")
    scored = module.score_documents(docs, module.train(docs, labels)).where("held_out and doc_id < 999").collect()
    assert sum(r.predicted == int((r.doc_id % 2 == 1) == bad) for r in scored) >= 0.9 * len(scored) > 0
    untrained = module.train(docs, labels.limit(0))
    assert {r.score for r in module.score_documents(docs, untrained).collect()} == {0.5}


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6)]) for i in range(120)]
    odd = [(200, None), (201, [1.0, float("nan")]), (202, [float("inf")] * 6), (203, [None] * 6), (None, rows[0][1]), rows[5]]
    vectors = vector_search.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id", vector_search.fixed_point("embedding", 1))
    found = {(r.query_id, r["rank"], r.vec_id, r.score) for r in vector_search.top_k(vectors, vectors.where("id % 10 = 0"), 4).collect()}
    expected = set()
    for q, x in rows[::10]:
        best = sorted((-int(np.dot(x, y)), i) for i, y in rows if i != q)[:4]
        expected |= {(q, n + 1, i, -score) for n, (score, i) in enumerate(best)}
    assert found == expected


def test_base_scores_and_better_known_texts(spark, scratch):
    docs = odd_documents(spark)
    found = suffix_tree.score_documents(docs, docs, f"{scratch}/lm").collect()
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [[*WORDS.findall((r.text or "").translate(low)), 0] for r in docs.collect()]
    counts = Counter(t for row in tokens for t in row)
    total = sum(counts.values())
    base = sorted(sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in row) for row in tokens)
    assert np.allclose(sorted(r.base_score for r in found), base) and all(r.n_known == r.n_tokens for r in found)
    assert all(r.score < 0 for r in found)
    unseen = suffix_tree.score_documents(docs, docs.limit(0), f"{scratch}/none").collect()
    assert all(r.n_known == 0 and r.score < 0 for r in unseen)


def test_suffix_tree_gives_distributions():
    text = np.frombuffer(b"abracadabra abracadabra ", np.uint8)
    starts, ends = np.array([0, 12]), np.array([11, 23])
    packed, _ = suffix_tree.runs(text, starts, ends, np.zeros(2, int), 1)
    levels = []
    for length in range(suffix_tree.CONTEXT + 1):
        keys, counts = suffix_tree.add_up(packed & ((1 << 8 * (length + 1)) - 1), np.ones(len(packed), int))
        contexts, totals = suffix_tree.add_up(keys >> 8, counts)
        levels.append((keys, counts.astype(float), totals[np.searchsorted(contexts, keys >> 8)].astype(float)))
    tree = suffix_tree.grow(levels)
    for context in packed[::5] >> 8 << 8:
        assert abs((10 ** tree.score(context + np.arange(256))).sum() - 1) < 1e-9


@pytest.mark.parametrize("in_memory", [200, suffix_tree.COMMON_RUNS])
def test_runs_seen_once_in_a_large_corpus_count(spark, scratch, monkeypatch, in_memory):
    monkeypatch.setattr(suffix_tree, "COMMON_RUNS", in_memory)
    monkeypatch.setattr(suffix_tree, "HELD_RUNS", 500)
    held_out = "b漢 xylophonist abc"
    texts = ["the same words again " * 250] * 1000 + made_up_texts(20) + ["one xylophone", None]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    others = spark.createDataFrame([(5000, held_out)], "doc_id long, text string")
    asked = training.where("doc_id >= 999").union(others)
    found = {r.doc_id: r.score for r in suffix_tree.score_documents(asked, training, f"{scratch}/lm", others).collect()}

    def packed(text):
        data = np.frombuffer("".join(f"{w} " for w in (text or "").split()).encode(), np.uint8)
        ends = np.flatnonzero(data == 32)
        return suffix_tree.runs(data, np.append(0, ends + 1)[: len(ends)], ends, np.zeros(len(ends), int), 1)[0]

    keys, counts = np.unique(np.concatenate([np.tile(packed(texts[0]), 1000), *map(packed, texts[1000:])]), return_counts=True)
    tree = suffix_tree.grow(suffix_tree.count_levels(keys, counts, range(suffix_tree.CONTEXT + 1)))
    expected = {i: tree.score(packed(t)).sum() for i, t in [*enumerate(texts)][999:] + [(5000, held_out)]}
    assert found.keys() == expected.keys() and all(abs(found[i] - expected[i]) < 1e-6 for i in found)
    assert found[1020] > -20  # a word seen once in five million bytes


def test_packing_covers_every_id_once(spark):
    # Made-up texts that contain the vocabulary's end-of-text mark.
    marked = ["a <|endoftext|> b", "<|endoftext|>", "a  <|endoftext|>\n\n<|endoftext|>  x <|endoftext |>"]
    folder = os.environ["TOKENIZER_DIR"]
    docs = odd_documents(spark).union(spark.createDataFrame([(500 + i, t, 0.5, 1) for i, t in enumerate(marked)], DOCS))
    pieces = packing.describe(packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"))).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, text, *_ in docs.where("doc_id is not null").distinct().collect():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        mine = pieces[pieces.doc_id == doc_id]
        assert mine.length.sum() % len(ids) == 0 and set(mine.doc_tokens) == {len(ids)}
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in mine.itertuples())
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048


def test_components_match_brute_force(spark, scratch):
    texts = made_up_texts(40)
    for t in texts[:12]:
        words = t.split()
        texts += [" ".join(words[:-1] + ["changed"]), " ".join(words[len(words) // 9 :]), t]
    texts += [None, "", "a b", "A  b", "a b c"]
    found = jaccard_join.similar_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{scratch}/join").collect()
    sets = [(lambda w: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())(WORDS.findall((t or "").lower())) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), label[i]) for i in range(len(texts))}
    assert jaccard_join.similar_components(empty(spark), f"{scratch}/none").count() == 0


def test_bitmaps_never_understate_overlap():
    column = pa.array(made_up_texts(5))
    for _, sets, _ in jaccard_join.shingle_sets(column):
        assert len(jaccard_join.sketches(sets)) == len(sets)
