"""Groups of near copies in the similarity join: exact links without a candidate for every pair."""

from __future__ import annotations

import random

import pytest

from stagecraft.llm import jaccard_join

WORDS = [f"w{i}" for i in range(5000)]


def near_copies(source: random.Random, copies: int, changes: tuple[int, ...]) -> list[str]:
    """Made-up texts: one of 120 words, and copies of it with some words changed."""
    original = source.choices(WORDS, k=120)
    texts = [" ".join(original)]
    for _ in range(copies):
        words = list(original)
        for place in source.sample(range(120), source.choice(changes)):
            words[place] = f"new{source.random()}"
        texts.append(" ".join(words))
    return texts


def brute_force(texts: list[str]) -> dict[int, int]:
    sets = [{tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)} for text in texts]
    name = list(range(len(texts)))

    def root(i: int) -> int:
        while name[i] != i:
            i = name[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                high, low = sorted((root(i), root(j)), reverse=True)
                name[high] = low
    return {i: root(i) for i in range(len(texts))}


def joined(spark, texts: list[str], folder: str) -> tuple[dict[int, int], int]:
    """Components, and the candidate pairs that were looked at."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found = {row.doc_id: row.component_id for row in jaccard_join.similar_components(docs, folder).collect()}
    rounds = range(jaccard_join.STAR_ROUNDS + 1)
    return found, sum(spark.read.parquet(f"{folder}/pairs-{i}").count() for i in rounds)


def test_candidates_grow_with_the_group_not_with_its_square(spark, scratch):
    source = random.Random(8)
    texts = near_copies(source, 400, (1, 2, 3, 4, 5, 9))
    half, pairs_of_half = joined(spark, texts[:201], f"{scratch}/half")
    whole, pairs = joined(spark, texts, f"{scratch}/whole")
    assert half == brute_force(texts[:201])
    assert whole == brute_force(texts)
    assert pairs < 2.5 * pairs_of_half and pairs < 2 * len(texts)


@pytest.mark.parametrize("changes", [(2,), (1, 2)])
def test_copies_whose_original_is_absent_keep_their_links(spark, scratch, changes):
    texts = near_copies(random.Random(9), 60, changes)[1:]
    found, _ = joined(spark, texts, f"{scratch}/join")
    assert found == brute_force(texts)


def test_one_document_of_each_group_stays(spark, scratch):
    texts = near_copies(random.Random(10), 5, (1,)) + ["something else altogether, of six words", None, ""]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] + [(0, texts[0], "x")], "doc_id long, text string, node string")
    left = jaccard_join.drop_near_duplicates(docs, f"{scratch}/join")
    assert left.columns == docs.columns
    assert sorted(row.doc_id for row in left.collect()) == [0, 0, 6, 7, 8]
