"""Every job on a corpus without rows ends with an empty result."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from stagecraft.llm import packing, piece_sampling, quality_classifier, suffix_tree, token_store, toxicity, vector_search, warc

JOBS = [
    packing.packed_pieces, piece_sampling.segmented_documents, quality_classifier.quality_scores, suffix_tree.model_scores,
    token_store.stored_documents, toxicity.toxicity_scores, vector_search.nearest_embeddings, warc.archived_pages,
]


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "embeddings"):
        table = spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{name}.parquet"))
        table.limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_rows_give_no_rows(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []
