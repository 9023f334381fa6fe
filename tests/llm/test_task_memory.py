"""Test the peak Python memory usage of tasks on synthetic texts."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import STAGES
from gageledger.llm.language_id import _extract_ngram_sets, _Kernel


def test_kernel_is_exact_without_upcasting_all_landmarks_at_once():
    letters = np.random.default_rng(0).integers(
        ord("a"), ord("z") + 1, (250, 1000), np.uint8
    )
    texts = pa.array([row.tobytes().decode() for row in letters])
    text_indices, ngrams = _extract_ngram_sets(texts, 4)
    vocabulary, ngram_indices = np.unique(ngrams, return_inverse=True)
    presence = np.zeros((len(vocabulary), len(texts)), bool)
    presence[ngram_indices, text_indices] = True
    kernel = _Kernel(4, vocabulary, presence)
    tracemalloc.start()
    values = kernel.against_landmarks(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.allclose(
        values[0],
        presence[presence[:, 0]].sum(axis=0) * kernel.scales * kernel.scales[0],
    )
    assert peak_bytes < 50e6


@pytest.mark.parametrize("name", ["language_id", "simhash_dedup", "best_fit_packing"])
def test_stage_limits_arrow_batch_size(spark, tmp_path, name):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    docs = session.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1000) AS text",
        "'xx' AS lang",
        "'web' AS source",
        "5000L AS n_chars",
    )
    dict(STAGES)[name](session, docs.limit(1), str(tmp_path))
    assert (
        max(size for size, in docs.mapInArrow(get_batch_sizes, "size long").collect())
        < 3e6
    )
