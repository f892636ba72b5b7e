"""Tests for the memory overhead of training a quality scorer."""

import tracemalloc

import numpy as np

from tiffinlake.llm.quality import Features, train_scorer


def test_peak_training_memory_is_below_feature_size():
    row_indices = np.repeat(np.arange(2000), 1000)
    buckets = (np.arange(len(row_indices)) % 1000 + row_indices % 2 * 1000).astype(
        np.int32
    )
    features = Features(
        row_indices, buckets, np.full(len(row_indices), 0.03, np.float32)
    )
    targets = np.arange(2000) % 2.0
    tracemalloc.start()
    try:
        scorer = train_scorer(features, targets, np.ones(2000, dtype=bool))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < sum(array.nbytes for array in features)
    assert scorer.probabilities(features, 2000).round().tolist() == targets.tolist()
