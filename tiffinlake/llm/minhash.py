"""Word shingling and MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiffinlake.llm.terms import hash_strings, split_on_whitespace

SIGNATURE_SIZE = 128

# Multiplying by an odd number permutes the 32-bit integers.
PERMUTATIONS = (
    hash_strings(
        pa.array([f"permutation {index}" for index in range(SIGNATURE_SIZE)])
    ).astype("u4")
    | 1
)

# The 64-bit golden ratio constant, a standard multiplier for hash mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SHINGLES_PER_STEP = 2048


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct 64-bit hashes of `shingle_words` consecutive words, after ASCII lowercasing.

    A text with fewer words yields a single shingle of all its words. A text that is null or has no words yields none.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    # Pad after each text so that shingles never span two texts and short texts still fill one shingle.
    padding = shingle_words - 1
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * padding, dtype=np.uint64)
    padded[np.arange(len(words.codes)) + words.rows * padding] = hash_strings(
        words.distinct
    )[words.codes]
    hashes = np.zeros(len(padded) - padding, dtype=np.uint64)
    for offset in range(shingle_words):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)

    word_counts = np.bincount(words.rows, minlength=len(texts))
    starts = np.cumsum(word_counts + padding) - word_counts - padding
    stops = starts + np.maximum(word_counts - padding, word_counts > 0)
    return [
        _deduplicate_sorted(hashes[start:stop]) for start, stop in zip(starts, stops)
    ]


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the set's minimum under each permutation. The match rate of two signatures estimates Jaccard similarity."""
    signature = np.full(SIGNATURE_SIZE, np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(shingles), SHINGLES_PER_STEP):
        chunk = shingles[start : start + SHINGLES_PER_STEP].astype(np.uint32)
        np.minimum(
            signature, np.multiply.outer(PERMUTATIONS, chunk).min(axis=1), out=signature
        )
    return signature


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
