"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa".split()
STOP_WORDS = "the of and to in a is that".split()

# Column names used by the operators themselves, plus one that requires quoting.
CLASHING_COLUMNS = (
    "size key range shard slot term label score keep prose_score n_lines removed_lines line hashes contaminated "
    "containment benchmark_items component digest prompt pieces kept count draw a.b"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words, varied enough that even short n-grams are unlikely to repeat."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, num_sentences: int = 8) -> str:
    """Generate prose-like sentences with capitalization, stop words and periods."""

    def generate_sentence() -> str:
        tokens = [
            rng.choice(STOP_WORDS) if rng.random() < 0.35 else word
            for word in words(rng, 12)
        ]
        return " ".join(tokens).capitalize() + "."

    return " ".join(generate_sentence() for _ in range(num_sentences))


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Return a near-duplicate of `text` with `count` words replaced at random."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), count):
        tokens[index] = words(rng, 1)[0]
    return " ".join(tokens)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with those an operator creates."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def brute_force_components(
    nodes: Iterable[Hashable], is_linked: Callable[..., bool]
) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    roots = {node: node for node in nodes}
    for left, right in combinations(list(roots), 2):
        if roots[left] != roots[right] and is_linked(left, right):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots
