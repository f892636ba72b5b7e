"""A quality classifier that is trained by weak supervision, as in Ratner et al., "Data Programming" (2016).

Heuristic labellers vote on every document. Expectation-maximisation infers from their agreements how accurate each
is, and hence how likely each document is to be good. Those soft labels train a linear scorer over hashed features,
which also judges the documents on which the labellers are silent or at odds.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    array_min,
    arrow_udf,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    create_map,
    element_at,
    exists,
    lit,
    max_by,
    row_number,
    struct,
)

from tiffinlake.llm.batches import (
    map_text_batches,
    configure_workers,
    slice_texts_by_bytes,
)
from tiffinlake.llm.corpus import checkpoint_and_cleanup, uniform
from tiffinlake.llm.labellers import (
    ABSTAIN,
    ACCEPT,
    LABELLERS,
    REJECT,
    Labeller,
    Tokens,
)
from tiffinlake.llm.terms import count_pairs, hash_strings

FEATURE_BUCKETS = 1 << 19

# The accuracies assumed before any evidence, and as how many votes that assumption counts.
HEURISTIC_ACCURACY, RATING_ACCURACY = 0.8, 0.98
PRIOR_VOTES = 10
EM_STEPS = 200

TRAINING_STEPS = 80
LEARNING_RATE = 4.0
L1_PENALTY = 0.05

# Training goes through the features this many at a time, so that its working arrays stay small.
TRAINING_SLICE_SIZE = 1 << 16

# The forms of a word mostly share this many first letters, so what is learned of one carries over to the others.
STEM_LETTERS = 5

# How a token is reduced to its shape: "Hello," becomes "Aa,".
SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\pM]+", "a"),
    (r"\p{Lu}{2,}", "AA"),
    (r"\p{Lu}", "A"),
    (r"\pN+", "0"),
)


class Features(NamedTuple):
    """A sparse matrix with a row per text and a column per hash bucket."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


class Scorer(NamedTuple):
    """A logistic regression over hashed features."""

    weights: np.ndarray
    bias: float

    def probabilities(self, features: Features, texts: int) -> np.ndarray:
        """For each of so many texts, the chance that it is good."""
        return _sigmoid(
            self.bias
            + np.bincount(
                features.rows, self.weights[features.buckets] * features.values, texts
            )
        )


@dataclass(frozen=True)
class QualityModel:
    """Per aspect of quality, the estimated accuracy of each labeller and the scorer that they trained."""

    accuracies: dict[str, dict[str, float]]
    scorers: dict[str, Scorer]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        labellers: Mapping[str, Sequence[Labeller]] = LABELLERS,
        ratings: DataFrame | None = None,
        training_docs: int = 10_000,
        training_tokens: int = 2_000_000,
    ) -> QualityModel:
        """Learn from `docs` and the `labellers` of each aspect.

        `ratings` may hold people's verdicts on some documents: a `doc_id` and, named like an aspect, a boolean that
        is true for good. They count as one more labeller, whose accuracy is estimated like the others'. Null and
        contradictory ratings abstain.

        Accuracies are estimated from the votes on all documents. Only the scorers learn from a sample, one per
        aspect and drawn by a hash of the text: at most `training_docs` distinct texts, whose distinct tokens add up
        to at most `training_tokens`. Texts rated good and bad enter it first, in turns, however few of the corpus
        they are. The other texts that have a vote fill the rest.
        """
        ballots = checkpoint_and_cleanup(_build_votes(docs, labellers, ratings))
        accuracies, scorers = {}, {}
        for aspect, voters in labellers.items():
            names = [*(voter.__name__ for voter in voters), "ratings"]
            # There are at most three to the power of the number of labellers of these patterns.
            patterns = ballots.groupBy(aspect).count().orderBy(aspect).toArrow()
            votes = (
                patterns[aspect]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, len(names))
            )
            assumed = np.array([*[HEURISTIC_ACCURACY] * len(voters), RATING_ACCURACY])
            accuracy, prior = estimate_accuracies(
                votes, patterns["count"].to_numpy(), assumed
            )

            sample, votes = _sample_training_data(
                docs, ballots, aspect, training_docs, training_tokens
            )
            votes = votes.reshape(-1, len(names))
            accuracies[aspect] = dict(zip(names, accuracy.tolist()))
            scorers[aspect] = _train_on_executor(
                sample, compute_posterior(votes, accuracy, prior), votes.any(axis=1)
            )
        return cls(accuracies, scorers)

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add an `<aspect>_score` from 0 to 1 per aspect, the lowest of them as `score`, and whether to `keep` it.

        Nothing is shuffled, so this works on streams too. Every row gives one row, whether or not it is repeated or
        has a `doc_id`. A text that is null or blank scores 0, texts of any length are read whole, and a score equal
        to `threshold` keeps. Other columns pass through, unless they are named like the added ones. An empty table
        gives an empty result.
        """
        configure_workers(docs.sparkSession)
        scorers = list(self.scorers.values())

        def score(texts: pa.Array) -> pa.Array:
            scores = [
                row
                for span in slice_texts_by_bytes(texts)
                for row in _score(scorers, Tokens(texts[span]))
            ]
            return pa.array(scores, pa.list_(pa.float64()))

        # Marked so, the function is not run a second time for a filter on its result.
        scores = arrow_udf(score, "array<double>").asNondeterministic()(
            col("text").cast("string")
        )
        by_aspect = {
            f"{aspect}_score": col("score")[place]
            for place, aspect in enumerate(self.scorers)
        }
        verdict = {"score": array_min("score"), "keep": array_min("score") >= threshold}
        return docs.withColumn("score", scores).withColumns(by_aspect | verdict)


def estimate_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    assumed: np.ndarray | float = HEURISTIC_ACCURACY,
) -> tuple[np.ndarray, float]:
    """Each labeller's accuracy and the share of good documents, from how often each row of `votes` occurred."""
    accuracies = np.full(votes.shape[1], assumed)
    prior = 0.5
    for _ in range(EM_STEPS):
        good = compute_posterior(votes, accuracies, prior)
        right = (counts * good) @ (votes == ACCEPT) + (counts * (1 - good)) @ (
            votes == REJECT
        )
        accuracies = (right + assumed * PRIOR_VOTES) / (
            counts @ (votes != ABSTAIN) + PRIOR_VOTES
        )
        prior = (counts @ good + 1) / (counts.sum() + 2)
    return accuracies, prior


def compute_posterior(
    votes: np.ndarray, accuracies: np.ndarray, prior: float
) -> np.ndarray:
    """For each row of `votes`, the chance that the document is good, if the labellers err independently."""
    return _sigmoid(_logit(prior) + votes @ _logit(accuracies))


def extract_hashed_features(tokens: Tokens) -> Features:
    """The root of each word's, stem's and token shape's share of a text, and how much of the text repeats itself."""
    shapes = tokens.distinct
    for pattern, replacement in SHAPE_RULES:
        encoded = shapes.dictionary_encode()
        shapes = pc.replace_substring_regex(
            encoded.dictionary, pattern, replacement
        ).take(encoded.indices)
    echo_bucket, repetition_bucket = _hash_to_buckets(
        pa.array(["echo", "repetition"]), "trait"
    )

    words = _hash_to_buckets(tokens.words, "word")[tokens.codes]
    stems = _hash_to_buckets(
        pc.utf8_slice_codeunits(tokens.words, 0, STEM_LETTERS), "stem"
    )[tokens.codes]
    forms = np.where(
        tokens.echoes, echo_bucket, _hash_to_buckets(shapes, "shape")[tokens.codes]
    )
    rows, buckets, counts = count_pairs(
        np.tile(tokens.rows, 3), np.concatenate([words, stems, forms])
    )
    texts = np.arange(len(tokens.lengths))
    places = np.searchsorted(rows, texts)
    return Features(
        np.insert(rows, places, texts),
        np.insert(buckets, places, repetition_bucket).astype(np.int32),
        np.insert(
            np.sqrt(counts / tokens.lengths[rows]), places, tokens.repetition
        ).astype(np.float32),
    )


def train_scorer(
    features: Features, targets: np.ndarray, covered: np.ndarray
) -> Scorer:
    """Fit a scorer to the soft `targets` of the `covered` texts, by Adam with an L1 penalty."""
    is_used = np.zeros(FEATURE_BUCKETS, dtype=bool)
    is_used[features.buckets] = True
    used = np.flatnonzero(is_used)
    columns = np.cumsum(is_used, dtype=np.int32) - 1
    cuts = range(TRAINING_SLICE_SIZE, len(features.rows), TRAINING_SLICE_SIZE)
    slices = list(
        zip(
            *(
                np.split(part, cuts)
                for part in features._replace(buckets=columns[features.buckets])
            )
        )
    )
    bias = _logit((targets @ covered + 1) / (covered.sum() + 2))
    weights, momentum, scale = np.zeros((3, len(used)))
    for step in range(1, TRAINING_STEPS + 1):
        logits = np.zeros(len(targets))
        gradient = np.zeros(len(used))
        for rows, places, values in slices:
            np.add.at(logits, rows, weights[places] * values)
        errors = (_sigmoid(bias + logits) - targets) * covered
        for rows, places, values in slices:
            np.add.at(gradient, places, errors[rows] * values)
        momentum = 0.8 * momentum + 0.2 * gradient
        scale = 0.95 * scale + 0.05 * gradient**2
        rates = LEARNING_RATE / (np.sqrt(scale / (1 - 0.95**step)) + 0.1)
        weights -= rates * momentum
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rates * L1_PENALTY, 0)
    dense = np.zeros(FEATURE_BUCKETS, dtype=np.float32)
    dense[used] = weights
    return Scorer(dense, float(bias))


def _build_votes(
    docs: DataFrame,
    labellers: Mapping[str, Sequence[Labeller]],
    ratings: DataFrame | None,
) -> DataFrame:
    """Per document: its random `draw`, its `distinct_tokens`, and per aspect an array of votes, the rating last."""
    drawn = docs.select("doc_id", uniform("text").alias("draw"), "text")
    aspects = ", ".join(f"{aspect} array<int>" for aspect in labellers)
    schema = f"doc_id bigint, draw double, distinct_tokens bigint, {aspects}"
    ballots = map_text_batches(drawn, partial(_vote, labellers), schema)
    rated = [
        aspect
        for aspect in labellers
        if ratings is not None and aspect in ratings.columns
    ]
    if rated:
        verdicts = [
            bool_and(name).cast("int") + bool_or(name).cast("int") - 1 for name in rated
        ]
        ballots = ballots.join(
            ratings.groupBy("doc_id").agg(array(*verdicts).alias("rating")),
            "doc_id",
            "left",
        )
    given = {
        aspect: coalesce(col("rating")[place], lit(ABSTAIN))
        for place, aspect in enumerate(rated)
    }
    votes = [
        array_append(aspect, given.get(aspect, lit(ABSTAIN))).alias(aspect)
        for aspect in labellers
    ]
    return ballots.select("draw", "distinct_tokens", *votes)


def _sample_training_data(
    docs: DataFrame, ballots: DataFrame, aspect: str, max_docs: int, max_tokens: int
) -> tuple[DataFrame, np.ndarray]:
    """The `draw`, `buckets` and `values` of the texts that teach an `aspect`, and their votes in the order of `draw`.

    Texts are picked as they are read.
    """
    rating = element_at(aspect, -1)
    voted = ballots.filter(exists(aspect, lambda vote: vote != ABSTAIN))
    sizes = dict(voted.groupBy(rating).agg(approx_count_distinct("draw")).collect())
    peers = create_map(
        *(
            lit(value)
            for vote in (REJECT, ABSTAIN, ACCEPT)
            for value in (vote, sizes.get(vote, 0))
        )
    )
    # Draws are uniform, so of each rating only about twice the wanted number need to be sorted.
    low = voted.filter(col("draw") * peers[rating] < 2 * max_docs)
    # Equal texts get equal votes but for the rating, and a rated copy speaks for all.
    votes = max_by(aspect, struct(F.abs(rating), aspect)).alias(aspect)
    texts = low.groupBy("draw").agg(F.max("distinct_tokens").alias("size"), votes)
    texts = texts.withColumn(
        "turn", row_number().over(Window.partitionBy(rating).orderBy("draw"))
    )
    lowest = texts.orderBy(rating == ABSTAIN, "turn", "draw").limit(max_docs).toArrow()
    lowest = lowest[
        : np.searchsorted(
            np.cumsum(lowest["size"].to_numpy()), max_tokens, side="right"
        )
    ].sort_by("draw")

    draws = docs.sparkSession.createDataFrame(
        pa.table({"draw": lowest["draw"].to_numpy()})
    )
    chosen = docs.select(uniform("text").alias("draw"), "text").join(
        broadcast(draws), "draw", "left_semi"
    )
    schema = "draw double, buckets array<int>, values array<float>"
    described = map_text_batches(chosen.dropDuplicates(["draw"]), _describe, schema)
    return described, lowest[aspect].combine_chunks().flatten().to_numpy()


def _train_on_executor(
    sample: DataFrame, targets: np.ndarray, covered: np.ndarray
) -> Scorer:
    """Train on the bounded `sample` in an executor, so that only the weights are collected and not its features."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.Table.from_batches(batches)
        rows = np.repeat(
            np.arange(len(texts), dtype=np.int32),
            pc.list_value_length(texts["buckets"]).to_numpy(),
        )
        buckets, values = (
            pc.list_flatten(texts[name]).to_numpy() for name in ("buckets", "values")
        )
        weights, bias = train_scorer(Features(rows, buckets, values), targets, covered)
        yield pa.record_batch({"weights": [weights.tobytes()], "bias": [bias]})

    if not len(targets):
        return Scorer(np.zeros(FEATURE_BUCKETS, dtype=np.float32), 0.0)
    ordered = sample.repartition(1).sortWithinPartitions("draw")
    [trained] = ordered.mapInArrow(train, "weights binary, bias double").collect()
    return Scorer(np.frombuffer(trained.weights, np.float32), trained.bias)


def _vote(labellers: Mapping[str, Sequence[Labeller]], batch: pa.RecordBatch) -> dict:
    tokens = Tokens(batch["text"])
    votes = {
        name: np.column_stack([vote(tokens) for vote in voters]).tolist()
        for name, voters in labellers.items()
    }
    distinct_tokens = np.bincount(
        count_pairs(tokens.rows, tokens.codes)[0], minlength=len(batch)
    )
    return {
        "doc_id": batch["doc_id"],
        "draw": batch["draw"],
        "distinct_tokens": distinct_tokens,
        **votes,
    }


def _describe(batch: pa.RecordBatch) -> dict:
    rows, buckets, values = extract_hashed_features(Tokens(batch["text"]))
    as_lists = partial(
        pa.ListArray.from_arrays, np.searchsorted(rows, np.arange(len(batch) + 1))
    )
    return {
        "draw": batch["draw"],
        "buckets": as_lists(buckets),
        "values": as_lists(values),
    }


def _score(scorers: list[Scorer], tokens: Tokens) -> np.ndarray:
    features = extract_hashed_features(tokens)
    scores = np.column_stack(
        [scorer.probabilities(features, len(tokens.lengths)) for scorer in scorers]
    )
    return scores * (tokens.lengths > 0)[:, None]


def _hash_to_buckets(strings: pa.Array, kind: str) -> np.ndarray:
    encoded = strings.dictionary_encode()
    buckets = (
        hash_strings(pc.binary_join_element_wise(kind, encoded.dictionary, " "))
        % FEATURE_BUCKETS
    )
    return buckets.astype(np.int64)[encoded.indices.to_numpy()]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logit(chances: np.ndarray | float) -> np.ndarray:
    return np.log(chances / (1 - chances))
