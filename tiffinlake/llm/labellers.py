"""Heuristic labelling functions for weak supervision. Each is noisy or may abstain; the quality model weights them."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiffinlake.llm.terms import count_pairs, split_on_whitespace

ACCEPT, ABSTAIN, REJECT = 1, 0, -1

# The most common function words of each language.
FUNCTION_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "en": "a and are as at be by for from in is it of on that the this to was with".split(),
    "es": "al con de del el en la las lo los no para por que se su un una y".split(),
    "fr": "au dans de des du en est et la le les par pas pour que qui sur un une".split(),
}

# Common English insults.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass idiot idiots imbecile jerk loser losers moron morons "
    "pathetic scum scumbag stupid trash worthless"
).split()

# Shorter texts can lack function words, sentence boundaries or lexical diversity by chance.
MIN_EVIDENCE_TOKENS = 30


class Tokens:
    """A batch of whitespace-tokenized texts, with statistics shared by labellers and feature extraction."""

    def __init__(self, texts: pa.Array) -> None:
        terms = split_on_whitespace(texts)
        self.distinct = terms.distinct
        self.codes = terms.codes
        self.rows = terms.rows
        self.lengths = np.bincount(self.rows, minlength=len(texts))

    @cached_property
    def words(self) -> pa.Array:
        """The distinct tokens, lowercased and stripped of surrounding punctuation."""
        return pc.utf8_trim(pc.utf8_lower(self.distinct), ".,;:!?\"'()«»“”„¿¡")

    @cached_property
    def echoes(self) -> np.ndarray:
        """A mask of the token occurrences that repeat the previous token."""
        return self.following(self.codes[:-1] == self.codes[1:])

    @cached_property
    def repetition(self) -> np.ndarray:
        """The number of repeated trigrams in each text, as a fraction of its token count."""
        in_same_text = self.rows[:-2] == self.rows[2:]
        codes = self.codes.astype(np.int64)
        trigram_hashes = (codes[:-2] * 1_000_003 + codes[1:-1]) * 998_244_353 + codes[
            2:
        ] & 0xFFFFFFFF
        rows, _, counts = count_pairs(
            self.rows[2:][in_same_text], trigram_hashes[in_same_text]
        )
        return np.bincount(rows, counts - 1, len(self.lengths)) / np.maximum(
            self.lengths, 1
        )

    def matching(self, pattern: str) -> np.ndarray:
        """Return a mask of the token occurrences that match the regex `pattern`."""
        return pc.match_substring_regex(self.distinct, pattern).to_numpy(
            zero_copy_only=False
        )[self.codes]

    def among(self, words: list[str]) -> np.ndarray:
        """Return a mask of the token occurrences whose normalized form is in `words`."""
        return pc.is_in(self.words, pa.array(words)).to_numpy(zero_copy_only=False)[
            self.codes
        ]

    def following(self, bigram_mask: np.ndarray) -> np.ndarray:
        """Convert a bigram mask to a mask on each bigram's second token. A text's first token is always False."""
        mask = np.zeros(len(self.codes), dtype=bool)
        mask[1:] = bigram_mask & (self.rows[:-1] == self.rows[1:])
        return mask

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Return the number of tokens selected by `mask` in each text."""
        return np.bincount(self.rows[mask], minlength=len(self.lengths))

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of tokens selected by `mask` in each text."""
        return self.count(mask) / np.maximum(self.lengths, 1)


Labeller = Callable[[Tokens], np.ndarray]


def vote(
    accept: np.ndarray | bool = False, reject: np.ndarray | bool = False
) -> np.ndarray:
    """Return one vote per text, abstaining where neither condition holds. `reject` takes precedence."""
    return np.where(reject, REJECT, np.where(accept, ACCEPT, ABSTAIN))


def function_words(tokens: Tokens) -> np.ndarray:
    """Vote on the frequency and variety of function words, both of which indicate prose."""
    mask = tokens.among(
        [word for words in FUNCTION_WORDS.values() for word in words]
    ) & tokens.matching(r"^\pL+$")
    rows, _, _ = count_pairs(tokens.rows[mask], tokens.codes[mask])
    n_distinct = np.bincount(rows, minlength=len(tokens.lengths))
    ratio = tokens.share(mask & ~tokens.echoes)
    return vote(
        accept=(ratio >= 0.12) & (n_distinct >= 2),
        reject=(ratio < 0.04) & (tokens.lengths >= MIN_EVIDENCE_TOKENS),
    )


def sentences(tokens: Tokens) -> np.ndarray:
    """Vote on the frequency of sentence boundaries: terminal punctuation followed by a capitalized word."""
    is_end = tokens.matching(r"\pL[.!?][\"')»”]?$")
    is_start = tokens.matching(r"^[\"'(«“„¿¡]?\p{Lu}")
    ratio = tokens.share(tokens.following(is_end[:-1] & is_start[1:]) & ~tokens.echoes)
    return vote(
        accept=ratio >= 0.025,
        reject=(ratio < 0.012) & (tokens.lengths >= 2 * MIN_EVIDENCE_TOKENS),
    )


def plain_words(tokens: Tokens) -> np.ndarray:
    """Vote on the fraction of tokens that are ordinary words with at most one trailing punctuation mark."""
    ratio = tokens.share(
        tokens.matching(r"^\pL[\p{Ll}\p{Lo}\pM'’-]*[.,;:!?]?$") & ~tokens.echoes
    )
    return vote(accept=ratio >= 0.8, reject=(ratio < 0.6) & (tokens.lengths > 0))


def symbols(tokens: Tokens) -> np.ndarray:
    """Reject texts with many symbols and separators, which are typical of spam and navigation menus."""
    return vote(reject=tokens.share(tokens.matching(r"[\pS#%&*•·]|[!?]{2}")) > 0.25)


def shouting(tokens: Tokens) -> np.ndarray:
    """Reject texts with many all-caps tokens, which are rarely useful training data."""
    return vote(reject=tokens.share(tokens.matching(r"^\PL*\p{Lu}{2,}\PL*$")) > 0.4)


def stuttering(tokens: Tokens) -> np.ndarray:
    """Reject texts with many consecutive duplicate tokens, a sign of keyword stuffing."""
    return vote(
        reject=(tokens.share(tokens.echoes) > 0.25) & (tokens.count(tokens.echoes) > 2)
    )


def looping(tokens: Tokens) -> np.ndarray:
    """Reject texts with many repeated trigrams, a sign of generated filler."""
    return vote(reject=tokens.repetition > 0.6)


def one_token(tokens: Tokens) -> np.ndarray:
    """Reject sufficiently long texts in which a single token accounts for more than a third of all tokens."""
    rows, _, counts = count_pairs(tokens.rows, tokens.codes)
    has_dominant_token = (
        np.bincount(
            rows[3 * counts > tokens.lengths[rows]], minlength=len(tokens.lengths)
        )
        > 0
    )
    return vote(reject=has_dominant_token & (tokens.lengths >= MIN_EVIDENCE_TOKENS))


def varied_insults(tokens: Tokens) -> np.ndarray:
    """Reject texts with multiple distinct insults, unless they are very sparse. One alone may be meant literally."""
    is_insult = tokens.among(INSULTS)
    word_codes = tokens.words.dictionary_encode().indices.to_numpy()
    rows, _, _ = count_pairs(
        tokens.rows[is_insult], word_codes[tokens.codes[is_insult]]
    )
    return vote(
        reject=(np.bincount(rows, minlength=len(tokens.lengths)) >= 2)
        & (tokens.share(is_insult) >= 0.002)
    )


def dense_insults(tokens: Tokens) -> np.ndarray:
    """Reject texts with frequent insults, and accept English texts with none.

    The insult list is English-only, so a lack of matches is not evidence of civility in other languages.
    """
    is_insult = tokens.among(INSULTS)
    is_english = tokens.share(tokens.among(FUNCTION_WORDS["en"])) >= 0.15
    has_frequent_insults = (tokens.share(is_insult) >= 0.01) & (
        tokens.count(is_insult) >= 2
    )
    return vote(
        accept=is_english & (tokens.count(is_insult) == 0), reject=has_frequent_insults
    )


# Maps each quality criterion to the labellers that vote on it.
LABELLERS: dict[str, tuple[Labeller, ...]] = {
    "prose": (
        function_words,
        sentences,
        plain_words,
        symbols,
        shouting,
        stuttering,
        looping,
        one_token,
    ),
    "civility": (varied_insults, dense_insults),
}
