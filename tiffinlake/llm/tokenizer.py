"""A byte-level BPE tokenizer that encodes once per distinct pre-token instead of once per occurrence."""

from __future__ import annotations

import json
import os
import string
import zlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tiffinlake.llm.batches import get_bytes_and_offsets, strings_from_offsets
from tiffinlake.llm.terms import Terms, hash_strings

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 16 << 20
CACHE_SLOTS = 1 << 22
PRETOKENS_PER_CALL = 512

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A compressed `tokenizers` definition. It is serialised with each task, so executors do not need the file."""

    definition: bytes

    @classmethod
    def from_file(cls, path: str | None = None) -> ByteLevelTokenizer:
        """Load a tokenizer JSON file, defaulting to `DEFAULT_TOKENIZER_FILE` in the `TOKENIZER_DIR` directory."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_bytes()
        if not _has_byte_level_splitting(json.loads(definition)):
            raise ValueError(
                f"{path} must use the plain ByteLevel pre-tokenizer, without normalizer or prefix space."
            )
        return cls(zlib.compress(definition))

    def pretokens(self, texts: pa.Array) -> Terms:
        """Split texts into pre-tokens, the spans that BPE never merges across. Null texts yield none.

        Texts are split only where a byte pair guarantees a boundary. Around special tokens, contractions and
        non-ASCII characters, a span may therefore contain several pre-tokens, which the tokenizer splits itself.
        """
        data, text_offsets = get_bytes_and_offsets(texts.fill_null(""))
        is_boundary = _load_encoder(self.definition).proven_boundaries(data)
        is_boundary[text_offsets] = True
        pretoken_offsets = np.flatnonzero(is_boundary)
        encoded = strings_from_offsets(data, pretoken_offsets).dictionary_encode()
        rows = np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(pretoken_offsets, text_offsets)),
        )
        return Terms(encoded.dictionary, encoded.indices.to_numpy(), rows)

    def count_pieces(self, pretokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return (
            pc.binary_length(
                _load_encoder(self.definition).ids_of(pretokens)
            ).to_numpy()
            // TOKEN_ID_DTYPE.itemsize
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        terms = self.pretokens(texts)
        return np.bincount(
            terms.rows, self.count_pieces(terms.distinct)[terms.codes], len(texts)
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text, without adding special tokens."""
        terms = self.pretokens(texts)
        data, pretoken_offsets = get_bytes_and_offsets(
            _load_encoder(self.definition).ids_of(terms.distinct).take(terms.codes)
        )
        text_offsets = pretoken_offsets[
            np.searchsorted(terms.rows, np.arange(len(texts) + 1))
        ]
        return [
            data[start:stop].view(TOKEN_ID_DTYPE)
            for start, stop in pairwise(text_offsets)
        ]


class _CachingEncoder:
    """A per-worker tokenizer that caches the token IDs of pre-tokens until it reaches `CACHE_BYTES`, without eviction."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_tokens = {
            token_id: token.content
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._boundaries = _boundaries(list(special_tokens.values()))
        # Regular tokens are represented with one character per byte.
        token_strings = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array(
            [len(token_string or "") for token_string in token_strings]
        )
        self._token_bytes[list(special_tokens)] = [
            len(content.encode()) for content in special_tokens.values()
        ]

        # Maps each hash slot to a cache index. Free slots point to an empty-string sentinel that matches no pre-token.
        self._places = np.zeros(CACHE_SLOTS, dtype=np.int32)
        self._known = pa.array([""])
        self._ids = pa.array([b""])

    def proven_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed pre-token boundaries over the byte offsets 0 to `len(data)`, inclusive."""
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = self._boundaries[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        is_boundary[after_multibyte] = ~np.isin(
            data[after_multibyte - 2], UNICODE_SPACE_BYTES
        )
        return is_boundary

    def ids_of(self, pretokens: pa.Array) -> pa.Array:
        """Return the token IDs of each pre-token, packed as bytes."""
        slots = hash_strings(pretokens) % CACHE_SLOTS
        cache_indices = self._places[slots]
        is_miss = pc.not_equal(self._known.take(cache_indices), pretokens)
        misses = pretokens.filter(is_miss)
        miss_slots = slots[is_miss.to_numpy(zero_copy_only=False)]
        miss_ids = self._merge(misses)
        if self._known.nbytes + self._ids.nbytes < CACHE_BYTES:
            cacheable = np.flatnonzero(self._places[miss_slots] == 0)
            self._places[miss_slots[cacheable]] = len(self._known) + np.arange(
                len(cacheable)
            )
            self._known = pa.concat_arrays([self._known, misses.take(cacheable)])
            self._ids = pa.concat_arrays([self._ids, miss_ids.take(cacheable)])
        return pc.replace_with_mask(self._ids.take(cache_indices), is_miss, miss_ids)

    def _merge(self, pretokens: pa.Array) -> pa.Array:
        """Run BPE. Tokenizer calls are expensive, so pre-tokens are concatenated where that preserves their boundary."""
        data, pretoken_offsets = get_bytes_and_offsets(pretokens)
        is_chunk_boundary = ~self.proven_boundaries(data)[pretoken_offsets]
        is_chunk_boundary[::PRETOKENS_PER_CALL] = True
        chunks = (
            data[start:stop].tobytes().decode()
            for start, stop in pairwise(pretoken_offsets[is_chunk_boundary])
        )
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        id_offsets = (
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), pretoken_offsets, side="right"
            )
            * TOKEN_ID_DTYPE.itemsize
        )
        buffers = [None, pa.py_buffer(id_offsets.astype(np.int32)), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(pretokens), buffers)


@lru_cache(maxsize=1)
def _load_encoder(definition: bytes) -> _CachingEncoder:
    return _CachingEncoder(zlib.decompress(definition).decode())


def _has_byte_level_splitting(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    unsupported_options = ("single_word", "lstrip", "rstrip")
    has_unsupported_tokens = any(
        token.get(option)
        for token in definition.get("added_tokens", [])
        for option in unsupported_options
    )
    return (
        is_plain_byte_level
        and not has_unsupported_tokens
        and not definition.get("normalizer")
    )


def _boundaries(special_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that guarantee a boundary, unless the first byte ends multibyte whitespace."""
    letters, digits, punctuation, whitespace = (
        list(chars.encode())
        for chars in (
            string.ascii_letters,
            string.digits,
            string.punctuation,
            string.whitespace,
        )
    )
    table = np.zeros((256, 256), dtype=bool)
    for before, after in permutations([letters, digits, punctuation], 2):
        table[np.ix_(before, after)] = True
    table[np.ix_([*letters, *digits, *punctuation, *range(0x80, 0xC0)], whitespace)] = (
        True
    )
    table[ord("'"), letters] = False
    for token in special_tokens:
        for pair in pairwise(token.encode()):
            table[pair] = False
    return table.ravel()
