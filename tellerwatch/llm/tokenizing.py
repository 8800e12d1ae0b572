"""Tokenize with the ``tokenizers`` library, once per distinct word instead of per occurrence."""

import json
import os
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tellerwatch.llm.arrays import concat_binary_rows
from tellerwatch.llm.pretokens import bytes_to_token
from tellerwatch.llm.words import EncodedWords

# Each worker caches the first words it sees, up to this limit. Frequent words tend to appear early.
MAX_CACHED_WORDS = 500_000

# Preprocessing steps of a tokenizer with end-of-word markers. They drop whitespace and never
# match across it.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# For Latin-1 letters and printable ASCII except "<", those steps reduce to lowercasing and this
# split.
_PLAIN_WORD_PATTERN = "^[!-;=-~À-ÖØ-öø-ÿ]+$"
_PLAIN_PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-ÿ]+|[0-9]|[^a-zß-ÿ0-9]+"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


class WordTokenCache:
    """A cache of packed token ids for the first words seen.

    It is backed by two arrays because a dict would use several times more memory.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of the given distinct words, encoding only the cache misses."""
        words = words.cast(pa.string())
        indices = pc.index_in(self._words, words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        cached = self._ids.filter(indices.is_valid())
        encoded = encode(words.take(misses))
        if free_slots := self._capacity - len(self._words):
            self._words = pa.concat_arrays(
                [self._words, words.take(misses[:free_slots])]
            )
            self._ids = pa.concat_arrays([self._ids, encoded[:free_slots]])
        order = np.argsort(np.concatenate((hits, misses)))
        return pa.concat_arrays([cached, encoded]).take(order)


class TextEncoder:
    """An encoder matching ``encode(text, add_special_tokens=False)``, with no truncation or padding.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words. Words are
    then cached, and plain ones go directly to the library's model, because normalization and
    pre-tokenization cost several times more than the model. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, cache_size: int = MAX_CACHED_WORDS) -> None:
        self._wordwise = drops_white_space(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known_words = WordTokenCache(cache_size)
        self._known_pieces = WordTokenCache(cache_size)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if not self._wordwise:
            return self._encode_texts(texts)
        return _encode_by_word(texts, self._known_words, self._encode_words)

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        ids = (encode(text, add_special_tokens=False).ids for text in texts.to_pylist())
        return pa.array(map(_pack_ids, ids), pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        needs_fallback = pc.invert(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        plain_words = pc.utf8_lower(pc.if_else(needs_fallback, "", words))
        pretokens = pc.replace_substring_regex(
            plain_words, _PLAIN_PRETOKEN_PATTERN, r"\0 "
        )
        encoded = _encode_by_word(pretokens, self._known_pieces, self._encode_pieces)
        return pc.replace_with_mask(
            encoded, needs_fallback, self._encode_texts(words.filter(needs_fallback))
        )

    def _encode_pieces(self, pretokens: pa.Array) -> pa.Array:
        strings = pretokens.to_numpy(zero_copy_only=False)
        byte_encoded = (
            text if text.isascii() else bytes_to_token(text.encode())
            for text in strings
        )
        ids = (
            [token.id for token in self._model.tokenize(text)] for text in byte_encoded
        )
        return pa.array(map(_pack_ids, ids), pa.binary())


def drops_white_space(config: dict) -> bool:
    """Return whether the tokenizer is known to split on all whitespace and discard it."""
    added_tokens = (token["content"] for token in config["added_tokens"])
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _PRETOKENIZERS}
        and all("<" in token and token.split() == [token] for token in added_tokens)
    )


def _encode_by_word(
    texts: pa.Array, cache: WordTokenCache, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    words = EncodedWords.of(texts)
    return concat_binary_rows(
        cache.look_up(words.vocabulary, encode).take(words.ids), words.offsets
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
