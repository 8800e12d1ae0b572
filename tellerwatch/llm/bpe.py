"""Byte-level BPE encoding and decoding of text columns, compatible with ``tokenizers``."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tellerwatch.llm.arrays import (
    TOKEN_ID_DTYPE,
    from_binary,
    concat_binary_rows,
    make_struct_array,
    to_binary,
)
from tellerwatch.llm.merges import MergeTable
from tellerwatch.llm.pretokens import (
    token_to_bytes,
    character_classes,
    mark_word_starts,
)
from tellerwatch.llm.tasks import as_text, apply_in_slices, get_or_create_helper


class BytePairTokenizer:
    """Column functions for a tokenizer defined in the ``tokenizers`` JSON format.

    Token ids are packed as little-endian unsigned 32-bit integers. All functions are row-wise,
    so they need no shuffle and leave duplicate rows and other columns unchanged.
    """

    def __init__(self, spark: SparkSession, definition: str) -> None:
        _validate_byte_level_bpe(json.loads(definition))
        self._spark = spark
        self._shared = spark.sparkContext.broadcast(
            (definition, character_classes().tobytes())
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, treating null as empty. No special tokens are added.

        An added token that appears literally in the text is encoded as that token.
        """
        return self._apply(Codec.encode, as_text(text), "binary")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, keeping special tokens and treating null as empty.

        Unknown ids are skipped, and invalid UTF-8 bytes become replacement characters.
        """
        return self._apply(Codec.decode, F.coalesce(ids, F.lit(b"")), "string")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        return self._apply(
            Codec.round_trip, as_text(text), "ids binary, decoded string"
        )

    def _apply(
        self, method: Callable[[Codec, pa.Array], pa.Array], column: Column, schema: str
    ) -> Column:
        broadcast_args = self._shared

        def process_batch(batch: pa.Array) -> pa.Array:
            return method(
                get_or_create_helper(_build_codec, *broadcast_args.value), batch
            )

        return apply_in_slices(self._spark, process_batch, column, schema)


class Codec:
    """Executor-side implementation of the column functions, applied to one batch at a time."""

    def __init__(self, definition: dict, classes: np.ndarray) -> None:
        model = definition["model"]
        token_to_id = {
            token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
        }
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        added_tokens = {
            token["content"].encode(): token["id"]
            for token in definition["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in (*token_to_id.items(), *added_tokens.items())
        }

        self._classes = classes
        self._merges = MergeTable(
            [
                (token_to_bytes(left), token_to_bytes(right))
                for left, right in merge_pairs
            ]
        )
        self._ids_by_age = np.array(
            [token_to_id[token] for token in self._merges.spellings], TOKEN_ID_DTYPE
        )
        self._spellings = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 2)]
        )
        self._added = pa.array(list(added_tokens), pa.binary())
        self._added_ids = to_binary(
            np.array(list(added_tokens.values()), TOKEN_ID_DTYPE),
            range(len(added_tokens) + 1),
        )
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = from_binary(texts)
        added_spans = [
            match.span()
            for start, stop in pairwise(offsets.tolist())
            for match in self._added_pattern.finditer(data, start, stop)
        ]
        boundaries = np.concatenate((offsets, np.array(added_spans, np.int64).ravel()))
        is_word_start = mark_word_starts(data, boundaries, self._classes)
        for start, stop in added_spans:
            is_word_start[start + 1 : stop] = False
        word_offsets = np.flatnonzero(is_word_start)

        words = to_binary(data, word_offsets).dictionary_encode()
        tokens, token_offsets = from_binary(
            self._merges.encode(words.dictionary), np.int32
        )
        encodings = pa.concat_arrays(
            [self._added_ids, to_binary(self._ids_by_age[tokens], token_offsets)]
        )
        bpe_indices = pa.array(
            np.arange(len(self._added), len(encodings), dtype=np.int32)
        )
        encoding_indices = pc.coalesce(
            pc.index_in(words.dictionary, self._added), bpe_indices
        )
        return concat_binary_rows(
            encodings.take(encoding_indices.take(words.indices)),
            word_offsets.searchsorted(offsets),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        ids, offsets = from_binary(packed_ids, TOKEN_ID_DTYPE)
        clipped_ids = np.minimum(ids, len(self._spellings) - 1)
        text_bytes = concat_binary_rows(self._spellings.take(clipped_ids), offsets)
        return pa.array(
            [row.decode(errors="replace") for row in text_bytes.to_pylist()],
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return make_struct_array(ids=ids, decoded=self.decode(ids))


def _build_codec(definition: str, classes: bytes) -> Codec:
    return Codec(json.loads(definition), np.frombuffer(classes, np.uint8))


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
