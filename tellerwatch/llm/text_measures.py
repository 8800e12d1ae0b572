"""Word, symbol and repetition metrics for a slice of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tellerwatch.llm.arrays import (
    from_binary,
    get_positions_in_row,
    get_row_indices,
    row_sums,
    mark_run_starts,
    make_struct_array,
)
from tellerwatch.llm.words import EncodedWords, mix_hash64

METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_lines bigint"
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the metrics in `METRICS_SCHEMA` for each text. Blank lines are not counted."""
    words = EncodedWords.of(texts)
    vocab_bytes, vocab_offsets = from_binary(words.vocabulary)
    symbol_counts = row_sums(
        np.isin(np.arange(256), list(SYMBOLS))[vocab_bytes], vocab_offsets
    )
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    line_counts, dup_line_counts = _count_lines(texts)
    return make_struct_array(
        n_words=words.counts,
        word_chars=row_sums(word_lengths[words.ids], words.offsets),
        n_symbols=row_sums(symbol_counts[words.ids], words.offsets),
        n_dup_lines=dup_line_counts,
        n_repeat_words=row_sums(_mark_repeated_windows(words), words.offsets),
        n_lines=line_counts,
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    num_distinct = len(encoded.dictionary)
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    keys = np.sort(
        (get_row_indices(lines.offsets.to_numpy()) * num_distinct + ids)[has_word[ids]]
    )
    row_indices = keys // num_distinct
    return (
        np.bincount(row_indices, minlength=len(texts)),
        np.bincount(row_indices[~mark_run_starts(keys)], minlength=len(texts)),
    )


def _mark_repeated_windows(words: EncodedWords) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in its text."""
    window_ends = np.flatnonzero(
        get_positions_in_row(words.offsets) >= REPEAT_WINDOW - 1
    )
    row_indices = get_row_indices(words.offsets).astype(np.uint64)
    keys = (mix_hash64(words.window_hashes(REPEAT_WINDOW)) + row_indices)[window_ends]
    sorted_keys = np.sort(keys)
    repeated_ends = window_ends[
        pc.is_in(keys, pa.array(sorted_keys[~mark_run_starts(sorted_keys)])).to_numpy(
            False
        )
    ]
    covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_ends - offset] = True
    return covered
