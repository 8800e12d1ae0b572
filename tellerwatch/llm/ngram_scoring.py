"""Score a corpus with a distributed n-gram model trained on that corpus.

1. Texts are encoded as blocks of token ids.
2. For each n-gram order, every block sends its distinct n-grams with their local training counts
   and receives their corpus-wide counts (`exchange_counts`).
3. Each block builds and traverses only the part of the `BackoffAutomaton` that its texts can
   reach, so no machine has to hold the full model.

Nothing is pruned, capped or broadcast. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.numbers import sum_or_zero
from tellerwatch.llm.arrays import (
    from_binary,
    get_positions_in_row,
    row_sums,
    mark_run_starts,
    iter_row_slices,
    to_binary,
)
from tellerwatch.llm.automaton import (
    END_TOKEN_ID,
    BackoffAutomaton,
    Ngrams,
    add_one_smoothing,
)
from tellerwatch.llm.count_exchange import (
    REQUEST_SCHEMA,
    TEAM_SIZE,
    unpack_counts,
    exchange_counts,
    build_requests,
)
from tellerwatch.llm.tasks import as_text, ship_library, get_shuffle_partitions
from tellerwatch.llm.words import EncodedWords, iter_ngram_hashes
from tellerwatch.sources.folders import ScratchSpace

BLOCK_BYTES = 3 << 20
SHARD_NGRAMS = 1 << 20

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, trains binary, offsets binary, hashes binary, stream binary, "
    "tokens bigint"
)
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)
_END_HASH = 0x6A09E667F3BCC909


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = 3,
    prior_tokens: float = 2000.0,
    block_bytes: int = BLOCK_BYTES,
    team_size: int = TEAM_SIZE,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score every row's ``text``.

    Tokens are the ASCII-lowercased words followed by an end token. ``score`` is the model's log10
    probability of the ``n_tokens``, and ``base_score`` is that of the add-one unigram model.
    ``n_known`` counts the tokens that occur among the ``train_tokens``. ``prior_tokens`` controls
    how strongly each context is smoothed towards its lower-order context.

    Text that is null or has no words is just the end token, and long text is not truncated. A null
    ``held_out`` is treated as true. Every row is counted and scored regardless of its ``doc_id``.
    Without training rows all scores are 0. Other columns are ignored, and empty input produces
    empty output.
    """
    if order < 1 or prior_tokens <= 0:
        raise ValueError("order and prior_tokens must be positive")
    spark = documents.sparkSession
    ship_library(spark)
    scratch = ScratchSpace(spark)
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        held_out.eqNullSafe(False).alias("trains"),
        as_text("text").alias("text"),
    )
    blocks, block_count, total_tokens = scratch.store_measured(
        texts.mapInArrow(partial(_make_blocks, block_bytes), _BLOCK_SCHEMA).withColumn(
            "asker", F.monotonically_increasing_id()
        ),
        F.count("*"),
        sum_or_zero("tokens"),
    )
    group_count = max(
        get_shuffle_partitions(spark), math.ceil(total_tokens / SHARD_NGRAMS)
    )

    def compute_corpus_counts(length: int) -> DataFrame:
        def build_shard_requests(shards: int) -> DataFrame:
            return blocks.mapInArrow(
                partial(_build_count_requests, length, shards), REQUEST_SCHEMA
            )

        corpus_counts = exchange_counts(
            build_shard_requests, block_count, group_count, team_size
        )
        return scratch.store(corpus_counts).withColumn("length", F.lit(length))

    # The longest n-grams need the largest shuffle, so count them first, while disk usage is lowest.
    count_responses = [compute_corpus_counts(length) for length in range(order, 0, -1)]
    train_tokens, vocab_size = (
        count_responses[-1]
        .agg(sum_or_zero("grand_total"), sum_or_zero("counted_keys"))
        .first()
    )

    def score_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "ascending"), ("shard", "ascending")])
        block = _Block.of(rows.slice(len(rows) - 1))
        ngrams_by_order = block.ngrams(
            order, unpack_counts(rows.slice(0, len(rows) - 1))
        )
        automaton = BackoffAutomaton.of(
            ngrams_by_order, train_tokens, vocab_size, prior_tokens
        )
        unigram_log_probs = np.log10(
            add_one_smoothing(ngrams_by_order[0].counts, train_tokens, vocab_size)
        )
        return pa.table(
            {
                "doc_id": rows["doc_ids"][-1].values,
                "held_out": ~block.trains,
                "n_tokens": np.diff(block.offsets),
                "n_known": row_sums(
                    (ngrams_by_order[0].counts > 0)[block.stream], block.offsets
                ),
                "train_tokens": np.full(len(block.trains), train_tokens),
                "base_score": row_sums(
                    unigram_log_probs[block.stream], block.offsets, np.float64
                ),
                "score": row_sums(
                    automaton.traverse(block.stream), block.offsets, np.float64
                ),
            }
        )

    blocks_with_counts = reduce(
        lambda acc, df: acc.unionByName(df, True), count_responses, blocks
    )
    return blocks_with_counts.groupBy("asker").applyInArrow(score_block, _SCORE_SCHEMA)


@dataclass(frozen=True)
class _Block:
    """A batch of texts encoded as one ``stream`` of token ids, with a hash for each token id."""

    trains: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    stream: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> _Block:
        dtypes = {"trains": bool, "offsets": np.int64, "hashes": np.uint64}
        fields = {
            name: from_binary(row[name], dtype)[0] for name, dtype in dtypes.items()
        }
        return cls(
            **fields, stream=_unpack_stream(row["stream"][0], fields["offsets"][-1])
        )

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and hashes of the n-grams of length 1, 2 and so on.

        An n-gram may start at the end token that precedes its text, but no earlier.
        """
        padded_hashes = np.insert(
            self.hashes[self.stream], self.offsets[:-1], self.hashes[END_TOKEN_ID]
        )
        padded_offsets = self.offsets + np.arange(len(self.offsets))
        positions_in_doc = get_positions_in_row(self.offsets)
        for length, hashes in enumerate(
            iter_ngram_hashes(padded_hashes, padded_offsets), 1
        ):
            end_positions = np.flatnonzero(positions_in_doc + 2 >= length)
            yield end_positions, np.delete(hashes, padded_offsets[:-1])[end_positions]

    def ngrams(self, order: int, corpus_counts: np.ndarray) -> list[Ngrams]:
        """Build the block's n-gram tables from corpus counts sorted by length, then hash."""
        ngrams_by_order = []
        lower_order_ids = np.zeros(len(self.stream), np.int64)
        for end_positions, hashes in islice(self.windows(), order):
            sort_order = np.argsort(hashes)
            is_run_start = mark_run_starts(hashes[sort_order])
            unique_positions = end_positions[sort_order[is_run_start]]
            counts = corpus_counts[: len(unique_positions)]
            corpus_counts = corpus_counts[len(unique_positions) :]
            ngram_ids = np.zeros(len(self.stream), np.int64)
            if ngrams_by_order:
                ngram_ids[end_positions[sort_order]] = np.cumsum(is_run_start) - 1
            else:
                token_id_order = np.argsort(self.stream[unique_positions])
                ngram_ids = self.stream
                unique_positions = unique_positions[token_id_order]
                counts = counts[token_id_order]
            # Index -1 wraps to the last text's end token, which serves as the first text's start.
            context_ids = lower_order_ids[unique_positions - 1]
            suffix_ids = lower_order_ids[unique_positions]
            ngrams_by_order.append(
                Ngrams(counts, self.stream[unique_positions], context_ids, suffix_ids)
            )
            lower_order_ids = ngram_ids
        return ngrams_by_order


def _make_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"], block_bytes):
            chunk = batch[row_slice]
            words = EncodedWords.of(pc.ascii_lower(chunk["text"]))
            # Assign small token ids to frequent words to improve compression.
            word_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
            frequency_order = np.argsort(-word_counts, kind="stable")[
                : np.count_nonzero(word_counts)
            ]
            token_ids = np.zeros(len(word_counts), np.int32)
            token_ids[frequency_order] = np.arange(1, len(frequency_order) + 1)
            stream = np.insert(token_ids[words.ids], words.offsets[1:], END_TOKEN_ID)
            hashes = np.insert(
                words.vocabulary_hashes()[frequency_order], END_TOKEN_ID, _END_HASH
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk["doc_id"]
                    ),
                    "trains": to_binary(chunk["trains"].to_numpy(zero_copy_only=False)),
                    "offsets": to_binary(words.offsets + np.arange(len(chunk) + 1)),
                    "hashes": to_binary(hashes),
                    "stream": _pack_stream(stream),
                    "tokens": [len(stream)],
                }
            )


def _build_count_requests(
    length: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's count requests for one length. Held-out-only n-grams have a count of 0."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        block = _Block.of(row)
        end_positions, hashes = next(islice(block.windows(), length - 1, None))
        sorted_hashes = np.sort(hashes)
        run_starts = np.flatnonzero(mark_run_starts(sorted_hashes))
        unique_hashes = sorted_hashes[run_starts]
        held_out_hashes = np.sort(
            hashes[~np.repeat(block.trains, np.diff(block.offsets))[end_positions]]
        )
        counts = np.diff(run_starts, append=len(sorted_hashes))
        counts -= np.bincount(
            unique_hashes.searchsorted(held_out_hashes), minlength=len(unique_hashes)
        )
        yield build_requests(row["asker"][0].as_py(), unique_hashes, counts, shards)


def _pack_stream(stream: np.ndarray) -> pa.Array:
    """Compress token ids with zstd, byte-shuffling first because the high bytes are mostly 0."""
    byte_planes = stream.view(np.uint8).reshape(-1, stream.itemsize).T
    return pa.array([pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)])


def _unpack_stream(packed: pa.BinaryScalar, token_count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed.as_buffer(), 4 * token_count, "zstd"), np.uint8
    )
    return np.column_stack(np.split(byte_planes, 4)).view(np.int32).ravel()
