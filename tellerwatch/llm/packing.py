"""Pack documents into training sequences that each hold the target mixture of sources.

Each source is a queue of tokens, with documents ordered by a hash of their ids. The leading bits
of that hash partition a queue into blocks, spreading even the largest source across many tasks.
A task needs only its blocks' queue offsets; `RoundRobinSchedule` maps them to sequence positions.

When there are too many sources, the smaller ones are evenly interleaved in one shared queue.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tellerwatch.llm.arrays import (
    TOKEN_ID_DTYPE,
    from_binary,
    mark_run_starts,
    iter_row_slices,
    to_binary,
)
from tellerwatch.llm.round_robin import RoundRobinSchedule
from tellerwatch.llm.tasks import (
    SLICE_BYTES,
    as_text,
    apply_in_slices,
    get_or_create_helper,
    get_shuffle_partitions,
)
from tellerwatch.llm.tokenizing import TextEncoder
from tellerwatch.sources.folders import materialize

_PIECE_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
_BLOCKS_PER_TASK = 4

# Fractions between 0 and 1 are stored as fixed-point integers with this many bits.
_FRACTION_BITS = 52


@dataclass(frozen=True)
class MixtureSettings:
    """Sequence length and source mixture settings for packing.

    Attributes:
        window: Number of tokens per sequence.
        proportions: Target share for selected sources. The remainder is split among the others
            by size, so by default every sequence matches the corpus mixture. An exhausted source's
            share is redistributed to the rest; no token is repeated or dropped.
        max_queues: Number of largest sources given a dedicated queue, in addition to those in
            ``proportions``. The rest share one queue, which bounds the schedule size. They are
            interleaved by whole document, so each keeps its share across successive sequences
            without being split into tiny pieces.
        seed: Seed for the document order within a queue.
    """

    window: int = 4096
    proportions: Mapping[str, float] | None = None
    max_queues: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if self.window < 1 or any(
            share <= 0 for share in (self.proportions or {}).values()
        ):
            raise ValueError("the window and all proportions must be positive")


def pack_documents(
    documents: DataFrame,
    tokenizer_json: str,
    end_id: int,
    mixture: MixtureSettings = MixtureSettings(),
) -> DataFrame:
    """Split (``doc_id``, ``source``, ``text``) rows into pieces and assign them to sequences.

    Each document is tokenized using ``tokenizer_json`` and terminated with ``end_id``. A piece
    holds ``length`` packed ``ids`` from position ``start`` of the document's ``doc_tokens``, and is
    placed at ``offset`` in ``sequence_id``. All sequences but the last are full. The result does
    not depend on partitioning.

    Null or empty text is just the end id, and long text spans multiple sequences. Null sources use
    the shared queue. Every row is packed, including those with null or duplicate ids, with ties
    broken by content. Other columns are ignored, and empty input produces empty output.
    """
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    storage_dtype = np.min_scalar_type(max_token_id)
    encoded_docs = materialize(
        _encode_documents(documents, tokenizer_json, end_id, storage_dtype)
    )
    queue_col, schedule, has_overflow = _plan_queues(encoded_docs, mixture)

    block_bits = (
        _BLOCKS_PER_TASK * get_shuffle_partitions(documents.sparkSession)
    ).bit_length()
    sort_key = F.xxhash64("doc_id", F.lit(mixture.seed))
    queued_docs = encoded_docs.withColumns(
        {
            "queue": queue_col,
            "block": F.shiftright(sort_key, 64 - block_bits),
            "place": sort_key,
        }
    )
    if has_overflow:
        shared_queue = _interleave_sources(
            queued_docs.filter("queue = 0"), block_bits, mixture.seed
        )
        queued_docs = queued_docs.filter("queue > 0").unionByName(shared_queue)
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("queue").orderBy("block")
    )
    headers = (
        queued_docs.groupBy("queue", "block")
        .agg(F.sum("tokens").alias("tokens"))
        .select(
            "queue", "block", (cumulative_tokens - F.col("tokens")).alias("block_start")
        )
    )
    return (
        queued_docs.unionByName(headers, allowMissingColumns=True)
        .repartition("queue", "block")
        .sortWithinPartitions("queue", "block", "place", "doc_id", "ids", "source")
        .selectExpr(
            "queue", "block_start", "doc_id", "source", "coalesce(ids, X'') AS ids"
        )
        .mapInArrow(
            lambda batches: _split_blocks(batches, schedule, storage_dtype),
            _PIECE_SCHEMA,
        )
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Concatenate the pieces into one training row per ``sequence_id``.

    ``ids`` is padded to ``sequence_length`` unless ``n_tokens`` is a power of two.
    ``piece_lengths`` gives the attention mask boundaries.
    """
    pad_bytes = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    concatenated_ids = F.expr(
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
                "parts"
            ),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(
                concatenated_ids,
                (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
                pad_bytes,
            ).alias("ids"),
            F.col("parts.length").alias("piece_lengths"),
        )
    )


def _encode_documents(
    documents: DataFrame, tokenizer_json: str, end_id: int, storage_dtype: np.dtype
) -> DataFrame:
    spark = documents.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def encode(texts: pa.Array) -> pa.Array:
        encoder = get_or_create_helper(TextEncoder, tokenizer_broadcast.value)
        ids, offsets = from_binary(encoder.encode(texts), TOKEN_ID_DTYPE)
        terminated_ids = np.insert(ids.astype(storage_dtype), offsets[1:], end_id)
        return to_binary(terminated_ids, offsets + np.arange(len(offsets)))

    return documents.select(
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        apply_in_slices(spark, encode, as_text("text"), "binary").alias("ids"),
    ).withColumn("tokens", F.expr(f"length(ids) DIV {storage_dtype.itemsize}"))


def _plan_queues(
    encoded_docs: DataFrame, mixture: MixtureSettings
) -> tuple[Column, RoundRobinSchedule, bool]:
    """Return the queue column, the schedule, and whether a non-null source uses shared queue 0."""
    target_shares = dict(mixture.proportions or {})
    max_dedicated_queues = mixture.max_queues + len(target_shares)
    top_sources = (
        encoded_docs.filter("source IS NOT NULL")
        .groupBy("source")
        .agg(F.sum("tokens").alias("tokens"))
        .orderBy(~F.col("source").isin(*target_shares), F.desc("tokens"), "source")
        .take(max_dedicated_queues + 1)
    )
    source_sizes = dict(top_sources[:max_dedicated_queues])
    total_tokens = encoded_docs.agg(F.sum("tokens")).first()[0] or 0
    queue_sizes = {None: total_tokens - sum(source_sizes.values())} | source_sizes
    unlisted_tokens = sum(
        tokens for source, tokens in queue_sizes.items() if source not in target_shares
    )
    share_per_token = max(0.0, 1 - sum(target_shares.values())) / max(
        unlisted_tokens, 1
    )
    proportions = [
        target_shares.get(source, tokens * share_per_token)
        for source, tokens in queue_sizes.items()
    ]
    queue_id = F.array_position(
        F.lit(list(source_sizes)).cast("array<string>"), F.col("source")
    )
    schedule = RoundRobinSchedule.of(
        list(queue_sizes.values()), proportions, mixture.window
    )
    return (
        F.coalesce(queue_id, F.lit(0)),
        schedule,
        len(top_sources) > max_dedicated_queues,
    )


def _interleave_sources(
    shared_queue: DataFrame, block_bits: int, seed: int
) -> DataFrame:
    """Reassign each row's ``place`` and ``block`` by its relative token position in its source.

    Any prefix of the queue then holds the same fraction of every source's tokens, to within one
    document. Running totals are computed per block, starting from a header row with the token
    count of the source's earlier blocks, so no task reads a whole source.
    """
    tokens = F.col("tokens")
    source_window = Window.partitionBy("source")
    headers = (
        shared_queue.groupBy("source", "block")
        .agg(F.sum(tokens).alias("tokens"))
        .select(
            "source",
            "block",
            F.sum(tokens).over(source_window).alias("source_tokens"),
            (F.sum(tokens).over(source_window.orderBy("block")) - tokens).alias(
                "tokens"
            ),
        )
    )
    cumulative_window = (
        Window.partitionBy("source", "block")
        .orderBy("place", "doc_id", "tokens", "content")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Jitter the position within a document per source, so single-document sources do not collide.
    scale = 1 << _FRACTION_BITS
    jitter = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(scale)) / scale
    token_position = F.sum(tokens).over(cumulative_window) - jitter * tokens
    return (
        shared_queue.withColumn("content", F.xxhash64("ids"))
        .unionByName(headers, allowMissingColumns=True)
        .withColumn(
            "place",
            F.floor(
                token_position
                / F.first("source_tokens").over(cumulative_window)
                * scale
            ),
        )
        .filter("source_tokens IS NULL")
        .withColumn("block", F.shiftright("place", _FRACTION_BITS - block_bits))
        .select(*shared_queue.columns)
    )


def _split_blocks(
    batches: Iterator[pa.RecordBatch],
    schedule: RoundRobinSchedule,
    storage_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Split blocks into pieces. Each block is a ``block_start`` header row, then its documents."""
    queue_offset = 0
    for batch in batches:
        is_header = batch["block_start"].is_valid().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            [*np.flatnonzero(mark_run_starts(is_header)), len(batch)]
        ):
            if is_header[start]:
                queue_offset = batch["block_start"][start].as_py()
                continue
            documents = batch[start:stop]
            for row_slice in iter_row_slices(documents["ids"], SLICE_BYTES):
                ids, offsets = from_binary(documents["ids"][row_slice], storage_dtype)
                yield _split_documents(
                    documents[row_slice], ids, queue_offset + offsets, schedule
                )
                queue_offset += len(ids)


def _split_documents(
    documents: pa.RecordBatch,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    schedule: RoundRobinSchedule,
) -> pa.RecordBatch:
    """Split the documents at ``doc_offsets`` in one queue on its round-robin turn boundaries."""
    queue_id = documents["queue"][0].as_py()
    sequence_ids, turn_starts, turn_offsets = schedule.turns(
        queue_id, int(doc_offsets[0]), int(doc_offsets[-1])
    )
    split_points = np.sort(np.concatenate((doc_offsets, turn_starts[1:])))
    split_points = split_points[mark_run_starts(split_points)]
    piece_starts = split_points[:-1]
    doc_indices = doc_offsets.searchsorted(piece_starts, "right") - 1
    turn_indices = turn_starts.searchsorted(piece_starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_indices),
            "source": documents["source"].take(doc_indices),
            "start": piece_starts - doc_offsets[doc_indices],
            "length": np.diff(split_points),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": sequence_ids[turn_indices],
            "offset": turn_offsets[turn_indices]
            + piece_starts
            - turn_starts[turn_indices],
            "ids": to_binary(ids.astype(TOKEN_ID_DTYPE), split_points - doc_offsets[0]),
        }
    )
