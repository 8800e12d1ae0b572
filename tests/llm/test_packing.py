"""Test sequence packing against the tokenizers library and a deficit round-robin simulation."""

import json
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tellerwatch.llm import jobs
from tellerwatch.llm.conventions import BYTE_TOKENIZER, PACKING_TOKENIZER
from tellerwatch.llm.packing import MixtureSettings, assemble_sequences, pack_documents
from tellerwatch.llm.round_robin import RoundRobinSchedule
from tellerwatch.llm.tokenizing import TextEncoder, drops_white_space, read_tokenizer
from tellerwatch.sessions import session_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, table


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer(PACKING_TOKENIZER)


def encode_packed_ids(
    tokenizer: Tokenizer, text: str | None, eos_ids: tuple = (2,)
) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *eos_ids], "<u4").tobytes()


def assert_sequences_are_full(pieces: list, window_size: int) -> None:
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window_size)
        assert 0 < piece.length <= window_size - piece.offset
        position += piece.length


def test_each_sample_token_is_packed_exactly_once(spark, sample_dir, definition):
    tokenizer = Tokenizer.from_str(definition)
    encoded_docs = {
        row["doc_id"]: encode_packed_ids(tokenizer, row["text"])
        for row in table(sample_dir)
    }
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    token_counts = Counter()
    for piece in sorted(pieces):
        encoded = encoded_docs[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(encoded) // 4,
        )
        assert piece.ids_crc32 == zlib.crc32(
            encoded[4 * piece.start :][: 4 * piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(encoded) // 4 for doc_id, encoded in encoded_docs.items()
    }
    assert_sequences_are_full(pieces, 4096)


def test_windows_match_target_mixture_regardless_of_partitioning(spark, definition):
    sources = ["web"] * 200 + ["books"] * 60 + ["code"] * 40
    docs_df = make_documents(
        spark,
        [generate_text(seed, 5 + seed % 60) for seed in range(300)],
        source=sources,
    )
    mixture = MixtureSettings(window=64, proportions={"books": 0.5, "code": 0.2})
    pieces = pack_documents(docs_df, definition, 2, mixture).collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        repartitioned = pack_documents(
            docs_df.repartition(5), definition, 2, mixture
        ).collect()
    assert sorted(repartitioned) == sorted(pieces)
    assert_sequences_are_full(pieces, 64)

    exhausted_at = max(piece.sequence_id for piece in pieces if piece.source == "books")
    for source, proportion in {"books": 0.5, "code": 0.2, "web": 0.3}.items():
        source_pieces = [
            p for p in pieces if p.source == source and p.sequence_id < exhausted_at
        ]
        token_counts = np.bincount(
            [p.sequence_id for p in source_pieces], [p.length for p in source_pieces]
        )
        assert (
            np.abs(np.cumsum(token_counts - 64 * proportion)).max() < 2
            and len(token_counts) == exhausted_at > 50
        )


def test_shared_queues_preserve_source_proportions_regardless_of_partitioning(
    spark, definition
):
    source_names = [None, *(f"source{i}" for i in range(120))]
    sources = [name for i, name in enumerate(source_names) for _ in range(30 + i % 20)]
    texts = [generate_text(seed, 8 + seed % 5) for seed in range(len(sources))]
    doc_ids = [i // 2 if i % 50 else None for i in range(len(sources))]
    docs_df = make_documents(spark, texts, doc_id=doc_ids, source=sources)
    pieces = pack_documents(
        docs_df, definition, 2, MixtureSettings(window=512)
    ).collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        repartitioned = pack_documents(
            docs_df.repartition(5), definition, 2, MixtureSettings(window=512)
        ).collect()
    assert Counter(repartitioned) == Counter(pieces)
    assert_sequences_are_full(pieces, 512)

    tokenizer = Tokenizer.from_str(definition)
    source_ids = list(map(source_names.index, sources))
    lengths = [len(encode_packed_ids(tokenizer, text)) // 4 for text in texts]
    cumulative_tokens = np.zeros(
        (len(source_names), 1 + max(piece.sequence_id for piece in pieces))
    )
    for piece in pieces:
        cumulative_tokens[
            source_names.index(piece.source), piece.sequence_id :
        ] += piece.length
    assert list(cumulative_tokens[:, -1]) == list(np.bincount(source_ids, lengths))
    expected = np.outer(
        cumulative_tokens[:, -1] / sum(lengths), cumulative_tokens.sum(axis=0)
    )
    assert np.abs(cumulative_tokens - expected).max() < 2 * max(lengths)


def test_edge_case_documents_are_packed_and_assembled_losslessly(spark, definition):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 60_000), "twice", "twice", "no id"]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    docs_df = make_documents(
        spark, texts, doc_id=doc_ids, source=[None, *"abcdefghijkl"]
    )
    pieces_df = pack_documents(
        docs_df, definition, 2, MixtureSettings(window=1000, max_queues=3)
    )
    pieces = pieces_df.collect()
    ids_by_source = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids_by_source[piece.source] += piece.ids
    tokenizer = Tokenizer.from_str(definition)
    assert Counter(ids_by_source.values()) == Counter(
        encode_packed_ids(tokenizer, text) for text in texts
    )
    assert_sequences_are_full(pieces, 1000)

    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    sequences = sorted(assemble_sequences(pieces_df, 1000, pad_id=0).collect())
    expected = b"".join(piece.ids for piece in sorted_pieces).ljust(
        4000 * len(sequences), b"\0"
    )
    assert b"".join(sequence.ids for sequence in sequences) == expected


def test_sequence_with_power_of_two_length_is_not_padded(spark, definition):
    pieces_df = pack_documents(make_documents(spark, [None, "", "a"]), definition, 2)
    (sequence,) = assemble_sequences(pieces_df, 4096, pad_id=0).collect()
    assert (sequence.n_tokens, len(sequence.ids)) == (4, 16)


@pytest.mark.parametrize("seed", range(20))
def test_schedule_matches_deficit_round_robin_simulation(seed):
    rng = random.Random(seed)
    token_counts = [rng.choice([1, 7, 300, 2000]) for _ in range(rng.randint(1, 7))]
    schedule = RoundRobinSchedule.of(
        token_counts, [rng.choice([0.001, 1, 5]) for _ in token_counts], 16
    )
    remaining = list(schedule.tokens)
    deficits = [Fraction(0)] * len(token_counts)
    expected = defaultdict(list)
    for window in range(-(-sum(token_counts) // 16)):
        size = free_slots = min(16, sum(remaining))
        for turn, queue in enumerate(schedule.queues):
            deficits[turn] += Fraction(
                free_slots * schedule.weights[turn], sum(schedule.weights[turn:])
            )
            emitted = min(int(deficits[turn]), remaining[turn])
            expected[queue] += [(window, size - free_slots + i) for i in range(emitted)]
            deficits[turn], remaining[turn], free_slots = (
                deficits[turn] - emitted,
                remaining[turn] - emitted,
                free_slots - emitted,
            )
        assert free_slots == 0
    for queue, length in enumerate(token_counts):
        first_token = rng.randrange(length)
        windows, starts, offsets = schedule.turns(queue, first_token, length)
        positions = np.arange(first_token, length)
        turn = starts.searchsorted(positions, "right") - 1
        actual = zip(windows[turn], offsets[turn] + positions - starts[turn])
        assert list(actual) == expected[queue][first_token:]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, BYTE_TOKENIZER])
def test_word_cache_preserves_token_ids(name):
    definition = read_tokenizer(name)
    rng = random.Random(0)
    assert drops_white_space(json.loads(definition)) == (name == PACKING_TOKENIZER)
    fragments = [*"aAΣİJ1'st.!< \n\t\x0b\x00\x1c\x85 ̸́̌漢🙂", "<|endoftext|>", "</w>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    latin_fragments = [
        *map(chr, range(0x20, 0x100)),
        *" " * 40,
        *["'S", "'ll", "'"] * 10,
    ]
    texts += ["".join(rng.choices(latin_fragments, k=30)) for _ in range(5000)]
    encoder = TextEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    expected = [encode_packed_ids(tokenizer, text, ()) for text in texts]
    assert encoder.encode(pa.array(texts[:2000])).to_pylist() == expected[:2000]
    assert encoder.encode(pa.array(texts)[1000:]).to_pylist() == expected[1000:]


@pytest.mark.parametrize("cached_words", [0, 7, 1000])
def test_full_cache_and_batches_without_new_words_preserve_token_ids(
    definition, cached_words
):
    encoder = TextEncoder(definition, cached_words)
    tokenizer = Tokenizer.from_str(definition)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(0, 200),
        generate_text(1, 200).title().replace(" ", ", "),
    ]
    for batch in ([], [""], ["漢"], texts[:4], texts, texts, texts[::-1]):
        expected = [encode_packed_ids(tokenizer, text, ()) for text in batch]
        assert encoder.encode(pa.array(batch, pa.string())).to_pylist() == expected
