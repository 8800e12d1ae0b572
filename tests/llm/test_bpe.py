"""Test speculative byte-pair encoding against the tokenizers library and a naive reference BPE."""

import hashlib
import json
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tellerwatch.llm import jobs
from tellerwatch.llm.bpe import BytePairTokenizer, Codec
from tellerwatch.llm.conventions import BYTE_TOKENIZER, PACKING_TOKENIZER
from tellerwatch.llm.merges import MergeTable
from tellerwatch.llm.pretokens import character_classes
from tellerwatch.llm.tokenizing import read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, table


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


def encode_packed_ids(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def reference_bpe_merge(word: bytes, pairs: list[tuple]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    while candidates := [
        (pairs.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in pairs
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


def test_sample_digests_match_reference_tokenizer(spark, sample_dir, library):
    expected = set()
    for row in table(sample_dir):
        ids = encode_packed_ids(library, row["text"])
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        )
        expected.add((row["doc_id"], len(ids) // 4, *digests))
    assert (
        set(map(tuple, jobs.token_round_trips(spark, sample_dir).collect())) == expected
    )


def test_edge_case_texts_round_trip(spark, definition, library):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(0, 100_000),
        generate_text(1, 50_000).replace(" ", ""),
        "a" * 99_999,
    ]
    tokenizer = BytePairTokenizer(spark, definition)
    encoded_df = make_documents(spark, texts).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    actual = sorted(encoded_df.withColumn("text", tokenizer.decode("ids")).collect())
    assert [row[1:] for row in actual] == [
        (encode_packed_ids(library, text), text or "") for text in texts
    ]
    assert make_documents(spark, []).select(tokenizer.encode("text")).collect() == []


def test_decoding_random_ids_matches_reference_tokenizer(spark, definition, library):
    rng = random.Random(0)
    sequences = [
        rng.choices([*range(256), 50256, 60000], k=rng.randrange(9))
        for _ in range(3000)
    ]
    packed_df = spark.createDataFrame(
        [(np.array(ids, "<u4").tobytes(),) for ids in sequences], ["ids"]
    )
    actual = packed_df.select(
        BytePairTokenizer(spark, definition).decode("ids")
    ).collect()
    assert [text for (text,) in actual] == library.decode_batch(
        sequences, skip_special_tokens=False
    )


def test_encoding_random_texts_matches_reference_tokenizer(definition, library):
    rng = random.Random(0)
    fragments = [*"astrevmldS1٣'''.!   \n\t\r\x1c\x85  　é́漢🙂"]
    fragments += ["'ll", "'re", "<|endoftext|>", "<|endof", "text|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    code_points = [cp for cp in range(0, 0x110000, 13) if not 0xD800 <= cp < 0xE000]
    texts += [f"a{chr(cp)}1{chr(cp)}! {chr(cp)}'s" for cp in code_points]
    actual = Codec(json.loads(definition), character_classes()).encode(pa.array(texts))
    encoded = zip(texts, actual.to_pylist())
    mismatches = [
        text for text, ids in encoded if ids != encode_packed_ids(library, text)
    ]
    assert not mismatches


@pytest.mark.parametrize("seed", range(10))
def test_verify_distinguishes_correct_from_incorrect_proposals(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    pairs = []
    while len(pairs) < 14:
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens and len(left + right) < 6:
            pairs.append((left, right))
            tokens.append(left + right)
    merges = MergeTable(pairs)
    words = pa.array(
        [bytes(word) for n in range(1, 10) for word in product(b"ab", repeat=n)]
    )

    def decode_tokens(rows: pa.Array) -> list:
        rank_arrays = (np.frombuffer(row, np.int32) for row in rows.to_pylist())
        return [[merges.spellings[rank] for rank in ranks] for ranks in rank_arrays]

    expected = [reference_bpe_merge(word, pairs) for word in words.to_pylist()]
    proposals = merges.propose(words)
    right = [
        proposed == reference
        for proposed, reference in zip(decode_tokens(proposals), expected)
    ]
    assert merges.verify(proposals).tolist() == right and 0 < sum(right) < len(right)
    assert (
        decode_tokens(merges.encode(words))
        == decode_tokens(merges.merge(words))
        == expected
    )
    assert (
        decode_tokens(pa.array(map(merges.merge_long, words.to_pylist()))) == expected
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(spark, read_tokenizer(PACKING_TOKENIZER))
