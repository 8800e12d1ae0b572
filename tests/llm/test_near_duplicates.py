"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tellerwatch.llm import jobs, minmax
from tellerwatch.llm.components import find_connected_components
from tellerwatch.llm.minmax import SimilaritySettings
from tellerwatch.llm.near_duplicates import find_near_duplicates
from tellerwatch.llm.overlaps import prune_large_pools
from tellerwatch.sources.folders import ScratchSpace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    split_words,
)


def make_shingles(text: str | None, shingle_size: int) -> set:
    words = split_words(text, lower=True)
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
    return {" ".join(words[start : start + shingle_size]) for start in starts}


def brute_force_groups(texts: dict[int, str | None], shingle_size: int) -> set[tuple]:
    shingle_sets = {
        doc_id: make_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return {
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    }


def apply_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_sample_groups_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in table(sample_dir)}
    actual = jobs.near_duplicate_groups(spark, sample_dir).collect()
    assert len(actual) == len(texts) and set(map(tuple, actual)) == brute_force_groups(
        texts, 4
    )


def test_transitive_chains_large_clusters_and_edge_cases_match_brute_force(spark):
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    shared_prefix = generate_text(3, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base_text.upper()] * 30,
        *(apply_edits(base_text, 1 + seed % 6, seed) for seed in range(120)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(
            f"{shared_prefix} {generate_text(seed, seed % 25)}"
            for seed in range(100, 200)
        ),
        "a b c d e f g h",
        "a b c d e f g h i",
        generate_text(4, 100_000),
        apply_edits(generate_text(4, 100_000), 500, 0),
    ]
    random.Random(0).shuffle(texts)
    doc_ids = list(range(len(texts)))
    documents_df = make_documents(
        spark, [*texts, texts[7], base_text], doc_id=[*doc_ids, 7, None]
    )
    actual = list(
        map(tuple, find_near_duplicates(documents_df, block_shingles=8_000).collect())
    )
    null_id_row = (None, len(make_shingles(base_text, 5)), None, True)
    assert len(actual) == len(texts) + 2
    assert set(actual) == brute_force_groups(dict(enumerate(texts)), 5) | {null_id_row}


def make_templated_pages() -> list[str]:
    """Generate pages with about 75% similarity, followed by near duplicates of the first two."""
    template = generate_text(5, 100)
    pages = [
        " ".join([template, *(f"p{page}w{n}" for n in range(15))])
        for page in range(300)
    ]
    return [*pages, f"{pages[0]} more", pages[1].replace("p1w14", "other")]


def test_prunes_templated_pages_before_comparison(spark):
    pages = [*make_templated_pages(), f"{generate_text(5, 100)} {generate_text(6, 40)}"]
    rows = [
        (0, doc_id, len(make_shingles(page, 5)), True)
        for doc_id, page in enumerate(pages)
    ]
    members_df = spark.createDataFrame(
        rows, ["pool", "doc_id", "n_shingles", "is_probe"]
    )
    texts_df = make_documents(spark, pages).select("doc_id", "text")
    pruned_df = prune_large_pools(
        members_df, texts_df, SimilaritySettings(), 4_000, ScratchSpace(spark)
    )
    assert sorted(row.doc_id for row in pruned_df.collect()) == list(range(302))
    assert sorted(row.doc_id for row in pruned_df.filter("is_probe").collect()) == [
        0,
        1,
        300,
        301,
    ]


def test_pruning_preserves_near_duplicate_groups(spark):
    template = generate_text(5, 100)
    texts = [
        *make_templated_pages(),
        *(f"{template} {generate_text(size, size)}" for size in range(9, 40)),
    ]
    actual = find_near_duplicates(
        make_documents(spark, texts), block_shingles=4_000
    ).collect()
    assert set(map(tuple, actual)) == brute_force_groups(dict(enumerate(texts)), 5)


def test_signatures_give_unbiased_jaccard_estimate_with_lower_variance_than_minhash():
    texts = pa.array(["a b c d e f", "c d e f g h"])
    estimates = []
    for seed in range(400):
        settings = SimilaritySettings(shingle_words=1, seed=seed)
        left_signature, right_signature = minmax.compute_signatures(
            minmax.compute_shingle_sets(texts, settings), settings
        )
        estimates.append(np.mean(left_signature == right_signature))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.25 / len(left_signature)


def test_connected_components_resolve_long_chains(spark):
    nodes = random.Random(0).sample(range(1, 41), 40)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (100, 101), (7, 7)], "a long, b long"
    )
    roots = dict(find_connected_components(edges_df, ScratchSpace(spark)).collect())
    assert roots == dict.fromkeys(range(2, 41), 1) | {101: 100}


@pytest.mark.parametrize(
    "wrong", [{"shingle_words": 0}, {"percent": 100}, {"miss_rate": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        SimilaritySettings(**wrong)
