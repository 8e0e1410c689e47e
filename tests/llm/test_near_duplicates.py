import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from hingeworks.llm import near_duplicates
from hingeworks.llm.minhash import MinHash
from hingeworks.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from hingeworks.operators import joins
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, create_texts_df, words_of
from tests.support import create_df, collect_sorted_tuples


def shingles_of(text) -> set:
    words = words_of(text)
    return (
        {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force(texts) -> list[tuple]:
    shingle_sets = list(map(shingles_of, texts))
    groups = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, n == group) for n, group in enumerate(groups)
    ]


def make_numbered_words(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def apply_random_edits(rng, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_corpus() -> list:
    """Build a shuffled corpus for near-duplicate detection.

    Includes exact duplicates, a transitive chain, pairs near the similarity threshold,
    a cluster of loosely similar texts and many texts that share one passage.
    """
    rng = random.Random(3)
    base, loose_base, passage = (generate_text(rng, 120) for _ in range(3))
    passage_texts = [
        f"{passage} {generate_text(rng, rng.randint(15, 70))}" for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "two\twords",
        *[base.upper()] * 30,
        *(apply_random_edits(rng, base, 2) for _ in range(60)),
        *(apply_random_edits(rng, loose_base, 3) for _ in range(60)),
        *(make_numbered_words(start, start + 104) for start in range(0, 240, 12)),
        *(
            make_numbered_words(0, 4 + size, f"p{pair}-")
            for pair in range(6)
            for size in (100, 74 + pair % 2)
        ),
        *passage_texts,
        *(apply_random_edits(rng, text, 1) for text in passage_texts[:10]),
        *(generate_text(rng, 50) for _ in range(30)),
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    assert collect_sorted_tuples(
        near_duplicate_groups(create_texts_df(spark, texts))
    ) == brute_force(texts)


def test_large_buckets_without_broadcast_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 8)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    texts = make_near_duplicate_corpus()
    assert collect_sorted_tuples(
        near_duplicate_groups(create_texts_df(spark, texts))
    ) == brute_force(texts)


def test_hashed_and_exact_shingle_sets_have_equal_sizes():
    texts = [text or "" for text in make_near_duplicate_corpus()] + [
        make_numbered_words(0, 200_000) * 2
    ]
    _, sizes = MinHash().shingle_hashes(pa.array(texts))
    assert sizes.tolist() == [len(shingles_of(text)) for text in texts]
    assert sizes.tolist() == [len(MinHash().shingles(text.encode())) for text in texts]


@pytest.mark.parametrize("common, error", [(300, 0.04), (360, 0.025), (392, 0.012)])
def test_odd_sketch_error_decreases_with_similarity(common, error):
    minhash = MinHash()
    texts = [
        make_numbered_words(0, size + 4, f"{pair}-")
        for pair in range(300)
        for size in (400, common)
    ]
    _, _, buckets, sketches = minhash.sign(pa.array(texts))
    bitmaps = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(
        300, 2, -1
    )
    distances = np.bitwise_count(bitmaps[:, 0] ^ bitmaps[:, 1]).sum(axis=1)
    estimates = minhash.similarity(distances)
    assert (
        estimates.mean() == pytest.approx(common / 400, abs=0.007)
        and estimates.std() < error
    )
    assert distances.max() <= minhash.max_distance
    keys = buckets.values.to_numpy().reshape(300, 2, -1)
    assert (keys[:, 0] == keys[:, 1]).mean() == pytest.approx(
        (common / 400) ** 5, abs=0.02
    )


def test_deduplication_handles_edge_case_keys_and_column_name_collisions(spark):
    text = make_numbered_words(0, 50)
    rows = [(5, text), (-2, text + " more"), *[(None, text), (7, "x")] * 2, (8, None)]
    docs_df = create_df(spark, "doc_id long, text string", rows).selectExpr(
        "*", "0 AS kept", "1 AS id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_tuples(deduplicated_df)] == [
        None,
        None,
        -2,
        7,
        8,
    ]


def test_key_with_conflicting_texts_is_not_grouped_with_other_keys(spark):
    docs_df = create_df(
        spark,
        "doc_id long, text string",
        [(1, "a"), (1, "b"), (2, "a"), *[(3, "a")] * 2],
    )
    groups_df = near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert collect_sorted_tuples(groups_df) == [(1, 1), (1, 1), (2, 2), (3, 2), (3, 2)]


@pytest.mark.parametrize("texts", [[], [None, "", "alone"]])
def test_handles_input_without_duplicates(spark, texts):
    assert collect_sorted_tuples(
        near_duplicate_groups(create_texts_df(spark, texts))
    ) == brute_force(texts)
