import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hingeworks.llm import bpe, pretokens
from hingeworks.llm.queries import load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    create_texts_df,
)
from tests.support import create_df, get_executed_plan

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(
        {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    )


def make_tiktoken_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    options = {"pat_str": pattern, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


def test_rank_queue_pops_buckets_in_rank_order_across_levels():
    queue = bpe.RankQueue(300_000)
    ranks = [299_999, 0, 64, 63, 4096, 262_144, 64]
    for position, rank in enumerate(ranks):
        queue.push(rank, np.array([position]))
    popped = {}
    while queue:
        rank, positions = queue.pop()
        popped[rank] = positions.tolist()
    assert list(popped) == sorted(set(ranks))
    assert popped[64] == [2, 6]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(" \n\t\x1c\x85\u00a0\u2003'sdtrelA09.é中😀\u0301") | st.text(),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.lists(st.text("ab", max_size=40), min_size=1),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    ids = bpe.Vocabulary(ranks).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.text("  \n\u2003'''strevmld1.é\x00", max_size=12), min_size=1, max_size=8
    )
)
def test_pretokenization_matches_split_regex(texts):
    matches = [regex.findall(bpe.SPLIT_PATTERN, text) for text in texts]
    tokens, counts = pretokens.split(pa.array(texts))
    assert tokens.to_pylist() == [
        match.encode() for text_matches in matches for match in text_matches
    ]
    assert counts.tolist() == list(map(len, matches))


def test_code_point_classification_matches_tiktoken():
    # Each prefix merges with the next byte unless there is a pre-token boundary between them.
    prefixes = "a1!"
    pairs = [prefix.encode() + byte for prefix in prefixes for byte in BYTE_RANKS]
    ranks = BYTE_RANKS | {pair: 256 + rank for rank, pair in enumerate(pairs)}
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = ["\n".join(prefix + char for char in chars) for prefix in prefixes]
    ids = bpe.Vocabulary(ranks).encode(pa.array(texts))
    for actual_ids, text in zip(ids, texts):
        assert np.array_equal(actual_ids.values, make_tiktoken_encoder(ranks)(text))


def test_custom_split_pattern_matches_tiktoken():
    ranks = BYTE_RANKS | {b"12": 256, b"34": 257, b"45": 258}
    pattern = r"\d{1,3}|[a-z]+"
    texts = ["12345 ab", "", "?"]
    ids = bpe.Vocabulary(ranks, pattern).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(make_tiktoken_encoder(ranks, pattern), texts))


def test_encoding_is_independent_of_chunk_size(vocabulary, expected_ids, monkeypatch):
    for name, size in {
        "_PART_BYTES": 50,
        "_SHARED_BYTES": 400,
        "_LIST_BYTES": 90,
    }.items():
        monkeypatch.setattr(bpe, name, size)
    rng = random.Random(1)
    texts = [
        "",
        "x" * 500,
        "",
        *(generate_text(rng, rng.randrange(15)) for _ in range(40)),
        "",
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_encodes_very_long_pretokens(vocabulary, expected_ids):
    long_word = generate_text(random.Random(0), 200_000).replace(" ", "")
    texts = [long_word[:30_000], "a" * 30_001, "=" * 9_999, " " * 5_000 + "x"]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )
    (decoded,) = vocabulary.decode(vocabulary.encode(pa.array([long_word])))
    assert decoded.as_py() == long_word.encode()


def test_handles_edge_case_texts_and_column_name_collisions(
    spark, vocabulary, expected_ids
):
    docs_df = create_texts_df(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "1 AS token_ids", "2 AS decoded"
    )
    decoded_df = bpe.decode_ids(bpe.encode_texts(docs_df, vocabulary), vocabulary)
    assert "Exchange" not in get_executed_plan(decoded_df)
    for text, row, packed_row in zip(
        EDGE_CASE_TEXTS,
        collect_sorted_by_id(decoded_df),
        collect_sorted_by_id(bpe.round_trip(docs_df, vocabulary)),
    ):
        assert row.token_ids == expected_ids(text or "")
        assert row.token_ids == np.frombuffer(packed_row.packed_ids, "<u4").tolist()
        assert row.decoded == packed_row.decoded == (text or "").encode()
        assert packed_row.n_tokens == len(row.token_ids)
    assert bpe.round_trip(create_texts_df(spark, []), vocabulary).collect() == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [], [64], [64, None], [-1], [vocabulary.size], [2**40]]
    ids_df = create_df(spark, "doc_id long, token_ids array<long>", enumerate(id_lists))
    decoded = [
        row.decoded for row in collect_sorted_by_id(bpe.decode_ids(ids_df, vocabulary))
    ]
    assert decoded == [b"", b"", b"a", None, None, None, None]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
