"""Test tokenization and term counts using synthetic text."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, Tokenizer
from pyspark.sql.functions import col, explode, expr

from hingeworks.functions.text import list_codes, word_tokens
from hingeworks.operators import terms
from hingeworks.operators.terms import TermHasher
from tests.support import create_df, collect_sorted_tuples


def texts(spark, values):
    return create_df(spark, "id int, text string", enumerate(values))


def random_texts(spark):
    rng = random.Random(0)
    fragments = [*"aBÉİΣß;;  \t\n\r\x0b\f\xa0\x85\N{LINE SEPARATOR}\x1c\0😀", "word"]
    return texts(
        spark,
        ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)],
    )


def test_word_tokens_drops_only_trailing_empty_tokens(spark):
    expected = {
        "A  b\n\nC \n": ["a", "", "b", "", "c"],
        " a": ["", "a"],
        "no\xa0break, here.": ["no\xa0break,", "here."],
        " \r\n": [],
        "": [""],
        None: [""],
    }
    result_df = texts(spark, expected).select("text", word_tokens(col("text")))
    assert dict(collect_sorted_tuples(result_df)) == expected


def test_list_codes_preserves_order_duplicates_and_spaces(spark):
    expected = {
        "A1;;B2; c3;A1;": ["a1", "b2", " c3", "a1"],
        "; ;Ñ": [" ", "ñ"],
        "": [],
        None: [],
    }
    result_df = texts(spark, expected).select("text", list_codes(col("text")))
    assert dict(collect_sorted_tuples(result_df)) == expected


@pytest.mark.parametrize(
    "ours, theirs",
    [(word_tokens, Tokenizer), (list_codes, lambda: RegexTokenizer(pattern=";"))],
)
def test_tokenization_matches_spark_ml(spark, ours, theirs):
    tokenized_df = (
        theirs()
        .setInputCol("text")
        .setOutputCol("theirs")
        .transform(random_texts(spark))
    )
    assert tokenized_df.filter(ours(col("text")) != col("theirs")).collect() == []


@pytest.mark.parametrize(
    "variant, buckets",
    [("standard", [467, 889, 473, 903, 372]), ("legacy", [170, 48, 473, 806, 372])],
)
def test_tokens_hash_to_expected_buckets(spark, variant, buckets):
    words_df = texts(spark, ["a", "Hello", "spam", "é", ""])
    counts_df = TermHasher(variant=variant).counts(words_df, "text")
    assert collect_sorted_tuples(counts_df) == [
        (n, bucket, 1) for n, bucket in enumerate(buckets)
    ]


def test_legacy_counts_match_grouping_by_sql_hash(spark):
    df = random_texts(spark)
    tokens_df = df.select("id", explode(word_tokens(col("text"))).alias("token"))
    expected_df = tokens_df.groupBy("id", expr("pmod(hash(token), 7)")).count()
    assert collect_sorted_tuples(
        TermHasher(7, "legacy").counts(df, "text")
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("variant", ["standard", "legacy"])
def test_counts_all_tokens_in_long_text(spark, variant):
    long_text_df = texts(spark, [" ".join(f"w{n % 5000}" for n in range(200_000))])
    assert (
        sum(
            row[2]
            for row in collect_sorted_tuples(
                TermHasher(1000, variant).counts(long_text_df, "text")
            )
        )
        == 200_000
    )


def test_hasher_rejects_zero_buckets():
    with pytest.raises(ValueError, match="positive bucket count"):
        TermHasher(0)


def test_tfidf_matches_spark_ml(spark):
    df = texts(spark, ["a b a", "a c", "a c", " ", "a"])
    tokens_df = Tokenizer(inputCol="text", outputCol="tokens").transform(df)
    counts_df = HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=1000
    ).transform(tokens_df)
    tfidf_rows = (
        IDF(inputCol="counts", outputCol="tfidf")
        .fit(counts_df)
        .transform(counts_df)
        .collect()
    )
    expected = {
        (row.id, int(bucket)): value
        for row in tfidf_rows
        for bucket, value in zip(row.tfidf.indices, row.tfidf.values)
    }
    result_rows = terms.tfidf(df, "id", "text", TermHasher()).collect()
    assert {(row.id, row.bucket): row.tfidf for row in result_rows} == pytest.approx(
        expected
    )


def test_bucket_contents_breaks_ties_by_smallest_token(spark):
    result_df = terms.bucket_contents(
        texts(spark, ["é z é", "z a"]), "text", TermHasher(1)
    )
    assert collect_sorted_tuples(result_df) == [(0, 3, 5, "z", 2)]


def test_vocabulary_size_estimates_are_within_tolerance(spark):
    rng = np.random.default_rng(0)
    rows = [("blank", " "), ("empty", None), ("empty", "")]
    for mailbox, vocab_size in {"tiny": 5, "small": 900, "large": 60_000}.items():
        rows += [
            (mailbox, " ".join(map(str, rng.integers(vocab_size, size=500))))
            for _ in range(200)
        ]
    result_df = terms.vocabulary_sizes(
        create_df(spark, "box string, text string", rows), "box", "text"
    )

    for row in result_df.collect():
        group_texts = [
            text for mailbox, text in rows if row.overall or mailbox == row.box
        ]
        token_counts = Counter(
            token for text in group_texts for token in (text.split() if text else [""])
        )
        assert (row.texts, row.tokens) == (len(group_texts), token_counts.total())
        assert row.distinct_tokens == pytest.approx(len(token_counts), rel=0.03)
    assert result_df.count() == 6
