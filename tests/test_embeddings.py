import random
from itertools import groupby

import numpy as np
import pytest

from hingeworks.learning.skipgram import SkipGramConfig, learn_code_vectors
from hingeworks.operators import embeddings, neighbours
from hingeworks.operators.embeddings import CodeVectors
from hingeworks.operators.encoding import EncodingConfig, OneHotLayout, RecordEncoder
from tests.support import create_df, matrix, get_executed_plan, collect_sorted_tuples

VECTOR_SCHEMA = "list_name string, code string, embedding array<float>"


def cosine(a, b) -> float:
    return np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)


@pytest.mark.parametrize("copied_codes", [0, 1, 3])
def test_mean_embedding_denominator_includes_unknown_codes(
    spark, monkeypatch, copied_codes
):
    monkeypatch.setattr(
        embeddings, "MAX_COPY_BYTES", (embeddings.ENTRY_BYTES + 13) * copied_codes
    )
    vector_rows = [
        ("a", "x", [2.0, 4.0]),
        ("a", "ñ", [1.0, -1.0]),
        ("b", "x", [8.0, 8.0]),
    ]
    rows = [
        (1, "X", "x;ñ", "x"),
        (2, "x;unknown", None, ""),
        (3, "x;;x;Ñ; x", ";", None),
        (4, ";".join(["x"] * 1500 + ["y"] * 500), "", None),
        (1, "X", "x;ñ", "x"),
    ]
    embedded_df = CodeVectors(create_df(spark, VECTOR_SCHEMA, vector_rows), 2).embed(
        create_df(spark, "id int, a string, b string, c string", rows),
        ["b", "a", "c"],
        ["id"],
    )
    assert ("Join" not in get_executed_plan(embedded_df)) == (copied_codes == 3)
    assert collect_sorted_tuples(embedded_df.select("id", "embedded.*")) == [
        (1, [2, 1, 1], [1, 1, 0], [4.0, 4.0, 2.0, 4.0, 0.0, 0.0]),
        (1, [2, 1, 1], [1, 1, 0], [4.0, 4.0, 2.0, 4.0, 0.0, 0.0]),
        (2, [0, 2, 0], [0, 1, 0], [0.0, 0.0, 1.0, 2.0, 0.0, 0.0]),
        (3, [0, 4, 0], [0, 3, 0], [0.0, 0.0, 1.25, 1.75, 0.0, 0.0]),
        (4, [0, 2000, 0], [0, 1500, 0], [0.0, 0.0, 1.5, 3.0, 0.0, 0.0]),
    ]


def test_empty_vocabulary_yields_zero_embeddings(spark):
    df = create_df(spark, "id int, a string", [(1, "x;y")])
    embedded_df = CodeVectors(create_df(spark, VECTOR_SCHEMA, []), 2).embed_stacked(
        df, ["a"], ["id"]
    )
    assert collect_sorted_tuples(embedded_df) == [(1, "a", 2, 0, [0.0, 0.0])]


@pytest.fixture
def list_encoder(spark) -> RecordEncoder:
    """Return an encoder that embeds code ``n`` as ``[n]`` in list columns ``a`` and ``b``."""
    vector_rows = [(name, str(n), [float(n)]) for name in "ab" for n in range(60)]
    layout = OneHotLayout(EncodingConfig((), (), ("a", "b"), 100, -1000), ())
    return RecordEncoder(
        layout, CodeVectors(create_df(spark, VECTOR_SCHEMA, vector_rows), 1)
    )


@pytest.mark.parametrize("copy_bytes", [0, 2**20])
def test_equal_short_lists_are_adjacent_in_partition(
    spark, list_encoder, monkeypatch, copy_bytes
):
    monkeypatch.setattr(embeddings, "MAX_COPY_BYTES", copy_bytes)
    rows = [
        (n, "kept", f"{n};{n};{n}", [None, "1", "1;3", "3;1"][n % 4]) for n in range(60)
    ] * 2
    df = create_df(
        spark, "id int, short_list_0 string, a string, b string", rows
    ).coalesce(1)

    wide_df = list_encoder.with_embedded(df, ["id"])
    assert collect_sorted_tuples(wide_df) == sorted(
        (n, "kept", [n, min(n % 4, 2)]) for n, *_ in rows
    )
    stacked_df = list_encoder.vectors.embed_stacked(df, ["a", "b"], ["id"]).filter(
        "list_name = 'b'"
    )
    for result_df, mean_expr in (wide_df, "embedded[1]"), (stacked_df, "embedding[0]"):
        output_rows = result_df.selectExpr("spark_partition_id()", mean_expr).collect()
        assert len(list(groupby(output_rows))) == len(set(output_rows))


def test_embeds_streaming_dataframe(spark, list_encoder, tmp_path, output):
    df = create_df(
        spark, "id int, a string, b string", [(1, "2;4", None), (2, "1", "5")]
    )
    df.write.parquet(f"{tmp_path}/feed")
    stream_df = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/feed")
    writer = list_encoder.with_embedded(stream_df, ["id"]).writeStream.trigger(
        availableNow=True
    )
    writer.start(output, checkpointLocation=f"{tmp_path}/progress").awaitTermination()
    assert collect_sorted_tuples(spark.read.parquet(output)) == [
        (1, [3.0, 0.0]),
        (2, [1.0, 5.0]),
    ]


@pytest.fixture(scope="module")
def two_topics(spark):
    """Return code lists sampled from either a0-a5 or b0-b5; higher-numbered codes are rarer."""
    rng = random.Random(0)
    code_lists = [
        ";".join(
            f"{'ab'[n % 2]}{code}"
            for code in rng.choices(range(6), [9, 9, 9, 9, 1, 1], k=6)
        )
        for n in range(2000)
    ]
    code_lists += ["alone"] * 5 + ["four;four", "four;four", "", None]
    rows = [(text, f"once{n}") for n, text in enumerate(code_lists)]
    return create_df(spark, "topics string, sparse string", rows)


def test_cooccurring_codes_have_similar_embeddings(two_topics, caplog):
    config = SkipGramConfig(dimensions=10)
    rows = learn_code_vectors(two_topics, ["topics", "sparse"], config).collect()
    vectors = {row.code: row.embedding for row in rows}

    assert "no code occurs 5 times in sparse" in caplog.text
    frequent_codes = [
        "alone",
        *(topic + number for topic in "ab" for number in "012345"),
    ]
    assert sorted(row.code for row in rows) == sorted(frequent_codes)
    assert sum(row.occurrences for row in rows) == 12_005
    assert all(
        len(v) == 10 and np.isfinite(v).all() and np.any(v) for v in vectors.values()
    )
    for code in "12345":
        vector = vectors["a" + code]
        assert cosine(vector, vectors["a0"]) > cosine(vector, vectors["b0"]) + 0.2


def test_large_uniform_frequency_vocabulary_is_fully_trained(spark):
    num_groups = 16_700
    codes_expr = f"array_join(transform(sequence(0, 5), n -> concat(id % {num_groups}, '-', n)), ';')"
    df = spark.range(5 * num_groups).selectExpr(f"{codes_expr} AS codes")
    config = SkipGramConfig(dimensions=8, step_size=0.1, partitions=1)
    vectors_df = learn_code_vectors(df, ["codes"], config)
    assert vectors_df.schema["embedding"].metadata["partitions"] == {"codes": 1}

    vectors = matrix(vectors_df.toArrow().sort_by("code")["embedding"]).reshape(
        num_groups, 6, 8
    )
    vectors = vectors / np.linalg.norm(vectors, axis=2, keepdims=True)
    shuffled = np.random.default_rng(0).permutation(vectors[:, 1])
    related, unrelated = (
        (vectors[:, 0] * v).sum(axis=1) for v in (vectors[:, 1], shuffled)
    )
    assert related.mean() > unrelated.mean() + 0.2


def test_oversized_model_raises_memory_error(two_topics):
    with pytest.raises(MemoryError, match="13 codes"):
        learn_code_vectors(two_topics, ["topics"], SkipGramConfig(dimensions=10**9))


def test_returns_empty_table_when_no_code_meets_min_count(two_topics):
    vectors_df = learn_code_vectors(two_topics, ["sparse"])
    assert (vectors_df.count(), vectors_df.dtypes[-1]) == (
        0,
        ("embedding", "array<float>"),
    )


@pytest.mark.parametrize("codes_per_tile", [2, 16, 2048])
def test_nearest_codes_match_brute_force_search(spark, monkeypatch, codes_per_tile):
    monkeypatch.setattr(neighbours, "CODES_PER_TILE", codes_per_tile)
    rng = np.random.default_rng(0)
    # Small integer components produce many duplicate, parallel and zero vectors.
    rows = [
        ("many", f"{'éz'[n % 2]}{n}", rng.integers(-1, 2, 3).tolist())
        for n in range(50)
    ]
    rows += [
        ("few", "a", [1, 0, 0]),
        ("few", "b", [2, 0, 0]),
        ("few", "zero", [0, 0, 0]),
    ]
    rows += [("single", "a", [1, 1, 1])]

    nonzero_rows = [row for row in rows if any(row[2])]
    expected = []
    for name, code, vector in nonzero_rows:
        candidates = [
            (cosine(vector, v), c)
            for n, c, v in nonzero_rows
            if n == name and c != code
        ]
        nearest = sorted(
            candidates, key=lambda pair: (-round(pair[0], 9), pair[1].encode())
        )[:5]
        for rank, (similarity, neighbour) in enumerate(nearest, 1):
            expected.append((name, code, rank, neighbour, pytest.approx(similarity)))
    assert collect_sorted_tuples(
        neighbours.nearest_codes(create_df(spark, VECTOR_SCHEMA, rows))
    ) == sorted(expected)


def test_nearest_codes_prunes_tiles_of_distant_clusters(spark, monkeypatch):
    staged, original_stage = {}, neighbours.stage
    monkeypatch.setattr(neighbours, "CODES_PER_TILE", 20)
    monkeypatch.setattr(
        neighbours,
        "stage",
        lambda *args: staged.setdefault(args[1], original_stage(*args)),
    )
    points = np.eye(6)[np.arange(900) % 6] + np.random.default_rng(0).normal(
        0, 0.02, (900, 6)
    )
    rows = [("list", f"c{n}", point.tolist()) for n, point in enumerate(points)]
    assert (
        neighbours.nearest_codes(create_df(spark, VECTOR_SCHEMA, rows)).count()
        == 5 * 900
    )
    probe_ratio_df = staged["tile-visits"].selectExpr(
        "avg(size(hosts)) / count(DISTINCT tile)"
    )
    assert probe_ratio_df.first()[0] < 0.25
