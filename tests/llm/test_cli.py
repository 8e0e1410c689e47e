import os

import pytest

from hingeworks.llm.cli import main
from hingeworks.llm.queries import VOCABULARY_FILE
from tests.llm.corpus import DOCUMENT_SCHEMA
from tests.llm.test_warc import make_response_record, make_revisit_record
from tests.support import create_df


@pytest.fixture(scope="module")
def paths(spark, tmp_path_factory) -> dict[str, str]:
    input_dir = tmp_path_factory.mktemp("inputs")
    texts = ["ka ko ri", "ka ko ri", "mu ta no"]
    tables = {
        "docs": create_df(
            spark,
            DOCUMENT_SCHEMA,
            [(i, text, "aa", "web", 8) for i, text in enumerate(texts)],
        ),
        "weights": create_df(spark, "source string, weight int", [("web", 1)]),
        "vectors": create_df(
            spark, "vec_id long, embedding array<float>", [(1, [0.5]), (2, [1.0])]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(input_dir / name))
    (input_dir / "warc").write_bytes(
        make_response_record("full", 1) + b"\r\n\r\n" + make_revisit_record("again", 2)
    )
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    paths = {
        name: str(input_dir / name) for name in (*tables, "warc", "languages", "scorer")
    }
    main(["train-languages", paths["docs"], paths["languages"]])
    main(["train-scorer", paths["docs"], paths["scorer"]])
    return paths | {"ranks": ranks_path}


@pytest.mark.parametrize(
    "command, column, rows",
    [
        ("resolve-revisits warc", "payload", 1),
        ("identify-languages languages docs", "lang_pred", 3),
        ("scan-licenses docs", "notices", 3),
        ("fingerprint docs", "sketch", 3),
        ("deduplicate docs", "text", 2),
        ("score scorer docs", "score", 3),
        ("mix --share 2 docs weights", "epoch", 6),
        ("tokenize docs ranks", "token_ids", 3),
        ("shard --shards 2 docs", "shard", 3),
        ("search vectors vectors", "rank", 2),
    ],
)
def test_each_command_writes_its_result(spark, paths, output, command, column, rows):
    main([*(paths.get(arg, arg) for arg in command.split()), output])
    assert spark.read.parquet(output).dropna(subset=column).count() == rows
