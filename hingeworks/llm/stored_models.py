"""Save and load trained models, so that later batches of a corpus are scored consistently.

Each save writes a new version under its path, which becomes visible only once it is complete.
Loading reads the latest version, and the loaded model gives the same results as the saved one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from hingeworks.llm import segments
from hingeworks.llm.hmm import LanguageModel, HmmParameters, choose_alphabet
from hingeworks.llm.language_id import LanguageCrf
from hingeworks.llm.word_features import NUM_FEATURES, Lexicon
from hingeworks.storage.tables import VersionedTable


def save_language_crf(spark: SparkSession, model: LanguageCrf, path: str) -> None:
    """Save one row of weights per language, with the transitions and lexicon as table properties."""
    num_languages = len(model.languages)
    weights = segments.as_lists(
        model.weights.T.ravel(), np.full(num_languages, NUM_FEATURES)
    )
    weights_table = pa.table(
        {
            "place": np.arange(num_languages),
            "language": model.languages,
            "weights": weights,
        }
    )
    VersionedTable(spark, path).write(
        spark.createDataFrame(weights_table),
        transitions=model.transitions.tolist(),
        identities=model.lexicon.identities.tolist(),
        lists=model.lexicon.lists.tolist(),
    )


def load_language_crf(spark: SparkSession, path: str) -> LanguageCrf:
    table = VersionedTable(spark, path)
    weights_table = table.read().toArrow().sort_by("place")
    properties = table.properties()
    weights = weights_table["weights"].combine_chunks().flatten().to_numpy()
    return LanguageCrf(
        tuple(weights_table["language"].to_pylist()),
        Lexicon(
            np.array(properties["identities"], np.uint64),
            np.array(properties["lists"], np.uint64),
        ),
        weights.reshape(weights_table.num_rows, NUM_FEATURES).T.copy(),
        np.array(properties["transitions"]),
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save word counts with a distributed write, and the bounded-size matrices as properties."""
    VersionedTable(spark, path).write(
        model.lexicon,
        train_tokens=model.train_tokens,
        distinct_tokens=model.distinct_tokens,
        masses=model.masses.tolist(),
        parameters={
            name: values.tolist() for name, values in model.parameters._asdict().items()
        },
        log10_likelihoods=model.log10_likelihoods,
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    table = VersionedTable(spark, path)
    lexicon = table.read()
    properties = table.properties()
    return LanguageModel(
        lexicon,
        properties["train_tokens"],
        properties["distinct_tokens"],
        choose_alphabet(lexicon, properties["train_tokens"]),
        np.array(properties["masses"]),
        HmmParameters(
            **{
                name: np.array(values)
                for name, values in properties["parameters"].items()
            }
        ),
        properties["log10_likelihoods"],
    )
