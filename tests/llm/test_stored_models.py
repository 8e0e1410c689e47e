import random

import pytest

from hingeworks.llm import hmm, language_id, stored_models
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    generate_text,
    create_texts_df,
)
from tests.support import create_df

RNG = random.Random(0)
LABELLED_TEXTS = [
    (generate_text(RNG, 60, name), name) for name in SYLLABLES for _ in range(20)
]
# Too long to be sent to tasks, so its count comes from the stored table.
LONG_WORD = "ka" * 40
UNSEEN_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(RNG, 4, name) for name in SYLLABLES),
    LONG_WORD,
]


@pytest.fixture(
    params=[[*LABELLED_TEXTS, (LONG_WORD, "aa")], []], ids=["trained", "empty"]
)
def training(spark, request):
    return create_df(spark, "text string, lang string", request.param)


def test_crf_round_trip_preserves_predictions(spark, training, output):
    saved = language_id.train_language_crf(training)
    docs_df = create_texts_df(spark, UNSEEN_TEXTS)
    stored_models.save_language_crf(spark, saved, output)
    loaded = stored_models.load_language_crf(spark, output)
    before, after = (
        collect_sorted_by_id(language_id.identify_languages(docs_df, model))
        for model in (saved, loaded)
    )
    assert after == before


def test_language_model_round_trip_preserves_scores(spark, training, output):
    saved = hmm.train_language_model(training, iterations=2)
    docs_df = create_texts_df(spark, UNSEEN_TEXTS)
    stored_models.save_language_model(spark, saved, output)
    loaded = stored_models.load_language_model(spark, output)
    assert all(output in file for file in loaded.lexicon.inputFiles())
    assert collect_sorted_by_id(
        hmm.score_texts(docs_df, loaded)
    ) == collect_sorted_by_id(hmm.score_texts(docs_df, saved))


def test_missing_model_raises_file_not_found(spark, output):
    with pytest.raises(FileNotFoundError, match="no finished write"):
        stored_models.load_language_model(spark, output)
