"""Small test corpora with synthetic words and languages."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": ("ka", "ko", "ri", "mu", "ta", "no", "shi"),
    "bb": ("sch", "ung", "ber", "keit", "ö", "lich", "ver"),
    "cc": ("да", "ни", "ко", "ло", "ст", "ев"),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "123 456 !!! ...",
    "ÉCOLE école\u00a0İ \U0001f600 中文\x00\x1c\x85 \uffff",
    "same same same same same same same same same",
    "same same same same same same same same same",
    "x" * 20_000,
]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def words_of(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def create_texts_df(spark: SparkSession, texts) -> DataFrame:
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
