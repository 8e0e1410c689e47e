"""Input table readers shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from hingeworks.plans import spam
from hingeworks.plans.text_classifier import LabelledTexts
from hingeworks.sources.tables import read_table


def read_mail_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "mail_files"), read_table(
        spark, folder, "label_lines"
    )


def read_labelled_mail(spark: SparkSession, folder: str) -> LabelledTexts:
    return spam.prepare_labelled_mail(*read_mail_tables(spark, folder))
