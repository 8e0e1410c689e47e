"""Incremental retraining of the spam model on a stream of labelled mail."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from hingeworks.learning.model import LinearModel
from hingeworks.learning.svm import fit_svm
from hingeworks.learning.tuning import accuracies, roc_areas
from hingeworks.operators.joins import filter_by_keys
from hingeworks.operators.rows import get_latest_per_key, create_report_df
from hingeworks.operators.terms import TermHasher
from hingeworks.plans.spam_experiments import DEFAULT_REG_PARAM
from hingeworks.plans.text_classifier import TEXT_SEARCH, LabelledTexts, TextModel
from hingeworks.storage.scratch import stage
from hingeworks.storage.tables import VersionedTable
from hingeworks.streaming.labels import LabelledMailJob

_HISTORY_SCHEMA = """
    version bigint, samples bigint, samples_seen bigint,
    test_error double, test_roc_area double, train_error double
"""


class SpamRetrainingJob(LabelledMailJob):
    """Evaluates the current model on each micro-batch, then trains on it and saves a new version.

    Each message is used for training only once: a separate SVM is fitted per batch and averaged
    into the current model, weighted by sample count (parameter mixing; Mann et al., 2009). Each
    batch decays the weight of all earlier batches by ``retention``; values below 1 let the model
    adapt to concept drift.

    Mail without a label of 0 or 1 is buffered in ``parked_mail`` until one arrives. An SVM can't be
    fitted on a single class, so single-class mail is also buffered until the other class arrives.

    Model versions are saved to ``model_path``, from which ``TextModel.load`` loads the latest.
    """

    def __init__(
        self,
        files_df: DataFrame,
        label_lines: DataFrame,
        output: str,
        hasher: TermHasher = TermHasher(),
        strength: float = DEFAULT_REG_PARAM,
        retention: float = 1.0,
    ):
        super().__init__(files_df.select("file_name", "content"), label_lines, output)
        self.hasher = hasher
        self.strength = strength
        self.retention = retention
        self._models = self.table("model")
        self._history = self.keyed_table("history", ["version"], ["samples_seen"])
        self._parked = self.keyed_table(
            "parked_mail", ["file_name"], ["batch"], sort_by="mail_id"
        )
        self.model_path = self._models.path

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"model": self.writer()}

    def apply(
        self, new_files_df: DataFrame, relabelled_df: DataFrame, batch_id: int
    ) -> None:
        # parked_mail is written last, so a replayed batch sees the same buffered mail.
        if batch_id in self._parked.versions:
            return
        mail_df = new_files_df.withColumn("was_parked", lit(False))
        if self._parked.versions:
            mail_df = mail_df.unionByName(self._woken(relabelled_df))
        mail_df = stage(self.with_labels(mail_df), "labelled-batch")
        has_valid_label = coalesce(col("label").isin(0, 1), lit(False))
        can_train = (
            mail_df.filter(has_valid_label).select("label").distinct().count() == 2
        )
        if can_train:
            if batch_id not in self._models.versions:
                texts = LabelledTexts(mail_df, "file_name", "content")
                self._test_then_learn(texts, self._models, batch_id)
            metric_rows = [
                (batch_id, *self._models.properties(batch_id)["history"].values())
            ]
            self._history.upsert(
                create_report_df(self.spark, metric_rows, _HISTORY_SCHEMA), batch_id
            )

        state = when(has_valid_label, "learned" if can_train else "held").otherwise(
            "unlabelled"
        )
        updates_df = mail_df.filter(col("was_parked") | (state != "learned")).select(
            "file_name",
            "mail_id",
            state.alias("state"),
            when(state != "learned", col("content")).alias("content"),
            lit(batch_id).cast("bigint").alias("batch"),
        )
        self._parked.upsert(updates_df.dropDuplicates(["file_name"]), batch_id)

    def result(self) -> DataFrame:
        """Return one row per version. Test metrics evaluate the previous version on this batch."""
        if not self._history.versions:
            return create_report_df(self.spark, [], _HISTORY_SCHEMA)
        return self._history.read_unmerged().orderBy("version")

    def waiting(self) -> DataFrame:
        """Return mail not yet used for training, whose ``state`` is ``unlabelled`` or ``held``."""
        return self._parked.read().filter("state != 'learned'")

    def _woken(self, relabelled_df: DataFrame) -> DataFrame:
        """Return buffered mail to reprocess: ``held`` mail and mail with a new label line."""
        buffered_df = self._parked.read_unmerged()
        last_committed_batch = self._parked.versions[-1]
        last_trained_batch = max(
            (v for v in self._models.versions if v <= last_committed_batch), default=-1
        )
        held_df = buffered_df.filter(f"state = 'held' AND batch > {last_trained_batch}")
        matched_df = filter_by_keys(buffered_df, relabelled_df, ["file_name"])
        latest_df = get_latest_per_key(
            held_df.unionByName(matched_df), ["file_name"], ["batch"]
        )
        pending_df = latest_df.filter("state != 'learned'")
        return pending_df.select("file_name", "content", lit(True).alias("was_parked"))

    def _test_then_learn(
        self, texts: LabelledTexts, models: VersionedTable, batch_id: int
    ) -> None:
        current_model = (
            TextModel.load(self.spark, models.path) if models.versions else None
        )
        if current_model and current_model.hasher != self.hasher:
            raise ValueError(
                f"{models.path} was trained with {current_model.hasher}, not {self.hasher}"
            )
        with texts.samples(self.hasher) as samples:
            sample_count = samples.count()
            test_error = test_roc_auc = None
            if current_model:
                eval_models = {0: (current_model.linear, [0])}
                test_error = 1 - accuracies(samples, eval_models)[0]
                test_roc_auc = roc_areas(samples, eval_models)[0]
            fit_result = fit_svm(samples, TEXT_SEARCH.spec(self.strength))

        linear_model = fit_result.model
        total_weight = sample_count
        samples_seen = sample_count
        if current_model:
            previous_properties = models.properties()
            total_weight += self.retention * previous_properties["weight"]
            samples_seen += previous_properties["history"]["samples_seen"]
            linear_model = _interpolate_models(
                current_model.linear, linear_model, sample_count / total_weight
            )
        history = {
            "samples": sample_count,
            "samples_seen": samples_seen,
            "test_error": test_error,
            "test_roc_area": test_roc_auc,
            "train_error": fit_result.progress[0].train_error,
        }
        updated_model = TextModel(linear_model, self.hasher, self.strength)
        updated_model.save(models, batch_id, weight=total_weight, history=history)


def _interpolate_models(
    old: LinearModel, new: LinearModel, mixing_weight: float
) -> LinearModel:
    return LinearModel(
        old.weights + mixing_weight * (new.weights - old.weights),
        old.intercepts + mixing_weight * (new.intercepts - old.intercepts),
    )
