"""Checkpointing that lets a hyperparameter search resume after a restart."""

import io
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from hingeworks.learning.model import LinearModel
from hingeworks.operators.rows import create_report_df
from hingeworks.storage import filesystem
from hingeworks.storage.tables import VersionedTable

Scores = dict[str, float | None]

_TRIAL_SCHEMA = """
    trial int, scores map<string,double>,
    weights array<array<double>>, intercepts array<double>, classes array<int>
"""


@dataclass(frozen=True)
class Trial:
    """A fitted model and its evaluation scores."""

    model: LinearModel
    scores: Scores


class TrialStore:
    """Stores completed trials in a table at ``path``, plus a checkpoint of each training pass.

    Trials that share passes tend to finish together, so the table alone would save little work.
    On restart, the checkpoints are replayed to restore unfinished trials, losing at most one pass.

    ``fingerprint`` identifies the samples and settings. A mismatch raises ``ValueError``.
    """

    def __init__(self, spark: SparkSession, path: str, fingerprint: str):
        self._spark = spark
        self._trials = VersionedTable(spark, path)
        self._passes = f"{path}/_passes"
        fingerprint_path = f"{path}/_setup.txt"
        if not filesystem.exists(spark, fingerprint_path):
            filesystem.create_file_atomically(
                spark, fingerprint_path, fingerprint.encode()
            )
        elif filesystem.read(spark, fingerprint_path) != fingerprint.encode():
            raise ValueError(
                f"{path} holds trials on other samples or settings; use a new path"
            )

    def finished_trials(self) -> dict[int, Trial]:
        rows = self._trials.read_all().collect() if self._trials.versions else []
        return {
            row.trial: Trial(
                LinearModel.of(row.weights, row.intercepts, row.classes), row.scores
            )
            for row in rows
        }

    def add_trials(self, trials: Mapping[int, Trial]) -> None:
        rows = [
            (trial_id, trial.scores, *trial.model.to_lists().values())
            for trial_id, trial in trials.items()
        ]
        self._trials.write(create_report_df(self._spark, rows, _TRIAL_SCHEMA))

    def past_passes(self) -> Iterator[Mapping[str, np.ndarray]]:
        for name in self._pass_files():
            yield np.load(
                io.BytesIO(filesystem.read(self._spark, f"{self._passes}/{name}"))
            )

    def add_pass(self, sums: Mapping[str, np.ndarray]) -> None:
        buffer = io.BytesIO()
        np.savez(buffer, **sums)
        path = f"{self._passes}/{len(self._pass_files()):06d}.npz"
        filesystem.create_file_atomically(self._spark, path, buffer.getvalue())

    def _pass_files(self) -> list[str]:
        return [
            name
            for name in filesystem.list_names(self._spark, self._passes)
            if name.endswith(".npz")
        ]
