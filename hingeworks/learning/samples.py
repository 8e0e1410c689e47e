"""Training datasets that support repeated aggregation passes.

Each sample is a row with three columns:

- ``features``: in the format expected by the dataset's codec;
- ``label``: an integer class;
- ``part``: an integer split ID, such as a fold, that determines which models train on the row.
"""

import math
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from hingeworks.learning.blocks import BLOCK_SCHEMA, Block, Codec, pack, unpack
from hingeworks.learning.model import LinearModel
from hingeworks.operators.rows import checksum

MAX_WIDTH = 2**23
# Approximate limit on the number of task results merged by one task or by the final collect.
FAN_IN = 32
# Task results larger than this in total are merged on the cluster before being collected.
MAX_COLLECTED_BYTES = 256 * 2**20
_BYTES_PER_SLOT = 12

Key = tuple[int, ...]
# A sparse update (key, indices, values), applied as sums[key][indices] += values.
Term = tuple[Key, np.ndarray, np.ndarray]
Sums = dict[Key, np.ndarray]
Contribution = Callable[[Block, object], Iterable[Term]]

_TERM_SCHEMA = "key array<int>, slots binary, values binary"
_PREDICTION_SCHEMA = "model int, part int, label int, margin double, prediction int"


@dataclass(frozen=True)
class Moments:
    """The sample count and each feature's sum, sum of squares and non-zero count."""

    count: int
    sums: np.ndarray
    squares: np.ndarray
    nonzeros: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    @property
    def deviation(self) -> np.ndarray:
        """The sample standard deviation; exactly 0 for a constant feature."""
        squared_deviations = self.squares - self.sums * self.mean
        has_variance = squared_deviations > 1e-12 * self.squares
        return np.sqrt(
            np.where(has_variance, squared_deviations, 0) / max(self.count - 1, 1)
        )


class Samples(ABC):
    """Base class for local and distributed training datasets."""

    width: int

    @abstractmethod
    def total(
        self,
        compute_terms: Contribution,
        size: int,
        context,
        num_keys: int | None = None,
    ) -> Sums:
        """Sum ``compute_terms(block, context)`` by key into vectors of length ``size``, in one pass.

        ``num_keys`` is the expected number of keys, estimated at two per part by default.
        """

    def labels(self, parts: Collection[int]) -> list[int]:
        """Return the distinct labels in ``parts``, in ascending order."""
        return sorted({label for part, label in self._moments if part in parts})

    def moments(
        self, parts: Collection[int], labels: Collection[int] | None = None
    ) -> Moments:
        totals = np.zeros(3 * self.width + 1)
        for (part, label), sums in self._moments.items():
            if part in parts and (labels is None or label in labels):
                totals += sums
        return Moments(int(totals[-1]), *totals[:-1].reshape(3, self.width))

    def counts(self) -> dict[tuple[int, int], int]:
        """Return the sample count for each ``(part, label)``."""
        return {key: int(sums[-1]) for key, sums in self._moments.items()}

    def count(self, parts: Collection[int] | None = None) -> int:
        return sum(
            n
            for (part, _), n in self.counts().items()
            if parts is None or part in parts
        )

    @cached_property
    def _moments(self) -> Sums:
        if self.width > MAX_WIDTH:
            raise ValueError(
                f"a model takes at most {MAX_WIDTH} features, not {self.width}"
            )
        sums = self.total(_moment_terms, 3 * self.width + 1, self.width)
        if not all(np.isfinite(values).all() for values in sums.values()):
            raise ValueError("some features are NaN or infinite")
        return dict(sorted(sums.items()))


class TaskSamples(Samples):
    """A small training dataset held in memory by the single task that trains on it."""

    def __init__(self, table: pa.Table, width: int, codec: Codec):
        self.width = width
        self._blocks = list(unpack(codec, pack(codec, table.to_batches())))

    def total(
        self,
        compute_terms: Contribution,
        size: int,
        context,
        num_keys: int | None = None,
    ) -> Sums:
        return _sum_terms(
            (term for block in self._blocks for term in compute_terms(block, context)),
            size,
        )


class ClusterSamples(Samples):
    """A distributed training dataset, cached for the duration of a ``with`` block.

    Every pass reads the cached blocks, so lineage doesn't grow. Blocks on a lost executor are
    recomputed from ``df``, so ``df`` and ``part`` must be deterministic.
    """

    def __init__(
        self, df: DataFrame, width: int, codec: Codec, part: Column | None = None
    ):
        self.width = width
        self.spark = df.sparkSession
        self._codec = codec
        self._rows = df.select(
            (lit(0) if part is None else part).cast("int").alias("part"),
            col("label").cast("int"),
            "features",
        )
        self._blocks = self._rows.mapInArrow(partial(pack, codec), BLOCK_SCHEMA)

    def __enter__(self) -> "ClusterSamples":
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def total(
        self,
        compute_terms: Contribution,
        size: int,
        context,
        num_keys: int | None = None,
    ) -> Sums:
        # The broadcast scales with the model size, not with the number of samples.
        context_bc = self.spark.sparkContext.broadcast(context)
        unpack_blocks = partial(unpack, self._codec)

        def aggregate_partition(batches):
            terms = (
                t
                for block in unpack_blocks(batches)
                for t in compute_terms(block, context_bc.value)
            )
            return _serialize_sums(_sum_terms(terms, size))

        num_tasks, num_parts = self._extent
        bytes_per_task = (num_keys or 2 * num_parts) * size * _BYTES_PER_SLOT
        try:
            sums_df = self._blocks.mapInArrow(aggregate_partition, _TERM_SCHEMA)
            return _sum_terms(
                _deserialize_terms(
                    _tree_reduce_sums(
                        sums_df, size, num_tasks, bytes_per_task
                    ).collect()
                ),
                size,
            )
        finally:
            context_bc.destroy()

    def checksum(self) -> str:
        """Return a checksum covering the features, label and part of every sample."""
        return checksum(self._rows)

    def predictions(
        self, models: Mapping[int, tuple[LinearModel, Collection[int]]]
    ) -> DataFrame:
        """Return ``(model, part, label, margin, prediction)`` rows for each model on its parts."""
        required_parts = sorted(
            {part for _, parts in models.values() for part in parts}
        )
        blocks_df = self._blocks.filter(col("part").isin(required_parts))
        return blocks_df.mapInArrow(
            partial(_predict, self._codec, dict(models)), _PREDICTION_SCHEMA
        )

    @cached_property
    def _extent(self) -> tuple[int, int]:
        """The number of tasks and parts that the blocks span. Materializes the cache."""
        task_parts_df = self._blocks.selectExpr("spark_partition_id() AS task", "part")
        num_tasks, num_parts = task_parts_df.selectExpr(
            "max(task) + 1", "max(part) - min(part) + 1"
        ).first()
        return num_tasks or 0, num_parts or 0


def _tree_reduce_sums(
    sums_df: DataFrame, size: int, num_tasks: int, bytes_per_task: int
) -> DataFrame:
    """Tree-reduce partial sums on the cluster until they are small enough to collect."""

    def merge_partial_sums(batches):
        rows = (row.values() for batch in batches for row in batch.to_pylist())
        return _serialize_sums(_sum_terms(_deserialize_terms(rows), size))

    while num_tasks > FAN_IN:
        num_tasks = math.ceil(num_tasks / FAN_IN)
        repartitioned_df = sums_df.withColumn(
            "source", spark_partition_id()
        ).repartition(num_tasks, "source")
        sums_df = repartitioned_df.drop("source").mapInArrow(
            merge_partial_sums, _TERM_SCHEMA
        )
    if num_tasks * bytes_per_task > MAX_COLLECTED_BYTES:
        sums_df = sums_df.repartition(num_tasks, "key").mapInArrow(
            merge_partial_sums, _TERM_SCHEMA
        )
    return sums_df


def _moment_terms(block: Block, width: int) -> Iterator[Term]:
    labels = np.unique(block.labels)
    label_masks = (labels[:, None] == block.labels).astype(float)
    values = block.rows.values.astype(float, copy=False)
    powers = values, values**2, (values != 0).astype(float)
    sums = [
        replace(block.rows, values=power).weighted_sums(label_masks) for power in powers
    ]
    indices = np.concatenate(
        [*(block.rows.columns + i * width for i in range(3)), [3 * width]]
    )
    for label, label_sums in zip(
        labels, np.column_stack([*sums, label_masks.sum(axis=1)])
    ):
        yield (block.part, int(label)), indices, label_sums


def _predict(codec: Codec, models: dict, batches: Iterator[pa.RecordBatch]):
    for block in unpack(codec, batches, np.float64):
        for model_id, (model, parts) in models.items():
            if block.part in parts:
                products = block.rows.products(model.weights[:, block.rows.columns])
                margins = products.T + model.intercepts
                yield pa.record_batch(
                    {
                        "model": np.full_like(block.labels, model_id),
                        "part": np.full_like(block.labels, block.part),
                        "label": block.labels,
                        "margin": margins.max(axis=1),
                        "prediction": model.decide(margins),
                    }
                )


def _sum_terms(terms: Iterable[Term], size: int) -> Sums:
    sums = defaultdict(partial(np.zeros, size))
    for key, indices, values in terms:
        sums[key][indices] += values
    return dict(sums)


def _serialize_sums(sums: Sums) -> Iterator[pa.RecordBatch]:
    for key, values in sums.items():
        indices = np.flatnonzero(values)
        yield pa.record_batch(
            {
                "key": pa.array([key], pa.list_(pa.int32())),
                "slots": [indices.astype(np.int32).tobytes()],
                "values": [values[indices].tobytes()],
            }
        )


def _deserialize_terms(rows: Iterable[Iterable]) -> Iterator[Term]:
    for key, indices, values in rows:
        yield tuple(key), np.frombuffer(indices, np.int32), np.frombuffer(values)
