"""Samples packed into small matrix blocks, which tasks read on every training pass.

Each block is serialized as one binary value, so Spark can cache it and transfer it to Python as a
memory copy instead of value by value. A codec defines how features are stored within a block.
"""

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa

BLOCK_SCHEMA = "part int, packed binary"
ROWS_PER_BLOCK = 1024
# Dense BLAS is faster than sparse multiplication once density * model count exceeds this.
DENSITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class DenseRows:
    """Dense matrix of ``values`` for a subset of feature ``columns``; other features are zero."""

    columns: np.ndarray
    values: np.ndarray

    def products(self, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row of ``weights`` with every sample."""
        return weights.astype(self.values.dtype, copy=False) @ self.values.T

    def weighted_sums(self, sample_weights: np.ndarray) -> np.ndarray:
        """Compute the weighted sum of the samples for each row of ``sample_weights``."""
        return sample_weights @ self.values

    def suited_to(self, num_models: int) -> "DenseRows":
        return self


@dataclass(frozen=True)
class SparseRows:
    """Sparse counterpart of ``DenseRows``.

    ``places`` holds each value's index into ``columns``; ``lengths`` holds the value count per row.
    """

    columns: np.ndarray
    values: np.ndarray
    places: np.ndarray
    lengths: np.ndarray

    def products(self, weights: np.ndarray) -> np.ndarray:
        nonempty = np.flatnonzero(self.lengths)
        offsets = (np.cumsum(self.lengths) - self.lengths)[nonempty]
        result = np.zeros((len(weights), len(self.lengths)))
        for row, vector in zip(result, weights):
            row[nonempty] = np.add.reduceat(
                vector.take(self.places) * self.values, offsets
            )
        return result

    def weighted_sums(self, sample_weights: np.ndarray) -> np.ndarray:
        weighted_values = (
            np.repeat(row, self.lengths) * self.values for row in sample_weights
        )
        return np.stack(
            [
                np.bincount(self.places, values, len(self.columns))
                for values in weighted_values
            ]
        )

    def suited_to(self, num_models: int) -> "DenseRows | SparseRows":
        """Return the faster format, sparse or dense, for ``num_models``, preserving the dtype."""
        num_rows = len(self.lengths)
        num_cols = len(self.columns)
        if (
            len(self.values) * num_models <= DENSITY_THRESHOLD * num_rows * num_cols
            or num_models == 1
        ):
            return self
        dense = np.zeros(num_rows * num_cols, self.values.dtype)
        dense[np.repeat(np.arange(num_rows) * num_cols, self.lengths) + self.places] = (
            self.values
        )
        return DenseRows(self.columns, dense.reshape(num_rows, num_cols))


@dataclass(frozen=True)
class Block:
    """Labels and features for samples from a single part, such as a fold or group."""

    part: int
    labels: np.ndarray
    rows: DenseRows | SparseRows


class Codec(Protocol):
    """Encodes a block's ``features`` for caching and decodes them into a matrix."""

    def pack(self, features: pa.Array) -> tuple[np.ndarray, ...]:
        """Encode a batch of features as compact arrays."""

    def unpack(self, precision: type, *arrays: np.ndarray) -> DenseRows | SparseRows:
        """Decode the output of ``pack`` into a matrix with at least the given ``precision``."""


class DenseCodec:
    """Codec for fixed-length feature arrays."""

    def pack(self, features: pa.Array) -> tuple[np.ndarray, ...]:
        values = features.flatten().to_numpy().reshape(len(features), -1)
        columns = np.flatnonzero(values.any(axis=0))
        return columns, values.take(columns, axis=1)

    def unpack(self, precision, columns, values) -> DenseRows:
        return DenseRows(columns, values.astype(precision, copy=False))


class SparseCodec:
    """Codec for sparse vectors stored as structs of ``indices`` and ``values``."""

    def pack(self, features: pa.Array) -> tuple[np.ndarray, ...]:
        indices = features.field("indices")
        columns, local_indices = compact_indices(indices.flatten().to_numpy())
        values = features.field("values").flatten().to_numpy()
        return tuple(
            map(
                narrowed,
                (columns, values, local_indices, indices.value_lengths().to_numpy()),
            )
        )

    def unpack(self, precision, columns, values, local_indices, lengths) -> SparseRows:
        columns, local_indices, lengths = (
            arr.astype(np.intp) for arr in (columns, local_indices, lengths)
        )
        return SparseRows(columns, values.astype(float), local_indices, lengths)


def compact_indices(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ``indices`` and the inverse mapping, as ``np.unique`` does."""
    is_used = np.bincount(indices) > 0
    return np.flatnonzero(is_used), (np.cumsum(is_used) - 1)[indices]


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast ``numbers`` to the smallest lossless unsigned dtype, if one exists."""
    max_value = numbers.max(initial=0)
    if not (numbers.min(initial=0) >= 0 and max_value < 2**32):
        return numbers
    downcast = numbers.astype(np.min_scalar_type(int(max_value)))
    return downcast if np.array_equal(downcast, numbers) else numbers


def pack(codec: Codec, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows of ``part``, ``label`` and ``features`` into ``BLOCK_SCHEMA`` rows."""
    for batch in batches:
        parts = batch["part"].to_numpy()
        labels = batch["label"].to_numpy()
        sort_order = np.argsort(parts, kind="stable")
        for part_indices in np.split(
            sort_order, np.flatnonzero(np.diff(parts[sort_order])) + 1
        ):
            for start in range(0, len(part_indices), ROWS_PER_BLOCK):
                row_indices = part_indices[start : start + ROWS_PER_BLOCK]
                arrays = labels[row_indices], *codec.pack(
                    batch["features"].take(row_indices)
                )
                yield pa.record_batch(
                    {"part": parts[row_indices[:1]], "packed": [pickle.dumps(arrays)]}
                )


def unpack(
    codec: Codec, batches: Iterable[pa.RecordBatch], precision: type = np.float32
) -> Iterator[Block]:
    """Deserialize packed blocks. Single precision is faster and sufficient for optimization."""
    for batch in batches:
        for part, packed in zip(batch["part"], batch["packed"]):
            labels, *arrays = pickle.loads(packed.as_buffer())
            yield Block(part.as_py(), labels, codec.unpack(precision, *arrays))
