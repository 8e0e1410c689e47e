"""Train on encoded records without materializing their feature vectors.

A full feature vector takes thousands of bytes per record, while its one-hot indices and code ids
take about fifty. Only the latter are cached; each pass recomputes the mean embeddings per block.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from hingeworks.learning.blocks import (
    Codec,
    DenseCodec,
    DenseRows,
    narrowed,
    compact_indices,
)
from hingeworks.learning.samples import ClusterSamples
from hingeworks.operators.encoding import RecordEncoder
from hingeworks.operators.vector_copy import EncodedLists, BroadcastVectors


def samples_from_records(
    records_df: DataFrame,
    key_cols: Sequence[str],
    encoder: RecordEncoder,
    part: Column | None = None,
) -> ClusterSamples:
    """Build a training set by encoding ``records_df``, which must have a ``label`` column."""
    coded_df, broadcast_vectors = encoder.vectors.attach(
        records_df, encoder.lists, key_cols
    )
    features_df = coded_df.withColumn(
        "features", struct(encoder.layout.ones(), "coded")
    )
    codec = _OneHotDenseCodec(
        encoder.layout.size, _MeanEmbeddingCodec(broadcast_vectors)
    )
    return ClusterSamples(features_df, encoder.size, codec, part)


def samples_from_encoded(
    encoded_df: DataFrame, encoder: RecordEncoder, part: Column | None = None
) -> ClusterSamples:
    """Build a training set from rows that already have ``label``, ``ones`` and ``embedded``."""
    features_df = encoded_df.withColumn("features", struct("ones", "embedded"))
    codec = _OneHotDenseCodec(encoder.layout.size, DenseCodec())
    return ClusterSamples(features_df, encoder.size, codec, part)


@dataclass(frozen=True)
class _OneHotDenseCodec:
    """Codec for the active indices of ``size`` one-hot features, followed by dense features."""

    size: int
    rest: Codec

    def pack(self, features: pa.Array) -> tuple[np.ndarray, ...]:
        active_indices, dense = features.flatten()
        one_hot_arrays = (
            *compact_indices(active_indices.flatten().to_numpy()),
            active_indices.value_lengths().to_numpy(),
        )
        return *map(narrowed, one_hot_arrays), *self.rest.pack(dense)

    def unpack(
        self, precision, one_hot_columns, local_indices, lengths, *packed_dense
    ) -> DenseRows:
        dense = self.rest.unpack(precision, *packed_dense)
        one_hot = np.zeros((len(lengths), len(one_hot_columns)), precision)
        one_hot[np.repeat(np.arange(len(lengths)), lengths), local_indices] = 1
        columns = np.concatenate([one_hot_columns, self.size + dense.columns])
        return DenseRows(columns, np.hstack([one_hot, dense.values]))


@dataclass(frozen=True)
class _MeanEmbeddingCodec:
    """Codec for the column added by ``CodeVectors.attach``; decodes it to mean embeddings."""

    vectors: BroadcastVectors

    def pack(self, features: pa.Array) -> tuple[np.ndarray, ...]:
        return tuple(map(narrowed, self.vectors.look_up(features)))

    def unpack(self, precision, *arrays) -> DenseRows:
        means = self.vectors.means(EncodedLists(*arrays), precision)
        return DenseRows(np.arange(means.shape[1]), means)
