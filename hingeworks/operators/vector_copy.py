"""Executor-side lookup and mean pooling of code embeddings from a broadcast matrix."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hingeworks.functions.text import LIST_SEPARATOR


class EncodedLists(NamedTuple):
    """Index-encoded code lists for a batch of records. Counts have shape ``(lists, records)``.

    ``found`` holds the matrix row index of each broadcast code, in list order. Known codes that
    were not broadcast arrive pre-aggregated, for the lists at the flat indices ``joined_at``.
    """

    code_counts: np.ndarray
    known_counts: np.ndarray
    copied_counts: np.ndarray
    found: np.ndarray
    joined_at: np.ndarray
    joined_sums: np.ndarray


class BroadcastVectors:
    """Broadcasts ``(list_name, code, embedding)`` rows as a matrix. Callers must limit its size."""

    def __init__(self, vectors: DataFrame, dimensions: int):
        table = (
            vectors.select("list_name", "code", "embedding")
            .toArrow()
            .sort_by("list_name")
        )
        vocabularies, offset = {}, 0
        for entry in pc.value_counts(table["list_name"]).to_pylist():
            codes = _codes_to_bytes(table["code"].slice(offset, entry["counts"]))
            vocabularies[entry["values"]] = {
                code: row for row, code in enumerate(codes, offset)
            }
            offset += len(codes)
        matrix = (
            pc.list_flatten(table["embedding"]).to_numpy().reshape(offset, dimensions)
        )
        self._dimensions = dimensions
        self._shared = vectors.sparkSession.sparkContext.broadcast(
            (vocabularies, matrix)
        )

    def look_up(self, batch: pa.StructArray) -> EncodedLists:
        """Encode a batch of the column produced by ``CodeVectors.attach``."""
        texts = batch.field("texts")
        lookups = map(self._look_up_list, texts.type.names, texts.flatten())
        code_counts, broadcast_counts, row_indices = zip(*lookups)

        list_indices, counts, sums = batch.field("joined").flatten().flatten()
        record_indices = batch.field("joined").value_parent_indices().to_numpy()
        joined_indices = list_indices.to_numpy() * len(batch) + record_indices
        known_counts = np.array(broadcast_counts)
        known_counts.flat[joined_indices] += counts.to_numpy()
        return EncodedLists(
            np.array(code_counts),
            known_counts,
            np.array(broadcast_counts),
            np.concatenate(row_indices),
            joined_indices,
            sums.flatten().to_numpy().reshape(-1, self._dimensions),
        )

    def means(self, encoded: EncodedLists, dtype: type = np.float64) -> np.ndarray:
        """Return one row per record, concatenating the mean embeddings of its code lists.

        Accumulates one position at a time across all lists. This keeps one vector per list in
        memory and sums each list in element order, so identical lists give identical results.
        """
        _, matrix = self._shared.value
        counts = encoded.copied_counts.ravel().astype(np.intp)
        longest_first = np.argsort(-counts)
        rank = np.argsort(longest_first)
        offsets = (np.cumsum(counts) - counts)[longest_first]

        sums = np.zeros((len(counts), self._dimensions), dtype)
        for position, num_active in enumerate(
            len(counts) - np.cumsum(np.bincount(counts))[:-1]
        ):
            sums[:num_active] += matrix.take(
                encoded.found[offsets[:num_active] + position], axis=0
            )
        sums[rank[encoded.joined_at]] += encoded.joined_sums
        sums /= np.maximum(encoded.code_counts.ravel()[longest_first, None], 1).astype(
            dtype
        )

        rank_by_record = rank.reshape(encoded.code_counts.shape).T
        return sums.take(rank_by_record, axis=0).reshape(len(rank_by_record), -1)

    def _look_up_list(self, list_name: str, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Look up each distinct code once, so cost scales with batch size, not vocabulary size."""
        vocabularies, _ = self._shared.value
        vocabulary = vocabularies.get(list_name, {})
        code_lists = pc.split_pattern(texts, LIST_SEPARATOR)
        record_indices = code_lists.value_parent_indices().to_numpy()
        is_code = pc.binary_length(code_lists.flatten()).to_numpy() > 0
        encoded = code_lists.flatten().dictionary_encode()
        dictionary_rows = [
            vocabulary.get(code, -1) for code in _codes_to_bytes(encoded.dictionary)
        ]
        row_indices = np.array(dictionary_rows, np.int32)[encoded.indices.to_numpy()]
        is_broadcast = is_code & (row_indices >= 0)
        counts = (
            np.bincount(record_indices[mask], minlength=len(texts))
            for mask in (is_code, is_broadcast)
        )
        return *counts, row_indices[is_broadcast]


def _codes_to_bytes(codes: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return codes.cast(pa.binary()).to_pylist()
