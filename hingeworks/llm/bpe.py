"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Each task splits its texts into pre-tokens, deduplicates them and concatenates them into one linked
list of bytes. Adjacent pairs are bucketed by merge rank, and the lowest-ranked bucket is merged in
one vectorized step. Pre-tokens are never rescanned, so a megabyte of text without spaces costs no
more per byte than a single word.
"""

import base64
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from hingeworks.llm import pretokens, segments
from hingeworks.llm.pretokens import SPLIT_PATTERN
from hingeworks.llm.texts import chunks, text_or_empty, with_computed_columns

# Texts are split and reassembled in small chunks, but pre-tokens are deduplicated across many
# chunks so that they share the merge work.
_PART_BYTES = 2**19
_SHARED_BYTES = 9 * 2**19
_LIST_BYTES = 3 * 2**19
_CHUNK_IDS = 2**20
_NODES_PER_BATCH = 2**17
_NONE = -1


class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank, and the merge rank of every mergeable pair."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.pattern = pattern
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(tokens_by_rank.get, range(self.size)), pa.binary())
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        sentinel = (np.iinfo(np.int64).max, _NONE)
        self._pairs, self._pair_ranks = np.array([*merges, sentinel]).T.copy()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Executors don't need the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return each pair's merge rank, or -1 if it has no merge or either side is -1."""
        pair_keys = np.asarray(left, np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], _NONE
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token IDs. A pre-token in the vocabulary maps directly to its ID."""
        return _concat_list_arrays(self.encode_in_parts(texts))

    def encode_in_parts(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Like ``encode``, but yield results one chunk at a time to bound memory use."""
        for batch in chunks(texts, _SHARED_BYTES):
            piece_chunks, piece_counts = zip(
                *map(self._pre_tokens, chunks(batch, _PART_BYTES))
            )
            piece_chunks = pa.chunked_array(piece_chunks).unify_dictionaries().chunks
            distinct_chunks = chunks(piece_chunks[0].dictionary, _LIST_BYTES)
            encoded_pieces = _concat_list_arrays(
                _TokenList(pieces, self).merge_all() for pieces in distinct_chunks
            )
            for chunk, pieces_per_text in zip(piece_chunks, piece_counts, strict=True):
                ids = encoded_pieces.take(chunk.indices)
                lengths = segments.sums(ids.value_lengths().to_numpy(), pieces_per_text)
                yield segments.as_lists(ids.values, lengths)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes, or to null if any ID is null or unknown."""
        flat_ids = ids.flatten().fill_null(_NONE).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        )
        return pc.binary_join(
            segments.as_lists(tokens, ids.value_lengths().to_numpy()), b""
        )

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        pieces, counts = pretokens.split(texts, self.pattern)
        return pieces.dictionary_encode(), counts


def encode_texts(
    df: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add or replace a ``token_ids`` column containing the token IDs of the full text.

    Null and empty texts produce no IDs. There are no special tokens, equal ranks merge left to
    right, and duplicate rows are preserved. No shuffle is required.
    """
    schema = "token_ids array<int>"
    encode = vocabulary.encode_in_parts
    return with_computed_columns(
        df, text_or_empty(text), schema, lambda ids: [ids], encode
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column, which is binary because a token sequence may end mid-character.

    A null or empty list decodes to empty bytes; a list with a null or unknown ID decodes to null.
    """

    def iter_chunks(lists: pa.ListArray) -> Iterator[pa.ListArray]:
        for chunk_slice in segments.slice_by_size(
            lists.value_lengths().to_numpy(), _CHUNK_IDS
        ):
            yield lists[chunk_slice]

    ids_col = coalesce(col(ids), array()).cast("array<long>")
    return with_computed_columns(
        df, ids_col, "decoded binary", lambda ids: [vocabulary.decode(ids)], iter_chunks
    )


def round_trip(df: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Encode and decode in one pass, so that token IDs can be stored and verified as lossless.

    Adds ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit integers) and ``decoded``.
    """

    def pack_and_decode(ids: pa.ListArray) -> list:
        lengths = ids.value_lengths().to_numpy()
        packed_ids = segments.as_binaries(ids.values.to_numpy().astype("<u4"), lengths)
        return [lengths, packed_ids, vocabulary.decode(ids)]

    schema = "n_tokens long, packed_ids binary, decoded binary"
    encode = vocabulary.encode_in_parts
    return with_computed_columns(
        df, text_or_empty(text), schema, pack_and_decode, encode
    )


def _concat_list_arrays(lists: Iterable[pa.ListArray]) -> pa.ListArray:
    return pa.chunked_array(lists, pa.list_(pa.int32())).combine_chunks()


class RankQueue:
    """A priority queue of positions, bucketed by rank.

    A hierarchical bitmap of 64-bit words tracks the non-empty buckets.
    """

    def __init__(self, ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * ((ranks + 63) // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * ((len(self._levels[-1]) + 63) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank in self._buckets:
            self._buckets[rank].append(positions)
            return
        self._buckets[rank] = [positions]
        for level in self._levels:
            rank, bit = divmod(rank, 64)
            level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, with one find-first-set per level."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class _TokenList:
    """A doubly linked list of tokens, with a sentinel node on either side of each pre-token."""

    def __init__(self, pieces: pa.BinaryArray, vocabulary: Vocabulary):
        piece_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(_NONE).to_numpy()
        needs_bpe = piece_ids == _NONE
        self._spans = np.where(needs_bpe, pc.binary_length(pieces).to_numpy(), 1) + 1
        sentinel_offsets = segments.lengths_to_offsets(self._spans)
        is_byte = np.append(np.repeat(needs_bpe, self._spans), False)
        is_byte[sentinel_offsets] = False
        raw_bytes = np.frombuffer(
            b"".join(pieces.filter(needs_bpe).to_pylist()), np.uint8
        )

        self._vocabulary = vocabulary
        self._tokens = np.full(len(is_byte), _NONE, np.int32)
        self._tokens[is_byte] = vocabulary.byte_ranks[raw_bytes]
        self._tokens[sentinel_offsets[:-1][~needs_bpe] + 1] = piece_ids[~needs_bpe]
        nodes = np.arange(len(is_byte), dtype=np.int32)
        self._previous, self._next = nodes - 1, nodes + 1
        # Current merge rank of the pair at each node. Queue entries with any other rank are stale.
        self._ranks = np.full(len(is_byte), _NONE, np.int32)
        self._queue = RankQueue(vocabulary.size)
        for node_batch in np.array_split(
            nodes[is_byte], len(raw_bytes) // _NODES_PER_BATCH + 1
        ):
            self._enqueue(node_batch)

    def merge_all(self) -> pa.ListArray:
        """Apply all possible merges and return the token IDs of each pre-token."""
        while self._queue:
            rank, nodes = self._queue.pop()
            nodes = nodes[self._ranks[nodes] == rank]
            if len(nodes):
                nodes.sort()
                self._merge(rank, self._due(rank, nodes))
        has_token = self._tokens != _NONE
        return segments.as_lists(
            self._tokens[has_token], segments.sums(has_token, self._spans)
        )

    def _due(self, rank: int, candidates: np.ndarray) -> np.ndarray:
        """Select the pairs that sequential, leftmost-first BPE would merge before any others."""
        nodes = candidates
        overlaps = self._next[nodes[:-1]] == nodes[1:]
        if overlaps.any():
            index = np.arange(len(nodes))
            run_starts = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, index)
            )
            nodes = nodes[(index - run_starts) % 2 == 0]

        # A merge may create a lower-ranked pair, which takes priority over the rest of this bucket.
        next_nodes = self._next[self._next[nodes]]
        previous_tokens = self._tokens[self._previous[nodes]]
        previous_tokens[1:][next_nodes[:-1] == nodes[1:]] = rank
        left_ranks = self._vocabulary.merged(previous_tokens, rank)
        right_ranks = self._vocabulary.merged(rank, self._tokens[next_nodes])
        creates_lower_rank = (left_ranks != _NONE) & (left_ranks < rank) | (
            right_ranks != _NONE
        ) & (right_ranks < rank)
        if creates_lower_rank.any():
            nodes = nodes[: creates_lower_rank.argmax() + 1]
            self._queue.push(rank, candidates[candidates > nodes[-1]])
        return nodes

    def _merge(self, rank: int, nodes: np.ndarray) -> None:
        right_nodes = self._next[nodes]
        next_nodes = self._next[right_nodes]
        self._tokens[nodes] = rank
        self._tokens[right_nodes] = self._ranks[right_nodes] = _NONE
        self._next[nodes], self._previous[next_nodes] = next_nodes, nodes
        non_adjacent = np.append(True, next_nodes[:-1] != nodes[1:])
        self._enqueue(np.concatenate([self._previous[nodes[non_adjacent]], nodes]))

    def _enqueue(self, nodes: np.ndarray) -> None:
        ranks = self._vocabulary.merged(
            self._tokens[nodes], self._tokens[self._next[nodes]]
        )
        self._ranks[nodes] = ranks
        entries = (ranks << 32 | nodes)[ranks != _NONE]
        entries.sort()
        ranks = entries >> 32
        nodes = entries.astype(np.int32)
        starts = np.flatnonzero(np.diff(ranks, prepend=_NONE)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            self._queue.push(rank, nodes[start:end])
