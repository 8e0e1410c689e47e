"""MinHash signatures, LSH band keys and odd sketches for word shingles.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a short bitmap for each MinHash
sample. Samples shared by two texts cancel in the XOR of their bitmaps, so the Hamming distance
reflects only the samples that differ. The estimate is most precise for highly similar texts.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hingeworks.llm import segments
from hingeworks.llm.texts import split_words

_CACHED_SHINGLES = 2**16
_SHINGLES_PER_PARITY_WORD = 8
_SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their shingle sets have a Jaccard similarity of at least ``percent``.
    With the defaults, a pair exactly at the threshold shares no band with probability 2e-6.
    The sketch filter accepts all pairs within ``tolerance`` standard deviations of the threshold.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5
    sketch_words: int = 12
    tolerance: float = 5.0
    seed: int = 0

    @property
    def samples(self) -> int:
        return self.bands * self.band_rows

    @property
    def sketch_bits(self) -> int:
        return 64 * self.sketch_words

    @property
    def max_distance(self) -> float:
        """The maximum plausible sketch Hamming distance for a pair at the threshold."""
        jaccard_dist = 1 - self.percent / 100
        load = 4 * self.samples * jaccard_dist / self.sketch_bits
        expected = self.sketch_bits / 2 * (1 - math.exp(-load))
        parity_var = self.sketch_bits / 4 * (1 - math.exp(-2 * load) * (1 + 2 * load))
        sampling_var = (
            4 * self.samples * jaccard_dist * (1 - jaccard_dist) * math.exp(-2 * load)
        )
        return expected + self.tolerance * math.sqrt(parity_var + sampling_var)

    def similarity(self, distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from Hamming distances between sketches."""
        parity_bias = np.maximum(
            1 - 2 * distances / self.sketch_bits, np.finfo(float).tiny
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    def reaches_threshold(self, overlap, first_size, second_size):
        return 100 * overlap >= self.percent * (first_size + second_size - overlap)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set. If there are too few words, they form a single shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes (concatenated) and set size."""
        lengths, codes, vocab = split_words(texts)
        tokens = vocab.cast(pa.binary()).to_pylist()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
        )[codes]
        positions = segments.positions(lengths)
        remaining = np.repeat(lengths, lengths) - positions
        hashes = word_hashes.copy()
        for shift in range(1, self.shingle_words):
            hashes *= _SHINGLE_BASE
            hashes ^= np.roll(word_hashes, -shift) * (remaining > shift)
        is_start = (remaining >= self.shingle_words) | (positions == 0)
        hashes = segments.splitmix64_hash(hashes[is_start])
        counts = segments.sums(is_start, lengths)

        for part in np.split(hashes, np.cumsum(counts)[:-1]):
            part.sort()
        is_distinct = (hashes != np.roll(hashes, 1)) | (positions[is_start] == 0)
        return hashes[is_distinct], segments.sums(is_distinct, counts)

    def sign(self, texts: pa.Array) -> list:
        """Return the size, 128-bit digest, band keys and odd sketch of each text's shingle set."""
        hashes, sizes = self.shingle_hashes(texts)
        digests = [
            xxhash.xxh3_128_digest(part)
            for part in np.split(hashes, np.cumsum(sizes)[:-1])
        ]
        sample_ids = np.arange(self.samples, dtype=np.uint64) << np.uint64(32)
        samples = segments.splitmix64_hash(self._minima(hashes, sizes) | sample_ids)
        keys = (
            samples.reshape(len(sizes), self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )
        ones = np.ones_like(sizes)
        sketches = _build_parity_bitmaps(
            samples.ravel(), ones * self.samples, ones * self.sketch_words
        )
        return [
            sizes,
            digests,
            segments.as_lists(keys.ravel(), ones * self.bands),
            sketches,
        ]

    def full_sketches(self, texts: pa.Array) -> pa.BinaryArray:
        """Build odd sketches of full shingle sets, each a power-of-two number of 64-bit words.

        These are larger than sampled sketches, but their Hamming distance is a guaranteed lower
        bound on the number of differing shingles.
        """
        hashes, sizes = self.shingle_hashes(texts)
        _, exponents = np.frexp(sizes // _SHINGLES_PER_PARITY_WORD)
        return _build_parity_bitmaps(hashes, sizes, 2 ** exponents.astype(np.int64))

    def _minima(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum per permutation (multiplication by an odd 32-bit integer)."""
        rng = np.random.default_rng(self.seed)
        factors = rng.integers(2**32, size=self.samples, dtype=np.uint32) | np.uint32(1)
        non_empty = np.flatnonzero(sizes)
        offsets = segments.lengths_to_offsets(sizes[non_empty])
        values = hashes.astype(np.uint32) | np.uint32(1)
        minima = np.zeros((len(sizes), self.samples), np.uint32)
        for chunk in segments.slice_by_size(sizes[non_empty], _CACHED_SHINGLES):
            part, starts = (
                values[offsets[chunk.start] : offsets[chunk.stop]],
                offsets[chunk] - offsets[chunk.start],
            )
            chunk_minima = [
                np.minimum.reduceat(part * factor, starts) for factor in factors
            ]
            minima[non_empty[chunk]] = np.column_stack(chunk_minima)
        return minima


def min_shingle_differences(
    left: pa.BinaryArray,
    right: pa.BinaryArray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on differing shingles for ``left[left_idx]`` and ``right[right_idx]``.

    One full sketch in a pair may be twice as long as the other; it is then XOR-folded in half.
    """
    sides = []
    for sketches, indices in ((left, left_idx), (right, right_idx)):
        words = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64)
        lengths = pc.binary_length(sketches).to_numpy() // 8
        sides.append(
            (words, segments.lengths_to_offsets(lengths)[indices], lengths[indices])
        )
    min_lengths = np.minimum(sides[0][2], sides[1][2])
    differences = np.zeros(len(left_idx), np.int64)
    for chunk in segments.slice_by_size(min_lengths, _CACHED_SHINGLES):
        widths = min_lengths[chunk]
        xor_words = np.zeros(widths.sum(), np.uint64)
        for words, starts, lengths in sides:
            positions = np.repeat(starts[chunk], widths) + segments.positions(widths)
            fold_offsets = np.repeat(lengths[chunk] - widths, widths)
            xor_words ^= words[positions] ^ words[positions + fold_offsets] * (
                fold_offsets > 0
            )
        differences[chunk] = segments.sums(
            np.bitwise_count(xor_words).astype(np.int64), widths
        )
    return differences


def _build_parity_bitmaps(
    hashes: np.ndarray, counts: np.ndarray, n_words: np.ndarray
) -> pa.BinaryArray:
    """Build a bitmap of ``n_words`` 64-bit words per ``counts`` hashes; each hash flips one bit."""
    offsets = segments.lengths_to_offsets(64 * n_words)
    bit_indices = (hashes % np.repeat(64 * n_words, counts).astype(np.uint64)).view(
        np.int64
    )
    flip_counts = np.zeros(offsets[-1], np.uint8)
    np.add.at(flip_counts, bit_indices + np.repeat(offsets[:-1], counts), np.uint8(1))
    return segments.as_binaries(np.packbits(flip_counts & 1), 8 * n_words)
