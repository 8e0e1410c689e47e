"""Deterministic train/test splits and folds based on a hash of each row's key.

``randomSplit`` and ``rand`` depend on partitioning and row order, so a task retry can put a row in
both splits. Hashing gives the same assignment across tasks, partitionings and runs.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when, xxhash64

DEFAULT_SEED = 1001
DEFAULT_TEST_SHARE = 0.3
TEST_PART = -1

_RESOLUTION = 2**32


def generate_seed() -> int:
    return secrets.randbits(63)


def is_test(
    key_cols: Sequence[str], seed: int, test_fraction: float = DEFAULT_TEST_SHARE
) -> Column:
    return _draw("side", key_cols, seed, _RESOLUTION) < int(test_fraction * _RESOLUTION)


def assign_split(
    key_cols: Sequence[str], seed: int, test_fraction: float = DEFAULT_TEST_SHARE
) -> Column:
    """Assign ``'test'`` with probability ``test_fraction``, otherwise ``'train'``."""
    return when(is_test(key_cols, seed, test_fraction), "test").otherwise("train")


def fold(key_cols: Sequence[str], seed: int, folds: int) -> Column:
    """Assign a fold from 0 to ``folds - 1``, independently of the train/test split."""
    return _draw("fold", key_cols, seed, folds).cast("int")


def assign_fold_or_test(
    key_cols: Sequence[str],
    seed: int,
    folds: int = 1,
    test_fraction: float = DEFAULT_TEST_SHARE,
) -> Column:
    """Assign ``TEST_PART`` to test rows and a fold index to training rows."""
    return when(is_test(key_cols, seed, test_fraction), TEST_PART).otherwise(
        fold(key_cols, seed, folds)
    )


def _draw(salt: str, key_cols: Sequence[str], seed: int, num_buckets: int) -> Column:
    return pmod(xxhash64(lit(f"{salt}:{seed}"), *key_cols), lit(num_buckets))
