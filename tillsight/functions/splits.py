"""Deterministic train/test splits and cross-validation folds based on a hash of the key.

Unlike a random split, assignments are stable across reruns, file layout changes and new customers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_FOLDS = 3
TEST_SPLIT_MODULUS = 5


def _hash_key(key: Column | str) -> Column:
    return F.conv(F.substring(F.md5(key), 1, 4), 16, 10).cast("int")


def is_test(key: Column | str) -> Column:
    """Return whether a key belongs to the 20% held-out test set."""
    return _hash_key(key) % TEST_SPLIT_MODULUS == TEST_SPLIT_MODULUS - 1


def fold(key: Column | str) -> Column:
    """Return the zero-based cross-validation fold of a training key, or null for a test key."""
    return F.when(~is_test(key), _hash_key(key) % NUM_FOLDS)
