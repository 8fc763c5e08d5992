"""Deterministic assignment of rows to train/test splits and cross-validation folds.

Assignments depend only on the row's key and the seed, so they are stable across repartitioning,
task retries and newly added rows. ``DataFrame.randomSplit`` offers none of these guarantees.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def _hash_key(key: Column, salt: str) -> Column:
    """Hash the salted key uniformly into [0, 2**32) using the first 32 bits of its MD5 digest."""
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_side(key: Column, test_share: float = 0.2, seed: int = 42) -> Column:
    """Assign approximately ``test_share`` of the keys to ``TEST`` and the rest to ``TRAIN``."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    return F.when(_hash_key(key, f"{seed}:") / 2**32 < test_share, TEST).otherwise(
        TRAIN
    )


def fold_number(key: Column, n_folds: int = 3, seed: int = 42) -> Column:
    """Return the key's 0-based cross-validation fold, independent of its train/test split."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    return (_hash_key(key, f"fold:{seed}:") % n_folds).cast("int")
