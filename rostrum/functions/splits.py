"""Deterministic, hash-based train/test splits and cross-validation folds.

A row's assignment depends only on its key and the seed. Unlike random sampling, it is stable when
rows are added, reordered or repartitioned, and across task retries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, lit, md5, substring

_HASH_BUCKETS = 10_000


@dataclass(frozen=True)
class Split:
    train_share: float = 0.7
    folds: int = 5
    seed: int = 1

    def is_training(self, key: str) -> Column:
        return self._draw("split", key) % _HASH_BUCKETS < round(
            self.train_share * _HASH_BUCKETS
        )

    def fold(self, key: str) -> Column:
        """Return the row's zero-based cross-validation fold, independent of `is_training`."""
        return (self._draw("fold", key) % self.folds).cast("int")

    def _draw(self, salt: str, key: str) -> Column:
        """Return the first eight hex digits of the MD5 of `salt:seed:key` as an integer."""
        digest = md5(concat(lit(f"{salt}:{self.seed}:"), col(key).cast("string")))
        return conv(substring(digest, 1, 8), 16, 10).cast("bigint")
