"""Sampling with bounded cost, regardless of the row or task count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def bounded_sample(df: DataFrame, max_rows: int, keys: Sequence[str]) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by hashing `keys`.

    The input is counted and downsampled first, so the tasks emit a small multiple of `max_rows`
    rows in total, whereas a plain limit would take `max_rows` from each task.
    """
    key_hash = xxhash64(*keys)
    sample_modulus = max(1, df.count() // (2 * max_rows))
    return df.filter(key_hash % sample_modulus == 0).orderBy(key_hash).limit(max_rows)
