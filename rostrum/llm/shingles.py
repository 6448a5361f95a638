"""Build shingle sets ordered by ascending corpus frequency, each with an adaptive-length prefix.

Most shingles occur only once, so they are not exploded into rows for counting. Documents are
partitioned into blocks, and each block emits its local counts as one packed array per hash range.
Each range aggregates them and returns the totals in the same order. A shingle is therefore shuffled
at most once per block, however frequent it is.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from rostrum.operators.sizing import get_shuffle_partitions
from rostrum.sources.scratch import stage

BLOCK_BYTES = 2**22
# Even a small corpus gets one block per shuffle partition, up to this many.
MIN_BLOCKS = 64
# Per-row overhead added to the text size, which bounds the row count in a block of tiny texts.
ROW_BYTES = 64
MAX_MATCHES = 16
# Frequencies are quantized to a one-byte log scale, where level 0 means exactly one occurrence.
LEVELS_PER_DOUBLING = 4
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SET_SCHEMA = (
    "doc_id long, size long, signature binary, skipped long, matches int, typicality long, "
    "levels array<int>, prefix array<long>, shingles array<long>"
)


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all `width`-word shingles.

    A non-empty text with fewer than `width` words yields a single shingle.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    num_shingles = max(1, len(words) - width + 1)
    shingles = hashes[:num_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * HASH_MULTIPLIER + hashes[offset : offset + num_shingles]
    shingles.sort()
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def choose_min_matches(other_doc_counts: np.ndarray, prefix: int, most: int) -> int:
    """Choose the required prefix overlap, from 1 to `most`, with the lowest estimated cost.

    Each required match after the first extends the base length `prefix` by 1. `other_doc_counts` is
    the number of other documents containing each shingle, rarest first. Requiring m matches leaves
    at most 1/m of the prefix's total count as candidates. Every candidate costs a prefix
    comparison, and every remaining one also costs a full set comparison.
    """
    matches = np.arange(1, most + 1)
    prefix_lengths = prefix + matches - 1
    candidate_counts = np.minimum.accumulate(
        np.cumsum(other_doc_counts[: prefix_lengths[-1]])[prefix_lengths - 1] / matches
    )
    return int(
        matches[
            np.argmin(
                candidate_counts[0] * prefix_lengths
                + candidate_counts * len(other_doc_counts)
            )
        ]
    )


def _describe(shingles: np.ndarray, levels: np.ndarray, percent: int) -> dict:
    size = len(shingles)
    num_singletons = len(levels) - np.count_nonzero(levels)
    min_overlap = -(-size * percent // 100)
    prefix_length = size - min_overlap + 1 - num_singletons
    if size == 0 or prefix_length <= 0:
        return {"size": size}
    order = np.argsort(levels, kind="stable")[num_singletons:]
    shared_shingles = shingles[order].view(np.int64)
    levels = levels[order].astype(np.int32)
    other_doc_counts = np.exp2(levels / LEVELS_PER_DOUBLING) - 1
    min_matches = choose_min_matches(
        other_doc_counts, prefix_length, min(MAX_MATCHES, min_overlap)
    )
    num_near_median = np.count_nonzero(
        abs(levels - levels[len(levels) // 2]) <= LEVELS_PER_DOUBLING
    )
    return {
        "size": size,
        "signature": xxh3_128_digest(shingles.tobytes()),
        "skipped": num_singletons,
        "matches": min_matches,
        "typicality": num_near_median - (size - num_near_median),
        "levels": levels[:prefix_length],
        "prefix": shared_shingles[: prefix_length + min_matches - 1],
        "shingles": shared_shingles,
    }


def _pack_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of `values` between consecutive `bounds` into one binary value."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpack_runs(runs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack the output of `_pack_runs` into one concatenated array."""
    run_list = pa.ListArray.from_arrays([0, len(runs)], runs.combine_chunks())
    return np.frombuffer(pc.binary_join(run_list, b"")[0].as_py(), dtype)


def _count_block_shingles(block: pa.Table, width: int, ranges: int) -> pa.Table:
    shingle_sets = [shingle_hashes(text, width) for text in block["text"].to_pylist()]
    hashes, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    range_ids = (((hashes >> 32) * ranges) >> 32).astype(np.int32)
    bounds = np.flatnonzero(np.diff(range_ids, prepend=-1, append=ranges))
    # The low 32 hash bits and a one-byte count are enough. They can perturb the shingle order,
    # which does not affect correctness, but cannot make a shared shingle look unique.
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(bounds) - 1),
            "hash_range": range_ids[bounds[:-1]],
            "halves": _pack_runs(hashes.astype(np.uint32), bounds),
            "counts": _pack_runs(np.minimum(counts, 255).astype(np.uint8), bounds),
        }
    )


def _compute_frequency_levels(sent: pa.Table) -> pa.Table:
    ids = (
        pa.array(_unpack_runs(sent["halves"], np.uint32))
        .dictionary_encode()
        .indices.to_numpy()
    )
    totals = np.bincount(ids, _unpack_runs(sent["counts"], np.uint8))
    levels = np.rint(np.log2(totals) * LEVELS_PER_DOUBLING).astype(np.uint8)[ids]
    bounds = np.append(0, np.cumsum(pc.binary_length(sent["counts"])))
    return sent.select(["block", "hash_range"]).append_column(
        "levels", _pack_runs(levels, bounds)
    )


def _build_block_sets(
    block: pa.Table,
    packed_levels: pa.Table,
    width: int,
    percent: int,
    schema: pa.Schema,
) -> pa.Table:
    shingle_sets = [shingle_hashes(text, width) for text in block["text"].to_pylist()]
    _, inverse_indices = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    levels = _unpack_runs(packed_levels.sort_by("hash_range")["levels"], np.uint8)
    levels_per_doc = np.split(
        levels[inverse_indices],
        np.cumsum([len(shingle_set) for shingle_set in shingle_sets]),
    )
    rows = [
        {"doc_id": doc_id, **_describe(shingles, doc_levels, percent)}
        for doc_id, shingles, doc_levels in zip(
            block["doc_id"].to_pylist(), shingle_sets, levels_per_doc
        )
    ]
    return pa.Table.from_pylist(rows, schema)


def block_count(corpus_bytes: int) -> int:
    """Return the number of blocks for a corpus, which is also the number of hash ranges.

    The range of a very frequent shingle receives a row from every block. Beyond a few terabytes,
    blocks therefore grow in both size and number, so the data per task scales with the square root
    of the corpus size.
    """
    return math.ceil(min(corpus_bytes / BLOCK_BYTES, math.sqrt(corpus_bytes) / 2))


def _assign_blocks(texts_df: DataFrame) -> tuple[DataFrame, int]:
    """Add a `block` column, and return the result with the number of blocks.

    Rows are hash-partitioned by id, unless rows sharing an id (including null) would overflow a
    block. In that case they are hashed by position, which is nondeterministic across scans, so the
    assignment is materialized.
    """
    size = F.sum(zeroifnull(length("text")) + ROW_BYTES)
    id_stats_df = texts_df.groupBy("doc_id").agg(
        size.alias("size"), (count("*") > 1).alias("repeats")
    )
    duplicate_size = when(col("repeats"), col("size"))
    total_size, max_duplicate_size = (
        id_stats_df.agg(F.sum("size"), F.max(duplicate_size)).fillna(0).first()
    )
    num_blocks = max(
        block_count(total_size),
        min(get_shuffle_partitions(texts_df.sparkSession), MIN_BLOCKS),
    )

    def assign_by_hash(key: Column) -> DataFrame:
        return texts_df.withColumn(
            "block", pmod(xxhash64(key), lit(num_blocks)).cast("int")
        )

    if max_duplicate_size * num_blocks > total_size:
        return (
            stage(assign_by_hash(monotonically_increasing_id()), "blocks"),
            num_blocks,
        )
    return assign_by_hash(col("doc_id")), num_blocks


def _group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Partition similar-sized groups round-robin by id, since hashing would spread them unevenly."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), group_col
    ).groupBy(group_col)


def build_ordered_shingle_sets(
    documents_df: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return one row per document, with its `doc_id` and the `size` of its shingle set.

    Two sets with at least `percent` Jaccard similarity must share a prefix shingle. The remaining
    columns are null if no other document contains any of a set's prefix shingles. Otherwise:

    - `signature`: a hash that is identical for identical sets;
    - `shingles`: the ordered shingles, excluding the `skipped` ones unique to this document;
    - `prefix`: the leading `shingles`, of which a candidate must share at least `matches`;
    - `levels`: the frequency levels of the part of the prefix that must contain the first match;
    - `typicality`: a score that is highest for the near-duplicate with the fewest added or missing
      shingles.
    """
    texts_df = documents_df.select(
        col("doc_id").cast("long"), col("text").cast("binary")
    )
    blocks_df, num_blocks = _assign_blocks(texts_df)
    grouped_blocks = _group_round_robin(blocks_df, "block")
    partial_counts_df = grouped_blocks.applyInArrow(
        lambda block: _count_block_shingles(block, width, ranges=num_blocks),
        "block int, hash_range int, halves binary, counts binary",
    )
    levels_df = _group_round_robin(partial_counts_df, "hash_range").applyInArrow(
        _compute_frequency_levels, "block int, hash_range int, levels binary"
    )
    schema = to_arrow_schema(StructType.fromDDL(SET_SCHEMA))
    return grouped_blocks.cogroup(_group_round_robin(levels_df, "block")).applyInArrow(
        lambda block, levels: _build_block_sets(block, levels, width, percent, schema),
        SET_SCHEMA,
    )
