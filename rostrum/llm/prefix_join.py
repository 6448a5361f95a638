"""Set similarity join with adaptive prefix filtering (Wang, Li and Feng, 2012).

Operates on the output of `build_ordered_shingle_sets`. Two sets become a candidate pair when they
share a prefix shingle that passes the positional filter in both. The full sets are compared only if
their prefix overlap reaches the lower of their two required match counts.

Postings of near-duplicates compress so well that file size underestimates their in-memory size.
Joins on them therefore use a sort-merge hint to stop the planner from broadcasting either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from rostrum.llm.shingles import LEVELS_PER_DOUBLING
from rostrum.operators.lookups import lookup_join, skew_join
from rostrum.sources.scratch import stage

# Target rows per salt bucket. Shingles with a higher document frequency are salted.
SHARE_ROWS = 500


def _min_overlap(size: str, other_size: str, percent: int) -> Column:
    """Return the minimum overlap for sets of these sizes to reach `percent` Jaccard similarity."""
    return expr(
        f"({percent} * ({size} + {other_size}) + {99 + percent}) div {100 + percent}"
    )


def _passes_positional_filter(col_prefix: str, percent: int) -> Column:
    """Check that the minimum overlap is reachable if the first match is at this side's position."""
    remaining = col(f"{col_prefix}size") - col(f"{col_prefix}position")
    return remaining >= _min_overlap("size", "other_size", percent)


def build_prefix_postings(sets_df: DataFrame, percent: int) -> DataFrame:
    """Return one posting per set and prefix `shingle` that could be its first match.

    `holders` is the shingle's approximate document frequency. `is_indexed` marks the shorter
    indexing prefix, which must contain the first match when the set is the smaller of a pair.
    """
    doc_frequency = ceil(F.pow(2, col("level") / LEVELS_PER_DOUBLING))
    num_salts = ceil(doc_frequency / SHARE_ROWS)
    position = col("skipped") + col("place")
    postings_df = sets_df.select(
        "*", posexplode("levels").alias("place", "level")
    ).select(
        "doc_id",
        "size",
        "typicality",
        col("prefix")[col("place")].alias("shingle"),
        position.alias("position"),
        (col("size") - position >= _min_overlap("size", "size", percent)).alias(
            "is_indexed"
        ),
        doc_frequency.alias("holders"),
        num_salts.alias("shares"),
        pmod(xxhash64("doc_id"), num_salts).alias("share"),
    )
    return stage(postings_df, "postings")


def _join_shingle_summary(postings_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Join postings to a per-shingle summary, replicating its few rows across the salt buckets."""
    salted_df = summary_df.withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    return postings_df.hint("merge").join(
        salted_df.drop("shares"), ["shingle", "share"]
    )


def find_hub_candidates(postings_df: DataFrame, percent: int) -> DataFrame:
    """Pair each `doc_id` with the hub (`other_id`) of each of its prefix shingles.

    A shingle's hub is the document with the highest `typicality` among its postings.
    """
    hub_candidate = struct(
        "typicality",
        col("doc_id").alias("other_id"),
        col("size").alias("other_size"),
        col("position").alias("other_position"),
    )
    hubs_df = postings_df.groupBy("shingle", "shares").agg(
        F.max(hub_candidate).alias("hub")
    )
    pairs_df = _join_shingle_summary(
        postings_df, hubs_df.select("shingle", "shares", "hub.*")
    ).filter("doc_id != other_id")
    candidates_df = pairs_df.filter(
        _passes_positional_filter("", percent)
        & _passes_positional_filter("other_", percent)
    )
    return candidates_df.select("doc_id", "other_id")


def find_cross_component_candidates(
    postings_df: DataFrame, is_indexed: Column, percent: int, both_ways: bool = False
) -> DataFrame:
    """Return all candidate pairs that match on an indexed posting and differ in `component`.

    Postings are first joined to one index row per shingle, size and component, and only rows that
    pass the filters are expanded to documents. Each pair is found with its smaller set on the index
    side. With `both_ways`, most are also found in reverse, which improves recall on a partial index.
    """
    index_df = postings_df.filter(is_indexed).select(
        "shingle",
        "shares",
        col("doc_id").alias("other_id"),
        *[
            col(name).alias(f"other_{name}")
            for name in ("size", "position", "component")
        ],
    )
    join_keys = ["shingle", "other_size", "other_component"]
    size_cols = "size", "other_size"
    filtered_df = (
        _join_shingle_summary(
            postings_df, index_df.select(*join_keys, "shares").distinct()
        )
        .filter("component != other_component")
        .filter(expr("other_size <= size") | both_ways)
        .filter(
            _passes_positional_filter("", percent)
            & (100 * least(*size_cols) >= percent * greatest(*size_cols))
        )
    )
    probes_df = stage(
        filtered_df.select("doc_id", "size", "component", *join_keys), "probes"
    )
    return (
        skew_join(probes_df.hint("merge"), index_df.drop("shares"), join_keys)
        .filter(_passes_positional_filter("other_", percent))
        .filter(expr("other_size < size OR other_id < doc_id") | both_ways)
        .select("doc_id", "other_id", "component", "other_component")
    )


def mean_cross_component_matches(postings_df: DataFrame, is_indexed: Column) -> float:
    """Return the mean number of indexed postings in other components that match each posting."""
    component_counts_df = postings_df.groupBy("shingle", "component").agg(
        count("*").cast("double").alias("rows"), count_if(is_indexed).alias("indexed")
    )
    num_pairs = F.sum("rows") * F.sum("indexed") - F.sum(col("rows") * col("indexed"))
    shingle_counts_df = component_counts_df.groupBy("shingle").agg(
        num_pairs.alias("pairs"), F.sum("rows").alias("rows")
    )
    return shingle_counts_df.agg(zeroifnull(F.sum("pairs") / F.sum("rows"))).first()[0]


def verify_candidates(
    candidates_df: DataFrame, sets_df: DataFrame, percent: int
) -> DataFrame:
    """Filter candidate pairs by prefix overlap, then by the Jaccard similarity of the full sets."""

    def join_set_columns(pairs_df: DataFrame, *columns: str) -> DataFrame:
        pairs_df = stage(pairs_df.select(*candidates_df.columns), "pairs")
        left_df = sets_df.select("doc_id", *columns)
        right_df = left_df.toDF("other_id", *[f"other_{name}" for name in columns])
        return lookup_join(
            lookup_join(pairs_df, left_df, ["doc_id"]),
            right_df,
            ["other_id"],
            profile=pairs_df,
        )

    def intersection_size(name: str) -> Column:
        return F.size(array_intersect(name, f"other_{name}"))

    prefixes_df = join_set_columns(candidates_df.distinct(), "prefix", "matches")
    filtered_df = prefixes_df.filter(
        intersection_size("prefix") >= least("matches", "other_matches")
    )
    union_size = col("size") + col("other_size") - col("shared")
    return (
        join_set_columns(filtered_df, "shingles", "size")
        .withColumn("shared", intersection_size("shingles"))
        .filter(100 * col("shared") >= percent * union_size)
        .select(
            *candidates_df.columns, (col("shared") / union_size).alias("similarity")
        )
    )
