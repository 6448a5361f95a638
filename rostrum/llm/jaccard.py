"""Exact Jaccard self-join on word shingles, and connected components of the matching pairs.

Identical sets are deduplicated and represented by their smallest id. Near-duplicate groups still
have a quadratic number of edges, most of which are not needed to find components. Each document is
therefore first compared with the hub (the most typical document) of each of its prefix shingles,
which connects most of a group. The full search then skips pairs already in the same component.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    struct,
    when,
    xxhash64,
)

from rostrum.llm.columns import uniform
from rostrum.llm.components import connected_components, map_ids_to_components
from rostrum.llm.prefix_join import (
    find_cross_component_candidates,
    find_hub_candidates,
    mean_cross_component_matches,
    build_prefix_postings,
    verify_candidates,
)
from rostrum.llm.shingles import build_ordered_shingle_sets
from rostrum.llm.staging import materialize_result
from rostrum.operators.lookups import lookup_join
from rostrum.sources.scratch import stage

# Finish the search in one pass once postings average at most this many remaining candidates.
FEW_PARTNERS = 64
# Until then, each pass extends the indexed range of each posting list by this factor.
INDEX_GROWTH_FACTOR = 8


def _assign_representatives(sets: DataFrame) -> DataFrame:
    """Return each document's set size and `representative`, the smallest id with the same set."""
    keyed = sets.select(
        "doc_id", "size", when(isnotnull("doc_id"), sets.signature).alias("key")
    )
    set_stats = keyed.groupBy("key").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    duplicates = stage(
        set_stats.filter("copies > 1 AND key IS NOT NULL").drop("copies"), "copied-sets"
    )
    representative = coalesce("first", "doc_id").alias("representative")
    members = lookup_join(keyed, duplicates, ["key"], "left").select(
        "doc_id", "size", representative
    )
    return stage(members, "members")


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Keep the smallest id for each matchable set. Local duplicates are dropped map-side."""
    row_number = F.row_number().over(Window.partitionBy("signature").orderBy("doc_id"))
    ranked = sets.dropna(subset=["doc_id", "signature"]).withColumn("place", row_number)
    return stage(ranked.filter("place = 1").drop("place", "signature"), "distinct-sets")


def _prepare_join_inputs(
    documents: DataFrame, width: int, percent: int
) -> tuple[DataFrame, ...]:
    """Return the distinct shingle sets, the document-to-set mapping and the prefix postings."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word or more, and the percentage must be 1 to 100"
        )
    sets = stage(build_ordered_shingle_sets(documents, width, percent), "shingle-sets")
    distinct_sets = _deduplicate_sets(sets)
    return (
        distinct_sets,
        _assign_representatives(sets),
        build_prefix_postings(distinct_sets, percent),
    )


def find_similar_pairs(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Run the full join with the matching rules of `similar_groups` and return two DataFrames.

    The first has one row of `doc_id`, `other_id` and `similarity` per matching pair of set
    representatives. The second has every input row's `doc_id`, set `size` and `representative`.
    """
    sets, members, postings = _prepare_join_inputs(documents, width, percent)
    singleton_postings = postings.withColumn("component", col("doc_id"))
    candidates = find_cross_component_candidates(
        singleton_postings, col("is_indexed"), percent
    )
    return (
        verify_candidates(candidates.select("doc_id", "other_id"), sets, percent),
        members,
    )


def _link_duplicate_ids(members: DataFrame) -> DataFrame:
    """Return edges from each id with multiple distinct sets to those sets' representatives."""
    edges = members.select("doc_id", "representative").distinct()
    return edges.join(
        edges.groupBy("doc_id").count().filter("count > 1"), "doc_id", "left_semi"
    )


def _merge_components(
    components: DataFrame, sets: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Merge all `components` that are connected by a matching pair.

    When there are many candidates, each posting list is indexed over several passes, starting with
    a small random sample. Later passes skip connected pairs, so a dense group merges long before
    most of its pairs are generated. The passes cover the entire list, so no edge is missed.
    """
    postings = postings.withColumn("component", col("doc_id"))
    random_rank = uniform("doc_id") * col("holders")
    merged, rank_limit = components, 0
    while rank_limit < math.inf:
        remaining_postings = postings.filter(col("holders") >= rank_limit)
        postings = stage(
            map_ids_to_components(remaining_postings, merged, "component"), "postings"
        )
        is_pending = col("is_indexed") & (random_rank >= rank_limit)
        is_final_pass = (
            mean_cross_component_matches(postings, is_pending) <= FEW_PARTNERS
        )
        rank_limit = (
            math.inf if is_final_pass else max(1, rank_limit) * INDEX_GROWTH_FACTOR
        )
        is_in_batch = is_pending & (random_rank < rank_limit)
        candidates = find_cross_component_candidates(
            postings, is_in_batch, percent, both_ways=not is_final_pass
        )
        edges = verify_candidates(candidates, sets, percent).select(
            "component", "other_component"
        )
        merged = connected_components(edges.distinct())
        components = stage(
            map_ids_to_components(components, merged, "component").unionByName(merged),
            "components",
        )
    return components


def similar_groups(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    A document's set contains its distinct `width`-word shingles, with A to Z lowercased; a shorter
    text forms a single shingle. Two sets match if their Jaccard similarity is at least `percent`
    percent, and matches are grouped transitively. Shingles are compared by 64-bit hash. There is no
    limit on text length or group size.

    A text that is null or has no words has an empty set and matches nothing. A row with a null id
    matches nothing and has a null component. Rows sharing an id are treated as one document that
    can match on any of their texts. The output has one row per input row, so empty input yields
    empty output. Other columns are ignored.
    """

    def build_groups() -> DataFrame:
        sets, members, postings = _prepare_join_inputs(documents, width, percent)
        hub_edges = verify_candidates(
            find_hub_candidates(postings, percent), sets, percent
        ).drop("similarity")
        initial_components = connected_components(
            hub_edges.union(_link_duplicate_ids(members))
        )
        components = _merge_components(initial_components, sets, postings, percent)
        assignments = members.toDF("doc_id", "n_shingles", "component_id")
        return map_ids_to_components(assignments, components, "component_id").select(
            *assignments.columns
        )

    return materialize_result(documents.sparkSession, "similar-groups", build_groups)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each `similar_groups` group, with all columns unchanged.

    Ties on id are broken by text hash. All rows with a null id are kept.
    """
    representatives = similar_groups(documents, width, percent).filter(
        "doc_id = component_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("text"))
    )
    ranked = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("row"), row_number.alias("place")
    )
    deduplicated = ranked.filter("place = 1").join(
        representatives.select("doc_id"), "doc_id", "left_semi"
    )
    return deduplicated.select("row.*").union(documents.filter("doc_id IS NULL"))
