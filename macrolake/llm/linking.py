"""Link similar bucket members into star graphs and label the connected components.

Near-duplicate detection only needs connectivity, so a bucket of n duplicates produces n - 1 edges
rather than n^2 pairs. Buckets are never truncated, and large ones are split across tasks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.llm.batches import (
    Batches,
    map_batches,
    positions_within_groups,
    run_starts,
    rebatch_by_key,
)
from macrolake.llm.workspace import Workspace
from macrolake.operators.skew import broadcast_if_small

# Takes two arrays of row indices and returns a boolean mask of the similar pairs.
Comparison = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a comparison over a column of payloads.
Matcher = Callable[[pa.Array], Comparison]
# Returns the root of each row's star; see `grow_stars`.
Grower = Callable[[np.ndarray, np.ndarray, Comparison], np.ndarray]

_PAIRS_PER_BATCH = 1 << 19
# Granularity of bucket size estimates, as a fraction of a block.
_SIZE_STEP = 1 / 16


def linked_groups(
    members: DataFrame, matcher: Matcher, block_fraction: Column, workspace: Workspace
) -> DataFrame:
    """Find the connected components formed by similar pairs that share a bucket.

    `members` has `bucket`, `node` and the `payload` that `matcher` compares. `block_fraction` is
    the fraction of a block that one member occupies; a task compares about two blocks at a time.
    Returns `node` and `component` (the component's smallest node) for every node with an edge.
    """
    return connected_components(
        star_edges(members, matcher, block_fraction, workspace), workspace
    )


def star_edges(
    members: DataFrame,
    matcher: Matcher,
    block_fraction: Column,
    workspace: Workspace,
    *,
    in_bulk: bool = False,
) -> DataFrame:
    """Return edges (`node`, `parent`) with the same connectivity as each bucket's similar pairs.

    A non-skewed bucket is processed as one tile. In a skewed bucket, every member is first compared
    with one hub, which handles large groups of duplicates in linear time. Unmatched members are
    then compared with all members, one pair of blocks per tile. Set `in_bulk` for matchers that
    are more efficient on large batches of pairs.
    """
    grow_fn = grow_stars_in_bulk if in_bulk else grow_stars
    tiles, skewed_members = _split_skewed_buckets(members, block_fraction, workspace)
    if skewed_members is None:
        return _link_tiles(tiles, matcher, grow_fn)
    skewed_members = workspace.keep(_link_to_hubs(skewed_members, matcher, workspace))
    hub_edges = skewed_members.filter("tied").select(
        "node", F.col("hub").alias("parent")
    )
    tiles = tiles.unionByName(_block_tiles(skewed_members, block_fraction, workspace))
    return _link_tiles(tiles, matcher, grow_fn).unionByName(hub_edges)


def narrow_buckets(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Prefilter buckets with a cheap matcher, leaving far fewer rows for an expensive comparison.

    Returns new `bucket` and `node` rows, possibly with duplicates. Every pair that `matcher`
    accepts within a bucket still shares a bucket. Each bucket must fit in one task and is split
    into its stars. A star's id is its smallest node, so stars found in several buckets are merged.
    """

    def label_stars(batches: Batches):
        for nodes, roots in _iter_chunk_roots(batches, matcher, grow_stars_in_bulk):
            star_ids = nodes.copy()
            np.minimum.at(star_ids, roots, nodes)
            has_match = np.bincount(roots)[roots] > 1
            yield star_ids[roots[has_match]], nodes[has_match]

    partitioned = _as_tiles(members).repartition("tile").sortWithinPartitions("tile")
    return map_batches(partitioned, label_stars, "bucket long, node long")


def _as_tiles(members: DataFrame) -> DataFrame:
    return members.selectExpr("bucket AS tile", "node", "false AS tied", "payload")


def _split_skewed_buckets(
    members: DataFrame, block_fraction: Column, workspace: Workspace
) -> tuple[DataFrame, DataFrame | None]:
    """Return non-skewed buckets as tiles, and the members of any buckets over about two blocks.

    Both paths compare all of a bucket's members, so an estimated size is enough. Members are
    sampled with probability proportional to `block_fraction`, giving an error of about 20%.
    """
    is_sampled = F.pmod(
        F.hash("node"), F.lit(1 << 20)
    ) < block_fraction / _SIZE_STEP * (1 << 20)
    estimated_blocks = F.sum(F.greatest(block_fraction, F.lit(_SIZE_STEP))).alias(
        "blocks"
    )
    bucket_sizes = members.filter(is_sampled).groupBy("bucket").agg(estimated_blocks)
    skewed_buckets = workspace.keep(bucket_sizes.filter("blocks > 2").select("bucket"))
    skewed_members = None
    if not skewed_buckets.isEmpty():
        skewed_buckets = broadcast_if_small(skewed_buckets, F.lit(16))
        skewed_members = workspace.keep(
            members.join(skewed_buckets, "bucket", "left_semi")
        )
        members = members.join(skewed_buckets, "bucket", "left_anti")
    return _as_tiles(members), skewed_members


def _link_to_hubs(
    skewed_members: DataFrame, matcher: Matcher, workspace: Workspace
) -> DataFrame:
    """Add `hub` (the bucket's smallest node) and `tied` (whether the member matches the hub)."""

    def compare_to_hubs(batches: Batches) -> Batches:
        for batch in batches:
            hubs = batch["hub"].to_numpy()
            _, first_rows, hub_indices = np.unique(
                hubs, return_index=True, return_inverse=True
            )
            payloads = pa.concat_arrays(
                [batch["payload"], batch["hub_payload"].take(first_rows)]
            )
            matches_hub = matcher(payloads)(
                len(hubs) + hub_indices, np.arange(len(hubs))
            )
            matches_hub |= hubs == batch["node"].to_numpy()
            yield batch.drop_columns("hub_payload").append_column(
                "tied", pa.array(matches_hub)
            )

    hubs = skewed_members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.min_by("payload", "node").alias("hub_payload")
    )
    members_with_hubs = skewed_members.join(workspace.keep(hubs), "bucket")
    schema = (
        members_with_hubs.drop("hub_payload").withColumn("tied", F.lit(True)).schema
    )
    return members_with_hubs.mapInArrow(compare_to_hubs, schema.toNullable())


def _block_tiles(
    skewed_members: DataFrame, block_fraction: Column, workspace: Workspace
) -> DataFrame:
    """Assign members to one tile per pair of blocks, skipping pairs where both match the hub.

    A bucket's unmatched blocks are numbered first. Members that match the hub take its node id.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, block_fraction).otherwise(0)))

    matches_hub = F.col("tied")
    unmatched_blocks = F.col("loose_blocks")
    matched_blocks = F.col("tied_blocks")
    block_counts = skewed_members.groupBy("bucket").agg(
        count_blocks(~matches_hub).alias("loose_blocks"),
        count_blocks(matches_hub).alias("tied_blocks"),
    )
    node_hash = F.xxhash64("node")
    block = F.when(
        matches_hub, unmatched_blocks + F.pmod(node_hash, matched_blocks)
    ).otherwise(F.pmod(node_hash, unmatched_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        unmatched_blocks + F.when(matches_hub, 0).otherwise(matched_blocks) - 1,
    )
    block_pair = F.least("block", "partner"), F.greatest("block", "partner")
    return (
        skewed_members.join(
            workspace.keep(block_counts.filter(unmatched_blocks > 0)), "bucket"
        )
        .select("*", block.alias("block"), F.explode(partner_blocks).alias("partner"))
        .filter("partner != block")
        .select(
            F.xxhash64("bucket", *block_pair).alias("tile"),
            F.when(matches_hub, F.col("hub")).otherwise(F.col("node")).alias("node"),
            "tied",
            "payload",
        )
    )


def _link_tiles(tiles: DataFrame, matcher: Matcher, grow_fn: Grower) -> DataFrame:
    def emit_edges(batches: Batches):
        for nodes, roots in _iter_chunk_roots(batches, matcher, grow_fn):
            has_parent = nodes[roots] != nodes
            yield nodes[has_parent], nodes[roots[has_parent]]

    # Sort deterministically so that a retried task produces the same stars.
    partitioned = tiles.repartition("tile").sortWithinPartitions("tile", "node")
    return map_batches(partitioned, emit_edges, "node long, parent long")


def _iter_chunk_roots(
    batches: Batches, matcher: Matcher, grow_fn: Grower
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the nodes and their root row indices for each chunk of complete tiles."""
    for chunk in rebatch_by_key(batches, "tile"):
        tiles = chunk["tile"].to_numpy()
        tied = chunk["tied"].to_numpy(zero_copy_only=False)
        yield chunk["node"].to_numpy(), grow_fn(tiles, tied, matcher(chunk["payload"]))


def grow_stars(tiles: np.ndarray, tied: np.ndarray, similar: Comparison) -> np.ndarray:
    """Return the root row index of each row's star. Rows must be sorted by tile.

    Each iteration picks one centre per tile, preferring rows already in a star, and compares it
    with the unassigned rows. Rows that match the hub (`tied`) are never compared with each other.
    """
    n_rows = len(tiles)
    pending = np.arange(n_rows)
    roots = np.where(tied, pending, -1)
    while pending.size:
        starts = run_starts(tiles[pending])
        sizes = np.diff(starts, append=pending.size)
        centres = (
            np.minimum.reduceat(pending + n_rows * (roots[pending] < 0), starts)
            % n_rows
        )
        new_roots = centres[roots[centres] < 0]
        roots[new_roots] = new_roots

        row_centres = np.repeat(centres, sizes)
        unassigned = np.flatnonzero(roots[pending] < 0)
        matched = unassigned[similar(row_centres[unassigned], pending[unassigned])]
        roots[pending[matched]] = roots[row_centres[matched]]

        is_active = np.logical_or.reduceat(roots[pending] < 0, starts)
        pending = pending[np.repeat(is_active, sizes) & (pending != row_centres)]
    return roots


def grow_stars_in_bulk(
    tiles: np.ndarray, tied: np.ndarray, similar: Comparison
) -> np.ndarray:
    """Find roots like `grow_stars`, in a few large batches. A tile's `tied` rows start as one star.

    Each centre is compared with the later rows of its tile that are not yet in its star. The number
    of centres quadruples each iteration, so duplicates are merged early and not compared again.
    """
    rows = np.arange(len(tiles))
    starts = run_starts(tiles)
    sizes = np.diff(starts, append=len(tiles))
    positions = positions_within_groups(sizes)
    n_following = np.repeat(starts + sizes, sizes) - rows - 1
    roots = rows.copy()
    tied_starts = run_starts(tiles[tied])
    roots[tied] = np.repeat(
        rows[tied][tied_starts], np.diff(tied_starts, append=np.count_nonzero(tied))
    )
    offset = 0
    while offset < sizes.max(initial=0) - 1:
        is_active = np.repeat(np.maximum.reduceat(roots, starts) > starts, sizes)
        step_rows = np.flatnonzero(
            is_active & (positions >= offset) & (positions <= 4 * offset)
        )
        for centres in np.split(
            step_rows, run_starts(np.cumsum(n_following[step_rows]) // _PAIRS_PER_BATCH)
        )[1:]:
            counts = n_following[centres]
            left = np.repeat(centres, counts)
            right = np.repeat(centres + 1 + counts - np.cumsum(counts), counts)
            right += np.arange(len(right))
            roots_differ = np.repeat(roots[centres], counts) != roots[right]
            left = left[roots_differ]
            right = right[roots_differ]
            is_similar = similar(left, right)
            roots = _union_roots(roots, left[is_similar], right[is_similar])
        offset = 4 * offset + 1
    return roots


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the stars of each row pair (union-find) and return the first row of each row's star."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each edge endpoint (`node`, `parent`) with `component`, its smallest reachable node.

    Alternates the small-star and large-star steps of Kiveris et al. (2014). Edges are keyed by
    their larger endpoint, so a very large star is distributed across all tasks.
    """
    oriented_edges = edges.filter("node != parent").selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    forest = workspace.keep(_group_parents_by_node(oriented_edges))
    while not _is_all_stars(forest):
        small_stars = forest.selectExpr(
            "explode(array_append(others, node)) AS node", "parent"
        )
        grandparents = forest.selectExpr("node AS parent", "parent AS grandparent")
        large_stars = small_stars.join(grandparents, "parent", "left").selectExpr(
            "node", "coalesce(grandparent, parent) AS parent"
        )
        forest = workspace.keep(_group_parents_by_node(large_stars))
    leaves = forest.selectExpr("node", "parent AS component")
    roots = leaves.select("component").distinct().withColumn("node", F.col("component"))
    return leaves.unionByName(roots)


def _group_parents_by_node(edges: DataFrame) -> DataFrame:
    """Return one row per node with its smallest `parent` and its remaining parents in `others`."""
    return (
        edges.groupBy("node")
        .agg(F.min("parent").alias("parent"), F.collect_set("parent").alias("parents"))
        .selectExpr("node", "parent", "array_remove(parents, parent) AS others")
    )


def _is_all_stars(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = forest.selectExpr(
        "stack(2, node, 1 + size(others), parent, 0) AS (id, parents)"
    )
    role_counts = endpoints.groupBy("id").agg(
        F.expr("max(parents) + int(min(parents) = 0) AS roles")
    )
    return role_counts.filter("roles > 1").isEmpty()
