"""Exact top-k vector search with one KD-tree per shard."""

import heapq
import math
from dataclasses import dataclass, replace
from itertools import count
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from macrolake.llm.workspace import Workspace, materialize_result
from macrolake.sources.readers import create_literal_df

Metric = Literal["inner_product", "euclidean"]

# Each round searches about this many times as many shards as all previous rounds combined.
_ROUND_GROWTH_FACTOR = 15
_INT64_LIMITS = np.iinfo(np.int64)


@dataclass(frozen=True)
class SearchSettings:
    """Settings for top-k vector search.

    `metric` selects the score: the inner product or the negative squared Euclidean distance.
    Each task holds one shard of about `shard_rows` vectors and about `query_rows` queries.
    """

    k: int = 10
    metric: Metric = "inner_product"
    shard_rows: int = 16_384
    query_rows: int = 8_192
    leaf_rows: int = 128

    def __post_init__(self):
        if min(self.k, self.shard_rows, self.query_rows, self.leaf_rows) < 1:
            raise ValueError(f"Sizes must be positive: {self}")
        if self.metric not in ("inner_product", "euclidean"):
            raise ValueError(f"Unknown metric {self.metric!r}")


def top_k(
    queries: DataFrame, vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the top k vectors per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an array `embedding`. A query never matches its own id, and ties
    go to the smaller id. Rows with a null id, a null vector, or a null or non-finite component are
    dropped. Shorter vectors are zero-padded, and rows are deduplicated by id. If both inputs are
    integer vectors, scores are exact longs, clamped to that type's range; otherwise, doubles.

    Shards are searched in rounds of increasing size. Each round uses the kth best score so far as
    a threshold to prune its trees and discard candidates that cannot reach the top k.
    """
    embedding_fields = queries.schema["embedding"], vectors.schema["embedding"]
    is_integral = all(
        isinstance(field.dataType.elementType, IntegralType)
        for field in embedding_fields
    )
    numeric_type = "long" if is_integral else "double"
    ddl = f"query_id long, vec_id long, score {numeric_type}"

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, settings)

    with Workspace(vectors.sparkSession) as workspace:
        queries, vectors = (
            workspace.keep(_clean_vectors(rows, numeric_type))
            for rows in (queries, vectors)
        )
        num_blocks = max(1, math.ceil(queries.count() / settings.query_rows))
        num_shards = max(1, math.ceil(vectors.count() / settings.shard_rows))
        queries = queries.withColumn("block", _hash_partition_id(num_blocks))
        vectors = vectors.withColumn("shard", _hash_partition_id(num_shards))

        top_hits = create_literal_df(vectors.sparkSession, [], f"{ddl}, rank int")
        num_searched = 0
        while num_searched < num_shards:
            first, last = num_searched, min(
                num_searched * (_ROUND_GROWTH_FACTOR + 1), num_shards - 1
            )
            thresholds = top_hits.filter(F.col("rank") == settings.k).select(
                F.col("query_id").alias("vec_id"), F.col("score").alias("floor")
            )
            round_queries = queries.join(thresholds, "vec_id", "left").withColumn(
                "shard", _explode_range(first, last)
            )
            round_vectors = vectors.filter(F.col("shard").between(first, last))
            round_hits = (
                round_queries.groupBy("shard", "block")
                .cogroup(
                    round_vectors.withColumn(
                        "block", _explode_range(0, num_blocks - 1)
                    ).groupBy("shard", "block")
                )
                .applyInArrow(search, ddl)
            )
            top_hits = workspace.keep(
                _rank_top_k(round_hits.unionByName(top_hits.drop("rank")), settings.k)
            )
            num_searched = last + 1
        return materialize_result(
            top_hits.select("query_id", "rank", "vec_id", "score")
        )


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and all its components are non-null and finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(all_finite, F.lit(False))


def _clean_vectors(rows: DataFrame, numeric_type: str) -> DataFrame:
    return (
        rows.filter(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.min(F.col("embedding").cast(f"array<{numeric_type}>")).alias("embedding")
        )
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(score_window)).filter(
        F.col("rank") <= k
    )


class KDNode:
    """A KD-tree node with the bounding box of `points[rows]`, split at its widest axis' median."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, leaf_rows: int):
        self.rows = rows
        self.low = points[rows].min(axis=0)
        self.high = points[rows].max(axis=0)
        self.children: list[KDNode] = []
        if len(rows) > leaf_rows:
            middle = len(rows) // 2
            order = np.argpartition(
                points[rows, np.argmax(self.high - self.low)], middle
            )
            halves = rows[order[:middle]], rows[order[middle:]]
            self.children = [KDNode(points, half, leaf_rows) for half in halves]

    def bounds(self, queries: np.ndarray, metric: Metric) -> np.ndarray:
        """Return each query's upper bound on the score of any point in the bounding box."""
        if metric == "inner_product":
            return np.maximum(queries * self.low, queries * self.high).sum(axis=1)
        gaps = np.maximum(self.low - queries, 0) + np.maximum(queries - self.high, 0)
        return -(gaps * gaps).sum(axis=1)


def _scores(
    queries: np.ndarray, points: np.ndarray, metric: Metric, exact: bool
) -> np.ndarray:
    """Compute pairwise scores. Floats are summed the same way as the bounds so rounding matches."""
    if exact and metric == "inner_product":
        return queries @ points.T
    if metric == "inner_product":
        return np.stack([(queries * point).sum(axis=1) for point in points], axis=1)
    return np.stack([-((queries - point) ** 2).sum(axis=1) for point in points], axis=1)


def search_tree(
    points: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
    settings: SearchSettings,
    exact: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top k scores and row indices, with index -1 if below its threshold.

    Unfilled results also have index -1, and ties go to the earlier row. Queries share a best-first
    traversal, and each prunes a branch once the branch's upper bound is below its own kth score.
    """
    k, thresholds = settings.k, thresholds.copy()
    best_scores = np.full((len(queries), k), -math.inf, points.dtype)
    best_rows = np.full((len(queries), k), -1)
    frontier, tie_breaker = [], count()

    def push(node: KDNode, query_indices: np.ndarray) -> None:
        bounds = node.bounds(queries[query_indices], settings.metric)
        heapq.heappush(
            frontier, (-bounds.max(), next(tie_breaker), node, query_indices, bounds)
        )

    def scan_leaf(rows: np.ndarray, query_indices: np.ndarray) -> None:
        scores = _scores(queries[query_indices], points[rows], settings.metric, exact)
        meets_threshold = scores.max(axis=1) >= thresholds[query_indices]
        query_indices = query_indices[meets_threshold]
        scores = np.hstack([best_scores[query_indices], scores[meets_threshold]])
        rows = np.hstack(
            [best_rows[query_indices], np.tile(rows, (len(query_indices), 1))]
        )
        order = np.lexsort((rows, -scores))[:, :k]
        best_scores[query_indices] = np.take_along_axis(scores, order, axis=1)
        best_rows[query_indices] = np.take_along_axis(rows, order, axis=1)
        thresholds[query_indices] = np.maximum(
            thresholds[query_indices], best_scores[query_indices, -1]
        )

    push(
        KDNode(points, np.arange(len(points)), settings.leaf_rows),
        np.arange(len(queries)),
    )
    while frontier:
        _, _, node, query_indices, bounds = heapq.heappop(frontier)
        query_indices = query_indices[bounds >= thresholds[query_indices]]
        if query_indices.size and not node.children:
            scan_leaf(node.rows, query_indices)
        elif query_indices.size:
            for child in node.children:
                push(child, query_indices)
    return best_scores, np.where(best_scores >= thresholds[:, None], best_rows, -1)


def _search_shard(
    query_block: pa.Table, shard: pa.Table, settings: SearchSettings
) -> pa.Table:
    score_type = query_block["floor"].type
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    if not query_block.num_rows or not shard.num_rows:
        return schema.empty_table()

    shard = shard.sort_by("vec_id")
    matrix = _to_matrix(
        pa.concat_arrays(query_block["embedding"].chunks + shard["embedding"].chunks)
    )
    queries, points = np.split(matrix, [query_block.num_rows])
    kth_scores = query_block["floor"].to_pylist()
    thresholds = np.array(
        [-math.inf if score is None else score for score in kth_scores], matrix.dtype
    )
    # Fetch k + 1 results because a query may match itself.
    overfetch_settings = replace(settings, k=settings.k + 1)
    exact = pa.types.is_integer(score_type)
    scores, rows = search_tree(points, queries, thresholds, overfetch_settings, exact)

    query_ids = np.repeat(
        query_block["vec_id"].to_numpy()[:, None], overfetch_settings.k, axis=1
    )
    vec_ids = shard["vec_id"].to_numpy()[rows]
    is_hit = (rows >= 0) & (vec_ids != query_ids)
    scores = (
        np.clip(scores[is_hit], _INT64_LIMITS.min, _INT64_LIMITS.max).astype(np.int64)
        if exact
        else scores[is_hit]
    )
    return pa.table([query_ids[is_hit], vec_ids[is_hit], scores], schema=schema)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a matrix of doubles, or of Python ints if doubles would lose precision."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    width = max(int(lengths.max()), 1)
    max_abs = np.abs(values.astype(float)).max(initial=0)
    exceeds_precision = values.dtype.kind == "i" and 4 * width * max_abs**2 >= 2**53
    matrix = np.zeros((len(vectors), width), object if exceeds_precision else float)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
