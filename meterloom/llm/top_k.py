"""Exact top-k inner product search over vectors bucketed by norm.

Implements LEMP (Teflioudi, Gemulla and Mykytiuk, 2015). Each query scans buckets in descending norm
order. Its current k-th best score, divided by the query norm and the bucket's maximum norm, gives
the cosine threshold for that bucket. A threshold above 1 skips the bucket. A high threshold bounds
each coordinate of a candidate's unit vector; a low one only prunes vectors whose norm is too small.
Inner products for the remaining candidates are computed exactly.

Vectors are range-partitioned by norm into shards and queries are hash-partitioned into blocks, both
of bounded size. Each task searches one shard for one block. The shard with the largest norms is
searched first, and its scores determine which other shards each query needs to search.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.llm.batches import concat_ranges
from meterloom.llm.sharing import get_shuffle_partitions
from meterloom.operators.ordering import number_rows
from meterloom.workspace import materialize, scratch_folder

_NO_SCORE = np.iinfo(np.int64).min
_MAX_SQUARED_NORM = 2.0**62
# Pruning bounds are relaxed by this tolerance so that rounding errors can only add candidates.
_PRUNING_TOLERANCE = 1e-6
_QUERIES_PER_BATCH = 1024
_HITS_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class Settings:
    """Partitioning and pruning settings. These affect performance only, not results.

    A bucket ends after ``bucket_vectors`` vectors, or when norms fall below ``bucket_length_ratio``
    times its first norm. Once a query's cosine threshold reaches ``coordinate_cosine``, candidates
    are pruned on the query's ``focus`` largest coordinates.
    """

    task_components: int = 4_000_000
    bucket_vectors: int = 2048
    least_bucket_vectors: int = 64
    bucket_length_ratio: float = 0.9
    coordinate_cosine: float = 0.9
    focus: int = 4


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if non-finite or out of range."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < _MAX_SQUARED_NORM, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, settings: Settings = Settings()
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Matches on a query's own id are excluded,
    and ties go to the smaller id. Rows are dropped if the id, the vector or any component is null,
    or if the squared norm is at least 2**62, since scores could overflow a long. Vectors with fewer
    dimensions are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored. The result is empty if either input is empty.
    """
    queries = materialize(_select_valid_vectors(queries))
    n_queries, query_dim = _get_count_and_dimension(queries)
    with scratch_folder(queries.sparkSession) as scratch_dir:
        vectors = materialize(_select_valid_vectors(vectors), scratch_dir).withColumn(
            "order", -F.col("norm")
        )
        n_vectors, vector_dim = _get_count_and_dimension(vectors)
        ranked = number_rows(vectors, ["order", "vec_id"], "place").drop("order")
    rows_per_task = max(
        settings.task_components // max(query_dim, vector_dim, 1), k + 1
    )
    rows_per_partition = max(
        n_vectors // get_shuffle_partitions(queries.sparkSession),
        settings.bucket_vectors,
    )
    rows_per_shard = min(rows_per_task, rows_per_partition)
    n_blocks = max(-(-n_queries // rows_per_task), 1)
    shards = ranked.withColumn("shard", F.expr(f"(place - 1) div {rows_per_shard}"))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks))

    def search_shards(queries_df: DataFrame, shards_df: DataFrame) -> DataFrame:
        block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))
        tiles = shards_df.withColumn("block", block_ids).groupBy("shard", "block")
        return (
            queries_df.groupBy("shard", "block")
            .cogroup(tiles)
            .applyInArrow(
                lambda block, shard: _search_tile(block, shard, k, settings),
                _HITS_SCHEMA,
            )
        )

    initial_queries = queries.withColumns(
        {"shard": F.lit(0).cast("long"), "bar": F.lit(_NO_SCORE)}
    )
    initial_hits = materialize(
        search_shards(initial_queries, shards.filter("shard = 0"))
    )
    remaining_hits = search_shards(
        _route_queries_to_shards(queries, initial_hits, shards, k),
        shards.filter("shard > 0"),
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = initial_hits.unionByName(remaining_hits).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return hits.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Drop invalid rows, deduplicate by ``vec_id`` and add each vector's ``norm``."""
    typed_df = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.filter(
        F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM)
    )
    deduplicated_df = valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return deduplicated_df.withColumn("norm", F.sqrt(squared_norm))


def _get_count_and_dimension(rows: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    return rows.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first()


def _route_queries_to_shards(
    queries: DataFrame, initial_hits: DataFrame, shards: DataFrame, k: int
) -> DataFrame:
    """Route each query to the remaining shards that could meet its score threshold (``bar``)."""
    thresholds = initial_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("bar")
    )
    # Only one norm per shard is collected to the driver; the norms are in descending order.
    shard_norms = (
        shards.groupBy("shard")
        .agg(F.max("norm").alias("top"))
        .toArrow()
        .sort_by("shard")
    )
    max_norms = shard_norms["top"].to_numpy() * (1 + _PRUNING_TOLERANCE)

    @F.arrow_udf("long")
    def count_candidate_shards(required_norms: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(-max_norms, -required_norms.to_numpy(), side="right")
        )

    required_norm = F.coalesce(F.try_divide("bar", "norm"), F.lit(0.0))
    bounded_queries = queries.join(thresholds, "vec_id", "left").withColumn(
        "reach", count_candidate_shards(required_norm)
    )
    shard_ids = F.explode(F.sequence(F.lit(1), F.col("reach") - 1))
    routed_queries = bounded_queries.filter("reach > 1").withColumn("shard", shard_ids)
    return routed_queries.withColumn("bar", F.coalesce("bar", F.lit(_NO_SCORE)))


class _Vectors:
    """A batch of vector ids, norms and components that supports row indexing."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, matrix: np.ndarray):
        self.ids = ids
        self.norms = norms
        self.matrix = matrix

    @staticmethod
    def of(table: pa.Table, dim: int, dtype: type) -> "_Vectors":
        vectors = table["vector"].combine_chunks()
        matrix = np.zeros((len(vectors), dim), dtype)
        flat_indices = concat_ranges(
            np.arange(len(vectors)) * dim, np.diff(vectors.offsets)
        )
        matrix.flat[flat_indices] = vectors.flatten().to_numpy()
        return _Vectors(table["vec_id"].to_numpy(), table["norm"].to_numpy(), matrix)

    def __getitem__(self, rows) -> "_Vectors":
        return _Vectors(self.ids[rows], self.norms[rows], self.matrix[rows])

    def directions(self) -> np.ndarray:
        return self.matrix / np.maximum(self.norms, 1)[:, None]


class _TopKAccumulator:
    """Tracks each query's top ``k`` scores and ids, and the score threshold for new candidates."""

    def __init__(self, queries: _Vectors, thresholds: np.ndarray, k: int):
        self.queries = queries
        self.bars = thresholds.copy()
        self.k = k
        self.scores = np.full((len(thresholds), k), _NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    def verify(self, rows: np.ndarray, candidates: _Vectors) -> None:
        """Score the candidates exactly against the queries at ``rows`` and update the top k."""
        if not len(candidates.ids):
            return
        # Sort by id so that argmax, which returns the first maximum, breaks ties by smallest id.
        candidates = candidates[np.argsort(candidates.ids)]
        products = (self.queries.matrix[rows] @ candidates.matrix.T).astype(np.int64)
        products[self.queries.ids[rows, None] == candidates.ids] = _NO_SCORE
        meets_threshold = products.max(axis=1) >= self.bars[rows]
        rows = rows[meets_threshold]
        products = products[meets_threshold]
        scores = [self.scores[rows]]
        ids = [self.ids[rows]]
        for _ in range(self.k):
            best_indices = products.argmax(axis=1)[:, None]
            scores.append(np.take_along_axis(products, best_indices, 1))
            ids.append(candidates.ids[best_indices])
            np.put_along_axis(products, best_indices, _NO_SCORE, 1)
        scores, ids = np.hstack(scores), np.hstack(ids)
        order = np.lexsort((ids, ~scores))[:, : self.k]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.ids[rows] = np.take_along_axis(ids, order, 1)
        self.bars[rows] = np.maximum(self.bars[rows], self.scores[rows, -1])

    def hits(self) -> pa.Table:
        has_score = self.scores != _NO_SCORE
        columns = [
            self.queries.ids[np.nonzero(has_score)[0]],
            self.ids[has_score],
            self.scores[has_score],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, settings: Settings
) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return pa.table(
            {name: np.empty(0, np.int64) for name in ("query_id", "vec_id", "score")}
        )
    tables = block, shard.sort_by("place")
    dim = max(pc.max(pc.list_value_length(table["vector"])).as_py() for table in tables)
    # float64 multiplication is much faster, and is exact as long as no partial sum exceeds 2**53.
    score_bound = np.prod([pc.max(table["norm"]).as_py() for table in tables])
    dtype = np.float64 if score_bound < 2.0**52 else np.int64
    queries, vectors = (_Vectors.of(table, max(dim, 1), dtype) for table in tables)
    top_k = _TopKAccumulator(queries, block["bar"].to_numpy(), k)
    for bucket in _iter_norm_buckets(vectors, settings):
        min_cosines = (
            top_k.bars / np.maximum(queries.norms * bucket.norms[0], 0.5)
            - _PRUNING_TOLERANCE
        )
        use_norm_pruning = min_cosines < settings.coordinate_cosine
        _prune_by_norm(top_k, np.flatnonzero(use_norm_pruning), bucket)
        coordinate_pruning_rows = np.flatnonzero(~use_norm_pruning & (min_cosines <= 1))
        _prune_by_coordinates(
            top_k, coordinate_pruning_rows, min_cosines, bucket, settings.focus
        )
    return top_k.hits()


def _iter_norm_buckets(vectors: _Vectors, settings: Settings) -> Iterator[_Vectors]:
    start, neg_norms = 0, -vectors.norms
    while start < len(neg_norms):
        cutoff = np.searchsorted(
            neg_norms, neg_norms[start] * settings.bucket_length_ratio, side="right"
        )
        size = min(
            max(cutoff - start, settings.least_bucket_vectors), settings.bucket_vectors
        )
        yield vectors[start : start + size]
        start += size


def _prune_by_norm(top_k: _TopKAccumulator, rows: np.ndarray, bucket: _Vectors) -> None:
    """Score vectors with a large enough norm, batching queries with similar candidate counts."""
    required_norms = (
        top_k.bars[rows]
        / np.maximum(top_k.queries.norms[rows], 0.5)
        * (1 - _PRUNING_TOLERANCE)
    )
    candidate_counts = np.searchsorted(-bucket.norms, -required_norms, side="right")
    order = np.argsort(candidate_counts)
    for start in range(0, len(order), _QUERIES_PER_BATCH):
        batch = order[start : start + _QUERIES_PER_BATCH]
        top_k.verify(rows[batch], bucket[: candidate_counts[batch[-1]]])


def _prune_by_coordinates(
    top_k: _TopKAccumulator,
    rows: np.ndarray,
    min_cosines: np.ndarray,
    bucket: _Vectors,
    n_axes: int,
) -> None:
    """Score vectors that are within the angular bound on each of a query's dominant axes."""
    if not len(rows):
        return
    axis_angles = np.arccos(bucket.directions().clip(-1, 1)).T.copy()
    for row, direction in zip(rows, top_k.queries[rows].directions().clip(-1, 1)):
        axes = np.argsort(-np.abs(direction))[:n_axes]
        angle_diffs = np.abs(axis_angles[axes] - np.arccos(direction[axes, None]))
        is_candidate = (
            angle_diffs <= np.arccos(max(min_cosines[row], -1)) + _PRUNING_TOLERANCE
        ).all(axis=0)
        top_k.verify(np.array([row]), bucket[is_candidate])
