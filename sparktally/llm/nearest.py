"""Nearest neighbours by inner product, as a block matrix join.

Queries and candidates form a grid of cells, each small enough for one task:
a query goes to the cells of its row of the grid, a candidate to those of its
column. In a cell, tiles of 8-bit products give every score up to a proven
error. Only candidates that the error leaves in reach of the best ``k`` are
scored again in double precision, so the result is exact. The tiles' sorted
lists, and then the cells', are merged by heaps.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm import tables

NEIGHBOURS = 20
QUERY_EVERY = 20
CELL_QUERIES = 2048
CELL_CANDIDATES = 32_768
_TILE = 4096


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, their scale, and the lengths of the rounded vectors and of the rounding errors."""
    scale = np.maximum(np.abs(x).max(1), 1e-300) / 127
    small = np.rint(x / scale[:, None])
    near = small * scale[:, None]
    return small, scale, np.linalg.norm(near, axis=1), np.linalg.norm(x - near, axis=1)


def best_in_cell(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each query its ``k`` best ``(-score, id)``, a candidate of its own id left out."""
    found: list[list[tuple[float, int]]] = [[] for _ in q_ids]
    # Sums of products of 8-bit values are exact in single precision up to about 1000 dimensions.
    kind = np.float32 if q.shape[1] <= 1000 else np.float64
    qs, q_scale, q_near, q_error = _quantised(q)
    for low in range(0, len(ids), _TILE):
        tile, own = x[low : low + _TILE], ids[low : low + _TILE]
        ts, t_scale, _, t_error = _quantised(tile)
        about = (qs.astype(kind) @ ts.astype(kind).T).astype(np.float64) * q_scale[:, None] * t_scale
        error = (q_near[:, None] * t_error + q_error[:, None] * np.linalg.norm(tile, axis=1)) * (1 + 1e-6) + 1e-12
        about[q_ids[:, None] == own] = -np.inf
        least = about - error
        floor = np.partition(least, -k, axis=1)[:, -k] if len(own) > k else np.full(len(q_ids), -np.inf)
        for i, best in enumerate(found):
            reach = max(floor[i], -best[-1][0]) if len(best) == k else floor[i]
            near = np.flatnonzero((about[i] + error[i] >= reach) & (about[i] > -np.inf))
            score = (tile[near] * q[i]).sum(1)
            first = np.lexsort((own[near], -score))[:k]
            new = zip((-score[first]).tolist(), own[near][first].tolist(), strict=True)
            found[i] = [x for _, x in zip(range(k), heapq.merge(best, new), strict=False)]
    return found


def _cell(k: int):
    def run(cell: pa.Table) -> pa.Table:
        vectors = cell["v"].combine_chunks()
        width = len(vectors[0])
        x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        ids, asks = cell["vec_id"].to_numpy(), cell["asks"].to_numpy().astype(bool)
        found = best_in_cell(ids[asks], x[asks], ids[~asks], x[~asks], k) if (~asks).any() else []
        rows = [(q, v, -s) for q, best in zip(ids[asks].tolist(), found, strict=False) for s, v in best]
        q, v, s = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.float64())})

    return run


def _merge(k: int):
    def run(rows: pa.Table) -> pa.Table:
        pairs = zip(rows["score"].to_pylist(), rows["vec_id"].to_pylist(), strict=True)
        best = heapq.nsmallest(k, ((-s, v) for s, v in pairs))
        return pa.table({
            "query_id": rows["query_id"][: len(best)], "rank": pa.array(range(1, len(best) + 1), pa.int32()),
            "vec_id": pa.array([v for _, v in best], pa.int64()), "score": pa.array([-s for s, _ in best], pa.float64()),
        })

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` other rows of largest inner product.

    ``vectors`` holds ``vec_id, embedding``; ``is_query`` picks the queries.
    Ties go to the smaller id. Rows whose id or vector is NULL, and vectors
    that are empty, zero or hold a NULL or non-finite number, take no part.
    Vectors of different lengths are never compared. A row never finds rows
    that share its id.
    """
    v = F.col("embedding").cast("array<double>")
    sound = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists("v", lambda c: c != 0)
    rows = vectors.select("vec_id", v.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).withColumn("width", F.size("v"))
    asked, held = rows.agg(F.count_if("asks"), F.count(F.lit(1))).first()
    across, down = max(1, -(-held // CELL_CANDIDATES)), max(1, -(-asked // CELL_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    mix = F.abs(F.xxhash64("vec_id") % (1 << 30))
    queries = rows.where("asks").distinct().withColumn("r", (mix % down).cast("int")).withColumn("c", every(across))
    others = rows.withColumn("asks", F.lit(False)).withColumn("c", (mix % across).cast("int")).withColumn("r", every(down))
    cells = queries.unionByName(others).groupBy("width", "r", "c")
    best = cells.applyInArrow(_cell(k), "query_id bigint, vec_id bigint, score double")
    return best.groupBy("query_id").applyInArrow(_merge(k), "query_id bigint, rank int, vec_id bigint, score double")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every ``QUERY_EVERY``-th id of the ``embeddings`` table among all its rows."""
    return nearest(tables.read(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
