"""Exact top-k search by inner product: a Voronoi join of queries and data.

Every vector belongs to its nearest pivot.  Per pivot a summary keeps the radius
of its cell and the distances of its nearest members.  For a query ``q``, a pivot
``p`` and a member ``x``::

    q.x = q.p + q.(x - p),   so   |q.x - q.p| <= |q| * |x - p|

The summaries alone thus give each query k scores that it will surely reach, and
per cell the best score possible there.  A query is sent only to cells that can
still beat its k-th sure score.  Cells of any size are dealt into blocks, solved
where they lie, and the k best of all blocks are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import cut_lineage, read_table

SCALE = 256
PIVOTS = 64  # at most; they are all that the driver collects, with one summary each
DATA_BLOCK = 20_000  # vectors of a cell in one task
QUERY_BLOCK = 5_000  # queries multiplied with a block at once


def quantized(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, v): components as floor(256 * x), as doubles.

    Vectors that are null or hold null, NaN or infinite components are left out.
    """
    x = F.col(vector).cast("array<double>")
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull()).where(usable).select(
        F.col(key).cast("long").alias("vec_id"),
        F.transform(x, lambda c: F.floor(c * SCALE).cast("double")).alias("v"))


def _matrix(column: pd.Series, length: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros, which add nothing to a product."""
    out = np.zeros((len(column), length))
    for i, v in enumerate(column):
        out[i, :len(v)] = v
    return out


def _cells(pivots: np.ndarray):
    """Adds ``cell``, the nearest pivot, and ``far``, the distance to it."""
    norms = (pivots ** 2).sum(axis=1)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = _matrix(rows["v"], pivots.shape[1])
            cell = (norms - 2 * x @ pivots.T).argmin(axis=1)
            far = np.sqrt(((x - pivots[cell]) ** 2).sum(axis=1))
            yield rows.assign(cell=cell, far=far)

    return assign


def _routes(pivots: np.ndarray, radius: np.ndarray, nearest: list[list[float]], k: int):
    """One row per query and cell that may hold one of its k best."""
    owner = np.repeat(np.arange(len(nearest)), [len(x) for x in nearest])
    distance = np.array([d for x in nearest for d in x])

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            q = _matrix(rows["v"], pivots.shape[1])
            length = np.sqrt((q ** 2).sum(axis=1))[:, None]
            centre = q @ pivots.T
            sure = centre[:, owner] - length * distance
            # One of the sure scores may be the query's own, so the next one counts.
            least = np.partition(sure, -k - 1, axis=1)[:, -k - 1] if sure.shape[1] > k else np.full(len(q), -np.inf)
            # The slack covers rounding; a cell too many costs time, not correctness.
            query, cell = np.nonzero(centre + length * radius + 1e-6 * (1 + length * radius) >= least[:, None] - 1e-6 * abs(least[:, None]))
            yield pd.DataFrame({"query_id": rows["vec_id"].to_numpy()[query], "v": rows["v"].to_numpy()[query], "cell": cell})

    return route


def _solver(length: int, k: int):
    """The k best of a block for each query sent to it; ties go to the smaller id."""
    def solve(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        data = data.sort_values("vec_id")
        ids, x = data["vec_id"].to_numpy(), _matrix(data["v"], length)
        out = []
        for at in range(0, len(queries) if len(ids) else 0, 256):
            part = queries.iloc[at:at + 256]
            own = part["query_id"].to_numpy()
            scores = _matrix(part["v"], length) @ x.T  # whole numbers, exact in doubles
            scores[own[:, None] == ids] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found = np.take_along_axis(scores, best, axis=1)
            query, nth = np.nonzero(found > -np.inf)
            out.append(pd.DataFrame({"query_id": own[query], "vec_id": ids[best[query, nth]],
                                     "score": found[query, nth].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return solve


def top_k(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest integer inner products of each query.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id.
    A query is never its own answer.  Ties go to the smaller vec_id; rows that
    repeat a vec_id are one vector.  With fewer than ``k`` other vectors, all of
    them are returned.  Vectors shorter than the longest count as filled up with
    zeros.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score long"
    points = cut_lineage(quantized(vectors).dropDuplicates(["vec_id"]))
    length = points.agg(F.max(F.size("v"))).first()[0]
    if length is None:
        return spark.createDataFrame([], schema)
    drawn = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()
    pivots = np.unique(_matrix(drawn["v"], length), axis=0)
    celled = cut_lineage(points.mapInPandas(_cells(pivots), "vec_id long, v array<double>, cell long, far double"))

    nth = Window.partitionBy("cell", "part").orderBy("far")
    close = celled.select("cell", "far", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("part")) \
        .withColumn("n", F.row_number().over(nth)).where(F.col("n") <= k + 1)
    nearest = {r["cell"]: sorted(r["close"])[:k + 1] for r in close.groupBy("cell").agg(F.collect_list("far").alias("close")).collect()}
    summary = {r["cell"]: r for r in celled.groupBy("cell").agg(F.max("far").alias("radius"), F.count(F.lit(1)).alias("n")).collect()}
    radius = np.array([summary[c]["radius"] if c in summary else -np.inf for c in range(len(pivots))])
    routes = cut_lineage(celled.where(is_query).select("vec_id", "v").mapInPandas(
        _routes(pivots, radius, [nearest.get(c, []) for c in range(len(pivots))], k), "query_id long, v array<double>, cell long"))

    # A cell's vectors are dealt into blocks, and so are its queries: no task gets more than one of each.
    sent = {r["cell"]: r["count"] for r in routes.groupBy("cell").count().collect()}
    blocks = F.create_map(*[x for c, r in summary.items() for x in (F.lit(c), F.lit(-(-r["n"] // DATA_BLOCK)))])
    shifts = F.create_map(*[x for c in summary for x in (F.lit(c), F.lit(max(1, -(-sent.get(c, 0) // QUERY_BLOCK))))])
    every = lambda counts: F.explode(F.sequence(F.lit(0), (counts[F.col("cell")] - 1).cast("int")))
    dealt = lambda key, counts: F.pmod(F.xxhash64(key), counts[F.col("cell")]).cast("int")
    queries = routes.where(F.col("cell").isin(list(summary))).withColumn("shift", dealt("query_id", shifts)).withColumn("block", every(blocks))
    data = celled.select("vec_id", "v", "cell").withColumn("block", dealt("vec_id", blocks)).withColumn("shift", every(shifts))
    keys = ("cell", "block", "shift")
    found = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(_solver(length, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth vector."""
    return top_k(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
