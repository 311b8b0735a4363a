"""Nearest vectors by inner product, from navigable small-world graphs.

Vectors are spread over shards.  Each shard's task builds a layered graph of its own vectors, kept as
flat arrays of neighbour numbers, and then answers the queries that stream past it.  The shards' answers
are merged.  Largest inner products become least distances by one more dimension that gives all vectors
of a shard the same length.

Equal vectors are one vertex: thousands of copies would otherwise only know each other.  A vertex keeps
its least ids, as many as an answer can hold, which is all that any answer needs of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import shared_root

NEIGHBOURS = 16  # of a vertex in a layer; twice as many in the lowest
BUILD_WIDTH, SEARCH_WIDTH = 80, 120  # candidates kept while a graph is built and searched
SHARD_BYTES = 256 << 20  # of vectors in a shard, so that its graph fits a task's memory


class Graph:
    """A hierarchical navigable small-world graph over unit-length vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        length = np.einsum("ij,ij->i", vectors, vectors)
        most = length.max(initial=0.0) or 1.0
        # Of equally long vectors, those with the largest inner product are the nearest.
        extra = np.sqrt(np.maximum(most - length, 0))
        self.points = (np.column_stack([vectors, extra]) / np.sqrt(most))  # double precision: beside a very long vector, the others differ little
        n = len(vectors)
        drawn = np.random.default_rng(seed).random(n)
        self.level = np.minimum((-np.log(1 - drawn) / log(NEIGHBOURS)).astype(int), 12)
        self.links = [np.full((n, 2 * NEIGHBOURS), -1, dtype=np.int32)]
        self.upper = [{} for _ in range(13)]  # by layer: vertex to its neighbours
        self.seen, self.round = np.zeros(n, dtype=np.int32), 0
        self.top, self.entry = -1, -1
        for v in range(n):
            self._insert(v)

    def _neighbours(self, v: int, layer: int) -> np.ndarray:
        own = self.links[0][v] if layer == 0 else self.upper[layer][v]
        return own[own >= 0]

    def _search(self, point: np.ndarray, start: int, layer: int, width: int) -> list[tuple[float, int]]:
        """The ``width`` vertices of a layer found nearest to ``point``: (inner product, vertex)."""
        self.round += 1
        seen, now, points = self.seen, self.round, self.points
        seen[start] = now
        near = float(points[start] @ point)
        todo, best = [(-near, start)], [(near, start)]
        while todo:
            nearest, v = heappop(todo)
            if -nearest < best[0][0] and len(best) >= width:
                break
            new = self._neighbours(v, layer)
            new = new[seen[new] != now]
            if not len(new):
                continue
            seen[new] = now
            products = points[new] @ point
            if len(best) >= width:
                closer = products > best[0][0]
                new, products = new[closer], products[closer]
            for near, u in zip(products.tolist(), new.tolist()):
                if len(best) < width:
                    heappush(best, (near, u))
                elif near > best[0][0]:
                    heapreplace(best, (near, u))
                else:
                    continue
                heappush(todo, (-near, u))
        return best

    def _spread(self, found: list[tuple[float, int]], most: int) -> np.ndarray:
        """Neighbours in different directions: none nearer to one chosen before than to the vertex."""
        order = sorted(found, reverse=True)
        ids = np.array([v for _, v in order], dtype=np.int32)
        if len(ids) <= most:
            return ids
        among = self.points[ids] @ self.points[ids].T
        chosen, left = [], []
        for i, (near, _) in enumerate(order):
            if len(chosen) < most and (not chosen or among[i, chosen].max() < near):
                chosen.append(i)
            else:
                left.append(i)
        return ids[chosen + left[:most - len(chosen)]]

    def _set(self, v: int, layer: int, neighbours: np.ndarray) -> None:
        if layer:
            self.upper[layer][v] = neighbours
        else:
            self.links[0][v] = -1
            self.links[0][v, :len(neighbours)] = neighbours

    def _insert(self, v: int) -> None:
        level, point = int(self.level[v]), self.points[v]
        for layer in range(1, level + 1):
            self.upper[layer][v] = np.empty(0, dtype=np.int32)
        at = self.entry
        for layer in range(self.top, level, -1):
            at = max(self._search(point, at, layer, 1))[1]
        for layer in range(min(self.top, level), -1, -1):
            found = self._search(point, at, layer, BUILD_WIDTH)
            at = max(found)[1]
            own = self._spread(found, NEIGHBOURS)
            self._set(v, layer, own)
            most = NEIGHBOURS if layer else 2 * NEIGHBOURS
            for u in own.tolist():
                theirs = np.append(self._neighbours(u, layer), np.int32(v))
                if len(theirs) > most:
                    near = self.points[theirs] @ self.points[u]
                    theirs = self._spread(list(zip(near.tolist(), theirs.tolist())), most)
                self._set(u, layer, theirs)
        if level > self.top:
            self.top, self.entry = level, v

    def nearest(self, query: np.ndarray, k: int) -> np.ndarray:
        """About the ``k`` vertices with the largest inner products, in no order."""
        point, at = np.append(query, 0.0), self.entry
        for layer in range(self.top, 0, -1):
            at = max(self._search(point, at, layer, 1))[1]
        return np.array([v for _, v in sorted(self._search(point, at, 0, max(k, SEARCH_WIDTH)), reverse=True)[:k]])


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and one that is not zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
           vector_column: str = "embedding", shards: int | None = None) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` for the ``k`` nearest rows of each query.

    Queries are the rows of ``vectors`` for which ``is_query`` holds; a row is not its own answer.  The
    score is the inner product in double precision, ties go to the smaller id.  Vectors that are null,
    zero or not finite, and rows without an id, take no part.  All vectors have one length.  Rows that
    repeat an id count once; if their vectors differ, the one with the least digest counts.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    rows = vectors.where(F.col(id_column).isNotNull() & usable(F.col(vector_column))).select(
        F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
        is_query.alias("asks")).withColumn("key", F.sha2(F.to_json("vector"), 256))
    named = rows.groupBy("id").agg(F.min("key").alias("key"), F.max("asks").alias("asks")).checkpoint()
    # A query's own row may be among the ids of its vector, hence one more.
    order = Window.partitionBy("key").orderBy("id")
    least = named.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
    ids = least.groupBy("key").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    points = rows.groupBy("key").agg(F.first("vector").alias("vector")).join(ids, "key").checkpoint()
    asking = named.where("asks").select("key", "id")
    asked = points.select("key", "vector").join(asking.select("key").distinct(), "key", "left_semi")
    size = points.agg(F.sum(8 * F.size("vector"))).first()[0] or 0
    shards = shards or max(spark.sparkContext.defaultParallelism, ceil(size / SHARD_BYTES))

    stored = points.select(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"), F.lit(0).alias("kind"), "key", "vector", "ids")
    passing = asked.select(F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"),
                           F.lit(1).alias("kind"), "key", "vector", F.array().cast("array<bigint>").alias("ids"))
    streams = stored.unionByName(passing).repartitionById(
        shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "kind")

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each shard's vectors come first, then the queries."""
        at, own, ids, graph, table = None, [], [], None, np.zeros((0, 0))
        for batch in batches:
            place, kind = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            keys, members = batch.column(2).to_pylist(), batch.column(4).to_pylist()
            values = batch.column(3).flatten().to_numpy().reshape(len(batch), -1)
            out = []
            for i in range(len(batch)):
                if place[i] != at:
                    at, own, ids, graph = place[i], [], [], None
                if not kind[i]:
                    own.append(values[i].copy())
                    ids.append(members[i])
                    continue
                if not own:
                    continue
                if graph is None:
                    table = np.array(own)
                    graph = Graph(table)
                found = graph.nearest(values[i], k + 1)
                scores = np.einsum("ij,j->i", table[found], values[i])
                near = sorted((-s, v) for s, f in zip(scores.tolist(), found) for v in ids[f])[:k + 1]
                out += [(keys[i], v, -s) for s, v in near]
            names, others, scores = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(others, pa.int64()),
                                              pa.array(scores, pa.float64())], names=["key", "vec_id", "score"])

    found = streams.mapInArrow(answers, "key string, vec_id bigint, score double")
    best = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    merged = found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    # A query's own row leaves a gap, which the rows behind it close.
    lists = merged.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("id")), 1, k)
    return asking.join(lists, "key").select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
