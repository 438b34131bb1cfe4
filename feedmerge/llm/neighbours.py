"""Approximate nearest neighbours by cosine, on robust-pruned graphs.

Distinct vectors are dealt over shards of bounded size.  In each shard a
directed graph is grown from random edges: a greedy search from a central
vector proposes neighbours for every vector, and relaxed distance pruning keeps
those that no kept neighbour already covers, so edges stay few but lead in all
directions.  A query walks every shard's graph with a beam of candidates; the
best of all shards are its neighbours.

Equal vectors are indexed once with their smallest ids, so thousands of copies
cost one graph node.  Vectors that are NULL, zero, or hold a NULL or non-finite
component take no part, nor do those whose length differs from most.  Scores
are cosines of the original vectors in double precision.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmerge.llm.staging import stored

#: Vectors in a shard (expected), and queries that walk a shard together.
SHARD, QUERIES = 4096, 1024
#: Edges of a vector, and candidates kept while searching.
DEGREE, BEAM = 32, 64
#: A neighbour is dropped if a kept one is this much closer to it than the vector itself.
RELAX = 1.2


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)).astype(np.float32)


def beam_search(nodes: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int = BEAM
                ) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each query, nearest first, and their
    squared distances; -1 and infinity where fewer were found."""
    rows = np.arange(len(queries))
    ids = np.full((len(queries), beam), -1)
    gaps = np.full((len(queries), beam), np.inf, np.float32)
    done = np.ones((len(queries), beam), bool)
    ids[:, 0], gaps[:, 0], done[:, 0] = start, 2 - 2 * (queries @ nodes[start]), False
    seen = np.zeros((len(queries), len(nodes)), bool)
    seen[:, start] = True
    while len(rows := rows[~done[rows].all(1)]):
        best = np.where(done[rows], np.inf, gaps[rows]).argmin(1)
        near = edges[ids[rows, best]]
        done[rows, best] = True
        new = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        far = np.where(new, 2 - 2 * np.einsum("qed,qd->qe", nodes[near], queries[rows]), np.inf).astype(np.float32)
        gap = np.concatenate([gaps[rows], far], 1)
        keep = np.argpartition(gap, beam - 1, axis=1)[:, :beam]
        gaps[rows] = np.take_along_axis(gap, keep, 1)
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], near], 1), keep, 1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], ~new], 1), keep, 1) | np.isinf(gaps[rows])
    order = np.argsort(gaps, 1, kind="stable")
    gaps = np.take_along_axis(gaps, order, 1)
    return np.where(np.isinf(gaps), -1, np.take_along_axis(ids, order, 1)), gaps


def robust_prune(nodes: np.ndarray, own: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` of the candidates ``found`` for each node ``own``, in different
    directions; free places point back to the node itself."""
    found = np.sort(found, 1)
    valid = (found >= 0) & (found != own[:, None])
    valid[:, 1:] &= found[:, 1:] != found[:, :-1]
    gaps = np.where(valid, 2 - 2 * np.einsum("qed,qd->qe", nodes[found], nodes[own]), np.inf)
    order = np.argsort(gaps, 1, kind="stable")
    found, gaps = np.take_along_axis(found, order, 1), np.take_along_axis(gaps, order, 1)
    vectors = nodes[found]
    between = 2 - 2 * vectors @ vectors.transpose(0, 2, 1)
    alive, kept = np.isfinite(gaps), np.zeros(len(own), int)
    edges = np.repeat(own[:, None], DEGREE, 1)
    for i in range(found.shape[1]):
        take = np.flatnonzero(alive[:, i] & (kept < DEGREE))
        edges[take, kept[take]] = found[take, i]
        kept[take] += 1
        alive[take] &= RELAX ** 2 * between[take, i] > gaps[take]
    return edges


def build_graph(nodes: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges (``DEGREE`` per node) and the node where searches start."""
    source, size = np.random.default_rng(seed), len(nodes)
    start = int((nodes @ nodes.mean(0)).argmax())
    edges = source.integers(0, size, (size, DEGREE))
    order = source.permutation(size)
    for at in range(0, size, 512):
        own = order[at:at + 512]
        found, _ = beam_search(nodes, edges, start, nodes[own])
        edges[own] = robust_prune(nodes, own, np.concatenate([found, edges[own]], 1))
        # Edges lead both ways: offer each node to its new neighbours, which prune in turn.
        heads, tails = edges[own].ravel(), np.repeat(own, DEGREE)
        order_by_head = np.lexsort((tails, heads))
        heads, tails = heads[order_by_head], tails[order_by_head]
        chosen, begin, count = np.unique(heads, return_index=True, return_counts=True)
        place = np.arange(len(heads)) - np.repeat(begin, count)
        for low in range(0, int(count.max()), DEGREE):
            some = np.flatnonzero(count > low)
            offered = np.full((len(chosen), DEGREE), -1)
            now = (place >= low) & (place < low + DEGREE)
            offered[np.repeat(np.arange(len(chosen)), count)[now], place[now] - low] = tails[now]
            edges[chosen[some]] = robust_prune(nodes, chosen[some],
                                               np.concatenate([edges[chosen[some]], offered[some]], 1))
    return edges, start


def usable(vectors: DataFrame) -> DataFrame:
    """The ``vec_id, embedding`` that have a direction, as doubles."""
    value = F.col("embedding")
    found = vectors.select("vec_id", value.cast("array<double>").alias("embedding")).where(
        value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0))
    widths = found.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return found.where(F.size("embedding") == (widths["width"] if widths else 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query.

    ``queries`` are rows of ``vectors`` (``vec_id, embedding``); a query is not
    its own neighbour.  Equal scores go to the smaller id.
    """
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    # k + 1 copies of a vector are enough for any answer, and Spark keeps no more before its shuffle.
    distinct = stored(usable(vectors).withColumn("copy", copy).where(F.col("copy") <= k + 1)
                      .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = max(1, round(distinct.count() / SHARD))

    def index(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        raw = np.array(table["embedding"].to_pylist())
        edges, start = build_graph(unit(raw), seed=1)
        ids = table["ids"].combine_chunks()
        return pa.table({
            "shard": table["shard"][:1], "width": [raw.shape[1]], "start": [start], "vectors": [raw.tobytes()],
            "edges": [edges.astype(np.int32).tobytes()], "ids": pa.array([ids.to_pylist()], pa.list_(pa.list_(pa.int64()))),
        })

    graphs = stored(distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
                    .groupBy("shard").applyInArrow(index, "shard int, width long, start long, vectors binary, "
                                                          "edges binary, ids array<array<long>>"), "vector-graphs")

    asked = usable(queries)
    blocks = max(1, -(-asked.count() // QUERIES))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("block").agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("asked"))
    # Spark judges this table by its size before every block is repeated for each shard, and would
    # collect it for a broadcast; merging sorted tables keeps it off the driver.
    each = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).hint("merge")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                raw = np.frombuffer(row["vectors"].as_py()).reshape(-1, row["width"].as_py())
                edges = np.frombuffer(row["edges"].as_py(), np.int32).reshape(-1, DEGREE)
                asked_ids = np.asarray(row["asked"].values.field("vec_id"))
                wanted = np.asarray(row["asked"].values.field("embedding").flatten()).reshape(len(asked_ids), -1)
                found, _ = beam_search(unit(raw), edges, row["start"].as_py(), unit(wanted))
                query, node = np.repeat(np.arange(len(found)), found.shape[1]), found.ravel()
                query, node = query[node >= 0], node[node >= 0]
                a, b = wanted[query], raw[node]
                score = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
                held = row["ids"].values
                smallest = np.asarray(pc.list_element(held, 0))[node]
                # The search ranks in single precision, so the best are chosen by their exact scores.
                order = np.lexsort((smallest, -score, query))
                best = order[np.arange(len(order)) - np.searchsorted(query, query[order]) <= k]
                query, node, score = query[best], node[best], score[best]
                ids = held.take(pa.array(node))
                sizes = np.diff(np.asarray(ids.offsets))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(asked_ids[query], sizes)), ids.flatten(), pa.array(np.repeat(score, sizes))],
                    ["query_id", "vec_id", "score"])

    found = each.join(graphs, "shard").drop("block").mapInArrow(walk, "query_id long, vec_id long, score double") \
        .where(F.col("query_id") != F.col("vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
