"""Approximate nearest neighbours by inner product over robustly pruned graphs.

Vectors are hashed to shards of a fixed size. Each shard gets a directed graph: greedy searches
from common entry points propose neighbours for every vector, and relaxed distance pruning
keeps those that lead in different directions. A query walks the graph of every shard with a
beam; Spark merges the shards' best. Equal vectors are one node with the ids of their copies.

Graphs need distances, so vectors get one more component that gives all of a shard the same
length; the nearest vector by distance is then the one with the largest inner product.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.files import mapped_file, new_file
from tidemark.session import materialize, work_dir

NEIGHBOURS = 20
SHARD_ROWS = 4096
QUERY_ROWS = 1024
DEGREE = 32
BEAM = 64
RELAXATION = 1.2
EXPANDED = 4
ENTRIES = 16


class VectorGraph:
    """A robustly pruned graph over the rows of ``points``."""

    def __init__(self, points: np.ndarray, edges: np.ndarray | None = None):
        self.points = self.lifted(points)
        self.squares = (self.points**2).sum(axis=1)
        middle = int(((self.points - self.points.mean(axis=0)) ** 2).sum(axis=1).argmin())
        self.entries = np.unique([middle, *np.random.default_rng(1).integers(0, len(points), ENTRIES - 1)])
        self.edges = self._built() if edges is None else edges

    @staticmethod
    def lifted(points: np.ndarray) -> np.ndarray:
        squares = (points.astype(np.float64) ** 2).sum(axis=1)
        return np.column_stack([points, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)

    def _apart(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Squared distances from each query to its own list of rows."""
        products = (self.points[rows] @ queries[:, :, None])[:, :, 0]
        return self.squares[rows] - 2 * products + (queries**2).sum(axis=1)[:, None]

    def _built(self) -> np.ndarray:
        count = len(self.points)
        random = np.random.default_rng(0)
        self.edges = random.integers(0, count, (count, min(DEGREE, count)))
        for relaxation in (1.0, RELAXATION):
            for rows in np.array_split(random.permutation(count), -(-count // QUERY_ROWS)):
                near, _ = self.search(self.points[rows], BEAM)
                self.edges[rows] = self._pruned(rows, np.column_stack([near, self.edges[rows]]), relaxation)
                self._link_back(rows, relaxation)
        return self.edges

    def _link_back(self, rows: np.ndarray, relaxation: float) -> None:
        """Offer every new edge to its end as well, at most ``DEGREE`` per vector and round."""
        start, end = np.repeat(rows, self.edges.shape[1]), self.edges[rows].ravel()
        apart = ((self.points[start] - self.points[end]) ** 2).sum(axis=1)
        order = np.lexsort((apart, end))
        start, end = start[order], end[order]
        ends, first, counts = np.unique(end, return_index=True, return_counts=True)
        offered = np.repeat(ends[:, None], DEGREE, axis=1)
        nth = np.arange(len(end)) - np.repeat(first, counts)
        taken = nth < DEGREE
        offered[np.repeat(np.arange(len(ends)), counts)[taken], nth[taken]] = start[taken]
        self.edges[ends] = self._pruned(ends, np.column_stack([offered, self.edges[ends]]), relaxation)

    def _pruned(self, rows: np.ndarray, candidates: np.ndarray, relaxation: float) -> np.ndarray:
        """The nearest candidate, then the nearest not much closer to a chosen one, and so on.

        Rows with fewer choices repeat their first one.
        """
        vectors, squares = self.points[candidates], self.squares[candidates]
        apart = self._apart(self.points[rows], candidates)
        between = squares[:, :, None] + squares[:, None] - 2 * vectors @ vectors.transpose(0, 2, 1)
        apart[candidates == rows[:, None]] = np.inf
        chosen, every = np.zeros((len(rows), self.edges.shape[1]), dtype=np.int64), np.arange(len(rows))
        for i in range(chosen.shape[1]):
            best = apart.argmin(axis=1)
            open_rows = np.isfinite(apart[every, best])
            chosen[:, i] = np.where(open_rows, candidates[every, best], chosen[:, 0] if i else rows)
            apart[(relaxation**2 * between[every, best] <= apart) & open_rows[:, None]] = np.inf
            apart[every, best] = np.inf
        return chosen

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest rows found for each (lifted) query, nearest first, and distances.

        Where fewer rows can be reached the last ones repeat row 0 at an infinite distance.
        """
        every = np.arange(len(queries))[:, None]
        ids = np.zeros((len(queries), beam), dtype=np.int64)
        ids[:, : len(self.entries)] = self.entries
        apart = np.full(ids.shape, np.inf, dtype=np.float32)
        apart[:, : len(self.entries)] = self._apart(queries, ids[:, : len(self.entries)])
        done = np.isinf(apart)
        seen = np.zeros((len(queries), len(self.points)), dtype=bool)
        seen[:, self.entries] = True
        while not done.all():
            nearest = np.argsort(np.where(done, np.inf, apart), axis=1, kind="stable")[:, :EXPANDED]
            fresh = self.edges[ids[every, nearest]]
            fresh = np.where(done[every, nearest][:, :, None], self.entries[0], fresh).reshape(len(queries), -1)
            done[every, nearest] = True
            order = np.sort(fresh, axis=1)
            new = ~seen[every, order]
            new[:, 1:] &= order[:, 1:] != order[:, :-1]
            seen[every, order] = True
            distance = np.where(new, self._apart(queries, order), np.inf)
            apart, ids, done = (np.concatenate(p, axis=1) for p in ((apart, distance), (ids, order), (done, ~new)))
            best = np.argsort(apart, axis=1, kind="stable")[:, :beam]
            apart, ids, done = apart[every, best], ids[every, best], done[every, best]
        return ids, apart


def usable(vector: str) -> Column:
    """Whether a vector is neither NULL, empty nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _written(folder: str, *arrays: np.ndarray) -> str:
    path = f"{folder}/{uuid.uuid4().hex}.vectors"
    with new_file(path) as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array).tobytes())
    return path


def _read(path: str, *shapes: tuple[int, int]) -> list[np.ndarray]:
    data, at, arrays = mapped_file(path).read_buffer(), 0, []
    for i, (rows, width) in enumerate(shapes):
        arrays.append(np.frombuffer(data[at : at + 8 * rows * width], dtype="<f8" if i == 0 else "<i8").reshape(rows, width))
        at += 8 * rows * width
    return arrays


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row of ``queries`` its ``count`` nearest rows of ``vectors`` other than itself.

    Both have an integer id and a vector. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the inner product in double precision; equal scores rank by id. Vectors that are
    NULL, zero or not finite take no part, nor do those of another length than most. Search is
    approximate, but every vector is indexed, and all copies of a vector are found with it.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "vector-graphs")
    rows = vectors.where(usable(vector)).select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width = usual["width"]
    by_copy = Window.partitionBy("vector").orderBy("id")
    copies = rows.where(F.size("vector") == width).withColumn("nth", F.row_number().over(by_copy)).where(F.col("nth") <= count + 1)
    nodes = materialize(copies.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vectors")
    shards = -(-nodes.count() // SHARD_ROWS)

    def build(table: pa.Table) -> pa.Table:
        points = np.array(table.column("vector").to_pylist(), dtype="<f8")
        copies = table.column("ids").to_pylist()
        ids, used = np.zeros((len(points), count + 1), dtype="<i8"), np.array([[len(own)] for own in copies], dtype="<i8")
        for row, own in enumerate(copies):
            ids[row, : len(own)] = own
        edges = VectorGraph(points).edges
        return pa.table({"path": [_written(folder, points, ids, used, edges.astype("<i8"))], "rows": [len(points)], "degree": [edges.shape[1]]})

    graphs = materialize(nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards))).groupBy("shard").applyInArrow(build, "path string, rows bigint, degree bigint"), "graph-files")

    asked = queries.where(usable(vector)).select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(F.size("vector") == width)
    blocks = -(-asked.count() // QUERY_ROWS)

    def store(table: pa.Table) -> pa.Table:
        points = np.array(table.column("vector").to_pylist(), dtype="<f8")
        return pa.table({"asked": [_written(folder, points, table.column("id").to_numpy())], "questions": [len(points)]})

    asked = materialize(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1)))).groupBy("block").applyInArrow(store, "asked string, questions bigint"), "query-files")

    def search(batches):
        for batch in batches:
            for job in batch.to_pylist():
                points, ids, used, edges = _read(job["path"], (job["rows"], width), (job["rows"], count + 1), (job["rows"], 1), (job["rows"], job["degree"]))
                wanted, own = _read(job["asked"], (job["questions"], width), (job["questions"], 1))
                graph = VectorGraph(points, edges)
                near, apart = graph.search(np.column_stack([wanted, np.zeros(len(wanted))]).astype(np.float32), max(BEAM, 2 * count))
                query, place = np.nonzero(np.isfinite(apart))
                node = near[query, place]
                score = np.einsum("ij,ij->i", wanted[query], points[node])
                times = used[node, 0]
                copy = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                found = pa.table({"query_id": np.repeat(own[query, 0], times), "vec_id": ids[np.repeat(node, times), copy], "score": np.repeat(score, times)})
                yield from found.filter(pc.not_equal(found["query_id"], found["vec_id"])).to_batches()

    # Every block of queries visits every shard: a short list of file pairs, not of rows.
    jobs = graphs.crossJoin(asked).repartition(max(1, shards * blocks))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = jobs.mapInArrow(search, "query_id bigint, vec_id bigint, score double").withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
