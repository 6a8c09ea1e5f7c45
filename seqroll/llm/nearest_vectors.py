"""Nearest neighbours by randomly rotated one-bit codes.

Each vector, less the mean, is rotated at random and kept as the signs of its
coordinates, with three numbers that correct for what the signs lose.  Counting
bits then estimates a distance, with an error bound that rarely fails.  Only
vectors whose lower bound is no farther than the nearest k so far are compared in full.

Codes are computed once for every vector and stored.  The queries are searched in
blocks of fixed size against all codes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqroll.llm.staging import stored
from seqroll.operators.ranking import top_k_per_group
from seqroll.sources.tables import table_path

MEAN_SAMPLE = 10_000            # vectors whose mean all are measured from
QUERY_BLOCK = 1 << 14           # queries searched in one pass over the codes
QUERY_BITS = 6                  # a query's coordinates are rounded to so many bits
BOUND = 2.3                     # standard errors that the bound allows for; it fails for one vector in a hundred
# Work areas of the search: codes times queries, and pairs compared in full at once.
CODES_AT_ONCE, QUERIES_AT_ONCE, PAIRS_AT_ONCE = 2048, 256, 1 << 15


@dataclass
class Rotation:
    """A random rotation around the mean, padded to whole 64-bit words."""

    mean: np.ndarray
    matrix: np.ndarray

    @classmethod
    def around(cls, mean: np.ndarray, seed: int = 0) -> Rotation:
        bits = -(-len(mean) // 64) * 64
        matrix, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, bits)))
        return cls(mean, matrix[:, :len(mean)])

    def turned(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The direction of each vector from the mean, rotated, and its distance; the mean itself has direction 0."""
        away = vectors - self.mean
        norms = np.linalg.norm(away, axis=1)
        return away @ self.matrix.T / np.where(norms > 0, norms, 1)[:, None], norms


@dataclass
class Codes:
    """Packed signs, the distance from the mean, and how far signs and direction agree (1: fully)."""

    bits: np.ndarray
    norms: np.ndarray
    agree: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, rotation: Rotation) -> Codes:
        turned, norms = rotation.turned(vectors)
        agree = np.abs(turned).sum(1) / math.sqrt(turned.shape[1])
        return cls(np.packbits(turned > 0, axis=1).view(np.uint64), norms, np.where(norms > 0, agree, 1))


class Queries:
    """A block of queries: ids, vectors, and their rotated coordinates as bit planes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: Rotation):
        self.ids, self.vectors = ids, vectors
        turned, self.norms = rotation.turned(vectors)
        low = turned.min(1)
        step = np.maximum(turned.max(1) - low, 1e-12) / ((1 << QUERY_BITS) - 1)
        levels = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
        self.low, self.step, self.size = low, step, turned.shape[1]
        self.levels = levels.sum(1)
        self.rounding = np.linalg.norm(low[:, None] + step[:, None] * levels - turned, axis=1)
        self.planes = [np.packbits(levels >> k & 1, axis=1).view(np.uint64) for k in range(QUERY_BITS)]

    def squares(self, codes: Codes, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """Estimated squared distances of the queries in `part` to each code, and how far off they may be."""
        ones = np.bitwise_count(codes.bits).sum(1, dtype=np.int64)
        both = sum((np.bitwise_count(plane[part, None] & codes.bits).sum(2, dtype=np.int64) << k)
                   for k, plane in enumerate(self.planes))
        # The product of signs (+1, -1) and rounded coordinates, from the sums over set bits.
        low, step = self.low[part, None], self.step[part, None]
        signed = low * (2 * ones - self.size) + step * (2 * both - self.levels[part, None])
        product = signed / math.sqrt(self.size) / codes.agree
        error = (BOUND * np.sqrt(np.maximum(1 - codes.agree ** 2, 0) / (self.size - 1)) + self.rounding[part, None]) / codes.agree
        scale = 2 * self.norms[part, None] * codes.norms
        return self.norms[part, None] ** 2 + codes.norms ** 2 - scale * product, scale * error


class Nearest:
    """The k nearest rows so far of each query, ties to the smaller id."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.limit = np.full(len(queries.ids), np.inf)      # distance of the k-th
        self.rows = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]     # query, id, distance

    def add(self, ids: np.ndarray, vectors: np.ndarray, codes: Codes) -> None:
        for start in range(0, len(self.queries.ids), QUERIES_AT_ONCE):
            part = slice(start, min(start + QUERIES_AT_ONCE, len(self.queries.ids)))
            about, error = self.queries.squares(codes, part)
            # The rows that seem nearest set the limit, then come all others that may be within it.
            first = np.argpartition(about, self.k, axis=1)[:, :self.k + 1] if len(ids) > self.k else np.empty((len(about), 0), int)
            self._compare(np.repeat(np.arange(part.start, part.stop), first.shape[1]), first.ravel(), ids, vectors)
            near = about - error <= self.limit[part, None] ** 2
            np.put_along_axis(near, first, False, axis=1)
            query, row = np.nonzero(near)
            self._compare(query + start, row, ids, vectors)

    def _compare(self, query: np.ndarray, row: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        other = self.queries.ids[query] != ids[row]
        query, row = query[other], row[other]
        exact = [np.sqrt(((self.queries.vectors[query[at:at + PAIRS_AT_ONCE]] - vectors[row[at:at + PAIRS_AT_ONCE]]) ** 2).sum(1))
                 for at in range(0, len(query), PAIRS_AT_ONCE)]
        if not exact:
            return
        query, found, far = (np.concatenate(x) for x in zip(self.rows, (query, ids[row], np.concatenate(exact)), strict=True))
        order = np.lexsort((found, far, query))
        query, found, far = query[order], found[order], far[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.limit[query[last]] = far[last]
        kept = place < self.k
        self.rows = [query[kept], found[kept], far[kept]]


def _usable(vector: Column) -> Column:
    """Not null, not zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, query_block: int = QUERY_BLOCK) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance): the k nearest rows of `vectors` for each query.

    Both tables hold vec_id and embedding.  Equal distances go to the smaller id.  A query does not find rows
    with its own id; of queries that share an id, any one is searched.  Rows without an id and vectors that are null, empty, zero
    or not finite take no part, nor do those of another length than most.  Rows of `vectors` that repeat an
    id are found each on their own.  With k rows or fewer, all are returned; an empty table gives no rows.  Other columns are left out.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
                .where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))))

    length = F.size("embedding")
    size = usable(vectors).agg(F.mode(length, True)).first()[0] or 1
    rows, asked = usable(vectors).where(length == size), usable(queries).where(length == size).dropDuplicates(["vec_id"])
    sample = rows.select("embedding").orderBy(F.xxhash64("vec_id")).limit(MEAN_SAMPLE).toArrow()["embedding"].combine_chunks()
    mean = _matrix(sample, size).mean(0) if len(sample) else np.zeros(size)
    rotation = Rotation.around(mean)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = Codes.of(_matrix(batch["embedding"], size), rotation)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"], "embedding": batch["embedding"], "norm": codes.norms, "agree": codes.agree,
                "code": pa.array([row.tobytes() for row in codes.bits], pa.binary())})

    index = stored(rows.mapInArrow(encode, "vec_id long, embedding array<double>, norm double, agree double, code binary"), "vector-codes")

    def searched(block: Queries):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nearest = Nearest(block, k)
            for batch in batches:
                for start in range(0, batch.num_rows, CODES_AT_ONCE):
                    part = batch.slice(start, CODES_AT_ONCE)
                    bits = np.frombuffer(b"".join(part["code"].to_pylist()), np.uint64).reshape(part.num_rows, -1)
                    codes = Codes(bits, part["norm"].to_numpy(), part["agree"].to_numpy())
                    nearest.add(part["vec_id"].to_numpy(), _matrix(part["embedding"], size), codes)
            query, found, far = nearest.rows
            yield pa.RecordBatch.from_pydict({"query_id": block.ids[query], "vec_id": found, "score": far})

        return search

    blocks = max(1, math.ceil(asked.count() / query_block))
    found = None
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        ids, asked_vectors = block["vec_id"].to_numpy(), _matrix(block["embedding"].combine_chunks(), size)
        near = index.mapInArrow(searched(Queries(ids, asked_vectors, rotation)), "query_id long, vec_id long, score double")
        best = top_k_per_group(near, ["query_id"], [F.col("score"), F.col("vec_id")], k)
        best = stored(best.select("query_id", "rank", "vec_id", "score"), "nearest-vectors") if blocks > 1 else best
        found = best if found is None else found.union(best)
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of the `embeddings` table for each row whose vec_id is divisible by 100."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
