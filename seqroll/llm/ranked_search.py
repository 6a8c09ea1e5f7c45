"""Rank documents for keyword queries, exactly, with ball trees.

A document is a sparse vector with a whole number for each term: what the term adds
to its score.  A query is the set of its terms, so a score is an inner product.
Every task puts its documents in ball trees, splits them by similarity, and keeps for each
ball its centre, its radius and the terms in it.  No document in a ball can
score above the centre's score plus the radius times the root of the number of query terms in the ball.
The best balls are opened first, and balls whose bound lies below the k-th score so far are left closed.
Scores are compared as integers; bounds are rounded up.

Only terms of the queries are indexed.  Queries are searched in blocks of fixed size.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqroll.llm.contamination import folded_words
from seqroll.llm.hashing import texts
from seqroll.llm.staging import stored
from seqroll.operators.ranking import top_k_per_group
from seqroll.sources.tables import table_path

LEAF_ROWS = 64
BLOCK_TERMS = 1 << 14       # terms of the queries searched in one pass over the documents
# Terms are indexed if a query has one with the same top bits: a table of fixed size.
FILTER_BITS = 22
_SLACK = 1e-9               # far above what rounding can lose


class Rows:
    """Sparse vectors: the columns and values of row k lie between starts[k] and starts[k + 1]."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.starts, self.columns, self.values = starts, columns, values

    def __len__(self) -> int:
        return len(self.starts) - 1

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(starts[-1]) + np.repeat(self.starts[:-1][rows] - starts[:-1], sizes)
        return Rows(starts, self.columns[at], self.values[at])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """The inner product of each row, none of which is empty, with a dense vector."""
        return np.add.reduceat(self.values * vector[self.columns], self.starts[:-1])


class BallTree:
    """Balls in the order they are split; the rows of each are neighbours in `rows`."""

    def __init__(self, rows: Rows, width: int):
        self.width, self.first, self.last, self.children = width, [], [], []
        self.centres, self.terms, self.radii = [], [], []
        self.order = np.arange(len(rows))
        self._split(rows, 0)
        self.rows = rows.take(self.order)
        self.centres, self.terms, self.radii = np.array(self.centres), np.array(self.terms), np.array(self.radii)

    def _split(self, rows: Rows, first: int) -> int:
        """Add the ball of `rows`, which begin at place `first`, and those within it."""
        ball = len(self.first)
        centre = np.bincount(rows.columns, rows.values, self.width) / len(rows)
        squares = np.add.reduceat(rows.values.astype(float) ** 2, rows.starts[:-1])
        away = squares - 2 * rows.times(centre) + centre @ centre + _SLACK * (squares + centre @ centre)
        self.first.append(first)
        self.last.append(first + len(rows))
        self.children.append(())
        self.centres.append(centre)
        self.terms.append(np.bincount(rows.columns, minlength=self.width) > 0)
        self.radii.append(math.sqrt(max(away.max(), 0)))
        if len(rows) > LEAF_ROWS:
            # Halves along the line from the row farthest from the centre to the one farthest from that.
            one = self._dense(rows, away.argmax())
            other = self._dense(rows, (squares - 2 * rows.times(one)).argmax())
            order = np.argsort(rows.times(one - other), kind="stable")
            self.order[first:first + len(rows)] = self.order[first:first + len(rows)][order]
            half = len(rows) // 2
            self.children[ball] = (self._split(rows.take(order[:half]), first), self._split(rows.take(order[half:]), first + half))
        return ball

    def _dense(self, rows: Rows, k: int) -> np.ndarray:
        part = slice(rows.starts[k], rows.starts[k + 1])
        return np.bincount(rows.columns[part], rows.values[part], self.width)

    def bounds(self, terms: np.ndarray) -> np.ndarray:
        """For each ball, a number that no score of its rows exceeds."""
        reach = np.sqrt(self.terms[:, terms].sum(1)) * self.radii
        return (self.centres[:, terms].sum(1) + reach) * (1 + _SLACK) + 1

    def scores(self, ball: int, wanted: np.ndarray) -> np.ndarray:
        starts = self.rows.starts[self.first[ball]:self.last[ball] + 1]
        part = slice(starts[0], starts[-1])
        return np.add.reduceat(self.rows.values[part] * wanted[self.rows.columns[part]], starts[:-1] - starts[0])


class Best:
    """The k highest scores above 0 of one query, ties to the smaller id."""

    def __init__(self, terms: np.ndarray, width: int, k: int):
        self.terms, self.k, self.least = terms, k, 1
        self.wanted = np.zeros(width, np.int64)
        self.wanted[terms] = 1
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def search(self, tree: BallTree, ids: np.ndarray) -> None:
        """`ids` are those of the tree's rows."""
        bounds = tree.bounds(self.terms)
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= self.least:
            ball = heapq.heappop(heap)[1]
            for child in tree.children[ball]:
                heapq.heappush(heap, (-bounds[child], child))
            if not tree.children[ball]:
                scores = tree.scores(ball, self.wanted)
                good = np.flatnonzero(scores >= self.least)
                if len(good):
                    self._add(ids[tree.first[ball] + good], scores[good])

    def _add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def _item_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms): the distinct terms of all texts with that id."""
    kind = items.schema["item_id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [np.unique(folded_words(text)).view(np.int64) for text in texts(batch["text"])]
            yield pa.RecordBatch.from_pydict({"item_id": batch["item_id"], "terms": pa.array(terms, pa.list_(pa.int64()))})

    found = items.select("item_id", "text").mapInArrow(split, f"item_id {kind}, terms array<long>")
    return stored(found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")), "query-terms")


def index_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, n, terms, times) for each document with a term: how many it has, and how often it has those that may be wanted.

    `terms` holds the wanted ones in a column `term`; at most 2 ** FILTER_BITS numbers reach the driver.
    """
    shift = 64 - FILTER_BITS
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[terms.select(F.shiftrightunsigned("term", shift).alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, times = [], [], []
            for text in texts(batch["text"]):
                words = folded_words(text)
                sizes.append(len(words))
                term, n = np.unique(words[wanted[(words >> np.uint64(shift)).astype(np.int64)]], return_counts=True)
                found.append(term.view(np.int64))
                times.append(n)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n": pa.array(sizes, pa.int64()),
                "terms": pa.array(found, pa.list_(pa.int64())), "times": pa.array(times, pa.list_(pa.int64()))})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(index, "doc_id long, n long, terms array<long>, times array<long>").where("n > 0")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """item_id, rank, doc_id and score: the k documents that score highest for each item, of those above 0.

    `docs` holds doc_id and text, `items` item_id and text.  Terms are runs of letters and digits, A-Z in lower case, told
    apart by a 64-bit hash.  Rare terms weigh more, further occurrences in a document less and less, and long documents
    are marked down.  Equal scores go to the smaller doc_id.  Texts that share an item_id make one item.  Null and empty texts have no terms; items
    without terms return nothing, nor do empty tables.  Rows that repeat a doc_id are ranked each on their own; those without one
    count in the statistics only.  Texts are read whole.  Other columns are left out.
    """
    queries = _item_terms(items)
    terms = queries.select(F.explode("terms").alias("term"))
    index = stored(index_terms(docs, terms), "document-terms")
    docs_n, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.ln(F.lit(float(2 * docs_n + 2)) / (2 * F.col("df") + 1))).cast("long")
    weights = stored(terms.distinct().join(holding, "term").select("term", weight.alias("weight")), "term-weights")
    weighted = queries.select("item_id", F.explode("terms").alias("term")).join(weights, "term")
    rows = index.where("doc_id is not null and size(terms) > 0").select(
        "doc_id", F.expr(f"10 + (90 * n * {docs_n}L) div {length}L").alias("m"), "terms", "times")

    def searched(block: pa.Table):
        named = block.group_by("item_id").aggregate([("term", "list"), ("weight", "list")])
        vocabulary, first = np.unique(block["term"].to_numpy(), return_index=True)
        weight_of = block["weight"].to_numpy()[first]
        names = named["item_id"].combine_chunks()
        wanted = [np.searchsorted(vocabulary, item) for item in named["term_list"].to_pylist()]

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [Best(item, len(vocabulary), k) for item in wanted]
            for batch in batches:
                ids, rows = _vectors(batch, vocabulary, weight_of)
                if len(ids):
                    tree = BallTree(rows, len(vocabulary))
                    for item in best:
                        item.search(tree, ids[tree.order])
            owner = np.repeat(np.arange(len(best)), [len(item.ids) for item in best])
            yield pa.RecordBatch.from_pydict({
                "item_id": names.take(pa.array(owner)), "doc_id": np.concatenate([item.ids for item in best]),
                "score": np.concatenate([item.scores for item in best])})

        return search

    kind = items.schema["item_id"].dataType.simpleString()
    blocks = max(1, math.ceil(weighted.count() / block_terms))
    found = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for number in range(blocks):
        block = weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toArrow()
        if block.num_rows:
            near = rows.mapInArrow(searched(block), f"item_id {kind}, doc_id long, score long")
            ranked = top_k_per_group(near, ["item_id"], [F.col("score").desc(), F.col("doc_id")], k)
            found = found.union(stored(ranked.select("item_id", "rank", "doc_id", "score"), "ranked-documents"))
    return found


def _vectors(batch: pa.RecordBatch, vocabulary: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, Rows]:
    """The ids and vectors of the documents with a term of the vocabulary."""
    owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["terms"]).to_numpy())
    terms, times = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
    columns = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    known = vocabulary[columns] == terms
    owner, columns, times = owner[known], columns[known], times[known]
    values = weights[columns] * (1_000_000_000 * times // (1000 * times + 8 * batch["m"].to_numpy()[owner]))
    used, starts = np.unique(owner, return_index=True)
    return batch["doc_id"].to_numpy()[used], Rows(np.append(starts, len(owner)), columns, values)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of the `documents` table that match each text of the `benchmark` table best."""
    docs, benchmark = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "benchmark"))
    return rank_documents(docs, benchmark)
