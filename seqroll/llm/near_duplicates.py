"""Near-duplicate documents: a grouped prefix join on word shingles.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is 0.8 or more.  The join never compares all pairs:

1. Documents with equal sets become one class.
2. Each class is represented by a sample of its set, the 64 smallest shingle
   hashes.  Linked sets share at least 30 of them (see `NEEDED`), so the usual
   prefix rule holds for samples: with shingles ordered from rare to frequent,
   linked samples share one of their first 35.  Unique shingles and passages
   that many documents quote therefore bring no candidates.
3. Classes with the same sample and size form a group; groups are matched.
4. Candidates are verified on the shingles of their whole texts: first members
   against the leader of their group and groups against one pivot for each
   shingle, which joins up large clusters with few comparisons.
5. Where different clusters still meet at a shingle, the groups are expanded to
   their members and these compared in blocks of bounded size, by a matrix
   product.  A block returns only links that join two clusters, so thousands of
   documents that nearly reach the threshold bring work but no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqroll.llm.components import connected_components
from seqroll.llm.hashing import shingle_hashes, texts, word_hashes
from seqroll.llm.staging import stored
from seqroll.sources.tables import table_path

SHINGLE = 5
PERCENT = 80
SAMPLE = 64
# Each of the 64 smallest hashes of a union lies in the intersection with a chance of 0.8
# or more, and then in both samples.  Fewer than 30 do with a chance of 1 in 10^9 for two
# sets right at the threshold, and far less for sets above it.
NEEDED = 30
# Members compared with one copy of their pivot.
MEMBERS_PER_PIVOT = 500
# A block holds half of this many shingles of each of its two parts.  Each set counts as
# SET_COST more, so that a block has at most some thousands of sets.
BLOCK_SHINGLES = 1 << 20
SET_COST = 256
# Columns of the 0/1 matrix that a block multiplies at a time.
COLUMNS = 4096


def shingle_set(text: bytes) -> np.ndarray:
    """The sorted distinct shingle hashes of a whole text, letters A-Z in lower case."""
    return np.unique(shingle_hashes(word_hashes(text.lower()), SHINGLE))


def _sketches(docs: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, wholes, samples, prefixes = [], [], [], []
            for text in texts(batch["text"]):
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                wholes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                samples.append(shingles[:SAMPLE].view(np.int64))
                prefixes.append(hashlib.blake2b(shingles[:SAMPLE].tobytes(), digest_size=16, salt=b"%d" % len(shingles)).digest())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                "whole": pa.array(wholes, pa.binary()), "prefix": pa.array(prefixes, pa.binary()), "sample": pa.array(samples, pa.list_(pa.int64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {kind}, n_shingles long, whole binary, prefix binary, sample array<long>")


def _needed(size: str = "n_shingles") -> Column:
    """Sample members that a set shares with any set linked to it."""
    return F.least(F.lit(NEEDED), F.ceil(F.col(size) * PERCENT / 100))


def _prefixes(groups: DataFrame) -> DataFrame:
    """(id, n_shingles, unshared, shared, rare) for each group that can have links.

    shared: the members of its sample that others have too, from rare to frequent;
    unshared: how many others do not have; rare: how many of `shared` are in the prefix.
    """
    tokens = groups.select("id", "n_shingles", F.explode("sample").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    # At most 64 tokens for each id.  Those not shared come first in the order and use up the prefix.
    ranked = (tokens.join(counts, "token").groupBy("id", "n_shingles")
              .agg(F.array_sort(F.collect_list(F.struct("n", "token")))["token"].alias("shared")))
    return (ranked.withColumn("rare", (F.size("shared") - _needed() + 1).cast("int")).where("rare > 0")
            .withColumn("unshared", F.least(F.col("n_shingles"), F.lit(SAMPLE)) - F.size("shared")))


def _similar_size(a: str, b: str) -> Column:
    return (F.col(a) * 100 >= F.col(b) * PERCENT) & (F.col(b) * 100 >= F.col(a) * PERCENT)


def _plausible(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The distinct (a, b) pairs of groups whose samples share enough members."""
    sample = groups.select("id", "sample", "n_shingles")
    sampled = (pairs.select("a", "b").distinct()
               .join(sample.select(F.col("id").alias("a"), F.col("sample").alias("_a"), F.col("n_shingles").alias("_n")), "a")
               .join(sample.select(F.col("id").alias("b"), F.col("sample").alias("_b")), "b"))
    return sampled.where(F.size(F.array_intersect("_a", "_b")) >= _needed("_n")).select("a", "b")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The (a, b) pairs whose whole texts are similar enough.

    The text of `a` travels once for every MEMBERS_PER_PIVOT partners, ahead of
    them in the same partition, so no task holds more than one set and a batch.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS_PER_PIVOT).alias("_parts"))
    dealt = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), "_parts").alias("part"))
    wanted = dealt.select(F.col("b").alias("id"), "a", "part", F.lit(1).alias("role")).union(
        dealt.select(F.col("a").alias("id"), "a", "part", F.lit(0).alias("role")).distinct())
    rows = (wanted.join(docs.select(F.col("doc_id").alias("id"), "text"), "id")
            .repartition("a", "part").sortWithinPartitions("a", "part", "role"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot = np.empty(0, np.uint64)
        for batch in batches:
            found = []
            rows = zip(batch["id"].to_pylist(), batch["a"].to_pylist(), batch["role"].to_pylist(),
                       texts(batch["text"]), strict=True)
            for b, a, role, text in rows:
                shingles = shingle_set(text)
                if role == 0:
                    pivot = shingles
                    continue
                common = len(np.intersect1d(pivot, shingles, assume_unique=True))
                if 100 * common >= PERCENT * (len(pivot) + len(shingles) - common):
                    found.append((a, b))
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], batch["a"].type),
                                              "b": pa.array([b for _, b in found], batch["a"].type)})

    kind = pairs.schema["a"].dataType.simpleString()
    return rows.mapInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of `docs`.

    component_id is the smallest doc_id reachable over links, the document's own
    included.  A text of fewer than five words is one shingle; one without words,
    or null, has none and links with nothing.  Ids are taken to be unique: rows that
    repeat an id count as one document with links of either, and a row without an
    id gets no component.  Other columns are left out.

    `docs` is read twice; store it first if it is costly to compute.
    """
    sketches = stored(_sketches(docs), "shingle-sketches")
    classes = stored(sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy("whole")
                     .agg(F.min("doc_id").alias("id"), F.any_value("n_shingles").alias("n_shingles"),
                          F.any_value("prefix").alias("prefix"), F.any_value("sample").alias("sample")), "shingle-classes")
    # `prefix` stands for the sample and the size.
    groups = stored(classes.groupBy("prefix").agg(
        F.min("id").alias("id"), F.count("*").alias("members"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("sample").alias("sample")), "shingle-groups")
    members = stored(classes.select("prefix", "id").join(
        groups.where("members > 1").select("prefix", F.col("id").alias("lead")), "prefix").select("lead", "id"), "shingle-members")
    prefixes = stored(_prefixes(groups), "shingle-prefixes")
    # Only these texts are compared; most documents have no near-duplicate and are not read again.
    # Their ids are stored first, so that Spark knows the size and can choose a join that leaves the texts in place.
    compared = stored(prefixes.select("id").union(members.select("id")).distinct(), "near-ids")
    docs = stored(docs.select("doc_id", "text").join(compared, F.col("doc_id") == F.col("id"), "left_semi"), "near-texts")

    postings = prefixes.select("id", "n_shingles", "unshared", F.explode(F.slice("shared", F.lit(1), F.col("rare"))).alias("token"))
    # The group with the fewest shingles of its own is the likeliest centre of a cluster.
    pivots = postings.groupBy("token").agg(F.min(F.struct("unshared", "id", "n_shingles")).alias("pivot"))
    near = (postings.join(pivots, "token").select(F.col("pivot.id").alias("a"), F.col("id").alias("b"),
                                                 F.col("pivot.n_shingles").alias("_a"), F.col("n_shingles").alias("_b"))
            .where((F.col("a") != F.col("b")) & _similar_size("_a", "_b")))
    tried = stored(_plausible(near, groups).union(members.where("lead != id").select("lead", "id")), "pairs-tried")
    links = stored(_verified(tried, docs), "pairs-linked")
    clusters = stored(connected_components(links), "clusters")

    links = links.union(_joining_links(_meetings(prefixes, members, groups, clusters), docs))
    final = connected_components(links)
    mapped = classes.select("whole", "id").join(final, F.col("id") == F.col("node"), "left").select(
        F.col("whole").alias("_whole"), F.coalesce("component", "id").alias("_component"))
    return sketches.join(mapped, F.col("whole") == F.col("_whole"), "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id")).alias("component_id"))


def _meetings(prefixes: DataFrame, members: DataFrame, groups: DataFrame, clusters: DataFrame) -> DataFrame:
    """(token, id, cluster, n_shingles): the classes at each token where different clusters meet."""
    everyone = groups.select("id", F.col("id").alias("lead"), "n_shingles").union(
        members.where("lead != id").join(groups.select(F.col("id").alias("lead"), "n_shingles"), "lead")
        .select("id", "lead", "n_shingles"))
    placed = (everyone.join(clusters.select(F.col("node").alias("id"), "component"), "id", "left")
              .select("id", "lead", "n_shingles", F.coalesce("component", "id").alias("cluster")))
    spans = stored(placed.groupBy("lead").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")), "group-spans")
    tokens = (prefixes.select(F.explode(F.slice("shared", F.lit(1), F.col("rare"))).alias("token"), F.col("id").alias("lead"))
              .join(spans, "lead"))
    apart = (tokens.groupBy("token").agg(F.min("low").alias("_low"), F.max("high").alias("_high"),
                                         F.bit_xor(F.xxhash64("lead")).alias("_who"), F.count("*").alias("_n"))
             .where("_low != _high"))
    # Of tokens with the same groups, one is enough.
    apart = apart.groupBy("_who", "_n").agg(F.min("token").alias("token"))
    # Members of one group may lie in different clusters too; they meet at a token of their own.
    split = spans.where("low != high").select(F.xxhash64(F.lit("group"), F.col("lead")).alias("token"), "lead")
    return (tokens.join(apart, "token").select("token", "lead").union(split)
            .join(placed, "lead").select("token", "id", "cluster", "n_shingles"))


def _common(sets: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """The intersection size of each of the sets numbered `rows` with every set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(uses > 1, np.cumsum(uses > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(rows), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1, COLUMNS):
        part = slice(*np.searchsorted(column, (low, low + COLUMNS)))
        if part.start == part.stop:
            continue
        grid = np.zeros((len(sets), int(column[part.stop - 1]) - low + 1), np.float32)
        grid[owner[part], column[part] - low] = 1
        common += grid[rows] @ grid.T
    return common


def joining_pairs(sets: list[np.ndarray], clusters: list) -> list[tuple[int, int]]:
    """Pairs of linked sets that join all clusters with a link between them, fewer than there are clusters."""
    _, code, sizes = np.unique(np.array(clusters), return_inverse=True, return_counts=True)
    # Pairs within the largest cluster need no comparison.
    rows = np.flatnonzero(code != sizes.argmax())
    if not len(rows):
        return []
    common = _common(sets, rows)
    lengths = np.array([len(s) for s in sets])
    linked = 100 * common >= PERCENT * (lengths[rows, None] + lengths[None] - common)
    left, right = np.nonzero(linked & (code[rows, None] != code[None]))
    left = rows[left]
    _, first = np.unique(code[left] * len(sizes) + code[right], return_index=True)
    top = list(range(len(sizes)))

    def root(cluster: int) -> int:
        while top[cluster] != cluster:
            top[cluster] = cluster = top[top[cluster]]
        return cluster

    found = []
    for a, b in zip(left[first].tolist(), right[first].tolist(), strict=True):
        one, other = root(code[a]), root(code[b])
        if one != other:
            top[one] = other
            found.append((a, b))
    return found


def _joining_links(meetings: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b) links that join the clusters meeting at each token.

    The classes at a token are dealt into parts, and each two parts are compared as one block.
    """
    meetings = stored(meetings, "cluster-meetings")
    weight = F.sum(F.col("n_shingles") + SET_COST) * 2 / BLOCK_SHINGLES
    parts = meetings.groupBy("token").agg(F.greatest(F.ceil(weight), F.lit(2)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    blocks = (meetings.join(parts, "token").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("own != other")
              .select(F.xxhash64("token", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "id", "cluster"))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"id": batch["doc_id"], "shingles": pa.array(
                [shingle_set(text).tobytes() for text in texts(batch["text"])], pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    wanted = docs.join(meetings.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").select("doc_id", "text")
    rows = (blocks.join(wanted.mapInArrow(shingle, f"id {kind}, shingles binary").dropDuplicates(["id"]), "id")
            .select("block", "id", "cluster", "shingles").repartition("block").sortWithinPartitions("block"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ids stay Arrow values, so that the links keep their type.
        each = (row for batch in batches for row in zip(
            batch["block"].to_pylist(), batch["id"], batch["cluster"].to_pylist(), batch["shingles"].to_pylist(), strict=True))
        for _, block in groupby(each, itemgetter(0)):
            _, ids, clusters, sets = zip(*block, strict=True)
            pairs = joining_pairs([np.frombuffer(s, np.uint64) for s in sets], clusters)
            if pairs:
                yield pa.RecordBatch.from_pydict({"a": pa.array([ids[a] for a, _ in pairs]),
                                                  "b": pa.array([ids[b] for _, b in pairs])})

    return stored(rows.mapInArrow(compare, f"a {kind}, b {kind}"), "clusters-joined")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of near-duplicates of every document of the `documents` table."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
