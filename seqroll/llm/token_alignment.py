"""Align the tokens of two tokenizers and count which of them cover the same text.

Documents are encoded by a byte-level tokenizer (A) and a piece tokenizer (B), and
two tokens are linked where their byte ranges overlap.  A first pass counts each
linked pair of ids.  The distinct pairs are numbered by a minimal perfect hash, so
that every task adds its counts to a plain vector and the vectors are summed in a
tree.  A second pass aligns each document again and looks its pairs up.

Texts are encoded once; both passes read the stored token ids.  One table of counts holds
at most TABLE_PAIRS pairs and those of one more B id, and only one is in memory at a time.  With more
pairs, the tokens are read once for each table.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqroll.llm.hashing import texts
from seqroll.llm.perfect_hash import PerfectHash
from seqroll.llm.staging import stored
from seqroll.sources.tables import table_path

TABLE_PAIRS = 1 << 22
# Tokens, or links between them, that a task gathers before it passes them on.
TOKENS_AT_ONCE = 1 << 21
# Tokens that are aligned together: texts up to this size in all share each numpy call, a longer one has its own.
TOKENS_ALIGNED = 1 << 18
# How byte-level vocabularies of this kind cut a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def byte_vocabulary(path: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE file as bytes, with their ids, special tokens left out.

    Raises ValueError if its merges do not rank by id.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Bytes that do not print are written as the characters from 256 on.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printed)))}
    vocabulary = spec["model"]["vocab"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids are not in the order of the merges")
    special = {token["content"] for token in spec.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}


@dataclass
class TokenizerPair:
    """Both tokenizers as data, so that tasks need no files."""

    vocabulary: dict[bytes, int]
    pieces: bytes

    def tokens(self) -> tuple[list[bytes], list[bytes]]:
        """The bytes of each A and each B id; a piece marks a blank by U+2581, and a byte by its number."""
        a = [b""] * (max(self.vocabulary.values()) + 1)
        for token, i in self.vocabulary.items():
            a[i] = token
        model = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        b = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
             for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
        return a, b


def encode_documents(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """doc_id and the ids `a` and `b` of each text with a blank put before it.

    Both are empty for a null or empty text and for one that either tokenizer does not give back byte for byte.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_bytes, b_bytes = tokenizers.tokens()
        a_model = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=tokenizers.vocabulary, special_tokens={})
        b_model = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.pieces)

        def ids(text: bytes) -> tuple[np.ndarray, np.ndarray]:
            plain, whole = text.decode("utf-8", "replace"), b" " + text
            a, b = a_model.encode_ordinary(" " + plain), b_model.encode(plain)
            if not text or not whole == b"".join(map(a_bytes.__getitem__, a)) == b"".join(map(b_bytes.__getitem__, b)):
                a, b = [], []
            return np.array(a, np.int32), np.array(b, np.int32)

        for batch in batches:
            first, a, b, size = 0, [], [], 0
            for k, text in enumerate(texts(batch["text"]), 1):
                for found, new in zip((a, b), ids(text), strict=True):
                    found.append(new)
                    size += len(new)
                if size > TOKENS_AT_ONCE or k == batch.num_rows:
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch["doc_id"].slice(first, k - first),
                        "a": pa.array(a, pa.list_(pa.int32())), "b": pa.array(b, pa.list_(pa.int32()))})
                    first, a, b, size = k, [], [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, a array<int>, b array<int>")


class Alignment:
    """Where the A and B tokens of some texts end, and so which of them are linked.

    The texts lie one after the other, `a` and `b` holding their tokens and `a_at` and `b_at` where those of each begin, with the
    end of the last.  As both sides of a text have the same bytes, a text ends where tokens of both end, and no link crosses that.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, a_at: np.ndarray, b_at: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray):
        self.a, self.b, self.a_at, self.b_at = a, b, a_at, b_at
        a_ends, b_ends = np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b])
        ends = np.zeros(a_ends[-1] + 1 if len(a) else 0, np.int8)       # 1: an A token ends here, 2: a B token, 3: both
        ends[a_ends] = 1
        ends[b_ends] += 2
        self.a_last, self.b_last = ends[a_ends] == 3, ends[b_ends] == 3
        self.ends = ends[ends > 0]
        self.n_a, self.n_b, self.n_groups = np.diff(a_at), np.diff(b_at), sums(self.a_last, a_at)
        self.n_links = self.n_a + self.n_b - self.n_groups              # one lies before each end

    def pairs(self, a_size: int) -> np.ndarray:
        """B id times `a_size` plus A id for each link, text after text."""
        a_ends, b_ends = self.ends & 1, self.ends >> 1
        a, b = (np.cumsum(x, dtype=np.int64) - x for x in (a_ends, b_ends))
        return self.b[b].astype(np.int64) * a_size + self.a[a]

    def groups(self, names: pa.Array, a_size: int, b_size: int) -> pa.Array:
        """The tokens of each text by groups that cover the same bytes.

        `names` holds all A ids followed by a comma, then by a bar, and all B ids followed by a comma, by a semicolon and by nothing.
        """
        a_group, b_group = np.cumsum(self.a_last) - self.a_last, np.cumsum(self.b_last) - self.b_last
        a_until, b_until = (np.append(0, np.flatnonzero(last) + 1) for last in (self.a_last, self.b_last))
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + b_until[a_group]] = self.a + a_size * self.a_last
        order[np.arange(len(self.b)) + a_until[b_group + 1]] = self.b + b_size * self.b_last + 2 * a_size
        at = self.a_at + self.b_at
        order[at[1:][self.n_a > 0] - 1] += b_size
        return pc.binary_join(pa.LargeListArray.from_arrays(at, pc.take(names, pa.array(order))), "")


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sum of the values from each place in `at` to the next."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[at])


class _Aligner:
    """Aligns the rows of stored tokens."""

    def __init__(self, tokenizers: TokenizerPair):
        self.lengths = [np.array([len(token) for token in side]) for side in tokenizers.tokens()]
        self.a_size, self.b_size = map(len, self.lengths)

    def __call__(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
        """Parts of the batch of about TOKENS_ALIGNED tokens, one row at least, each with its alignment."""
        (a, a_at), (b, b_at) = ((batch[side].values.to_numpy(), batch[side].offsets.to_numpy().astype(np.int64)) for side in "ab")
        tokens, first = a_at + b_at, 0
        while first < batch.num_rows:
            until = max(first + 1, int(np.searchsorted(tokens, tokens[first] + TOKENS_ALIGNED, "right")) - 1)
            a_part, b_part = a_at[first:until + 1], b_at[first:until + 1]
            yield batch.slice(first, until - first), Alignment(
                a[a_part[0]:a_part[-1]], b[b_part[0]:b_part[-1]], a_part - a_part[0], b_part - b_part[0], *self.lengths)
            first = until


class PairCounts:
    """How often each of the given pairs is linked, and whether no other pair of its B id is linked more often."""

    def __init__(self, pairs: np.ndarray, a_size: int):
        self.pairs, self.a_size = np.sort(pairs), a_size
        self.number = PerfectHash(self.pairs)
        self.counts = np.zeros(len(pairs), np.int64)
        self.best = np.zeros(len(pairs), bool)

    def fill(self, counts: np.ndarray) -> None:
        """Take over the summed vector, which is in the order of the hash, as are the pairs from here on."""
        places, owners = self.number(self.pairs), self.pairs // self.a_size
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        most = np.repeat(np.maximum.reduceat(counts[places], starts), np.diff(starts, append=len(owners)))
        self.best[places] = counts[places] == most
        self.counts, in_order = counts, self.pairs.copy()
        self.pairs[places] = in_order

    def look_up(self, found: Alignment) -> tuple[np.ndarray, np.ndarray]:
        """For each text, how many of its pairs are the best of their B id, and the sum of all counts; other tables' pairs give 0."""
        if not len(self.pairs):
            return np.zeros_like(found.n_links), np.zeros_like(found.n_links)
        pairs, at = found.pairs(self.a_size), np.append(0, np.cumsum(found.n_links))
        places = self.number(pairs)
        known = self.pairs[places] == pairs
        return sums(self.best[places] & known, at), sums(self.counts[places] * known, at)


def count_pairs(tokens: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """(pair, n): links by pair (B id times the size of A plus A id); a pair has a row from each task that met it."""

    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate([np.empty(0, np.int64), *parts]), return_counts=True)
        return pa.RecordBatch.from_pydict({"pair": pairs, "n": n})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, parts, size = _Aligner(tokenizers), [], 0
        for batch in batches:
            for _, found in align(batch):
                parts.append(found.pairs(align.a_size))
                size += len(parts[-1])
                if size > TOKENS_AT_ONCE:
                    yield counted(parts)
                    parts, size = [], 0
        yield counted(parts)

    return tokens.select("a", "b").mapInArrow(count, "pair long, n long")


def _summed(counted: DataFrame, table: PairCounts) -> np.ndarray:
    """The counts of the table's pairs, in the order of its hash."""
    number, size = table.number, len(table.pairs)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(vector, number(batch["pair"].to_numpy()), batch["n"].to_numpy())
        yield pa.RecordBatch.from_pydict({"vector": [vector.tobytes()]})

    # A task fills a vector from about as many rows as it is long.
    vectors = counted.coalesce(max(1, counted.count() // size)).mapInArrow(add, "vector binary")
    return vectors.rdd.map(lambda row: np.frombuffer(row.vector, np.int64)).treeReduce(np.add)


def pair_tables(counted: DataFrame, a_size: int, table_pairs: int = TABLE_PAIRS) -> Iterator[PairCounts]:
    """Tables that together hold every pair of `counted`, each all pairs of a range of B ids; an empty one if there are none."""
    distinct = stored(counted.select("pair").distinct(), "token-pairs")
    # A row for each B id, at most the size of its vocabulary.
    sizes = distinct.groupBy(F.expr(f"pair div {a_size}").alias("b")).count().orderBy("b").toPandas()
    if sizes.empty:
        yield PairCounts(np.empty(0, np.int64), a_size)
    for _, group in sizes.groupby((sizes["count"].cumsum() - sizes["count"]) // table_pairs):
        within = F.col("pair").between(int(group["b"].min()) * a_size, (int(group["b"].max()) + 1) * a_size - 1)
        table = PairCounts(distinct.where(within).toPandas()["pair"].to_numpy(), a_size)
        table.fill(_summed(counted.where(within), table))
        yield table


def align_documents(docs: DataFrame, tokenizers: TokenizerPair, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and alignment for each row of `docs`.

    n_best counts the links whose pair is linked most often, over all documents, among those of its B id; count_sum
    adds up how often the pair of each link is linked.  `alignment` lists the groups of tokens that cover the
    same bytes, `a1,a2|b1;a3|b2`.  A text that is null or empty, or that either tokenizer changes, has
    no tokens: zeros and an empty alignment.  Rows that repeat a text or an id count each time, and an empty
    table stays empty.  A text is encoded whole, in memory proportional to its length.  Other columns are left out.
    """
    tokens = stored(encode_documents(docs, tokenizers), "tokens")
    a_size = len(tokenizers.tokens()[0])
    tables = pair_tables(stored(count_pairs(tokens, tokenizers), "token-links"), a_size, table_pairs)
    rows = tokens.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    table = next(tables)
    while following := next(tables, None):
        rows, table = stored(_add_counts(rows, table, tokenizers), "token-counts"), following
    return _describe(rows, table, tokenizers)


def _add_counts(rows: DataFrame, table: PairCounts, tokenizers: TokenizerPair) -> DataFrame:
    """`rows` with what the table holds of their pairs added to n_best and count_sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _Aligner(tokenizers)
        for part, found in (x for batch in batches for x in align(batch)):
            yield pa.RecordBatch.from_pydict({c: part[c] for c in ("doc_id", "a", "b")} | {
                c: part[c].to_numpy() + more for c, more in zip(("n_best", "count_sum"), table.look_up(found), strict=True)})

    return rows.mapInArrow(add, rows.schema)


def _describe(rows: DataFrame, table: PairCounts, tokenizers: TokenizerPair) -> DataFrame:
    """The result of `align_documents`, with the counts of the last table added."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _Aligner(tokenizers)
        names = pa.array([f"{i}{sign}" for size, signs in ((align.a_size, ",|"), (align.b_size, (",", ";", "")))
                          for sign in signs for i in range(size)])
        for part, found in (x for batch in batches for x in align(batch)):
            n_best, count_sum = table.look_up(found)
            counts = (found.n_a, found.n_b, found.n_groups, found.n_links,
                      part["n_best"].to_numpy() + n_best, part["count_sum"].to_numpy() + count_sum)
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"]} | dict(zip(COUNTS, counts, strict=True))
                                             | {"alignment": found.groups(names, align.a_size, align.b_size)})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, alignment string")


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document of the `documents` table.

    `tokenizers` is the folder of their files, by default that named by TOKENIZER_DIR.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(files, "piece_bpe_32k.model"), "rb") as file:
        pair = TokenizerPair(byte_vocabulary(os.path.join(files, "byte_bpe_50k.json")), file.read())
    docs = spark.read.parquet(table_path(folder, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("alignment", 256)).otherwise("")
    return align_documents(docs, pair).select(F.col("doc_id").cast("long").alias("doc_id"), *COUNTS, digest.alias("groups_sha256"))
