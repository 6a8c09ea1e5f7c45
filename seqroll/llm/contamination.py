"""Find benchmark passages in training documents with a positional inverted index.

A passage counts when ten consecutive words of a benchmark item occur in a
document; an item of fewer words counts whole.  Words are letters and digits,
A-Z in lower case.  Passages with a few words changed, added or left out are
reported apart, as near matches.

The benchmark's words are counted over all documents, and for each window of ten
the three rarest are looked up: their postings are stored, shifted by the word's
place in the item, and intersected.  Documents where two of them line up, or nearly
so, are then compared with the item word by word.  A near match lacks one word of a
window at most, so two of the three are always there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqroll.llm.hashing import texts, word_hashes
from seqroll.llm.staging import stored
from seqroll.sources.tables import table_path

WINDOW = 10
LOOKUPS = 3
# A near match holds at least NEAR_WORDS words of a window, each at most SLOP words from its place.
NEAR_WORDS = 9
SLOP = 3
# Documents are scanned for words by the top bits of their hash: a table of fixed size.
FILTER_BITS = 22

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def folded_words(text: bytes) -> np.ndarray:
    """The hash of each word, letters A-Z in lower case and punctuation left out."""
    return word_hashes(text.translate(_FOLD))


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - FILTER_BITS)).astype(np.int32)


def _item_words(items: DataFrame) -> DataFrame:
    """(item, item_id, words) for each benchmark text with a word; `item` tells texts with one id apart."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [folded_words(text).view(np.int64) for text in texts(batch["text"])]
            yield pa.RecordBatch.from_pydict({"item": batch["item"], "item_id": batch["item_id"],
                                              "words": pa.array(words, pa.list_(pa.int64()))})

    rows = items.select(F.xxhash64(F.col("item_id").cast("string"), "text").alias("item"),
                        F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    return stored(rows.mapInArrow(split, "item long, item_id string, words array<long>").where(F.size("words") > 0),
                  "benchmark-words")


def _wanted(words: DataFrame) -> np.ndarray:
    """Which filter slots the `word` column uses: at most 2 ** FILTER_BITS numbers reach the driver."""
    slots = words.select(F.shiftrightunsigned("word", 64 - FILTER_BITS).alias("slot")).distinct().toPandas()["slot"]
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[slots.to_numpy(np.int64)] = True
    return wanted


def _frequencies(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(slot, n): how often the words of each wanted slot occur in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for text in texts(batch["text"]):
                slots = _slots(folded_words(text))
                np.add.at(counts, slots[wanted[slots]], 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(used, pa.int64()), "n": pa.array(counts[used], pa.int64())})

    return docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))


def _lookups(items: DataFrame, frequencies: DataFrame) -> DataFrame:
    """(item, probe, k, of, word, offset): for each window of an item its rarest words, k = 0 to of - 1."""
    placed = (items.select("item", F.posexplode("words").alias("offset", "word"))
              .withColumn("slot", F.shiftrightunsigned("word", 64 - FILTER_BITS)).join(frequencies, "slot", "left"))
    rare = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "word")
    # The words of one benchmark text.
    rows = placed.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("offset", rare.alias("rare"))))["rare"].alias("rare"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("rare") - WINDOW, F.lit(0)))
    windows = F.transform(starts, lambda s: F.slice(F.array_sort(F.slice("rare", s + 1, F.lit(WINDOW))), 1, LOOKUPS))
    probes = rows.select("item", F.explode(F.array_distinct(windows)).alias("rarest"))
    # Two words must occur somewhere; the rarest come first.
    probes = probes.where(F.get("rarest", F.greatest(F.size("rarest") - 2, F.lit(0)))["n"] > 0)
    return (probes.select("item", F.xxhash64("item", F.col("rarest.offset")).alias("probe"),
                          F.size("rarest").alias("of"), F.posexplode("rarest").alias("k", "at"))
            .select("item", "probe", "of", "k", F.col("at.word").alias("word"), F.col("at.offset").alias("offset")))


def _postings(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(word, text_key, position) for each word in a wanted slot; copies of a text share their postings."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, keys, places = [], [], []
            for key, text in zip(batch["text_key"].to_pylist(), texts(batch["text"]), strict=True):
                found = folded_words(text)
                at = np.flatnonzero(wanted[_slots(found)])
                words.append(found[at].view(np.int64))
                keys.append(np.full(len(at), key, np.int64))
                places.append(at)
            yield pa.RecordBatch.from_pydict({
                name: pa.array(np.concatenate([np.empty(0, np.int64), *parts]), pa.int64())
                for name, parts in (("word", words), ("text_key", keys), ("position", places))})

    return stored(docs.select(F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        index, "word long, text_key long, position long").distinct(), "document-postings")


def _alignments(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(text_key, item, starts): where an item would start in a text, judged by the rarest words of its windows.

    `items` comes from `_item_words`.  Two words of a window must occur, at most SLOP words nearer or farther than in the item.
    """
    words = items.select(F.explode("words").alias("word"))
    lookups = stored(_lookups(items, _frequencies(docs, _wanted(words))), "benchmark-lookups")
    hits = (_postings(docs, _wanted(lookups.select("word"))).join(lookups, "word")
            .select("text_key", "item", "probe", "of", "k", (F.col("position") - F.col("offset")).alias("start")))
    # The places of three words in one text.
    around = Window.partitionBy("text_key", "probe").orderBy("start").rangeBetween(-SLOP, SLOP)
    met = hits.withColumn("several", F.min("k").over(around) < F.max("k").over(around)).where("several or of = 1")
    return met.groupBy("text_key", "item").agg(F.collect_set("start").alias("starts"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, item_ids, near_ids for each row of `docs`.

    n_hit counts the words inside a benchmark passage; item_ids lists, sorted as
    strings and without repeats, the items found (an item without an id adds hits
    only).  near_ids lists likewise the other items of ten or more words of which an
    edited passage occurs: at least NEAR_WORDS words of a window, each at most SLOP words
    from its place, as counted from one of the window's rarest words.

    A null or empty text has no words; neither has an item without text, so an empty
    benchmark finds nothing.  Long texts are read whole, an empty table stays empty, and
    other columns are left out.

    `docs` is read four times; store it first if it is costly to compute.
    """
    items = _item_words(benchmark)
    candidates = stored(_alignments(docs, items).join(items, "item").groupBy("text_key")
                        .agg(F.collect_list(F.struct("starts", "item_id", "words")).alias("candidates")), "benchmark-candidates")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hits, ids, near_ids = [], [], [], []
            for text, tried in zip(texts(batch["text"]), batch["candidates"], strict=True):
                words = folded_words(text).view(np.int64)
                hit, found, near = np.zeros(len(words), bool), set(), set()
                for candidate in tried.as_py() or ():
                    item = np.array(candidate["words"], np.int64)
                    covered = [_covered(words, item, start) for start in candidate["starts"]]
                    if any(map(len, covered)):
                        hit[np.concatenate(covered)] = True
                        found.add(candidate["item_id"])
                    elif any(_nearly_holds(words, item, start) for start in candidate["starts"]):
                        near.add(candidate["item_id"])
                sizes.append(len(words))
                hits.append(int(hit.sum()))
                ids.append(sorted(found - {None}))
                near_ids.append(sorted(near - found - {None}))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_words": pa.array(sizes, pa.int64()), "n_hit": pa.array(hits, pa.int64()),
                "item_ids": pa.array(ids, pa.list_(pa.string())), "near_ids": pa.array(near_ids, pa.list_(pa.string()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    # Few documents have candidates.  Their keys are a small table of known size, so that only their texts are moved.
    keys = stored(candidates.select("text_key"), "benchmark-keys")
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    tried = rows.join(keys, "text_key", "left_semi").join(candidates, "text_key").select("doc_id", "text", "candidates")
    others = rows.join(keys, "text_key", "left_anti").select("doc_id", "text", F.lit(None).cast(candidates.schema["candidates"].dataType))
    return tried.union(others).mapInArrow(
        compare, f"doc_id {kind}, n_words long, n_hit long, item_ids array<string>, near_ids array<string>")


def _covered(words: np.ndarray, item: np.ndarray, start: int) -> np.ndarray:
    """Positions in `words` inside a window of `item`, when the item starts at `start`."""
    low, high = max(start, 0), min(start + len(item), len(words))
    size = min(WINDOW, len(item))
    equal = words[low:high] == item[low - start:high - start]
    if len(equal) < size:
        return np.empty(0, np.int64)
    whole = np.flatnonzero(np.convolve(equal, np.ones(size, np.int64), "valid") == size)
    return low + np.unique(whole[:, None] + np.arange(size))


def _nearly_holds(words: np.ndarray, item: np.ndarray, start: int) -> bool:
    """Whether `words` hold most of a window of `item`, each word near its place, when the item starts at `start`."""
    if len(item) < WINDOW:
        return False
    present = np.zeros(len(item), bool)
    for first in range(start - SLOP, start + SLOP + 1):
        low, high = max(first, 0), min(first + len(item), len(words))
        if low < high:
            present[low - first:high - first] |= words[low:high] == item[low - first:high - first]
    return bool(np.convolve(present, np.ones(WINDOW, np.int64), "valid").max() >= NEAR_WORDS)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark passages in every document of the `documents` table."""
    docs, benchmark = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "benchmark"))
    ids = F.sha2(F.array_join("item_ids", ","), 256)
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), ids.alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.col("near_ids").alias("near_items"))
