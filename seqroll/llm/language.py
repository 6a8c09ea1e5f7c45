"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in every labelled text.  Each task adds up
its own table of fixed size, and the tables are added by language.  The log
probabilities, also of fixed size, go to all tasks, which score whole texts
with numpy.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqroll.llm.hashing import PIECE_BYTES, texts
from seqroll.sources.tables import table_path

BUCKETS = 1 << 15
SIZES = (2, 3, 4)
UNKNOWN = "und"
SMOOTHING = 0.5


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_probabilities: np.ndarray       # n-gram bucket by language
    log_prior: np.ndarray


def ngram_counts(text: bytes, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket is hit by the character n-grams of a whole UTF-8 text in lower case."""
    counts = np.zeros(buckets, np.int64)
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    before = np.empty(0, np.uint32)     # the last characters of the piece before
    for start in range(0, len(text), PIECE_BYTES):
        piece = decoder.decode(text[start:start + PIECE_BYTES], start + PIECE_BYTES >= len(text)).lower()
        codes = np.concatenate([before, np.frombuffer(piece.encode("utf-32-le"), np.uint32)])
        for size in SIZES:
            new = codes[max(len(before) - size + 1, 0):]
            if len(new) >= size:
                joined = np.full(len(new) - size + 1, size, np.uint32)
                for k in range(size):
                    joined = joined * np.uint32(1000003) + new[k:len(new) - size + 1 + k]
                hashed = (joined * np.uint32(2654435761)) >> np.uint32(32 - (buckets.bit_length() - 1))
                counts += np.bincount(hashed, minlength=buckets)
        before = codes[-max(SIZES) + 1:]
    return counts


def train_language_model(labelled: DataFrame, buckets: int = BUCKETS) -> LanguageModel:
    """Learn from every (text, lang) row with a language.

    The driver receives one table of counts for each language.  Without any such row
    the model knows no language.  `buckets` is a power of two.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        docs: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), texts(batch["text"]), strict=True):
                found[lang] = found.get(lang, 0) + ngram_counts(text, buckets)
                docs[lang] = docs.get(lang, 0) + 1
        for lang, counts in found.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * (len(used) + 1)), "bucket": pa.array(np.append(used, -1), pa.int32()),
                "n": pa.array(np.append(counts[used], docs[lang]), pa.int64())})

    sums = (labelled.where(F.col("lang").isNotNull()).select("lang", "text")
            .mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    rows = sums.toPandas()
    if rows.empty:
        return LanguageModel((), np.empty((buckets, 0)), np.empty(0))
    table = rows.pivot(index="bucket", columns="lang", values="n").reindex(range(-1, buckets)).fillna(0).sort_index(axis=1)
    counts = table.to_numpy(float)
    smooth = counts[1:] + SMOOTHING
    return LanguageModel(tuple(table.columns), np.log(smooth / smooth.sum(0)), np.log(counts[0] / counts[0].sum()))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (the probability of that language) for each row of `docs`.

    A text that is null or has no letter is `und` with score 0, and so is every text
    if the model knows no language.  Equal texts get equal answers; if two languages tie,
    the first by name wins.  Long texts are read whole.  Other columns are left out, and
    an empty table stays empty.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for text, lettered in zip(texts(batch["text"]), batch["lettered"].to_pylist(), strict=True):
                if not lettered or not model.languages:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                counts = ngram_counts(text, len(model.log_probabilities))
                used = np.flatnonzero(counts)
                logs = counts[used] @ model.log_probabilities[used] + model.log_prior
                odds = np.exp(logs - logs.max())
                best = int(odds.argmax())
                langs.append(model.languages[best])
                scores.append(float(odds[best] / odds.sum()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "lang_pred": pa.array(langs, pa.string()),
                                              "score": pa.array(scores, pa.float64())})

    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the `documents` table.

    The model learns from documents whose crc32(doc_id) leaves 0 or 2 modulo 3;
    `held_out` marks the others, on which its accuracy can be measured.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
