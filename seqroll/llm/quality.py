"""Quality rules: a table of thresholds compiled into one projection.

Every measure is an expression over built-in functions, so a filter on the
verdict runs inside the scan of the documents and nothing is shuffled.
Words are the stretches between ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqroll.sources.tables import table_path

# Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "be", "are", "this", "on", "not",
    "der", "die", "das", "und", "ist", "von", "nicht", "mit", "den", "ein", "eine", "zu", "sich", "auf",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "qui", "dans", "pour", "en", "du",
    "el", "los", "las", "y", "es", "por", "con", "una", "no", "se", "lo", "del",
)


@dataclass(frozen=True)
class Rule:
    """A document passes when low <= `measure` / `per` <= high; `per` of None is 1, a `per` of 0 passes."""

    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


# A document is unusable when it breaks one of these ...
BASE_RULES = (
    Rule("n_words", low=20),
    Rule("n_repeat_words", "n_words", high=0.3),
)
# ... and junk when it breaks one of these.
RULES = (
    Rule("word_chars", "n_words", low=2, high=15),
    Rule("n_symbols", "n_words", high=0.1),
    Rule("n_stop_words", "n_words", low=0.02),
    Rule("n_dup_lines", "n_lines", high=0.7),
)

_SPACE = r"[ \t-\r]+"
_WINDOW = 8


def _passes(rule: Rule) -> Column:
    value, per = F.col(rule.measure), F.col(rule.per) if rule.per else F.lit(1)
    limits = [value >= F.lit(rule.low) * per] if rule.low is not None else []
    limits += [value <= F.lit(rule.high) * per] if rule.high is not None else []
    return reduce(Column.__and__, limits, F.lit(True)) | (per == 0)


def compile_rules(rules: Sequence[Rule]) -> Column:
    """One boolean expression: all rules pass."""
    return reduce(Column.__and__, map(_passes, rules), F.lit(True))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def _windows(words: Column) -> Column:
    """Hashes of all runs of eight words, from runs of two and four."""
    def joined(hashes: Column, step: int) -> Column:
        return _let(hashes, lambda h: F.zip_with(
            h, F.slice(h, F.lit(step + 1), F.size(h)), lambda a, b: F.xxhash64(a, b)))

    hashes = joined(joined(joined(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)
    # The last seven runs reach beyond the text.
    return _let(hashes, lambda h: F.slice(h, F.lit(1), F.greatest(F.size(h) - (_WINDOW - 1), F.lit(0))))


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Windows are sorted by hash, so equal ones are neighbours; the places of
    these, in order, then each add the words beyond the stretch covered so far.
    """
    nothing = F.array(F.struct(F.lit(None).cast("bigint").alias("h"), F.lit(None).cast("int").alias("i")))
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    beside = _let(placed, lambda p: F.zip_with(
        F.concat(nothing, p), F.concat(p, nothing),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
    places = F.array_sort(F.array_distinct(F.flatten(beside)))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(places, start, lambda acc, i: F.struct(
        (acc["words"] + i + _WINDOW - F.greatest(acc["end"], i)).alias("words"), (i + _WINDOW).alias("end")),
        lambda acc: acc["words"])


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures, `base_failed` and `kept` to each row of `docs`.

    Measures: n_words, word_chars (code points in words), n_symbols (characters
    of #*$%&|<>), n_lines (lines with a word), n_dup_lines (those equal to an
    earlier line), n_repeat_words (words in windows of eight that occur twice or
    more, the first included) and n_stop_words.  All are 0 for a null or empty
    text, which therefore fails the base rules.  Rows are judged one by one:
    repeated rows get equal verdicts.  Columns of `docs` with one of these names
    are replaced; all others are kept.
    """
    kept = [c for c in docs.columns if c.lower() not in MEASURES and c.lower() not in ("base_failed", "kept")]
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(*kept, body.alias("_text"), F.array_remove(F.split(body, _SPACE), "").alias("_words"),
                        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("_lines"))
    hashed = split.withColumn("_windows", _windows(F.col("_words")))
    measured = hashed.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        # Most texts repeat no window at all, which a set of longs shows quickly.
        F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), 0)
        .otherwise(_repeated_words(F.col("_windows"))).cast("long").alias("n_repeat_words"),
        F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))).cast("long").alias("n_stop_words"))
    judged = measured.withColumn("base_failed", ~compile_rules(BASE_RULES) | (F.col("n_words") == 0))
    return judged.withColumn("kept", ~F.col("base_failed") & compile_rules(RULES))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict for every document of the `documents` table."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return measure_quality(docs.select("doc_id", "text")).drop("text")
