"""Ranked search against plain scoring of every document; all texts are made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest

from seqroll.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [term.translate(LOWER) for term in TERM.findall(text or "")]


def brute_force(docs, items, k=10):
    counts = {i: Counter(terms(text)) for i, text in docs if terms(text)}
    n_docs, length = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(term for c in counts.values() for term in c)
    weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for term, n in df.items()}
    out = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 10 + 90 * sum(c.values()) * n_docs // length
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def ranked(spark, docs, items, **options):
    return sorted(map(tuple, rank_documents(spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int"),
                                            spark.createDataFrame(items, "item_id long, text string"), **options).collect()))


@pytest.mark.parametrize("block_terms", [1 << 14, 40])
def test_every_rank_and_score_equals_plain_scoring(spark, block_terms):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgéж9", k=rng.randint(1, 4))) for _ in range(800)]
    common = [1 / (k + 3) for k in range(800)]
    texts = [" ".join(rng.choices(words, common, k=rng.choice([1, 5, 60, 300]))) for _ in range(1500)]
    docs = [(k, text.upper() if k % 7 == 0 else text) for k, text in enumerate(texts)]
    docs += [(2000 + k, texts[5]) for k in range(30)]                  # copies tie
    docs += [(3000, None), (3001, ""), (3002, "?! --"), (3003, " ".join(words) * 20)]
    items = [(k, ", ".join(rng.choices(words, common, k=30))) for k in range(25)]
    items += [(100, texts[5]), (101, "nowhere-seen"), (102, ""), (103, None), (104, words[0])]
    assert ranked(spark, docs, items, block_terms=block_terms) == brute_force(docs, items)


def test_odd_rows(spark):
    docs = [(1, "red fish"), (1, "red fish"), (None, "red fish red"), (2, "blue")]
    found = ranked(spark, docs, [(1, "Red"), (1, "fish"), (2, "green")])
    assert [(item, rank, doc) for item, rank, doc, _ in found] == [(1, 1, 1), (1, 2, 1)]
    assert ranked(spark, [], [(1, "red")]) == [] and ranked(spark, docs, []) == []
