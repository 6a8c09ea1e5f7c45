"""Token alignment against a plain version written token by token; all texts are made up for these tests."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from seqroll.llm.perfect_hash import PerfectHash
from seqroll.llm.token_alignment import COUNTS, TOKENS_ALIGNED, TokenizerPair, _Aligner, align_documents, byte_vocabulary

SCHEMA = "doc_id long, text string, n_a string"


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def pair():
    with open(file("piece_bpe_32k.model"), "rb") as model:
        return TokenizerPair(byte_vocabulary(file("byte_bpe_50k.json")), model.read())


def odd_texts() -> list:
    rng = random.Random(5)
    signs = "ab Z19 \n\t'.,é漢字🙂 ‍́ßж"
    mixed = ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(60)]
    return [None, "", " ", "Hello world, it's fine.", "Hello world, it's fine.", "<|endoftext|> and </s> <0x41>", "under▁score",
            "  two  blanks ", "word " * 20_000, "x" * 50_000, "\u0000 zero", *mixed]


def plain_tokens(text):
    """Ends and ids of both tokenizers' tokens, from their own libraries."""
    if not text:
        return None
    a = Tokenizer.from_file(file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    letters = {v: k for k, v in byte_vocabulary(file("byte_bpe_50k.json")).items()}
    found = []
    for ids, piece in ((a.encode(" " + text, add_special_tokens=False).ids, letters.get),
                       (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                        else b.id_to_piece(i).replace("▁", " ").encode())):
        spans, at, data = [], 0, b""
        for i in ids:
            data += piece(i)
            spans.append((at, len(data), i))
            at = len(data)
        if data != (" " + text).encode():
            return None
        found.append(spans)
    return found


def brute_force(rows):
    aligned = {text: plain_tokens(text) for text in set(rows)}
    links = {}
    for text, found in aligned.items():
        links[text] = []
        if found:
            a, b = found
            first = 0
            for lo, hi, i in a:
                while b[first][1] <= lo:
                    first += 1
                k = first
                while k < len(b) and b[k][0] < hi:
                    links[text].append((i, b[k][2]))
                    k += 1
    counts = Counter(link for text in rows for link in links[text])
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    out = []
    for text in rows:
        if not aligned[text]:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        a, b = aligned[text]
        ends = sorted({x[1] for x in a} & {x[1] for x in b})
        groups, i, j = [], 0, 0
        for end in ends:
            left, right = [], []
            while i < len(a) and a[i][1] <= end:
                left.append(str(a[i][2]))
                i += 1
            while j < len(b) and b[j][1] <= end:
                right.append(str(b[j][2]))
                j += 1
            groups.append(",".join(left) + "|" + ",".join(right))
        mine = links[text]
        out.append((len(a), len(b), len(groups), len(mine), sum(counts[x] == most[x[1]] for x in mine),
                    sum(counts[x] for x in mine), ";".join(groups)))
    return out


@pytest.mark.parametrize("table_pairs", [1 << 22, 20])
def test_alignments_equal_a_plain_version(spark, pair, table_pairs):
    rows = odd_texts()
    if table_pairs == 20:       # several tables of counts
        rows = [text for text in rows if not text or len(text) < 30][:14]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(rows)], SCHEMA)
    found = sorted(align_documents(docs, pair, table_pairs).collect())
    expected = brute_force(rows)
    for k, row in enumerate(found):
        assert tuple(row[c] for c in (*COUNTS, "alignment")) == expected[k], rows[k]
    assert len(found) == len(rows)


def test_an_empty_table_stays_empty_and_texts_without_tokens_give_zeros(spark, pair):
    assert align_documents(spark.createDataFrame([], SCHEMA), pair).count() == 0
    row = align_documents(spark.createDataFrame([(None, None, "x")], SCHEMA), pair).first()
    assert tuple(row) == (None, 0, 0, 0, 0, 0, 0, "")


def test_short_texts_are_aligned_together_and_a_long_one_alone(pair):
    ids = [pair.vocabulary[b" a"]], [sentencepiece.SentencePieceProcessor(model_proto=pair.pieces).piece_to_id("▁a")]
    sizes = [1, 0, 2] * 1000 + [TOKENS_ALIGNED] + [0, 3]
    rows = pa.RecordBatch.from_pydict({side: pa.array([one * n for n in sizes], pa.list_(pa.int32()))
                                       for side, one in zip("ab", ids, strict=True)})
    parts = list(_Aligner(pair)(rows))
    assert [part.num_rows for part, _ in parts] == [3000, 1, 2]
    for counted in ("n_a", "n_b", "n_groups", "n_links"):
        assert np.concatenate([getattr(found, counted) for _, found in parts]).tolist() == sizes


def test_the_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 50_000))
    assert sorted(PerfectHash(keys)(keys)) == list(range(len(keys)))
    assert PerfectHash(keys[:0])(keys[:3]).tolist() == [0, 0, 0]
