"""Small odd inputs for every training-data operator; all texts are made up for these tests."""

import base64
import gzip
import hashlib
import random
import re
from pathlib import Path

import numpy as np
import pytest

from corpus_pipeline import drop_benchmark_passages, keep_one_of_each_cluster
from seqroll.llm import near_duplicates as near
from seqroll.llm.boilerplate import remove_shared_lines
from seqroll.llm.contamination import find_benchmark_passages
from seqroll.llm.language import PIECE_BYTES, identify_language, ngram_counts, train_language_model
from seqroll.llm.mixing import mix_sources, mixed_documents
from seqroll.llm.near_duplicates import near_duplicates
from seqroll.llm.positive_unlabelled import score_quality, train_quality_model
from seqroll.llm.quality import measure_quality
from seqroll.llm.quotations import build_conversations
from seqroll.llm.shards import shard_documents
from seqroll.llm.warc import archive_pages, archived_pages, read_archives
from seqroll.session import work_root

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def sentence(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = sentence(1).split()
    near = " ".join([*base[:-1], "changed"])
    rows = [(1, " ".join(base), "en", "a", "x"), (2, near, "en", "a", "x"), (3, " ".join(base).upper(), "en", "b", "x"),
            (4, None, "en", None, "x"), (5, "", None, "b", "x"), (6, "one two", "de", "b", None),
            (7, "ONE  two\n", "de", "c", "x"), (8, sentence(2, 30_000), "de", "c", "x"), (9, " \n\t", None, "a", "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_link_close_texts_only(docs, nothing):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert {i: c for i, (_, c) in found.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9}
    assert [found[i][0] for i in (1, 4, 5, 6)] == [56, 0, 0, 1]
    assert near_duplicates(nothing).count() == 0


def components_by_brute_force(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = text.split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)}
    found = {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed := [(a, b) for a, b in links if found[a] != found[b]]:
        for a, b in changed:
            found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize("block", [near.BLOCK_SHINGLES, 30_000])
def test_near_duplicates_settle_a_large_group_around_the_threshold(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block)
    rng, base = random.Random(4), sentence(1, 150).split()
    texts = {}
    for i in range(300):
        words = list(base)
        for place in rng.sample(range(150), rng.randrange(1, 9)):
            words[place] = rng.choice(["new", "other", f"own{i}"])
        texts[i] = " ".join(words)
    wanted = components_by_brute_force(texts)
    assert 20 < len(set(wanted.values())) < 280
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == wanted


def test_quality_measures_match_plain_counting(spark, nothing):
    loop = "a b c d e f g h " * 3 + "end"
    rows = {r.doc_id: r for r in measure_quality(spark.createDataFrame(
        [(1, loop), (2, None), (3, "x|y #\nsame\nsame\n\n"), (4, sentence(3) + " the of")], "doc_id long, text string")).collect()}
    assert (rows[1].n_words, rows[1].n_repeat_words, rows[1].base_failed) == (25, 24, True)
    assert (rows[2].n_words, rows[2].kept) == (0, False)
    assert (rows[3].n_symbols, rows[3].n_dup_lines, rows[3].word_chars) == (2, 1, 12)
    assert rows[4].kept
    assert measure_quality(nothing).count() == 0


def test_mix_meets_targets_and_keeps_columns(docs, nothing):
    rows = mix_sources(docs, rows_per_bin=2).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target)
        assert all(r.taken <= 2 * r.size for r in own)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mix_sources(nothing).count() == mixed_documents(nothing).count() == 0


def test_shards_are_even_and_gapless(spark, nothing):
    hot = [(i, sentence(0) if i % 3 else sentence(i)) for i in range(600)]
    rows = shard_documents(spark.createDataFrame(hot, "doc_id long, text string"), 4, rows_per_range=50).collect()
    sizes = [sum(r.size for r in rows if r.shard == k) for k in range(4)]
    assert len(rows) == 600 and max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    for k in range(4):
        slots = sorted(r.slot for r in rows if r.shard == k)
        assert slots == list(range(len(slots)))
    assert shard_documents(nothing).count() == 0


def test_benchmark_passages(spark, docs, nothing):
    words = sentence(9, 20).split()
    texts = [(1, "start " + " ".join(words[3:14]).upper() + ", end"), (2, " ".join(words[:9])), (3, None), (4, "so short!"),
             (5, " ".join([*words[:5], "new", *words[5:]]))]
    train = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(words)), (8, "So, short"), (9, None)], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r.item_ids) for r in find_benchmark_passages(train, bench).collect()}
    assert found == {1: (11, ["7"]), 2: (0, []), 3: (0, []), 4: (2, ["8"]), 5: (15, ["7"])}
    assert find_benchmark_passages(nothing, bench).count() == 0
    assert {r.n_hit for r in find_benchmark_passages(train, bench.limit(0)).collect()} == {0}


def test_benchmark_passages_match_plain_search(spark):
    rng = random.Random(8)
    common = "the of and to in a is it".split()
    items = {str(i): [rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(60)}" for _ in range(rng.choice([1, 4, 12, 25]))]
             for i in range(25)}
    texts = {}
    for i in range(150):
        words = rng.choices([*common, *(f"w{k}" for k in range(60))], k=rng.randrange(40))
        for item in rng.choices(list(items.values()), k=rng.randrange(3)):
            low = rng.randrange(len(item))
            words += item[low:low + rng.randrange(5, 25)]
        texts[i] = words
    texts[150] = texts[151] = items["0"] * 3 + items["1"] + items["2"]
    wanted = {}
    for i, words in texts.items():
        hit, found = set(), set()
        for item_id, item in items.items():
            size = min(10, len(item))
            windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)}
            places = [k for k in range(len(words) - size + 1) if tuple(words[k:k + size]) in windows]
            hit |= {k + j for k in places for j in range(size)}
            found |= {item_id} if places else set()
        wanted[i] = (len(words), len(hit), sorted(found))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id string, text string")
    found = find_benchmark_passages(docs.repartition(4), bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == wanted


def test_edited_benchmark_passages_are_near_matches(spark):
    words = sentence(9, 40).split()
    # A word is changed, left out or added at least every nine words.
    changed = [f"new{k}" if k % 9 == 4 else word for k, word in enumerate(words)]
    shorter = [word for k, word in enumerate(words) if k % 9 != 4]
    longer = [part for k, word in enumerate(words) for part in ([word, "more"] if k % 9 == 4 else [word])]
    texts = [changed, shorter, longer, words, sorted(words), words[:6] + sentence(3).split()]
    docs = spark.createDataFrame([(i, " ".join([*sentence(i + 50).split(), *text])) for i, text in enumerate(texts)],
                                 "doc_id long, text string")
    found = {r.doc_id: (r.item_ids, r.near_ids) for r in find_benchmark_passages(
        docs, spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()}
    assert found == {0: ([], ["7"]), 1: ([], ["7"]), 2: ([], ["7"]), 3: (["7"], []), 4: ([], []), 5: ([], [])}


def test_shared_lines_go_from_every_site(spark, nothing):
    rows = [(i, f"own {i}\nAll rights reserved. \n", f"s{i % 12}") for i in range(24)] + [(99, None, "s1")]
    clean = {r.doc_id: (r.text, r.removed_lines) for r in remove_shared_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert clean[3] == ("own 3\n", 1) and clean[99] == (None, 0)
    assert remove_shared_lines(nothing).count() == 0


def test_shared_lines_go_when_one_site_holds_most_of_them(spark):
    rows = [(i, f"own {i}\nFree to use.", f"s{max(i - 20, 0)}") for i in range(25)]
    rows += [(100 + i, f"own {i}\nOn few sites.", f"s{i % 4}") for i in range(20)]
    clean = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.removed_lines for r in clean} == {i: int(i < 100) for i, _, _ in rows}


def test_a_text_copied_to_many_sites_stays_whole(spark):
    rows = [(i, "A clean text.\nIts second line.", f"s{i}") for i in range(30)]
    rows += [(100 + i, f"own {i}\nA clean text.", f"s{i}") for i in range(3)]
    clean = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in clean} == {i: text for i, text, _ in rows}


def test_archives_return_what_was_written(spark):
    rows = [(3, "http://a/3", "<p>é</p>"), (1, "http://a/1", "<p>é</p>"), (2, "http://b/2", None), (4, None, "x" * 300_000)]
    path = work_root(spark, "archive-test")
    archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.record_id: r for r in read_archives(spark, path).collect()}
    assert found["<urn:page:1>"].payload == "<p>é</p>".encode() and found["<urn:page:4>"].payload_bytes == 300_000
    assert found["<urn:page:3>"].refers_to == "<urn:page:1>" and found["<urn:page:3>"].payload_bytes == 9
    digest = base64.b32encode(hashlib.sha1(b"").digest()).decode()
    assert found["<urn:page:2>"].payload_digest == f"sha1:{digest}"
    assert read_archives(spark, path, payload=False).where("record_type = 'revisit'").count() == 1


def test_tasks_without_pages_write_no_archive(spark):
    schema = "page_id long, url string, html string"
    path = work_root(spark, "archive-empty")
    archive_pages(spark.createDataFrame([], schema), path)
    assert archived_pages(spark, path).count() == 0
    archive_pages(spark.createDataFrame([(1, "https://a.example", "x")], schema).repartition(8), path)
    assert [r.page_id for r in archived_pages(spark, path).collect()] == [1]
    assert len(list(Path(path.removeprefix("file:")).glob("*.warc.gz"))) == 1


def test_archived_pages_are_measured_by_their_payload(spark, tmp_path):
    path = work_root(spark, "archive-measured")
    rows = [(1, "http://a/1", "<p>same</p>"), (2, "http://a/2", "<p>same</p>"), (3, "http://a/3", None)]
    archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    # The payload is garbled on purpose for this test; its header stays as written.
    for k, file in enumerate(Path(path.removeprefix("file:")).glob("*.warc.gz")):
        (tmp_path / f"{k}.warc").write_bytes(gzip.decompress(file.read_bytes()).replace(b"<p>same</p>", b"<p>sxme</p>"))
    good, garbled, empty = (base64.b32encode(hashlib.sha1(x).digest()).decode() for x in (b"<p>same</p>", b"<p>sxme</p>", b""))
    for folder, first in ((path, good), (str(tmp_path), garbled)):
        found = {r.page_id: (r.payload_bytes, r.payload_digest, r.refers_to) for r in archived_pages(spark, folder).collect()}
        assert found == {1: (11, first, None), 2: (11, good, 1), 3: (0, empty, None)}


def test_replies_follow_what_they_quote(spark):
    rows = [(1, 0, "u", "Hello there"), (1, 1, "a", "> hello  there\nHi"), (1, 2, "u", "On Monday A wrote:\n> > Hello there\n> Hi\nBye"),
            (1, 3, "u", "New topic"), (2, 0, None, None)]
    found = {(r.conv_id, r.turn): (r.thread, r.depth, r.parent, r.text) for r in build_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1, 1] == (0, 1, 0, "Hi") and found[1, 2] == (0, 2, 1, "Bye")
    assert found[1, 3] == (3, 0, None, "New topic") and found[2, 0][3] is None


def test_a_quoted_line_belongs_to_its_latest_author(spark):
    # Made-up chat turns.
    rows = [(1, 0, "Can you help?\nThanks"), (1, 2, "ok"), (1, 3, "Another matter\nThanks"), (1, 6, "OK"), (1, 7, "> ok\nGood"),
            (1, 8, "> Can you help?\n> Thanks\nYes"), (1, 9, "ok"), (1, 10, "> Thanks\n> Bye\nSee you")]
    found = {r.turn: (r.thread, r.depth, r.parent) for r in build_conversations(spark.createDataFrame(
        [(conv, turn, "u", text) for conv, turn, text in rows], "conv_id long, turn long, role string, text string")).collect()}
    assert found[7] == (6, 1, 6) and found[8] == (0, 1, 0) and found[10] == (3, 1, 3)
    assert all(found[turn] == (turn, 0, None) for turn in (0, 2, 3, 6, 9))


def test_pipeline_stages_tell_rows_apart_that_share_an_id_or_have_none(spark, tmp_path):
    one, two, three, passage = (sentence(i) for i in (21, 22, 23, 24))
    rows = [(5, one), (5, one), (5, two), (None, one), (None, three), (None, three), (3, two), (None, None), (None, None)]
    kept = keep_one_of_each_cluster(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(
        map(repr, [(5, one), (3, two), (None, three), (None, None), (None, None)]))

    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"start {passage}"), (None, one), (7, passage), (7, two)]
    clean = drop_benchmark_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert {tuple(r) for r in clean.collect()} == {(None, one), (7, two)}


def test_language_and_quality_models_generalise(spark, nothing):
    rng = random.Random(5)
    text = {"xx": lambda: " ".join(rng.choices(["anna", "banana", "nana"], k=30)),
            "yy": lambda: " ".join(rng.choices(["tsk", "brr", "krk"], k=30))}
    rows = [(i, text[lang](), lang) for i in range(60) for lang in text]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(train)
    tried = spark.createDataFrame([(1, text["xx"]()), (2, text["yy"]()), (3, None), (4, "12 !")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_language(tried, model).collect()} == {1: "xx", 2: "yy", 3: "und", 4: "und"}
    assert [r.lang_pred for r in identify_language(tried, train_language_model(nothing)).collect()] == ["und"] * 4
    assert identify_language(nothing, model).count() == 0

    good = [(i, sentence(i)) for i in range(200)]
    mixed = [(i, sentence(i) if i % 2 else re.sub(" ", " ### ", sentence(i))) for i in range(200, 600)]
    frame = [spark.createDataFrame(x, "doc_id long, text string") for x in (good, mixed)]
    quality = train_quality_model(*frame)
    scores = {r.doc_id: r.score for r in score_quality(frame[1], quality).collect()}
    assert np.mean([scores[i] for i in scores if i % 2]) > 0.7 > 0.4 > np.mean([scores[i] for i in scores if not i % 2])
    assert {r.score for r in score_quality(tried, train_quality_model(nothing, nothing)).collect()} == {0.5}


def test_characters_are_counted_across_pieces_and_in_any_script():
    text = "Жя漢" * (PIECE_BYTES // 4)
    whole = ngram_counts(text.encode())
    assert whole.sum() == sum(len(text) - size + 1 for size in (2, 3, 4))
    assert np.count_nonzero(whole) == 9 and (whole == ngram_counts(text.lower().encode())).all()
    assert not ngram_counts(b"").any() and not ngram_counts("漢".encode()).any()


def test_sources_that_fill_up_together_share_one_level(spark):
    from seqroll.llm.mixing import source_targets
    sizes = spark.createDataFrame([("a", 50), ("b", 20)], "source string, source_size long")
    assert {r.source: r.target for r in source_targets(sizes).collect()} == {"a": 75.0, "b": 30.0}


def test_text_that_quotes_nothing_stays(spark):
    # Made-up chat turns.
    rows = [(0, "Where is it?"), (1, "Try this:\n>>> print(1)"), (2, "On Monday he wrote:\nnothing"),
            (3, f"On Monday, {'x' * 300} wrote:\n> Where is it?\nHere")]
    messages = spark.createDataFrame([(1, turn, "u", text) for turn, text in rows], "conv_id long, turn long, role string, text string")
    found = {r.turn: (r.parent, r.text) for r in build_conversations(messages).collect()}
    assert found == {0: (None, rows[0][1]), 1: (None, rows[1][1]), 2: (None, rows[2][1]), 3: (0, "Here")}


def test_the_pipeline_keeps_extra_columns_with_clashing_names(spark, tmp_path):
    from corpus_pipeline import STAGES, run
    plain = ("the cat sat on a mat and it was of no use to {} that is why they all went for a walk in the park with "
             "him at noon, but then it began to rain so hard that they had to run home again to keep dry.")
    rows = [(i, plain.format(sentence(i, 40)), "en", "a" if i % 3 else "b", 7, 8, 9) for i in range(30)]
    rows += [(100, rows[0][1], "en", "a", 7, 8, 9), (101, None, "en", "a", 7, 8, 9), (102, "short", "en", "a", 7, 8, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, taken int, n_words int, text_key int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, sentence(5, 40))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = run(spark, str(tmp_path)).collect()
    assert len(STAGES) == 5 and {(r.taken, r.n_words, r.text_key) for r in found} == {(7, 8, 9)}
    assert {r.doc_id for r in found} <= set(range(30)) - {5} and len({r.doc_id for r in found}) > 15
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    docs.select("doc_id", "text").withColumnRenamed("doc_id", "item_id").limit(0).write.parquet(str(tmp_path / "none" / "benchmark.parquet"))
    assert run(spark, str(tmp_path / "none")).count() == 0
