"""Corpus operators on small rows made up for the tests, odd ones among them."""

import collections
import gc
import hashlib
import os
import random
import re
import tracemalloc
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark import RDD
from pyspark.sql import functions as F

from kalends.llm import (
    attention_lm, byte_bpe, decontamination, language_id, licenses, near_dedup, quality_rules, repeated_text, sharding,
    url_filter)
from kalends.llm.graph import connected_components

ODD = [None, "", " \n ", "a", "x" * 5000, "the same text", "the same text", "　日本語 text\x00", "###"]
SCHEMA = "doc_id long, text string, _text string, _keep string, n long, word string"


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def table(spark, texts):
    return spark.createDataFrame([(i // 2 or None, t, "x", "y", 1, "z") for i, t in enumerate(texts)], SCHEMA)


def prose(seed, count):
    rng = random.Random(seed)
    parts = ["ba", "ko", "ri", "ten", "su", "mal", "o", "den", "fi", "gra"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count))


def test_encoding_equals_the_reference_library_and_decodes(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("aAb 's\n\t.,é日1 \x1c", k=rng.randint(0, 80))) for _ in range(300)]
    got = byte_bpe.encode(table(spark, texts), ranks, ["text", "n"])
    for row in byte_bpe.decode(got, ranks, ["text", "tokens"]).collect():
        assert row.tokens == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_remembered_words_are_encoded_alike(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHE_ENTRIES", 30)
    encoder = byte_bpe.TextEncoder(byte_bpe.BytePairTree(ranks), byte_bpe.SPLIT_PATTERN)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [prose(1, 40), prose(2, 40), "a " + "x1" * 90, None, "one"]
    for text in texts + texts[::-1] + ["one", "one"]:
        assert encoder.encode(pa.array([text, text], pa.string()))[0].tolist() == 2 * library.encode_ordinary(text or "")


def test_repeats_equal_a_plain_search(spark, monkeypatch):
    shared, other = prose(2, 200), prose(3, 150)
    texts = ODD + [prose(4, 50) + shared, shared[:700] + prose(5, 40), prose(6, 30) + shared[300:] + other, other * 2, other]
    monkeypatch.setattr(repeated_text, "GROUP_STRETCHES", 1)
    bodies = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[i:i + 400] for b in bodies for i in range(len(b) - 399))
    rows = repeated_text.cut_repeats(table(spark, texts), ["text", "n"]).collect()
    assert len(rows) == len(texts)
    for row in rows:
        body = (row.text or "").encode()
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - 399):
            if seen[body[i:i + 400]] > 1:
                gone[i:i + 400] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(body, gone, strict=True) if not g)
        assert sum(r.end - r.begin for r in row.removed) == gone.sum()


def test_run_length_index_finds_every_repeat():
    rng = np.random.default_rng(1)
    for _ in range(20):
        base = rng.integers(0, 2, 200).astype(np.uint8)
        rows = [base[a:a + rng.integers(1, 90)] for a in rng.integers(0, 120, 10)]
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
        seen = collections.Counter(r[i:i + 30].tobytes() for r in rows for i in range(len(r) - 29))
        want = [i + 30 <= len(r) and seen[r[i:i + 30].tobytes()] > 1 for r in rows for i in range(len(r))]
        assert repeated_text.repeated_starts(np.concatenate(rows), offsets, 30).tolist() == want


def test_near_duplicates_share_a_class_and_others_do_not(spark):
    base = prose(7, 400).split()
    near = [" ".join(w if i % 90 != k else "changed" for i, w in enumerate(base)) for k in range(40)]
    texts = ODD + near + [prose(s, 300) for s in range(20, 40)]
    rows = near_dedup.near_duplicate_classes(table(spark, texts), ["text", "n"]).collect()
    keys = collections.defaultdict(set)
    for row in rows:
        keys[row.text].add(row.class_key)
    assert len(rows) == len(texts)
    assert len(set.union(*(keys[t] for t in near))) == 1
    assert keys[None] == keys[""] == keys[" \n "] == {None}
    assert len({k for v in keys.values() for k in v if k is not None}) == len(set(texts)) - 3 - len(near) + 1
    docs = table(spark, texts)
    assert near_dedup.drop_near_duplicates(docs, "doc_id").count() == 3 + len(set(texts)) - 3 - len(near) + 1


def test_classes_equal_exact_components_among_texts_on_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 40 * near_dedup.LEAST_BAG)
    rng = random.Random(3)
    template = prose(8, 400).split()

    def changed(words, count):
        at = set(rng.sample(range(0, len(words), 5), count))
        return [f"w{rng.random()}" if i in at else w for i, w in enumerate(words)]

    texts = []
    for _ in range(60):
        one = changed(template, 3)
        texts += [" ".join(changed(one, 4)), " ".join(changed(one, 4))]
    bags = [{tuple(t.split()[i:i + 5]) for i in range(396)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    rows = near_dedup.near_duplicate_classes(table(spark, texts), ["text"]).collect()
    key = {r.text: r.class_key for r in rows}
    assert 10 < len(set(group)) < 100
    assert len(set(group)) == len(set(key.values())) == len({(g, key[t]) for g, t in zip(group, texts, strict=True)})


def test_passages_are_found_with_edits_and_clean_texts_are_left(spark):
    items = [(1, prose(50, 40)), (2, prose(51, 60)), (3, "short"), (4, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    edited = items[1][1].replace("o", "O", 3)
    edited = edited[:90] + "#" + edited[91:]
    texts = ODD + [prose(60, 80) + ". " + items[0][1].upper() + "! " + prose(61, 20), edited, prose(62, 500)]
    found = decontamination.find_passages(table(spark, texts), benchmark, ["text"]).collect()
    assert {(r.text, r.item) for r in found} == {(texts[-3], 1), (texts[-2], 2)}
    first = next(r for r in found if r.item == 1)
    assert texts[-3].encode()[first.begin:first.end].decode().lower() == items[0][1]
    assert decontamination.drop_contaminated(table(spark, texts), benchmark).count() == len(texts) - 2
    assert decontamination.find_passages(table(spark, texts), benchmark.limit(0), ["n"]).count() == 0


def test_short_items_count_as_whole_words_only(spark):
    items = [(1, "What is 2+2?"), (2, "the capital of France"), (3, "ok"), (4, "¿?!"), (5, "What is 2+2?"), (6, None), (7, "'quoted'")]
    texts = ["So, what is 2 + 2 then?", "WHAT IS 2+2", "what is 2+22", "On the capital of france.", "the capital of frances",
             "book", "Ok", "a quoted b", None, "", "?!"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(table(spark, texts), benchmark, ["text"]).collect()
    assert {(texts.index(r.text), r.item) for r in found} == {(0, 1), (1, 1), (0, 5), (1, 5), (3, 2), (6, 3), (7, 7)}
    assert {r.text.encode()[r.begin:r.end] for r in found if r.item == 1} == {b"what is 2 + 2", b"WHAT IS 2+2"}
    assert all(r.edits == 0 for r in found)


def test_columns_may_have_any_name(spark, ranks):
    names = ["_row", "_doc", "_text", "_in", "_keep", "_key", "_part", "_place", "_code", "_digest"]
    docs = table(spark, ODD + [prose(1, 60)]).select("doc_id", "text", *[F.lit(n).alias(n) for n in names])
    tables = [
        near_dedup.drop_near_duplicates(docs, "doc_id"),
        decontamination.drop_contaminated(docs, spark.createDataFrame([(1, "no such words")], "item_id long, text string")),
        sharding.assign_shards(docs, "doc_id", 3), language_id.predict(docs, language_id.train(docs, label="_in"), names),
        byte_bpe.encode(docs, ranks, names)]
    for got in tables:
        assert got.select(names).distinct().collect() == [tuple(names)]


def test_language_is_learned_and_odd_texts_are_undetermined(spark):
    rng = random.Random(9)
    words = {"aa": "lorem ipsum dolor sit amet".split(), "bb": "zwolf kuchen schone wurze gruss".split()}
    rows = [(lang, " ".join(rng.choices(own, k=12))) for lang, own in words.items() for _ in range(40)] + [(None, "lorem")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    model = language_id.train(docs)
    got = language_id.predict(docs, model, ["lang"]).where("lang is not null")
    assert got.where("lang != lang_pred or score < 0.9 or score > 1").count() == 0
    odd = {r.text: r.lang_pred for r in language_id.predict(table(spark, ODD), model, ["text"]).collect()}
    assert odd[None] == odd[""] == odd["###"] == "und" and odd["a"] in words
    nothing = language_id.train(docs.where("lang is null"))
    assert language_id.predict(docs, nothing, ["lang"]).where("lang_pred != 'und'").count() == 0


def test_measures_equal_a_plain_count_and_junk_goes(spark):
    good = [prose(s, 120) + "." for s in range(70, 90)]
    junk = [" ".join(w + "%%%" for w in prose(s, 80).split()) for s in range(90, 94)]
    texts = ODD + good + junk + ["one two three four\n" * 30]
    for row in quality_rules.judge_quality(table(spark, texts), ["text"]).collect():
        text = row.text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert row.kept == (row.text in good)
    assert quality_rules.keep_good(table(spark, texts)).count() == len(good)
    assert quality_rules.keep_good(table(spark, texts).limit(0)).count() == 0


def test_licences_are_known_in_any_spelling(spark):
    mit = licenses.KNOWN_TEXTS["MIT"][2]
    texts = ODD + ["Copyright (c) 1999 A. Person\n\n" + mit.upper().replace(",", " ,"), "A line.\nLICENCED under the  MIT licence\n"]
    found = {(r.text, r.license, r.scope) for r in licenses.find_licenses(table(spark, texts), ["text"]).collect()}
    assert found == {(texts[-2], "MIT", "text"), (texts[-1], "MIT", "line")}


def test_whole_licence_files_are_known_with_their_titles(spark):
    own = files("kalends.llm").joinpath("license_texts")
    whole = {name: own.joinpath(f"{name}.txt").read_text() for name in ("Apache-2.0", "GPL-3.0", "MPL-2.0", "Unlicense")}
    holder = "Copyright (c) 2001, A. Person\nAll rights reserved.\n\n"
    whole["BSD-3-Clause"] = "BSD 3-Clause License\n\n" + holder + own.joinpath("BSD-3-Clause.txt").read_text()
    whole["MIT"] = "MIT License\n\nCopyright (c) 2001 A. Person\n\n" + licenses.KNOWN_TEXTS["MIT"][2]
    found = licenses.find_licenses(table(spark, list(whole.values())), ["text"]).where("scope = 'text'").collect()
    assert {r.license: r.text for r in found} == whole and len(found) == len(whole)


def test_holders_without_a_year_and_notices_without_the_word_licence(spark):
    isc = licenses.KNOWN_TEXTS["ISC"][0]
    texts = ["Copyright (c) Some Company\n\n" + isc, "A tool.\n" + isc.replace("\n", " ") + "\nThe end."]
    found = {(r.text, r.license, r.scope) for r in licenses.find_licenses(table(spark, texts), ["text"]).collect()}
    assert found == {(texts[0], "ISC", "text"), (texts[1], "ISC", "line")}
    own = licenses.find_licenses(table(spark, ["One.\nFree for all!"]), ["text"], known={"own": ["free for all"]})
    assert [(r.license, r.scope) for r in own.collect()] == [("own", "line")]


def test_shards_are_stable_gapless_and_grow_into_the_new_one(spark):
    docs = spark.range(3000).selectExpr("if(id < 5, null, id) as doc_id", "id as slot", "'x' as shard").repartition(7)
    rows = sharding.assign_shards(docs, "doc_id", 5).collect()
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 450 < len(slots) < 750
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {5} and 400 < len(moved) < 600
    assert sharding.assign_shards(docs.limit(0), "doc_id", 5).count() == 0


def test_longest_rule_decides(spark):
    urls = {
        "http://a.example.com/en/1": "block", "https://WWW.Example.com/en/?q": "allow", "http://example.com/enough": "allow",
        "ftp://x.net/es/": "block", "http://net/fr": "allow", "http://planet/es/1": "allow", None: "allow", "no url": "allow"}
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, rule string")
    rows = url_filter.judge_urls(pages).collect()
    assert {r.url: r.verdict for r in rows} == urls
    assert {r.url: r.rule for r in rows}["http://example.com/enough"] == "com/"


def test_counts_and_scores_of_texts(spark, ranks):
    docs = table(spark, ODD + [prose(s, 200) for s in range(100, 160)])
    held = table(spark, [None, ""] + [prose(s, 200) for s in range(200, 210)])
    rows = attention_lm.score_texts(held, docs, ranks, ["text"]).collect()
    counts = collections.Counter(w for r in docs.collect() for w in [*(r.text or "").lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for row in rows:
        words = [*(row.text or "").lower().split(), None]
        base = sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (row.n_tokens, row.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert abs(row.base_score - base) < 0.02 * len(words)
        assert -10 * len(words) < row.score < 0


def test_model_beats_word_counts_on_held_out_documents(spark, ranks):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    held = docs.where("doc_id % 10 = 3")
    total = attention_lm.score_texts(held, docs.where("doc_id % 10 != 3"), ranks, ["doc_id"]).agg(
        F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert total.base < total.score < 0


def test_model_learns_from_every_text(spark, ranks, monkeypatch):
    monkeypatch.setattr(attention_lm, "FREQUENT_PAIRS", 4)
    subwords = attention_lm.Subwords(ranks)
    rare = ["zebra quartz", "violin jungle", "copper walnut", "galaxy orchid", "pepper tunnel", "magnet velvet"]
    # Made up for the test: over 4 MB of one common text, and a few texts whose words occur nowhere else.
    docs = spark.range(1500).select(F.repeat(F.lit("the same words over and over "), 100).alias("text")).union(
        spark.createDataFrame([(t,) for t in rare], "text string"))
    pairs = attention_lm.count_corpus(docs, ranks).where("pair").checkpoint()
    model, start = attention_lm.fit_model(docs, ranks, subwords, pairs), attention_lm.AttentionModel(subwords.heads)
    for text in rare:
        ids = np.array(subwords.encode(" " + text))
        assert (model.key[ids[:-1]] != start.key[ids[:-1]]).any(axis=1).all()
        # A subword that no pair was counted for calls for all classes alike.
        assert (np.ptp(model.calls[ids[:-1]], axis=1) > 0).all()


def test_attention_gives_a_distribution():
    heads = np.array([True, True, False, False, False])
    model = attention_lm.AttentionModel(heads)
    ids = np.array([4, 0, 2, 1, 0, 3, 1, 2] * 20)
    model.fit(ids, np.zeros(len(ids), np.int64), steps=20)
    for side in (heads, ~heads):
        assert np.allclose(model.gives[side].sum(axis=0), 1, atol=1e-3)
    assert np.allclose(model.calls[:4].sum(axis=1), 1, atol=1e-3)


def test_digest_columns(spark, ranks):
    row = byte_bpe.token_digests(spark.createDataFrame([(1, "hi there")], "doc_id long, text string"), ranks).first()
    assert row.decoded_sha256 == hashlib.sha256(b"hi there").hexdigest() and row.n_tokens == 2
    assert pa.array([row.ids_sha256])[0].as_py() == row.ids_sha256


@pytest.mark.parametrize("stretches", [1000, 1])
def test_first_copies_stay(spark, monkeypatch, stretches):
    monkeypatch.setattr(repeated_text, "GROUP_STRETCHES", stretches)
    shared = prose(7, 90)[:340]
    texts = [prose(20 + i, 30) + " " + shared + " " + prose(40 + i, 30) for i in range(6)] + [None, "", "short", prose(60, 90)]
    rows = repeated_text.cut_repeats(table(spark, texts), ["text"], length=300, keep_first=True).collect()
    kept = [bytes(r.kept).decode() for r in rows]
    assert sum(shared in text for text in kept) == 1
    # Neighbouring letters that happen to agree with those of another copy go too.
    for row, text in zip(rows, kept, strict=True):
        lost = len(row.text or "") - len(text)
        assert lost == 0 or (shared in row.text and 340 <= lost <= 360 and len(row.removed) == 1)


def test_texts_without_repeats_leave_little_behind(spark):
    texts = [prose(100 + i, 3000) for i in range(60)]
    folder = spark.sparkContext._jsc.sc().getCheckpointDir().get().removeprefix("file:")

    def held():
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    before = held()
    rows = repeated_text.cut_repeats(table(spark, texts), ["text"], length=256).collect()
    assert all(bytes(r.kept).decode() == r.text for r in rows)
    assert held() - before < 0.1 * sum(map(len, texts))


def test_a_passage_in_many_texts_gives_no_row_for_each_string():
    shared = prose(8, 90)[:450]
    bodies = [(prose(200 + i, 30)[:100] + shared + prose(300 + i, 30)[:100]).encode() for i in range(20)]
    count = len(bodies)
    batch = pa.RecordBatch.from_pydict({
        "anchor": [5] * count, "part": pa.array([0] * count, pa.int32()), "parts": pa.array([2] * count, pa.int32()),
        "stretch": list(range(count)), "doc": [b"%d" % i for i in range(count)], "start": pa.array([0] * count, pa.int32()),
        "body": pa.array(bodies, pa.binary())})
    assert sum(b.num_rows for b in repeated_text._match(iter([batch]), 400, False)) <= count


def test_few_links_are_written_in_few_files(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    folder = spark.sparkContext._jsc.sc().getCheckpointDir().get().removeprefix("file:")

    def files():
        return sum(name.startswith("part-") for _, _, names in os.walk(folder) for name in names)

    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    own = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        before = files()
        assert {r.component for r in connected_components(links).collect()} == {0}
        assert files() - before < 100
    finally:
        for name, value in own.items():
            spark.conf.set(name, value)


def test_fitting_holds_little_more_than_the_subwords(ranks):
    subwords = attention_lm.Subwords(ranks)
    texts = [prose(i, 3000) for i in range(20)] * 15
    batch = pa.RecordBatch.from_pydict({"text": texts})
    list(attention_lm.subword_blocks(iter([batch.slice(0, 60)]), subwords))
    tracemalloc.start()
    (ids, row), = attention_lm.subword_blocks(iter([batch]), subwords)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    whole = attention_lm.WordStream(batch.column("text"), subwords).subword_stream(subwords.start)
    assert (ids == whole[0]).all() and (row == whole[1]).all()
    assert peak < 25 * sum(map(len, texts))


def test_words_met_before_are_not_spelled_again(ranks, monkeypatch):
    subwords, fresh = attention_lm.Subwords(ranks), attention_lm.Subwords(ranks)
    sizes, encode = [], subwords.encode
    monkeypatch.setattr(subwords, "encode", lambda text: sizes.append(len(text)) or encode(text))
    texts = [pa.array([prose(i, 400), "zebra " + prose(i, 30)]) for i in (1, 2, 1)]
    for column in texts:
        stream = attention_lm.WordStream(column, subwords).subword_stream(subwords.start)
        fresh._forget()
        for one, two in zip(stream, attention_lm.WordStream(column, fresh).subword_stream(subwords.start), strict=True):
            assert (one == two).all()
    assert len(sizes) <= 2


def test_an_encoder_goes_with_its_vocabulary(spark, ranks):
    texts = spark.createDataFrame([(prose(i, 50),) for i in range(20)], "text string").coalesce(1)
    assert byte_bpe.encode(texts, ranks, ["text"]).count() == 20

    def encoders(_):
        gc.collect()
        yield pa.RecordBatch.from_pydict({"n": [sum(isinstance(x, byte_bpe.TextEncoder) for x in gc.get_objects())]})

    assert {r.n for r in texts.mapInArrow(encoders, "n long").collect()} == {0}


def test_slices_of_text_take_little_memory():
    batch = pa.RecordBatch.from_pydict({"_keep": list(range(400)), "_text": [prose(i, 600) for i in range(400)]})
    tracemalloc.start()
    for _ in near_dedup._signatures(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 << 20


def test_shorter_passages_are_counted_but_not_cut(spark, tmp_path):
    # Made up for the test: a passage of about 300 bytes in two documents, and a document of its own.
    passage = "".join(prose(7, 200))[:300]
    texts = [prose(1, 60) + passage, passage + prose(2, 60), prose(3, 60), None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in repeated_text.document_repeats(spark, str(tmp_path)).collect()}
    assert [rows[i].n_removed for i in range(4)] == [0, 0, 0, 0]
    assert 300 <= rows[0].n_passage_bytes < 310 and rows[0].n_passage_bytes == rows[1].n_passage_bytes
    assert rows[2].n_passage_bytes == rows[3].n_passage_bytes == 0


def test_places_that_are_not_asked_for_cost_nothing():
    heads = np.array([True, True, False, False, False])
    model, asked = attention_lm.AttentionModel(heads), []
    ids, row = np.array([4, 0, 2, 1, 0, 3, 1, 2] * 20), np.repeat([0, 1], 80)
    model.fit(ids, row, steps=20)
    attend = model._attend
    every = attend(np.append(ids, [0]), np.append(row, [-1]), np.arange(160).reshape(-1, 16))
    late = attend(np.append(ids, [0]), np.append(row, [-1]), np.arange(160).reshape(-1, 16), 4)
    assert np.allclose(every[3][:, 4:], late[3]) and (every[4][:, 4:] == late[4]).all()
    model._attend = lambda *args: asked.append(attend(*args)[3].size) or attend(*args)
    assert (model.log_chances(ids, row) < 0).sum() == 158
    assert sum(asked) <= 16 + 12 * 13


def test_sums_are_spread_over_tasks(spark, monkeypatch):
    most, collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: most.append(max(collect(rdd.glom().map(len)))) or collect(rdd))
    total = attention_lm.add_up(spark.range(8, numPartitions=4), lambda batches: np.arange(200_000) + sum(b.num_rows for b in batches))
    assert (total == 4 * np.arange(200_000) + 8).all()
    assert most == [1]


def test_short_pieces_are_merged_together(ranks, monkeypatch):
    encoder = byte_bpe.TextEncoder(byte_bpe.BytePairTree(ranks), byte_bpe.SPLIT_PATTERN)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    alone, encode = [], encoder.tree.encode
    monkeypatch.setattr(encoder.tree, "encode", lambda piece: alone.append(piece) or encode(piece))
    texts = [prose(1, 300), "Zqxv jkwpf, bcdfgh\n" + prose(2, 300) + " " + "qz" * 40, "été 日本語  it's"]
    ids, starts = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [library.encode_ordinary(text) for text in texts]
    assert alone == [b" " + b"qz" * 40]
