"""The text operators against brute-force versions, on small documents with odd rows and on empty tables."""

from __future__ import annotations

import hashlib
import os
import re
import textwrap
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm import fingerprints, frames, language, licenses, near_duplicates, packing, piece_codec, quality_classifier, quality_rules
from skyledger.llm import  sharding
from skyledger.llm.components import connected_components
from tests.llm.samples import changed, no_documents, odd_documents, prose

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def docs(spark):
    return odd_documents(spark).cache()


@pytest.fixture(scope="module")
def none(spark):
    return no_documents(spark)


def shingles(text):
    words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def brute_groups(rows, percent=75):
    sets = {r.doc_id: shingles(r.text) for r in rows if r.doc_id is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_match_brute_force(docs, none):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    expected = brute_groups(docs.collect())
    assert {r[0]: tuple(r[1:]) for r in rows if r.doc_id is not None} == expected
    assert expected[20][1] == 0 and expected[21][1] == 1 and expected[27][1] == 26
    assert all(r.kept and r.component_id is None for r in rows if r.doc_id is None)
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_near_duplicates_of_a_large_group(spark):
    # Loose copies: most pairs lie near the threshold, so links beyond the first hub matter.
    base = prose(7, 150)
    rows = [(k, changed(base, 17 + k % 23) + f" tail{k % 3}") for k in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(frame).collect()}
    assert found == brute_groups(frame.collect())


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 60), (60, 50), (70, 70), (None, 3)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {**{k: 1 for k in range(1, 41)}, 50: 50, 60: 50}


def test_fingerprints_follow_the_texts(docs, none):
    source = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(source).collect()}
    texts = {r.doc_id: r.text or "" for r in source.collect()}
    order = sorted(texts, reverse=True)
    for k, i in enumerate(order):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[order[(k + 1) % len(order)]][:half]
        assert rows[i].n_chars == len(texts[i])
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[0].fingerprint == rows[20].fingerprint != rows[1].fingerprint
    # The next text is short, so the edited copy is little more than the first half.
    assert abs(rows[28].near_edited - 1 / 2) < 0.05 and rows[28].near_next < 0.01
    assert fingerprints.compare_with_edits(docs).count() == docs.count()
    assert fingerprints.compare_with_edits(none).count() == 0


def test_containment_of_very_unequal_texts(spark):
    long = prose(5, 20_000)
    row = spark.createDataFrame([(long[:20_000], long)], "a string, b string")
    share = fingerprints.containment(fingerprints.fingerprint(row.a), fingerprints.fingerprint(row.b))
    assert row.select(share).first()[0] > 0.98


def repeated(text):
    words = WORDS.findall(text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    counts = Counter(windows)
    return len({k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)})


def test_quality_rules_count_exactly(spark, docs, none):
    # Repeated phrases and junk are made up for the test.
    more = spark.createDataFrame([(100, "a b c a b c a b\nx"), (101, "a a a a"), (102, "a b c"), (103, "x y\nx y\n\n\nx y"), (104, "w1 | w2 | " * 40)], "doc_id long, text string")
    rows = quality_rules.judge_documents(docs.select("doc_id", "text").union(more)).collect()
    texts = {r.doc_id: r.text or "" for r in [*docs.collect(), *more.collect()] if r.doc_id is not None}
    for r in rows:
        if r.doc_id is None:
            continue
        text = texts[r.doc_id]
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        words = WORDS.findall(text)
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated(text))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    kept = {r.doc_id for r in rows if r.kept}
    assert set(range(8)) <= kept and not kept & {23, 24, 25, 100, 104}
    assert quality_rules.judge_documents(none).count() == 0


def test_shards_are_even_gapless_and_keep_equal_texts_together(docs, none):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: r.shard for r in rows}[0] == {r.doc_id: r.shard for r in rows}[20]
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.text_crc32 == 0 and r.size == 1 for r in rows if r.doc_id in (23, 24))
    assert sharding.shard_documents(none).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=12), st.integers(1, 5))
def test_cuts_reach_the_smallest_capacity(sizes, shards):
    cuts = [0, *sharding.contiguous_cuts(sizes, shards), len(sizes)]
    assert cuts == sorted(cuts) and len(cuts) == shards + 1

    def best(start, left):
        if left == 1:
            return sum(sizes[start:])
        return min(max(sum(sizes[start:end]), best(end, left - 1)) for end in range(start, len(sizes) + 1))

    assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)) == best(0, shards)


def test_packing_holds_every_id_once(docs, none):
    path = os.path.join(TOKENIZERS, packing.TOKENIZER_FILE)
    source = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.pack_pieces(packing.token_pieces(source, path), source.count()).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc in source.collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [packing.END_ID]
        mine = sorted((r.start, r.ids) for r in rows if r.doc_id == doc.doc_id)
        assert np.frombuffer(b"".join(x for _, x in mine), "<u4").tolist() == ids
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.CAPACITY
    assert packing.pack_pieces(packing.token_pieces(docs, path), docs.count()).count() >= docs.count()
    assert packing.pack_pieces(packing.token_pieces(none, path), 0).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 10), max_size=30))
def test_first_fit_decreasing_takes_the_first_sequence_with_room(lengths):
    lengths.sort(reverse=True)
    places, _ = packing.first_fit_decreasing(lengths, 10)
    free = [10] * len(lengths)
    for length, place in zip(lengths, places, strict=True):
        assert place == next(k for k, room in enumerate(free) if room >= length)
        free[place] -= length


def test_languages_on_held_out_documents(spark, sf001, docs, none):
    rows = language.document_languages(spark, sf001).where("held_out")
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    right = [r.lang == r.lang_pred for r in rows.join(truth, "doc_id").collect()]
    assert len(right) > 100 and sum(right) / len(right) > 0.97
    model = language.train_language_model(truth.join(spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text"), "doc_id"))
    found = {r.doc_id: r for r in language.predict_languages(docs, model).collect() if r.doc_id is not None}
    assert found[24].lang_pred == found[23].lang_pred == found[25].lang_pred == language.UNKNOWN
    assert found[0].lang_pred in model.languages and 0 <= found[0].score <= 1
    assert language.predict_languages(none, language.train_language_model(none)).count() == 0


def test_quality_classifier_on_held_back_labels(spark, sf001, docs, none):
    stored = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    model = quality_classifier.train_quality_model(stored, labels.where("doc_id % 2 = 0"))
    rest = quality_classifier.score_quality(stored, model).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert sum(r.kept == (r.quality == 1) for r in rest) / len(rest) > 0.95
    found = {r.doc_id: r for r in quality_classifier.score_quality(docs, model).collect()}
    assert not found[23].kept and not found[24].kept and found[23].score == 0
    assert quality_classifier.train_quality_model(none, labels) is None
    assert quality_classifier.score_quality(none, model).count() == 0
    assert all(r.kept for r in quality_classifier.score_quality(docs, None).collect())


def test_fitting_takes_little_memory_beside_the_rows():
    x = np.random.default_rng(1).random((20_000, 100), np.float32)
    tracemalloc.start()
    try:
        weights = quality_classifier.fit_logistic(x, (x[:, 0] > 0.5).astype(np.float64), steps=3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert weights[0] == max(weights)
    assert peak < x.nbytes


def test_models_are_made_in_little_memory():
    # Words are made up for the test.
    words = {"".join(chr(97 + k // 26**n % 26) for n in range(4)): np.ones(4) for k in range(0, 400_000, 20)}
    rows = pa.chunked_array([pa.array(list(np.ones((500, 200), np.float32)), pa.list_(pa.float32()))] * 2)
    tracemalloc.start()
    try:
        model = language.LanguageModel(["de", "en", "es", "fr"], words)
        kept = tracemalloc.get_traced_memory()[0]
        tracemalloc.reset_peak()
        table = quality_classifier.feature_table(rows)
        peak = tracemalloc.get_traced_memory()[1] - kept
    finally:
        tracemalloc.stop()
    assert kept < 135 * (len(model.known) + len(model.runs))
    assert table.shape == (1000, 200) and table.dtype == np.float32 and table.all()
    assert peak < 2 * table.nbytes


def test_a_worker_keeps_one_value_until_its_memory_is_wanted():
    packing.encode(b"a few words", os.path.join(TOKENIZERS, packing.TOKENIZER_FILE))
    assert len(frames._KEPT) == 1
    assert frames.kept_by_worker(len, "four") == 4
    assert list(frames._KEPT) == [(len, "four")]
    list(language._predictions(iter([pa.array(["a few words"])]), language.LanguageModel([], {})))
    assert not frames._KEPT


def test_each_view_learns_from_every_document_that_the_other_is_sure_of(spark, sf001):
    stored = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("text is not null").coalesce(1)
    labels = {r.doc_id: float(r.quality) for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect() if r.quality is not None}
    rows = stored.collect()
    text = np.array([quality_classifier.text_features(r.text.encode()) for r in rows])
    metadata = np.array([quality_classifier.metadata_features(r.source, r.lang, r.n_chars) for r in rows])
    known = np.array([r.doc_id in labels for r in rows])
    y = np.array([labels[r.doc_id] for r in rows if r.doc_id in labels])
    views = [quality_classifier.fit_logistic(x[known], y) for x in (text, metadata)]
    found = quality_classifier.exchange_labels(quality_classifier._inputs(stored), views, [text[known], metadata[known]], y)

    usual = np.log(y.mean() / (1 - y.mean()))
    for view, (own, other) in enumerate(((text, metadata), (metadata, text))):
        odds = quality_classifier.logit(views[1 - view], other)
        good, bad = odds >= np.log(19) + max(usual, 0), odds <= min(usual, 0) - np.log(19)
        x, labelled = np.vstack([own[known], own[good | bad]]), np.concatenate([y, good[good | bad].astype(float)])
        wanted = quality_classifier.fit_logistic(x, labelled, start=views[view], steps=3) if (good | bad).any() else views[view]
        assert np.allclose(found[view], wanted, atol=1e-3)
    assert not np.allclose(found[1], views[1], atol=1e-3)


def test_each_language_keeps_its_most_frequent_words(spark, monkeypatch):
    # Words are made up for the test.
    monkeypatch.setattr(language, "WORDS_PER_LANGUAGE", 2)
    rows = [(k, "ab ab cd cd ef", "xx") for k in range(50)] + [(99, "gh gh ij kl", "yy")]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert set(model.known) == {"ab", "cd", "gh", "ij"}


def test_a_copied_page_with_blank_lines_goes_from_the_corpus(spark):
    page = prose(80, 60)
    rows = [(1, page, 0), (2, page.replace("\n", "\n\n"), 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert [r.doc_id for r in corpus_pipeline.drop_repeated_paragraphs(spark, frame, "").collect()] == [1]


def test_each_text_is_cut_once(spark, capsys):
    frame = spark.createDataFrame([(1, "a few words", "en", "web", 11)], "doc_id long, text string, lang string, source string, n_chars long")
    corpus_pipeline.drop_repeated_paragraphs(spark, frame, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_long_batches_are_tokenized_in_parts():
    batch = pa.RecordBatch.from_arrays([pa.array(range(1200)), pa.array([b"a few words"] * 1200)], ["doc_id", "text"])
    pieces = list(packing._pieces([batch], os.path.join(TOKENIZERS, packing.TOKENIZER_FILE), packing.CAPACITY, packing.END_ID))
    assert [k for part in pieces for k in part.column(0).to_pylist()] == list(range(1200))
    assert max(part.num_rows for part in pieces) <= 500


def test_long_batches_are_encoded_in_parts():
    batch = pa.RecordBatch.from_arrays([pa.array(range(1200)), pa.array(["a few words"] * 1200)], ["doc_id", "text"])
    model = os.path.join(TOKENIZERS, piece_codec.MODEL_FILE)
    encoded = list(piece_codec._encoded([batch], model))
    whole = pa.Table.from_batches(encoded).combine_chunks().to_batches()
    for parts in (encoded, list(piece_codec._decoded(whole, model))):
        assert [k for part in parts for k in part.column(0).to_pylist()] == list(range(1200))
        assert max(part.num_rows for part in parts) <= 500


def test_decoding_takes_little_memory_for_an_id():
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["a few words " * 50_000])], ["doc_id", "text"])
    model = os.path.join(TOKENIZERS, piece_codec.MODEL_FILE)
    encoded = list(piece_codec._encoded([batch], model))
    tracemalloc.start()
    try:
        decoded = list(piece_codec._decoded(encoded, model))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert decoded[0].column(2).equals(batch.column(1))
    assert peak < 20 * len(encoded[0].column(1).values)


def test_piece_codec_equals_the_library(docs, none):
    path = os.path.join(TOKENIZERS, piece_codec.MODEL_FILE)
    library = SentencePieceProcessor(model_file=path)
    rows = piece_codec.decode_documents(piece_codec.encode_documents(docs, path), path).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        if r.doc_id is not None:
            assert r.text == texts[r.doc_id]
            assert r.ids == (None if r.text is None else library.encode(r.text))
    assert piece_codec.encode_documents(none, path).count() == 0


def test_piece_codec_encodes_a_frequent_word_once(monkeypatch):
    monkeypatch.setattr(piece_codec, "CACHED_WORDS", 8)
    path = os.path.join(TOKENIZERS, piece_codec.MODEL_FILE)
    codec, encoded = piece_codec.PieceCodec(path), []
    best_path = codec._best_path
    codec._best_path = lambda text: encoded.append(text) or best_path(text)
    text = " ".join(f"often, rare{k} often. often" for k in range(50))
    assert codec.encode(text).tolist() == SentencePieceProcessor(model_file=path).encode(text)
    assert sum("often" in x for x in encoded) == 1
    assert len(codec.words) + len(codec.words.older) <= 8


@pytest.mark.parametrize("text", [" a", "a ", "a  b", "\n", "a \n\n  b", "a▁ b", " .", "a\n.", "▁\n▁"])
def test_piece_codec_on_spaces_and_line_ends(text):
    path = os.path.join(TOKENIZERS, piece_codec.MODEL_FILE)
    assert piece_codec._codec(path).encode(text).tolist() == SentencePieceProcessor(model_file=path).encode(text)


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(codec="utf-8", exclude_characters="▁\0"), max_size=40) | st.text("ab eInth.,\n 12", max_size=60))
def test_piece_codec_on_any_text(text):
    path = os.path.join(TOKENIZERS, piece_codec.MODEL_FILE)
    codec = piece_codec._codec(path)
    ids = codec.encode(text).tolist()
    assert ids == SentencePieceProcessor(model_file=path).encode(text)
    assert codec.decode(ids) == text


def test_license_lines_match_the_best_template(spark, docs, none):
    def pairs(text):
        words = re.sub(r"[^\w]+|_", " ", text.lower()).split()
        return set(zip(words, words[1:], strict=False))

    lines = ["Released under the MIT License.", "licensed under the apache license version 2.0", "Licensed under nothing at all.", "MIT", "",
             "This work is licensed under the GNU General Public License, version 3."]
    frame = spark.createDataFrame([(1, "\n".join(lines)), (None, lines[0]), (2, None)], "doc_id long, text string")
    expected = set()
    for k, line in enumerate(lines):
        scores = [(2 * len(pairs(line) & pairs(t)) / max(len(pairs(line)) + len(pairs(t)), 1), name) for name, t in licenses.NOTICES.items()]
        score, name = max(scores, key=lambda x: x[0])
        if score >= 0.75:
            expected.add((1, k, name, round(score, 9)))
    found = {(r.doc_id, r.line, r.license, round(r.score, 9)) for r in licenses.scan_licenses(frame).collect()}
    assert found == expected and len(found) == 3
    assert licenses.scan_licenses(docs).count() == 0
    assert licenses.scan_licenses(none).count() == 0


def test_license_notices_inside_and_over_lines(spark):
    grants = [*licenses.NOTICES.items(), *licenses.GRANTS]
    wrap = lambda text: "\n".join(" * " + line for line in textwrap.wrap(text, 70))
    texts = [f"{prose(k, 40)}\n/*\n{wrap(text)}\n */\n{prose(k + 100, 40)}" for k, (_, text) in enumerate(grants)]
    texts += ["This project is released under the MIT License.", "Code: released under the MIT License. Texts: licensed under CC BY 4.0."]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.line, r.license, r.score) for r in licenses.scan_licenses(frame).collect())
    n = len(grants)
    assert found == [*((k, 5, name, 1.0) for k, (name, _) in enumerate(grants)), (n, 0, "MIT", 1.0), (n + 1, 0, "CC-BY-4.0", 1.0), (n + 1, 0, "MIT", 1.0)]


def test_neighbouring_licenses_are_told_apart(spark):
    gnu = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    head = "Copyright (C) {} Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."
    bsd = dict(licenses.GRANTS)["BSD-4-Clause"].replace("the organization", "the University and its friends")
    texts = {
        gnu: {"LGPL-2.1"},
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 " + head.format("1991, 1999"): {"LGPL-2.1"},
        "GNU GENERAL PUBLIC LICENSE Version 1, February 1989 " + head.format("1989"): {"GPL-1.0"},
        bsd: {"BSD-4-Clause"},
        "Licensed under the Apache License, Version 1.1.": {"Apache-1.1"},
        "Licensed under CC BY 3.0.": {"CC-BY-3.0"},
        # Versions without a template name no license.
        "Licensed under CC BY 2.5.": set(),
        "Licensed under the Apache License, Version 1.0.": set(),
        "This work is licensed under the GNU General Public License, version 4.": set(),
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.scan_licenses(frame).collect()
    assert {k: {r.license for r in found if r.doc_id == k} for k in range(len(texts))} == dict(enumerate(texts.values()))


def test_checksums_are_unsigned(spark):
    frame = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert sharding.shard_documents(frame).first().text_crc32 == zlib.crc32(b"a")


def test_first_pipeline_stages_judge_row_by_row(spark, sf001):
    stored = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    more = spark.createDataFrame([(-1, None), (-2, ""), (-3, "123 456"), (None, prose(1, 80))], "doc_id long, text string")
    rows = stored.unionByName(more, allowMissingColumns=True).withColumn("score", F.lit(1))
    known = corpus_pipeline.keep_known_languages(spark, rows, sf001)
    good = corpus_pipeline.keep_good_quality(spark, rows, sf001)
    for kept in (known, good):
        assert kept.columns == rows.columns
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert not ids & {-1, -2} and len(ids) > 0.8 * stored.count()
    assert known.where("doc_id is null").count() == 1 and known.where("doc_id = -3").count() == 0
    assert corpus_pipeline.keep_known_languages(spark, rows.limit(0), sf001).count() == 0
    assert corpus_pipeline.keep_good_quality(spark, rows.limit(0), sf001).count() == 0
