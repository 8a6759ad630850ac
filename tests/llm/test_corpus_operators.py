"""Corpus operators on small made-up rows, held against plain statements of what they compute."""

import itertools
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from workstar.llm import (
    exact_copies, licenses, line_copies, mixing, near_copies, passages, pieces, quality, toxicity, vector_search,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, key string, at int"


def made_up(n, first=0):
    """Words that occur nowhere else."""
    return " ".join(f"w{first + i}" for i in range(n))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", None, "x", "y", 1) for i, t in texts], SCHEMA)


ODD = [(None, "alone"), (1, None), (2, ""), (3, "same"), (4, "same"), (4, "same"), (5, "long " * 30_000)]


def test_exact_copies_keep_the_largest_id(spark):
    rows = exact_copies.exact_copies(docs(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    same = [r for r in rows if r.keep_id == 4]
    assert [r.group_size for r in same] == [3, 3, 3] and sum(r.kept for r in same) == 1
    assert {r.keep_id for r in rows if r.doc_id in (1, 2)} == {2}
    assert exact_copies.without_exact_copies(docs(spark, ODD)).count() == 4


def test_repeated_lines_stay_in_the_last_document(spark):
    line = "A line that three documents share"
    found = line_copies.drop_repeated_lines(docs(spark, [
        (1, f"{line}\nown"), (2, f"  {line.upper()}\t\n{line}"), (3, f"x\n{line}"), (4, None), (5, "short\nshort")]))
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == {
        1: ("own", 2, 1), 2: ("", 2, 2), 3: (f"x\n{line}", 2, 0), 4: ("", 1, 0), 5: ("short\nshort", 2, 0)}


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-3, 4, 6) for i in range(60)}
    vectors[7] = vectors[8]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "id long, vec array<long>")
    got = vector_search.top_k(rows, rows.filter("id % 7 = 0"), 5, candidate_rows=16, query_rows=4).collect()
    want = {(q, r + 1, i, int(s)) for q in range(0, 60, 7) for r, (s, i) in enumerate(sorted(
        ((vectors[q] @ v, i) for i, v in vectors.items() if i != q), key=lambda x: (-x[0], x[1]))[:5])}
    assert {tuple(r) for r in got} == want


def test_vector_search_sends_no_copies_of_the_queries_through_the_driver(spark):
    rows = spark.range(200).selectExpr("id", "array(id % 7, id % 5 - 2, 0L) AS vec")
    got = vector_search.top_k(rows, rows.filter("id % 20 = 0"), 5, candidate_rows=10, query_rows=5)
    assert got.count() == len(got.collect()) == 50
    assert "BroadcastHashJoin" not in got._jdf.queryExecution().executedPlan().toString()


def test_vector_search_keeps_large_and_rare_components_exact(spark):
    rng = np.random.default_rng(2)
    vectors = np.where(rng.random((80, 9)) < [1, 1, 1, .5, .5, .1, .05, .05, 0], rng.integers(-9, 10, (80, 9)), 0)
    for factor in (1, 123_456_789):
        data = [(i, (v * factor + (v != 0)).tolist()) for i, v in enumerate(vectors)]
        rows = spark.createDataFrame(data, "id long, vec array<long>")
        got = vector_search.top_k(rows, rows.filter("id % 9 = 0"), 5, candidate_rows=20, query_rows=4).collect()
        held = dict(data)
        want = {(q, r + 1, i, s) for q in range(0, 80, 9) for r, (s, i) in enumerate(sorted(
            ((sum(a * b for a, b in zip(held[q], v)), i) for i, v in data if i != q), key=lambda x: (-x[0], x[1]))[:5])}
        assert {tuple(r) for r in got} == want


def test_every_prefix_of_the_schedule_is_within_a_block_of_its_target():
    shares = {"a": 7, "b": 2, "c": 1}
    order = mixing.earliest_deadline_first(shares)
    for n in range(len(order) + 1):
        assert all(abs(order[:n].count(s) - n * w / 10) < 1 for s, w in shares.items())
    blocks = {"a": 1000, "b": 3, "c": 41}
    slots = [first + (j - lo) // len(places) * period + places[(j - lo) % len(places)]
             for _, lo, hi, first, period, places in mixing.schedule(blocks, {"a": 1, "b": 1, "c": 2}, 10)
             for j in range(lo, hi)]
    assert sorted(slots) == list(range(1044))


def test_the_schedule_stays_within_a_block_of_exact_weights():
    weights = {"a": 0.61803, "b": 0.2, "c": 0.18157, "d": 0.0004}
    source = {first + place: s for s, _, _, first, _, places in mixing.schedule(
        {s: int(w * 60_000) + 1 for s, w in weights.items()}, weights) for place in places}
    counts = dict.fromkeys(weights, 0)
    for n in range(1, 50_001):
        counts[source[n - 1]] += 1
        assert all(abs(counts[s] - n * w) < 1 for s, w in weights.items()), n


def test_mixing_places_every_row_once(spark):
    rows = mixing.mixed(docs(spark, ODD), block_chars=10).collect()
    assert len(rows) == len(ODD)
    assert mixing.in_mixing_order(docs(spark, ODD)).count() == len(ODD)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece model")
def test_encoded_documents_keep_their_place_in_the_mixture(spark):
    rows = spark.createDataFrame([(i, made_up(3000, i), "ab"[i % 3 == 0]) for i in range(60)],
                                 "doc_id long, text string, source string")
    mixture = [r.doc_id for r in corpus_pipeline.mix_sources(spark, rows, "").collect()]
    encoded = corpus_pipeline.encode_pieces(spark, rows.repartition(7), "").collect()
    assert [r.doc_id for r in sorted(encoded, key=lambda r: (r.slot, r.row_key))] == mixture


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece model")
def test_pieces_are_stored_before_they_get_their_places(spark):
    rows = spark.createDataFrame([(i, "some words here", "web") for i in range(20)], "doc_id long, text string, source string")
    encoded = corpus_pipeline.encode_pieces(spark, rows, "")
    # the encoder has run with small batches: no Python step is left to run beside the join
    assert "MapInPandas" not in encoded._jdf.queryExecution().toString()
    assert encoded.filter("decodes and n_pieces = size(pieces)").count() == 20


def test_near_copies_equal_brute_force(spark):
    base = made_up(60).split()
    texts = {i: " ".join(base[:i] + ["edit"] * (i % 3) + base[i:]) for i in range(0, 60, 2)}
    texts |= {100: made_up(3), 101: "", 102: made_up(3), 103: made_up(40, 500), 104: made_up(45, 500)}
    sets = {}
    for i, t in texts.items():
        w = t.split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.combinations(texts, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = near_copies.near_copies(docs(spark, texts.items())).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in texts}


def test_a_large_group_of_near_copies_equals_brute_force(spark):
    """Made-up copies of one text with more or fewer edits: many links are just above or below the limit."""
    rng = np.random.default_rng(9)
    base = made_up(100).split()
    texts = {}
    for i in range(400):
        words = base.copy()
        for at in rng.choice(100, rng.integers(0, 9), replace=False):
            words[at] = f"edit{rng.integers(0, 3)}" if i % 2 else f"edit{i}x{at}"
        texts[i] = " ".join(words)
    sets = [{tuple(w[j:j + 5]) for j in range(96)} for w in (t.split() for t in texts.values())]
    near = [[b for b, y in enumerate(sets) if 100 * len(x & y) >= 75 * len(x | y)] for x in sets]
    group = list(range(400))
    for i in range(400):
        if group[i] == i:
            reach = [i]
            for a in reach:
                for b in near[a]:
                    if group[b] == b and b > i:
                        group[b] = i
                        reach.append(b)
    assert 20 < len(set(group)) < 390
    got = near_copies.near_copies(docs(spark, texts.items())).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_shingles_kept_for_counting_take_less_than_three_bytes_each():
    texts = pd.DataFrame({"doc_id": range(200), "text": [made_up(1000, 1000 * i) for i in range(200)]})
    rows = pd.concat(near_copies._survey(16)(iter([texts])))
    assert rows["hashes"].dropna().map(len).sum() < 3 * rows["n_shingles"].sum()


def test_passages_are_found_where_they_repeat(spark):
    shared = made_up(60, 9000)
    got = passages.repeated_passages(docs(spark, [
        (1, f"{made_up(30)} {shared} {made_up(30, 100)}"), (2, f"{shared} {made_up(200, 200)}"),
        (3, made_up(200, 1000)), (4, None), (5, "again " * 300)])).collect()
    assert {(r.doc_id, r.first_word, r.last_word) for r in got} == {(1, 30, 89), (2, 0, 59)}


def shared_words(texts, least=50):
    """(doc_id, place) of every word in a run of ``least`` words that another text has too."""
    holders = {}
    for i, text in texts.items():
        w = text.split()
        for j in range(len(w) - least + 1):
            holders.setdefault(tuple(w[j:j + least]), []).append((i, j))
    return {(i, k) for held in holders.values() if len({i for i, _ in held}) > 1
            for i, j in held for k in range(j, j + least)}


def found_words(spark, texts):
    return {(r.doc_id, k) for r in passages.repeated_passages(docs(spark, texts.items())).collect()
            for k in range(r.first_word, r.last_word + 1)}


def test_passages_are_found_among_longer_continuations_of_others(spark):
    rng = np.random.default_rng(5)
    base = made_up(120).split()
    texts = {}
    for i in range(150):  # made-up texts that hold different cuts of one passage
        first, n = rng.integers(0, 70), rng.integers(30, 60)
        texts[i] = " ".join([made_up(20, 1000 + 100 * i), *base[first:first + n], made_up(20, 1050 + 100 * i)])
    assert found_words(spark, texts) == shared_words(texts)


def test_passages_cover_stretches_of_one_word_and_what_stands_beside_them(spark):
    before, behind = made_up(45, 5000), made_up(45, 6000)
    texts = {i: f"{made_up(9, 100 * i)} {before} {'again ' * n}{behind} {made_up(9, 100 * i + 50)}"
             for i, n in enumerate((400, 130, 57, 20))}
    texts |= {8: "once " * 500, 9: "once " * 50}
    assert found_words(spark, texts) == shared_words(texts)


def test_license_notices(spark):
    got = licenses.license_notices(docs(spark, [
        (1, "Some text. Released under the MIT License."), (2, "under the hood"), (3, None),
        (4, "x Licensed under the Apache License, Version 2.0. y")])).collect()
    assert {(r.doc_id, r.license, r.start_word, r.containment) for r in got} == {(1, "MIT", 2, 1.0), (4, "Apache-2.0", 1, 1.0)}


def test_short_notices_and_file_headers(spark):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
              "Public License as published by the Free Software Foundation, either version 3 of the License, or later.")
    got = licenses.license_notices(docs(spark, [
        (1, "All rights reserved."), (2, "x All rights reserved. Released under the MIT License."), (3, f"/* {header} */"),
        (4, "all rights were reserved"), (5, "x y All rights reserved")])).collect()
    assert {(r.doc_id, r.license, r.start_word) for r in got} == {
        (1, "All rights reserved", 0), (2, "All rights reserved", 1), (2, "MIT", 4), (3, "GPL-3.0 (header)", 0),
        (5, "All rights reserved", 2)}


def test_notices_with_an_edited_end_are_found_at_every_position(spark):
    edited = [f"Released under the MIT {w}." for w in ("Licence", "terms", "conditions", "agreement")] + [
        f"{w} under the MIT License." for w in ("Distributed", "Published", "Available", "Provided")]
    texts = ["word " * n + e for e in edited for n in range(4)]
    got = licenses.license_notices(docs(spark, enumerate(texts))).collect()
    assert {(r.doc_id, r.license) for r in got} == {(i, "MIT") for i in range(len(texts))}


def test_every_notice_is_found_as_itself(spark):
    names = sorted(licenses.NOTICES)
    got = licenses.license_notices(docs(spark, [
        (2 * i + odd, "word " * odd + licenses.NOTICES[n]) for i, n in enumerate(names) for odd in (0, 1)])).collect()
    assert {(r.doc_id, r.license) for r in got} == {(2 * i + odd, n) for i, n in enumerate(names) for odd in (0, 1)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece model")
def test_pieces_equal_the_merging_encoder(spark):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["", " two  spaces ", "\n\ta", "ﬁ é 你好 𝄞", "a" * 50, "x" + " " * 40, "don't stop; http://x.org/a?b=1"]
    rows = pieces.encoded(docs(spark, enumerate(texts)), path)
    want = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert {r.doc_id: r.pieces for r in rows.collect()} == dict(enumerate(want))
    assert {r.doc_id: r.text for r in pieces.decoded(rows, path).collect()} == dict(enumerate(texts))


def test_quality_filter_rejects_junk_and_keeps_prose(spark):
    good = [(i, f"The report number {i} was sent to all of them. They read it on the same day, and replied.") for i in range(80)]
    junk = [(100 + i, f"Buy*** now### {i}$$$ best%%% deal&&& click*** here### free$$$ win%%% more&&&") for i in range(20)]
    got = quality.judged(docs(spark, good + junk + [(200, None), (201, "Yes.")])).collect()
    assert {r.doc_id for r in got if not r.keep} == {i for i, _ in junk}


def test_toxicity_on_held_out_documents(spark):
    rng = np.random.default_rng(3)
    words = [f"word{i}" for i in range(300)]
    texts = [(i, " ".join(rng.choice(words, 20)) + (" awful fool" if i % 4 == 0 else "")) for i in range(1200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts], "doc_id long, toxic int")
    got = toxicity.toxicity(docs(spark, [*texts, (5000, None)]), labels).collect()
    tested = [r for r in got if r.held_out and r.doc_id < 5000]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in tested]) > 0.97
    assert len(got) == 1201


def test_empty_tables_give_no_rows(spark):
    none = docs(spark, [])
    for job in (exact_copies.exact_copies, line_copies.drop_repeated_lines, mixing.mixed, near_copies.near_copies,
                passages.repeated_passages, licenses.license_notices, quality.judged):
        assert job(none).count() == 0, job.__name__


def test_calibrated_scores_match_the_share_of_positive_labels():
    rng = np.random.default_rng(4)
    odds = rng.normal(0, 3, 40_000)
    labels = (rng.random(len(odds)) < 1 / (1 + np.exp(-odds))).astype(float)
    slope, offset = toxicity.calibration((odds - 1) / 2, labels)
    assert abs(slope - 2) < 0.1 and abs(offset - 1) < 0.1
    assert toxicity.calibration(np.zeros(0), np.zeros(0)) == (1, 0)
    slope, offset = toxicity.calibration(np.array([-5.0, 5.0] * 50), np.array([0.0, 1.0] * 50))
    assert 0 < slope < 10 and abs(offset) < 0.1


def test_toxicity_without_documents_or_labels_and_with_clashing_columns(spark):
    rows = docs(spark, [(1, "some words"), (2, None), (2, None)])
    labels = spark.createDataFrame([(3, 1), (5, None)], "doc_id long, toxic int")
    assert toxicity.toxicity(rows.limit(0), labels).count() == 0
    more = rows.withColumn("label", F.lit("x")).withColumn("toxic", F.lit(1)).withColumn("feature", F.lit(2))
    got = toxicity.toxicity(more, labels.limit(0)).collect()
    assert [(r.doc_id, r.score, r.predicted) for r in sorted(got)] == [(1, 0.5, 0), (2, 0.5, 0), (2, 0.5, 0)]


@pytest.mark.parametrize("weight", [0, -1.0, float("nan"), float("inf")])
def test_mixture_refuses_weights_that_are_not_positive(spark, weight):
    with pytest.raises(ValueError, match="positive"):
        mixing.mixed(docs(spark, [(1, "a text")]), {"web": 1.0, "books": weight})


def test_each_copy_of_a_text_gives_one_span_for_a_batch():
    rng = np.random.default_rng(4)
    text = " ".join(f"w{n}" for n in rng.integers(0, 1000, 400))  # made-up words
    copies = pd.DataFrame({"doc_id": range(30), "text": text})
    suffixes = pd.concat(passages._suffixes(50)([copies])).sort_values(["key", "after", "doc_id", "at"], ignore_index=True)
    rows = pd.concat(passages._neighbours(50, True)([suffixes]))
    spans = rows[rows["key"].isna() & rows["window"].isna()]
    assert sorted(spans["doc_id"]) == list(range(30))
    assert set(zip(spans["first"], spans["last"])) == {(0, 400)}
    assert set(spans.loc[spans["doc_id"] > 0, "other_id"]) == {0}
