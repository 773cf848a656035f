"""Encoding, languages, toxicity, licenses, mixing, shards and neighbours."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import bpe, language, licenses, mixing, neighbours, queries, sharding, toxicity
from tessera.session import work_path


@pytest.fixture(scope="module")
def tokenizers():
    spec = bpe.tokenizer_file()
    return bpe.WordTokenizer(spec), Tokenizer.from_str(spec)


def _agree(tokenizers, texts):
    own, library = tokenizers
    for ids, text in zip(own.encode(texts), texts):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:200]
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=60) | st.text("abcdeinrst'1 éΣ", max_size=200), max_size=4))
def test_any_text_encodes_like_the_library(tokenizers, texts):
    _agree(tokenizers, texts)


def test_documents_encode_like_the_library(tokenizers, any_documents):
    _agree(tokenizers, [r.text or "" for r in any_documents.select("text").collect()])
    found = bpe.encode_documents(any_documents, bpe.tokenizer_file()).collect()
    texts = defaultdict(set)
    for r in any_documents.collect():
        texts[r.doc_id].add(tokenizers[0].encode([r.text or ""])[0])
    assert len(found) == any_documents.count()
    assert all(bytes(r.ids) in texts[r.doc_id] for r in found)


def test_held_out_languages_are_told_apart(spark, tables, documents):
    found = {r.doc_id: r for r in queries.document_languages(spark, tables).collect()}
    langs = {r.doc_id: r.lang for r in documents.collect()}
    held = [i for i, r in found.items() if r.held_out]
    assert len(found) == len(langs) and 0.15 < len(held) / len(langs) < 0.35
    assert np.mean([found[i].lang_pred == langs[i] for i in held]) > 0.97
    assert np.mean([found[i].rejected for i in held]) < 0.01
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_texts_have_a_language_or_none(spark, documents, odd_documents, no_documents):
    model = language.fit_languages(documents)
    found = language.predict_languages(odd_documents, model, keep=["doc_id", "lang", "score"]).collect()
    assert [r.lang_pred for r in found[:3]] == ["und"] * 3
    assert all(r.lang_pred in model.languages for r in found[3:])
    assert language.predict_languages(no_documents, model).count() == 0
    nothing = language.fit_languages(no_documents)
    assert {r.lang_pred for r in language.predict_languages(odd_documents, nothing).collect()} == {"und"}


def test_signs_that_are_no_letters_have_no_language(spark, documents):
    model = language.fit_languages(documents)
    signs = spark.createDataFrame([(i, t) for i, t in enumerate(["²", "½ ①", "12 %", "_"])], "doc_id long, text string")
    assert {r.lang_pred for r in language.predict_languages(signs, model).collect()} == {"und"}


def test_other_alphabets_are_rejected(spark, documents):
    # made-up text in a script that no labelled document uses
    foreign = spark.createDataFrame([(1, "мы говорим на другом языке и пишем длинный текст " * 8)], "doc_id long, text string")
    assert language.predict_languages(foreign, language.fit_languages(documents)).first().rejected


def test_languages_that_were_not_learned_are_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("lang IS NOT NULL AND text IS NOT NULL")
    for left_out in ("de", "en"):
        model = language.fit_languages(docs.where(F.col("lang") != left_out))
        found = language.predict_languages(docs, model, keep=["lang"])
        shares = {r[0]: r[1] for r in found.groupBy(F.col("lang") == left_out).agg(F.avg(F.col("rejected").cast("int"))).collect()}
        assert shares[True] > 0.9 and shares[False] < 0.003


def test_shared_weights_order_three_grades():
    rng = np.random.default_rng(1)
    texts = [sorted(set(rng.integers(0, 30, rng.integers(0, 6)).tolist())) for _ in range(3000)]
    grades = np.array([min(2, sum(t < 5 for t in text)) for text in texts])
    weights, thresholds = toxicity.fit_ordinal(texts, grades, 30)
    assert thresholds[0] < thresholds[1]
    assert weights[:5].min() > 2 > np.abs(weights[5:]).max()
    model = toxicity.ToxicityModel({str(i): w for i, w in enumerate(weights)}, thresholds)
    predicted = [(model.above(set(map(str, t))) >= 0.5).sum() for t in texts]
    assert np.mean(predicted == grades) > 0.97


def test_toxic_documents_are_found(spark, data_root, odd_documents, no_documents):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 4 != 0"))
    tests = docs.join(labels.where("doc_id % 4 = 0").select("doc_id", "toxic"), "doc_id").withColumnRenamed("toxic", "truth")
    found = toxicity.grade_toxicity(tests, model, keep=["truth"]).collect()
    hits = Counter((r.truth, r.toxic) for r in found)
    assert hits[1, True] / (hits[1, True] + hits[1, False]) > 0.85
    assert hits[0, True] / (hits[0, True] + hits[0, False]) < 0.01
    assert toxicity.grade_toxicity(odd_documents, model).where("toxic").count() == 0
    clashing = docs.withColumns({"toxic": F.lit("x"), "labelled": F.lit("y"), "terms": F.lit("z")})
    assert toxicity.fit_toxicity(clashing, labels.where("doc_id % 4 != 0")).weights == model.weights
    nothing = toxicity.fit_toxicity(no_documents, labels.limit(0))
    assert toxicity.grade_toxicity(odd_documents, nothing).count() == odd_documents.count()


def _phrases(text: str):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    places = [
        (i, label)
        for phrase, label in licenses.PHRASES.items()
        for own in [phrase.split()]
        for i in range(len(words))
        if words[i : i + len(own)] == own
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({x for _, x in places})


def _notices(text: str) -> set[tuple]:
    found = {}
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    step = max(map(licenses.passage_words, licenses.NOTICES))
    for i in range(max(1, (len(words) - 1) // step)):
        block = words[i * step : (i + 2) * step]
        for notice in licenses.NOTICES:
            own, length = set(notice.text.split()), licenses.passage_words(notice)
            if len(own & set(block)) / len(own) < 0.8:
                continue
            for at in range(len(block)):
                part = block[at : at + length]
                told = any(f" {phrase} " in f" {' '.join(part)} " for phrase in notice.telling)
                share = len(own & set(part)) / len(own)
                if told and share >= 0.8:
                    found[i, notice.label] = max(share, found.get((i, notice.label), 0))
    return {(*key, round(share, 9)) for key, share in found.items()}


def test_license_marks_match_reading_every_word(any_documents):
    texts = {r.doc_id: r.text or "" for r in any_documents.collect()}
    for r in licenses.scan_licenses(any_documents).collect():
        n_words, n_base, first, last, labels = _phrases(texts[r.doc_id])
        assert (r.n_words, r.n_base, r.first_word, r.last_word, sorted(r.base_labels)) == (n_words, n_base, first, last, labels)
        notices = _notices(texts[r.doc_id])
        assert set(r.labels) == {*labels, *(x[1] for x in notices)}
        assert math.isclose(r.score, 1.0 if n_base else max((x[2] for x in notices), default=0.0), abs_tol=1e-6)
    found = defaultdict(set)
    for r in licenses.find_notices(any_documents).collect():
        found[r.doc_id].add((r.block, r.label, round(r.score, 9)))
    assert found == {i: n for i, t in texts.items() if (n := _notices(t))}


def test_words_are_counted_at_the_ends_of_character_ranges(spark):
    """Characters next to letters and digits, the first and last beyond ASCII, and texts without words."""
    texts = ["/09:@AZ[`az{", "\x7f\x80\x7f\U0010ffff \ud7ff-\ue000", "\x00a\x00", "\u212a cc\x7fby\x80 CC\x7fBY", " \n", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_phrases(docs)
    assert [(r.n_words, r.n_base) for r in found.orderBy("doc_id").collect()] == [(3, 0), (4, 0), (1, 0), (5, 1), (0, 0), (0, 0), (0, 0)]
    assert "[^" not in found._jdf.queryExecution().optimizedPlan().toString()  # slow to match over whole texts


# Standard license headers as they stand in source files, after enough made-up words to fill several blocks.
WRAPPED = {
    "bsd-text": """
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:""",
    "mpl-2.0": """
# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}


def test_wrapped_license_headers_are_found(spark):
    rows = [(n, label, "other " * n + text + " other" * 50) for label, text in WRAPPED.items() for n in range(0, 300, 7)]
    docs = spark.createDataFrame(rows, "n long, label string, text string").withColumn("doc_id", F.concat_ws(" ", "label", "n"))
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert found == {f"{label} {n}": [label] for n, label, _ in rows}


GNU_HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {} Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Released under the Apache License", set()),
        ("Released under the MIT License", {"mit"}),
        ("Licensed under the Apache License, Version 2.0", {"apache-2.0"}),
        ("Licensed under CC BY 4.0", {"cc-by-4.0"}),
        ("Licensed under CC BY-NC 4.0", {"cc-by-nc-4.0"}),
        ("Licensed under CC BY-NC-SA 4.0", {"cc-by-nc-sa-4.0"}),
        ("Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License", {"cc-by-sa-3.0"}),
        ("This work is licensed under the GNU General Public License, version 2", {"gpl-2.0"}),
        ("This work is licensed under the GNU General Public License, version 3", {"gpl-3.0"}),
        (GNU_HEADER.format("General", 2), {"gpl-2.0"}),
        (GNU_HEADER.format("General", 3), {"gpl-3.0"}),
        (GNU_HEADER.format("Lesser General", 2.1), {"lgpl-2.1"}),
        (GNU_HEADER.format("Affero General", 3), {"agpl-3.0"}),
    ],
)
def test_licenses_are_told_apart(spark, text, labels):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert {r.label for r in licenses.find_notices(docs).collect()} == labels


def _share_out(sizes, weights, most):
    """Targets in plain Python: full sources are set aside until none is above its limit."""
    targets, free, left = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n], float(sum(sizes))
    while free:
        unit = left / sum(weights[i % len(weights)] for i in free)
        full = [i for i in free if unit * weights[i % len(weights)] > most * sizes[i]]
        for i in full or free:
            targets[i] = most * sizes[i] if full else unit * weights[i % len(weights)]
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in full] if full else []
    return targets


@pytest.mark.parametrize("sizes", [[100, 100, 100], [10, 100, 190], [0, 4], [0], [], [7 * i % 40 for i in range(90)]])
def test_targets_share_out_what_is_cut_off(spark, sizes):
    names = [f"s{i:03}" for i in range(1, len(sizes))] + [None] * bool(sizes)
    table = spark.createDataFrame(list(zip(names, sizes)), "source string, n long")
    found = sorted(mixing.share_out(table, [5, 2, 1], 3).collect(), key=lambda r: r.place)
    assert [(r.name, r.place, r.source_size) for r in found] == [(s, i, n) for i, (s, n) in enumerate(zip(names, sizes))]
    assert np.allclose([r.target for r in found], _share_out(sizes, [5, 2, 1], 3))


def test_sources_reach_their_targets(any_documents):
    plan = mixing.plan_mix(any_documents)
    rows = sorted(map(tuple, plan.collect()))
    assert rows == sorted(map(tuple, mixing.plan_mix(any_documents.repartition(5)).collect()))
    texts = {r.doc_id: r for r in any_documents.collect()}
    assert len(rows) == any_documents.count()
    taken, sizes, targets = Counter(), Counter(), {}
    for doc_id, size, source_size, target, copies in rows:
        assert size == len((texts[doc_id].text or "").encode().split())
        assert 0 <= copies <= 3
        source = texts[doc_id].source
        taken[source] += copies * size
        sizes[source] += size
        targets[source] = (source_size, target)
    assert all(sizes[s] == n for s, (n, _) in targets.items())
    if len(rows) > 100:
        assert all(abs(taken[s] - t) <= 0.05 * t for s, (_, t) in targets.items())
        assert math.isclose(sum(t for _, t in targets.values()), sum(sizes.values()))


def test_samples_are_the_best_ranked_and_favour_long_documents(spark):
    """Made-up documents of one source that gives half of its words to the other."""
    words = [1 + i % 40 for i in range(3000)]
    rows = [(i, "w " * n, "b") for i, n in enumerate(words)] + [(-1, "w " * 9 * sum(words), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = {r.doc_id: r for r in mixing.plan_mix(docs, weights=[19, 1]).collect() if r.doc_id >= 0}
    inclusion = plan[0].target / plan[0].source_size
    assert 0.4 < inclusion < 0.6
    hashes = docs.select("doc_id", F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(2**52)).alias("draw")).collect()
    draw = {r.doc_id: (r.draw + 0.5) / 2**52 for r in hashes}
    rank = lambda i: draw[i] / (1 - draw[i]) / (inclusion / (1 - inclusion) * math.sqrt(2 * words[i]))
    want, total = set(), 0
    for i in sorted(plan, key=rank):
        if total + words[i] > plan[0].target:
            break
        want.add(i)
        total += words[i]
    taken = {i for i, r in plan.items() if r.copies}
    assert want <= taken and len(taken - want) <= 1
    share = lambda keep: np.mean([i in taken for i in plan if keep(words[i])])
    assert share(lambda n: n > 30) > 1.3 * share(lambda n: n <= 10)


def test_texts_are_not_moved_to_mix_them(documents):
    mixed = mixing.mix(documents)
    mixed.collect()
    assert "Exchange hashpartitioning" not in mixed._jdf.queryExecution().executedPlan().toString()


def test_the_mix_repeats_rows(documents):
    copies = {r.doc_id: r.copies for r in mixing.plan_mix(documents).collect()}
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in copies.items() if n})


def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    before, after = (sharding.fill_slots(x, 10_007) for x in (names, names[:-1]))
    sizes = Counter(before).values()
    assert len(sizes) == 20 and max(sizes) - min(sizes) <= 1
    moved = np.mean([a != b for a, b in zip(before, after) if a != 19])
    assert moved < 0.1
    for bad in (([], 7), (["a", "a"], 7), (["a"], 8)):
        with pytest.raises(ValueError):
            sharding.fill_slots(*bad)


def test_every_document_has_one_shard(spark, any_documents, scratch):
    names = ["a", "b", "c"]
    placed = sharding.place_documents(any_documents, names, 101)
    assert placed.count() == any_documents.count()
    owner = sharding.fill_slots(names, 101)
    assert all(names[owner[r.slot]] == r.shard for r in placed.collect())
    sharding.write_shards(any_documents, names, f"{scratch}/shards", 101)
    if any_documents.count():
        assert spark.read.parquet(f"{scratch}/shards").count() == any_documents.count()


def test_neighbours_have_high_recall(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = vectors.collect()
    ids, values = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = defaultdict(dict)
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect():
        found[r.query_id][r["rank"]] = (r.vec_id, r.score)
    asked = np.flatnonzero(ids % 20 == 0)
    assert sorted(found) == sorted(ids[asked])
    hits = 0
    for i in asked:
        scores = values @ values[i]
        scores[i] = -np.inf
        own = found[ids[i]]
        assert sorted(own) == list(range(1, 21))
        best = set(ids[np.lexsort((ids, -scores))[:20]].tolist())
        hits += len(best & {v for v, _ in own.values()})
        exact = dict(zip(ids.tolist(), scores.tolist()))
        assert all(math.isclose(exact[v], s, abs_tol=1e-12) for v, s in own.values())
    assert hits / (20 * len(asked)) >= 0.9


def test_clustered_vectors_need_less_effort(spark, monkeypatch):
    """Recall over several blocks, for vectors with and without clusters."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 1000)
    chance, efforts = np.random.default_rng(8), []
    search_effort = neighbours.search_effort
    monkeypatch.setattr(neighbours, "search_effort", lambda *a: efforts.append(search_effort(*a)) or efforts[-1])
    spread = chance.standard_normal((4000, 32))
    for values in (spread, spread * 0.2 + chance.standard_normal((100, 32))[np.arange(4000) % 100]):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
        found = defaultdict(set)
        for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).collect():
            found[r.query_id].add(r.vec_id)
        scores = values[::20] @ values.T
        scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
        best = np.argsort(-scores, axis=1)[:, :10]
        assert sum(len(found[20 * i] & set(b.tolist())) for i, b in enumerate(best)) >= 0.9 * best.size
    assert efforts[1] < efforts[0] / 3


def test_odd_vectors_take_no_part(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    good = [[1.0, 0.0]] * 30 + [[2.0, 1.0], [0.5, 0.5]]
    rows = list(enumerate(good)) + [(100 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table, k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found[:6]] == [(0, 30, 2.0), (0, 1, 1.0), (0, 2, 1.0), (1, 30, 2.0), (1, 0, 1.0), (1, 2, 1.0)]
    assert len(found) == 3 * len(good)
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
    few = neighbours.nearest_neighbours(table.where("vec_id >= 29"), table.where("vec_id = 31"), k=20)
    assert [r.vec_id for r in few.orderBy("rank").collect()] == [30, 29]


def test_equal_vectors_are_found_in_the_order_of_their_ids(spark):
    """Numbers whose products have to be rounded, each vector held many times."""
    base = np.random.default_rng(6).standard_normal((60, 37))
    rows = [(i * 7919 % 1201, base[i % 60].tolist()) for i in range(1201)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vector = {i: tuple(v) for i, v in rows}
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=25).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for own in found.values():
        for (a, x), (b, y) in zip(own, own[1:]):
            assert (vector[a] != vector[b] and x >= y) or (x == y and a < b)


def test_stages_keep_the_document_columns(spark, any_documents):
    docs = any_documents
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, "")
        assert docs.columns == corpus_pipeline.COLUMNS
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    done = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert done.count() == docs.count()


def test_unlabelled_documents_stay(spark, odd_documents):
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_languages(spark, unlabelled, "")
    assert kept.columns == corpus_pipeline.COLUMNS
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r.doc_id for r in odd_documents.collect() if (r.text or "").strip())


def test_the_pipeline_keeps_the_right_documents_and_lines(spark, scratch, tokenizers):
    # made-up documents: labelled texts, copies, a shared line and a text in another alphabet
    words = {"en": "the cat sat on a warm mat while rain fell over quiet town streets".split(), "fr": "le chat dort sur une chaise pendant que la pluie tombe dehors".split()}
    rng, shared = np.random.default_rng(4), "This line of more than forty letters stands in many documents."
    texts = {i: (lang, " ".join(rng.choice(words[lang], 60))) for i in range(80) for lang in [("en", "fr")[i % 2]]}
    rows = [(i, f"{text}\n{shared}" if i < 10 else text, lang, "web", 0) for i, (lang, text) in texts.items()]
    rows += [(100, texts[20][1], "en", "web", 0), (101, texts[20][1].upper(), None, "web", 0)]
    rows += [(102, "мы говорим на другом языке и пишем длинный текст " * 8, None, "web", 0), (103, None, "en", "web", 0), (104, "12 + 3", "en", "web", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    staged = f"{work_path(spark)}/staged"
    before = set(os.listdir(staged)) if os.path.isdir(staged) else set()
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == set(range(80))
    for i, (_, text) in texts.items():
        kept = f"{text}\n{shared}" if i == 9 else text
        assert found[i].ids_sha256 == sha256(tokenizers[0].encode([kept])[0]).hexdigest()
    assert {name.rpartition("-")[0] for name in set(os.listdir(staged)) - before} == {"mix"}
