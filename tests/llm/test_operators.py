"""Each operator against brute force, round trips or held-out accuracy, on small rows.

All texts, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import base64
import binascii
import os
import random
import re
from itertools import combinations

import corpus_pipeline
import numpy as np
import pytest
from cabmeter.llm import (graphs, jaccard, language, licences, mixing, neighbours, packing, toxicity, urls, warc)
from pyspark.sql import functions as F

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score double, component long"
COMMON = "river stone amber cloud window garden copper valley winter silver harbour candle".split()


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(COMMON) + str(draw.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls everywhere, empty and very long texts, repeated rows, extra clashing columns."""
    rows = [(1, None, None, None, None, None, None), (2, "", "en", "b", 0, 1.0, 1), (3, " \n\t ", None, "a", 3, 0.0, 2),
            (4, sentence(1, 60), "en", "a", None, None, None), (5, sentence(1, 60).upper(), "de", None, 1, 2.0, 3),
            (6, sentence(2, 60_000), "en", "b", None, None, None), (7, "one two", "en", "b", None, None, None),
            (8, "one  two", "en", "c", None, None, None), (8, "one  two", "en", "c", None, None, None),
            (9, "12 34 !!", "en", "c", None, None, None), (None, "no id at all here now", None, "c", None, None, None)]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_near_copies_match_brute_force(spark):
    draw = random.Random(7)
    texts = {}
    for base in range(12):
        words = sentence(base, draw.choice([6, 20, 60, 200])).split()
        for copy in range(6):
            changed = [w if draw.random() > 0.004 * copy else "new" + str(draw.random()) for w in words]
            texts[len(texts)] = " ".join(changed)
    sets = {}
    for k, text in texts.items():
        words = text.lower().split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    label = {k: k for k in sets}
    for a, b in combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    found = jaccard.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == label
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(v) for k, v in sets.items()}


def test_near_copies_of_odd_rows(odd_documents, no_documents):
    found = jaccard.similar_documents(odd_documents).collect()
    assert len(found) == odd_documents.count()
    groups = {r.doc_id: (r.n_shingles, r.component_id) for r in found}
    assert groups[1] == (0, 1) and groups[2] == (0, 2) and groups[3] == (0, 3)
    assert groups[5] == (56, 4) and groups[8] == (1, 7) and groups[None][1] is None
    assert jaccard.similar_documents(no_documents).count() == 0


def test_toxicity_finds_held_out_texts(spark):
    labelled, asked = [], []
    for k in range(400):
        bad = k % 4 == 0
        text = sentence(k, 40) + (" you grumblewort snarkfiend" if bad else "") + " " + sentence(k + 1000, 20)
        (labelled if k < 300 else asked).append((text, int(bad)))
    model = toxicity.fit_toxicity(spark.createDataFrame(labelled, "text string, toxic int"))
    rows = spark.createDataFrame(asked, "text string, toxic int")
    scored = rows.select("toxic", toxicity.toxicity_score(spark, model, F.col("text")).alias("score")).collect()
    assert all((r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored)


def test_toxicity_keeps_every_sequence_apart(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PART_ROWS", 4_000)
    draw = np.random.Generator(np.random.PCG64(5))
    codes = np.unique(draw.integers(97, 123, (20_000, 6)) @ (256 ** np.arange(6)))
    rows = zip(codes.tolist(), *draw.integers(1, 50, (2, len(codes))).tolist(), strict=True)
    counts = spark.createDataFrame(list(rows), "gram long, toxic long, ordinary long")
    expected = toxicity.likelihood_ratios(counts).toPandas().set_index("gram")["ratio"][codes].to_numpy()
    parts = toxicity._parts(counts)
    assert len(parts) == 5 and np.allclose(toxicity._values(codes, parts), expected, atol=1e-5)


def test_toxicity_of_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (4, 0), (5, None), (6, 0), (6, 0)], "doc_id long, toxic int")
    for labelled in (toxicity.training_rows(odd_documents, labels), toxicity.training_rows(no_documents, labels)):
        model = toxicity.fit_toxicity(labelled)
        scores = odd_documents.select(toxicity.toxicity_score(spark, model, F.col("text")).alias("s")).collect()
        assert all(0 <= r.s <= 1 for r in scores) and len(scores) == 11


def test_language_of_held_out_texts(spark, odd_documents, no_documents):
    alphabets = {"aa": "abcde", "bb": "fghij", "cc": "klmno", "dd": "aeiou", "ee": "pqrst", "ff": "uvwxy", "gg": "zabfk"}
    draw = random.Random(3)
    text = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(30))
    rows = [(text(a), lang) for lang, a in alphabets.items() for _ in range(12)]
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == sorted(alphabets)
    asked = spark.createDataFrame([(text(a), lang) for lang, a in alphabets.items()], "text string, lang string")
    found = asked.select("lang", language.identify_language(spark, model, F.col("text")).alias("f")).collect()
    assert all(r.lang == r.f.lang and 0.5 < r.f.score <= 1 for r in found)
    odd = odd_documents.select("doc_id", language.identify_language(spark, model, F.col("text")).alias("f")).collect()
    assert {r.doc_id for r in odd if r.f.lang == "und"} == {1, 2, 3, 9}
    empty = language.fit_language_model(no_documents)
    assert odd_documents.select(language.identify_language(spark, empty, F.col("text")).alias("f")).first().f.lang == "und"


def test_unlabelled_documents_with_letters_stay(spark, odd_documents):
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_identified(spark, unlabelled, "").collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 4, 5, 6, 7, 8, 8]


def test_mix_meets_targets(spark):
    rows = [(k, sentence(k, 1 + k % 40), "abcdef"[min(5, k % 17)]) for k in range(1500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(documents).collect()
    again = mixing.plan_mix(documents.repartition(7)).collect()
    assert {r.doc_id: sorted(r.shards) for r in plan} == {r.doc_id: sorted(r.shards) for r in again}
    total = sum(r["size"] for r in plan)
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(total)
    for source in "abcdef":
        own = [r for r in plan if r.source == source]
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r["size"] * len(r.shards) for r in own) - own[0].target) <= 40
        assert max(len(r.shards) for r in own) <= 3
    assert mixing.mix_documents(documents).count() == sum(len(r.shards) for r in plan)


def test_mix_of_odd_rows(odd_documents, no_documents):
    plan = mixing.plan_mix(odd_documents).collect()
    assert len(plan) == 11 and {r.doc_id: r["size"] for r in plan}[1] == 0
    assert mixing.mix_documents(odd_documents).columns == odd_documents.columns
    assert mixing.plan_mix(no_documents).count() == 0 and mixing.mix_documents(no_documents).count() == 0


def test_shards_follow_the_number_of_words(spark):
    assert [mixing.shard_levels(n, 10) for n in (0, 320, 321, 640, 641)] == [5, 5, 6, 6, 7]
    rows = [(k, "two words", "ab"[k % 5 == 0]) for k in range(6000)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), shard_words=100)
    filled = {r.shard: r.n for r in plan.select(F.explode("shards").alias("shard")).groupBy("shard").agg(
        F.count("*").alias("n")).collect()}
    assert set(filled) == set(range(128)) and max(filled.values()) <= 2 * 6000 / 128


def test_hypergeometric_draws_have_the_right_mean(spark):
    draws = spark.range(4000).select(mixing._hypergeometric(
        F.lit(50), F.lit(20), F.lit(10), mixing._uniform(F.lit(5), F.col("id"))).alias("x"))
    row = draws.agg(F.avg("x"), F.var_pop("x"), F.min("x"), F.max("x")).first()
    assert row[0] == pytest.approx(4, abs=0.1) and row[1] == pytest.approx(10 * 0.4 * 0.6 * 40 / 49, rel=0.1)
    assert row[2] >= 0 and row[3] <= 10


def test_packing_restores_every_token(odd_documents, no_documents):
    rows = packing.pack_documents(odd_documents, VOCABULARY, length=64).collect()
    tokenizer = packing.Tokenizer(open(VOCABULARY, "rb").read())
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    for doc, text in texts.items():
        own = sorted({(r.piece, r.start, bytes(r.ids)) for r in rows if r.doc_id == doc})
        ids = np.frombuffer(b"".join(x[2] for x in own), "<u4").tolist()
        assert ids == [*tokenizer._codec.encode_ordinary(text or ""), packing.END_OF_TEXT]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(no_documents, VOCABULARY).count() == 0


def test_packing_tasks_hold_no_token_ids(odd_documents, monkeypatch):
    pack_task = packing.pack_task

    def watched(length):
        pack = pack_task(length)

        def checked(batches):
            for batch in batches:
                assert "ids" not in batch.schema.names
                yield batch

        return lambda batches: pack(checked(batches))

    monkeypatch.setattr(packing, "pack_task", watched)
    rows = packing.pack_documents(odd_documents, VOCABULARY, length=64).collect()
    assert all(len(r.ids) == 4 * r.length and binascii.crc32(r.ids) == r.ids_crc32 for r in rows)
    assert {r.doc_id for r in rows} == {r.doc_id for r in odd_documents.collect()}


def test_exchanges_never_need_more_sequences():
    lengths = np.random.Generator(np.random.PCG64(1)).integers(200, 700, 400)
    place, free = packing.best_fit(lengths, 1024)
    better = packing.improve(lengths, place.copy(), free.copy(), 1024)
    assert np.bincount(better, weights=lengths).max() <= 1024
    assert len(np.unique(better)) <= len(np.unique(place))


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.Generator(np.random.PCG64(2))
    rows = []
    for k in range(600):
        if k % 3:
            base = draw.standard_normal(16) if k % 3 == 1 else base + 0.12 * draw.standard_normal(16)
        else:
            base = draw.standard_normal(16)
        rows.append((k, [float(v) for v in base], k // 3 % 4))
    rows += [(600, rows[0][1], 0), (601, None, 1), (602, [0.0] * 16, 1), (603, [float("nan")] * 16, 1),
             (604, [None] * 16, 1), (605, rows[0][1], None), (606, [1.0, 2.0], 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_vector_links_match_brute_force(vectors):
    rows = [r for r in vectors.collect() if r.vec_id <= 600]
    matrix = np.array([r.embedding for r in rows])
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    labels = np.array([r.label for r in rows])
    linked = (matrix @ matrix.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in graphs.near_duplicate_vectors(vectors).collect()}
    assert len(found) == 607 and all(found[k].n_links == linked[k].sum() for k in range(601))
    assert all(found[k].n_links == 0 and found[k].kept for k in range(601, 607))
    assert graphs.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_searches_start_in_the_top_layer(monkeypatch):
    count = next(n for n in range(300, 900) if (graphs._heights(n) == graphs._heights(n).max()).sum() == 1)
    matrix = np.random.Generator(np.random.PCG64(1)).standard_normal((count, 8)).astype(np.float32)
    layers, starts, search = graphs.build_graph(matrix), [], graphs._beam_search
    monkeypatch.setattr(graphs, "_beam_search", lambda *a: starts.append(a[3]) or search(*a))
    graphs.close_pairs(matrix, layers, matrix[:5], 0.93, 24)
    assert (graphs._heights(count)[starts[0]] == len(layers) - 1).all()


def test_neighbours_match_brute_force(vectors):
    rows = [r for r in vectors.collect() if r.vec_id <= 600 or r.vec_id == 605]
    matrix, ids = np.array([r.embedding for r in rows]), np.array([r.vec_id for r in rows])
    found = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), 10).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query, got in found.items():
        score = matrix @ matrix[query]
        score[query] = -np.inf
        hits += len(set(ids[np.lexsort((ids, -score))[:10]]) & set(got))
    assert len(found) == 13 and hits >= 0.9 * 130
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_urls_follow_the_longest_rule(spark):
    rows = [(None,), ("no scheme",), ("https://A.Example.org/es/1",), ("http://x.org",), ("http://x.org/a?b=1#c",),
            ("ftp://example.org/en/12",), ("http://notorg/",), ("http://x.com/de/1",), ("http://x.com/fr/1",)]
    found = spark.createDataFrame(rows, "url string").select("url", urls.matching_rule(
        urls.url_host(F.col("url")), urls.url_path(F.col("url")), urls.RULES).alias("r")).collect()
    assert [r.r.rule if r.r else None for r in found] == [
        None, None, "example.org/es/", None, "org/", "example.org/en/1", None, "com/de/", "com/fr/"]


def test_trees_learn_from_labelled_urls(spark):
    rows = [(f"http://site{k}.net/{'a/b/c/d/e/f' if k % 2 else 'p'}?{'x=1&y=2&z=3' if k % 2 else ''}",
             "block" if k % 2 else "allow") for k in range(300)]
    known = spark.createDataFrame(rows, "url string, verdict string")
    found = urls.judge_urls(known.union(spark.createDataFrame([(None, "allow")], known.schema)), known).collect()
    assert sum(r.predicted == r.verdict for r in found) >= 300
    assert urls.judge_urls(known, known.limit(0)).first().predicted == "allow"


def test_licence_notices(spark, odd_documents, no_documents):
    rows = [(1, sentence(1, 30) + "\nLicensed under the Apache License, Version 2.0.\n" + sentence(2, 9)),
            (2, "the licence plate was stolen"), (3, sentence(3, 50)), (4, "Released under the MIT License.")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph_index, r.family) for r in found if r.confirmed} == {(1, 1, "Apache-2.0"), (4, 0, "MIT")}
    assert licences.find_licences(odd_documents).count() == 0 and licences.find_licences(no_documents).count() == 0


def test_licence_notices_in_other_words(spark):
    notices = {"All rights reserved.": "All-rights-reserved", "Distributed under GPL v3": "GPL-3.0",
               "Veröffentlicht unter der MIT-Lizenz.": "MIT", "Publicado bajo la licencia Apache 2.0.": "Apache-2.0"}
    rows = [(k, sentence(k, 30) + "\n" + notice) for k, notice in enumerate(notices)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.paragraph: r.family for r in found if r.confirmed} == notices and len(found) == 4


def test_other_licences_are_unknown(spark):
    others = ["Licensed under CC BY-SA 4.0.", "Released under the BSL License.", "Released under the ISC License.",
              "This work is licensed under the GNU General Public License, version 2.", "Distributed under LGPL 2.1"]
    known = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Released under the MIT License.": "MIT",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0"}
    rows = [(k, sentence(k, 30) + "\n" + notice) for k, notice in enumerate([*others, *known, *known])]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.paragraph: r.family for r in found if r.confirmed} == known and len(found) == 6


def test_derived_records_refer_to_their_source(spark):
    import base64
    import hashlib
    page = "<html lang='x'><title>A &amp; B</title><script>no()</script><p>One<br>two</p><a href=\"/x\">link</a></html>"
    rows = spark.createDataFrame([("<id:1>", "http://a/", "d", "H: 1\r\n", page, None), (None,) * 6],
                                 "record_id string, target_uri string, date string, http_headers string, "
                                 "payload string, payload_digest string")
    found = [r for r in warc.derive_records(rows).collect()]
    assert len(found) == 4
    text = next(r for r in found if r.refers_to == "<id:1>" and r.record_type == "conversion")
    assert text.content == "A & B\nOne\ntwo\nlink" and text.content_length == len(text.content)
    digest = lambda x: "sha1:" + base64.b32encode(hashlib.sha1(x.encode()).digest()).decode()
    assert text.block_digest == digest(text.content) and text.source_digest == digest(page)
    fields = next(r for r in found if r.refers_to == "<id:1>" and r.record_type == "metadata").content
    assert re.search("outlink: /x", fields) and "source-header: H: 1" in fields


def test_derived_records_decode_references_and_read_all_links(spark):
    page = ("<title>Caf&eacute; &#8217;</title><p>a &mdash; b&nbsp;&#x41; &amp;lt;</p><a href='/one?a=1&amp;b=2'>1</a>"
            "<a class=x href=/two?a=1&copy=2>2</a><A title=\"a > href=no\" HREF = \"/three&eacute;\">3</A><a name=y>4</a>")
    rows = spark.createDataFrame([("<id:1>", "http://a/", "d", "", page, None)],
                                 "record_id string, target_uri string, date string, http_headers string, "
                                 "payload string, payload_digest string")
    found = {r.record_type: r.content for r in warc.derive_records(rows).collect()}
    assert found["conversion"].startswith("Café ’\na — b A &lt;\n")
    assert "title: Café ’\r\n" in found["metadata"]
    assert re.findall("outlink: (.*)\r\n", found["metadata"]) == ["/one?a=1&b=2", "/two?a=1&copy=2", "/threeé"]


def test_pipeline_stages_keep_the_columns(spark, odd_documents, tmp_path):
    spark.createDataFrame([(4, 0), (6, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for documents in (odd_documents, odd_documents.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            documents = stage(spark, documents, str(tmp_path))
            assert documents.columns == odd_documents.columns
            documents = documents.checkpoint()
        corpus_pipeline.STAGES[-1][1](spark, documents, str(tmp_path)).count()


def test_repeated_vectors_keep_their_rows_and_order(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(40, 24)).tolist()
    rows = [(i, base[i % 40], 1) for i in range(120)] + [(5, base[5], 1), (5, base[5], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    links = graphs.near_duplicate_vectors(frame).collect()
    assert len(links) == len(rows)
    assert {(r.vec_id, r.n_links, r.component_id) for r in links} == {(i, 2, i % 40) for i in range(120)}
    found = neighbours.nearest_neighbours(frame.dropDuplicates(["vec_id"]), frame.filter("vec_id = 7"), count=50).collect()
    assert [(r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank)] == sorted(
        ((r.score, r.vec_id) for r in found), key=lambda x: (-x[0], x[1]))
    assert len({r.score for r in found}) <= 18


def test_unclosed_comments_take_linear_time(spark):
    pages = spark.createDataFrame([("<p>Seen</p>" + "<!-- " * 20_000,), ("a<script>b",)], "html string")
    assert [r[0] for r in pages.select(warc.page_text(F.col("html"))).collect()] == ["Seen", "a"]


def test_a_tokenizer_remembers_a_bounded_number_of_words():
    ranks = b"\n".join(base64.b64encode(bytes([k])) + b" %d" % k for k in range(256))
    tokenizer = packing.Tokenizer(ranks)
    text = " ".join(f"word{k}" for k in range(30_000))
    assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == list(text.encode())
    assert len(tokenizer) <= 20_000
