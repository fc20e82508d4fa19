"""Document operators against plain versions, on small rows with nulls, empty texts, repeats and clashing columns."""

import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playmart.llm import jobs, language, licenses, packing, sentencepiece, simhash, toxicity
from playmart.llm.tokens import rank_encoder

RNG = random.Random(5)
WORDS = {"en": "the and that with have this from they were been".split(), "de": "und der nicht auch sich werden über nach".split()}


def sentence(words, n=40):
    return " ".join(RNG.choice(words) for _ in range(n))


def test_languages_are_told_apart(spark):
    rows = [(i, sentence(WORDS[lang]), lang) for i in range(60) for lang in WORDS]
    odd = [(900, None, "en"), (901, "", "de"), (902, "123 !?", None), (903, "über und nach", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    found = docs.select("doc_id", "lang", language.identify(F.col("text"), language.train(docs.where("doc_id >= 20"))).alias("p"))
    got = [(r.doc_id, r.lang, r.p.lang, r.p.score) for r in found.collect()]
    assert all(lang == guess and 0 <= score <= 1 for i, lang, guess, score in got if i < 60)
    assert {i: guess for i, _, guess, _ in got if i >= 900} == {900: "und", 901: "und", 902: "und", 903: "de"}


def test_language_without_anything_to_learn(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    found = spark.createDataFrame([("text",)], "text string").select(language.identify(F.col("text"), language.train(none)).alias("p"))
    assert found.first().p.lang == "und"


def test_held_out_toxicity(spark):
    # Made-up insults for the test.
    rows = [(i, sentence(WORDS["en"]) + (" you blockhead " if i % 3 == 0 else " my friend ") + sentence(WORDS["en"]), int(i % 3 == 0))
            for i in range(900)]
    docs = spark.createDataFrame(rows + [(5000, None, 0), (5001, "", None)], "doc_id long, text string, toxic int")
    weights = toxicity.train(docs.where("doc_id < 600"), docs.select("doc_id", "toxic"))
    assert 0 < len(weights) < toxicity.BUCKETS / 100
    got = docs.where("doc_id >= 600").select("toxic", "text", toxicity.toxicity(F.col("text"), weights).alias("s")).collect()
    assert all((r.s >= 0.5) == bool(r.toxic) for r in got if r.text)
    assert len({r.s for r in got if not r.text}) == 1


def near_groups(fingerprints, distance):
    root = list(range(len(fingerprints)))

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    bits = np.array(fingerprints, np.int64).view(np.uint64)
    for i, j in zip(*np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= distance)):
        a, b = sorted((find(i), find(j)))
        root[b] = a
    return [find(i) for i in range(len(fingerprints))]


@pytest.mark.parametrize("group_rows", [8192, 5])
def test_anchors_miss_no_link(spark, group_rows):
    found = set()
    for _ in range(60):
        value = RNG.getrandbits(64)
        for _ in range(RNG.randrange(1, 8)):
            for bit in RNG.sample(range(64), RNG.randrange(1, 6)):
                value ^= 1 << bit
            found.add(value - (1 << 64) if value >> 63 else value)
    fps = sorted(found)
    rows = spark.createDataFrame([(x,) for x in fps], "fp long")
    labels = simhash.connected_components(rows.select(F.col("fp").alias("node")), simhash.fingerprint_links(rows, 4, group_rows))
    got = {r.node: r.label for r in labels.collect()}
    assert [got[x] for x in fps] == [fps[i] for i in near_groups(fps, 4)]


def test_near_duplicates_of_odd_rows(spark):
    text = sentence([f"w{i}" for i in range(500)], 400)
    rows = [(7, text), (3, text), (9, text.upper() + "\n"), (4, None), (5, " "), (6, "other"), (None, text), (7, text)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component) for r in got) == [(-1, 3), (3, 3), (4, 4), (5, 4), (6, 6), (7, 3), (7, 3), (9, 3)]


def test_packing_is_gapless_and_tight(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [sentence(WORDS["en"], RNG.randrange(1, 60)) for _ in range(300)] + [None, "", sentence(WORDS["de"], 500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("offset", F.lit("clash"))
    got = packing.pack_documents(docs, vocabulary, capacity=64).toPandas()
    encoder = rank_encoder(vocabulary)
    for doc_id, pieces in got.sort_values("piece").groupby("doc_id"):
        ids = np.array([*encoder.encode_ordinary(texts[doc_id] or ""), packing.END_ID], "<u4")
        assert pieces["length"].sum() == len(ids) and (len(pieces) == 1 or (pieces["length"].iloc[1:] == 64).all())
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    for _, held in got.sort_values("offset").groupby("sequence_id"):
        assert held["offset"].tolist() == [0, *held["length"].cumsum()[:-1]] and held["length"].sum() <= 64
    assert got["sequence_id"].nunique() <= np.ceil(got["length"].sum() / 64) * 1.03


def test_packing_in_many_teams_leaves_few_half_full_bins(spark):
    lengths = [RNG.randrange(1, 100) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "key long, length long")
    got = packing.pack(pieces, 100, team_rows=100, fan_in=4).groupBy("sequence_id").agg(F.sum("length").alias("n")).toPandas()
    assert got["n"].sum() == sum(lengths) and got["n"].max() <= 100 and (got["n"] <= 50).sum() <= 1


def test_license_places(spark):
    texts = ["Released under the MIT License. mit-license, MIT  license", "Apache licensed", "GNU General Public License v3; the mit license",
             None, "", "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and associated "
             "documentation files (the Software), to deal in the Software without restriction"]
    got = {r.doc_id: r for r in licenses.license_report(
        spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string").withColumn("start", F.lit(1))).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[0-9a-z]+", (text or "").lower())
        places = sorted(k for p in licenses.PHRASES for k in range(len(words)) if words[k:k + len(p.split())] == p.split())
        assert (got[i].n_words, got[i].n_base) == (len(words), len(places))
        assert (got[i].first_word, got[i].last_word) == ((places[0], places[-1]) if places else (None, None))
    assert [got[i].labels for i in range(6)] == ["mit", "", "gpl,mit", "", "", "mit"]


@pytest.mark.parametrize("text,labels", [
    ("This work is licensed under the Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("Creative Commons Attribution-ShareAlike 3.0 Unported", "cc-by-sa"), ("licensed under CC BY-ND 4.0", "cc-by-nd"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International", "cc-by-nc-sa"), ("// SPDX-License-Identifier: MIT", "mit"),
    ("SPDX-License-Identifier: Apache-2.0", "apache"), ("the creative commons and its attribution", ""), ("buckeroo license, plumless", "")])
def test_license_notices(spark, text, labels):
    assert licenses.license_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels == labels


def test_long_white_space_is_packed(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(spark.createDataFrame([(1, "a" + " " * 1_100_000 + "b")], "doc_id long, text string"), vocabulary).collect()
    assert sum(r.length for r in rows) == 1_100_002


def test_whole_license_texts_can_be_templates(spark):
    words = [f"w{i}" for i in range(300)]
    template = licenses.Template(" ".join(words), "long", False, 10)
    texts = [" ".join(["before", *words]), " ".join(words[:150] + ["new"] + words[150:280]), " ".join(words[:200])]
    got = licenses.license_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), templates=[template]).collect()
    assert sorted((r.doc_id, r.start, round(r.share * 299)) for r in got) == [(0, 1, 299), (1, 0, 278)]


def test_creative_commons_versions(spark):
    kinds = {"BY": "cc-by", "BY-SA": "cc-by-sa", "BY-NC": "cc-by-nc"}
    rows = [(f"Text. Licensed under CC {kind} {version}. More.", label) for kind, label in kinds.items() for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.license_report(docs).collect()} == {i: label for i, (_, label) in enumerate(rows)}


def test_few_texts_are_encoded_at_a_time():
    texts = pd.Series([str(i) for i in range(1000)])
    slices = list(sentencepiece.in_slices(iter([texts[:700], texts[700:]])))
    assert max(map(len, slices)) <= 128 and [t for s in slices for t in s] == texts.tolist()


def test_chunked_encoding_equals_the_undivided_one(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    parts = ["the", "in", "g", " ", "  ", "é", "一", "😀", "====", "a", "\n", "tion"]
    texts = ["".join(RNG.choice(parts) for _ in range(1200)) for _ in range(4)] + ["a" * 3000, " " * 900, "short", None, ""]
    rows = sentencepiece.encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model, chunk=150)
    got = rows.withColumn("part", sentencepiece.decode_chunks(F.col("ids"), F.col("chunk"), model)).toPandas().sort_values("chunk")
    library = sentencepiece.Pieces(model).model
    for i, text in enumerate(texts):
        held = got[got["doc_id"] == i]
        assert [int(x) for ids in held["ids"] for x in ids] == library.encode(text or "")
        assert "".join(held["part"]) == (text or "") and held["restored"].all()


def test_repeated_texts_are_encoded_for_each_row(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "short")] * 2 + [(2, "longer than a chunk " * 20)] * 3, "doc_id long, text string")
    found = sentencepiece.encode_documents(docs, model, chunk=150).groupBy("doc_id", "chunk").count().collect()
    assert {(r.doc_id, r.chunk): r["count"] for r in found} == {(1, 0): 2, (2, 0): 3, (2, 1): 3, (2, 2): 3}


@pytest.mark.parametrize("job", [jobs.identify_languages, jobs.group_near_duplicates, jobs.scan_licenses, jobs.score_toxicity])
def test_jobs_keep_every_document(spark, data_dir, job):
    folder = f"{data_dir}/sf0.001"
    ids = sorted(r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
    assert sorted(r.doc_id for r in job(spark, folder).select("doc_id").collect()) == ids
