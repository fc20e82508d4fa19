"""Packing with open windows: every token lies in one place, sequences have no gaps, and few documents are cut."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm import tokens, windows

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(VOCABULARY)
TOKENIZER.encode_special_tokens = True


def ids_of(text):
    return np.array([*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


@pytest.mark.parametrize("text", ["It's ONE word, don't!", "a\x1cb c　d", "ẖ H̱ É É ΑΣ İ", "<|endoftext|>x <|startoftext|>", "   ", "漢字 १२ \x85 e\n\t"])
def test_word_ids_equal_the_whole_text_encoding(text):
    assert tokens.WordIds(VOCABULARY).encode(text.encode()) == ids_of(text)[:-1].tobytes()


def test_full_word_collection_starts_anew():
    words = tokens.WordIds(VOCABULARY, most=2, longest=4)
    assert words.encode(b"one two six ten one seventeen") == ids_of("one two six ten one seventeen")[:-1].tobytes()
    assert len(words) <= 2


def check(rows, texts, capacity):
    """All pieces of all rows are there, in gapless sequences; returns the sequences' lengths."""
    sequences, held = {}, {}
    for r in rows:
        ids = texts[r.doc_id]
        assert r.doc_tokens == len(ids) and r.length > 0
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        held.setdefault(r.doc_id, []).append((r.start, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    for key, places in held.items():
        at = 0
        for start, length in sorted(places):
            assert start == at
            at += length
        assert at == len(texts[key])
    assert set(held) == set(texts)
    return [sum(n for _, n in places) for places in sequences.values()]


@pytest.mark.parametrize("capacity,most_open,fan_in", [(64, 4, 2), (4096, 64, 16)])
def test_packing_leaves_no_gaps_and_cuts_few(spark, capacity, most_open, fan_in):
    rng = np.random.default_rng(1)
    texts = {i: " ".join(["word", "Other,"][j % 2] for j in range(n)) for i, n in enumerate(rng.integers(0, 40, 600).tolist())}
    texts |= {2**60 + 1: "long " * 3000, 700: None, 701: "", None: "no id"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7).withColumn("key", F.lit(1)).withColumn("ids", F.lit(2))
    rows = windows.pack_documents(table, VOCABULARY, capacity=capacity, most_open=most_open, fan_in=fan_in).collect()
    sizes = check(rows, {k: ids_of(t) for k, t in texts.items()}, capacity)
    assert all(n == capacity or n & n - 1 == 0 for n in sizes) and sum(n != capacity for n in sizes) <= 12
    starts = sum(r.start > 0 for r in rows)
    assert starts <= len(sizes)


def test_repeated_rows_are_packed_each(spark):
    rows = windows.pack_documents(spark.createDataFrame([(1, "same text")] * 5, "doc_id long, text string"), VOCABULARY).collect()
    assert sum(r.length for r in rows) == 5 * len(ids_of("same text"))


def test_no_documents(spark):
    assert windows.pack_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
