"""License notices in documents, found by diagonals of word pairs shared with known notices."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Phrases that name a license, with the license's label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Kinds of Creative Commons licenses: their short names and what the full names say.
CREATIVE_COMMONS = {
    "by": "attribution",
    "by sa": "attribution sharealike",
    "by nc": "attribution noncommercial",
    "by nd": "attribution noderivatives",
    "by nc sa": "attribution noncommercial sharealike",
    "by nc nd": "attribution noncommercial noderivatives",
}

# License identifiers of source files, as words, with the license's label.
IDENTIFIERS = {
    "mit": "mit", "isc": "isc", "unlicense": "unlicense", "apache 2 0": "apache", "mpl 2 0": "mpl", "gpl 2 0": "gpl", "gpl 3 0": "gpl",
    "bsd 2 clause": "bsd", "bsd 3 clause": "bsd",
}

# Sentences by which texts and programs are licensed, as their words in lower case.
NOTICES = {
    **{f"licensed under cc {kind} {version}": f"cc-{kind.replace(' ', '-')}"
       for version in ("1 0", "2 0", "2 5", "3 0", "4 0") for kind in CREATIVE_COMMONS},
    **{f"creative commons {name} {version}": f"cc-{kind.replace(' ', '-')}"
       for version in ("3 0 unported", "4 0 international") for kind, name in CREATIVE_COMMONS.items()},
    **{f"spdx license identifier {name}": label for name, label in IDENTIFIERS.items()},
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

# Words so common that a pair of them says nothing about a license.
COMMON = frozenset("a an and are as at be by for from in is it of on or that the this to with you".split())

WORD_CHARACTERS = "0-9A-Za-z\\x{80}-\\x{10FFFF}"
#: ASCII letters in lower case and digits stay, other ASCII characters become spaces; so do bytes of no other character.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def pair_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit number for each two consecutive words, which in practice only the same words in the same order have."""
    words = (text or b"").translate(TO_WORDS).split()
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return (hashed[:-1] * np.uint64(3) + hashed[1:]).view(np.int64)


def word_pairs(text: Column) -> Column:
    """The pair hashes of a text's words, in order."""
    @F.pandas_udf("array<long>")
    def pairs(texts: pd.Series) -> pd.Series:
        return texts.map(pair_hashes)

    return pairs(text.cast("binary"))


def word_count(text: Column) -> Column:
    """How many words a text has: runs of letters, digits and characters outside ASCII."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[{WORD_CHARACTERS}]+")), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Template:
    """A notice to look for; ``drift`` is by how many words a copy's parts may be shifted against each other."""

    words: str
    label: str
    is_phrase: bool
    drift: int

    def votes(self) -> list[tuple[int, int]]:
        """The (place, hash) pairs that vote; those of common words alone do not."""
        words = self.words.split()
        return [(i, int(h)) for i, h in enumerate(pair_hashes(self.words.encode()))
                if not COMMON.issuperset(words[i:i + 2])]


TEMPLATES = [Template(words, label, True, 0) for words, label in PHRASES.items()] + [
    Template(words, label, False, len(words.split()) // 8) for words, label in NOTICES.items()]


def license_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: list[Template] = TEMPLATES,
                  least_share: float = 0.75) -> DataFrame:
    """Where documents repeat a template: (key, text_hash, template, start, share), one row for each place.

    Every word pair of every document is joined with the templates' pairs.  Each match votes for a
    diagonal, the place where the template would have to start; neighbouring diagonals within the
    template's drift are one place, so a copy with a word more or less still counts.  A place is kept if
    at least ``least_share`` of the template's voting pairs are there, all of them for a phrase.
    Repeated rows (same key and text) have their places listed once; a null text has none.
    """
    rows = [(t, i, h, len(votes), template.drift, 1.0 if template.is_phrase else least_share)
            for t, template in enumerate(templates) for votes in [template.votes()] for i, h in votes]
    known = docs.sparkSession.createDataFrame(
        rows, "template int, place int, pair long, pairs int, drift int, least double")
    pairs = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.posexplode(word_pairs(F.col(text))).alias("at", "pair"))
    found = pairs.join(F.broadcast(known), "pair").groupBy(
        "key", "text_hash", "template", "pairs", "drift", "least", (F.col("at") - F.col("place")).alias("start"),
        F.expr("place div 64").alias("part")).agg(  # one bit for each place, in parts of 64
        F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("seen"))
    down = Window.partitionBy("key", "text_hash", "template").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(down) > F.col("drift"), F.lit(True)).cast("int")
    merged = found.withColumn("_new", apart).withColumn("span", F.sum("_new").over(down)).groupBy(
        "key", "text_hash", "template", "pairs", "least", "span", "part").agg(
        F.min("start").alias("start"), F.bit_count(F.bit_or("seen")).alias("seen")).groupBy(
        "key", "text_hash", "template", "pairs", "least", "span").agg(
        F.min("start").cast("long").alias("start"), F.sum("seen").alias("seen"))
    return merged.withColumn("share", F.col("seen") / F.col("pairs")).where(F.col("share") >= F.col("least")).select(
        F.col("key").alias(key), "text_hash", "template", F.greatest("start", F.lit(0)).alias("start"), "share")


def license_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its words, the places of license phrases, and the labels of phrases and notices found.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` count the phrases alone; ``labels`` has the notices'
    labels too, and ``score`` is the largest share of a template found, 0 without any.  Every row of
    ``docs`` has one row here.
    """
    labels = F.array(*[F.lit(t.label) for t in TEMPLATES])
    phrase = F.col("template") < len(PHRASES)
    joined = lambda column: F.array_join(F.array_sort(column), ",")
    found = license_spans(docs, key, text).withColumn("label", F.get(labels, F.col("template"))).groupBy(
        F.col(key).alias("_key"), F.col("text_hash").alias("_hash")).agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        joined(F.collect_set(F.when(phrase, F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.max("share").alias("score"))
    counted = docs.select(key, F.xxhash64(text).alias("text_hash"), word_count(F.col(text)).alias("n_words"))
    return counted.join(found, F.col(key).eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_hash")), "left").select(
        key, "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
