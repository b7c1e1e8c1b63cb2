"""License notices in whole texts, found by word sequences that line up with known notices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pasarlytics.llm.blocks import LETTERS_AND_DIGITS, gram_hashes, span_hashes, text_blocks, word_spans
from pasarlytics.llm.bpe import small_batches

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
"""Names of licenses; every place where one stands counts."""

NAMES = {
    "bsd license": "bsd", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "gnu gpl": "gpl", "gnu lgpl": "lgpl", "gnu agpl": "agpl",
    "lesser general public license": "lgpl", "affero general public license": "agpl", "mozilla public license": "mpl",
    "eclipse public license": "epl", "isc license": "isc", "boost software license": "bsl",
}
"""More names, which only add labels."""

NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike"),
]
"""Opening words of public license notices, lower-cased and without punctuation; 68 words at most, so that 64 bits mark places."""

PHRASE_GRAM, NOTICE_GRAM = 2, 5
LEAST_COVER = 0.6
"""Least share of a notice's word sequences that a text must hold on neighbouring diagonals."""
SHIFT = 3
"""Diagonals this many words apart belong to one notice, from which words were dropped or added."""


def _grams(texts: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """For each text its place, the hashes of its `k`-word sequences and its number of words."""
    for block in text_blocks(texts):
        low = block.lower()
        words = word_spans(low, LETTERS_AND_DIGITS)
        hashes, at = gram_hashes(span_hashes(low.data, words.start, words.end), words.row, k)
        counts = np.bincount(words.row, minlength=low.rows)
        ends = np.cumsum(np.maximum(counts - k + 1, 0))
        for i, (a, b, n) in enumerate(zip([0, *ends.tolist()], ends.tolist(), counts.tolist()), block.first):
            yield i, hashes[a:b], n


def templates(spark: SparkSession) -> DataFrame:
    """Every word sequence of the phrases and notices with its place; its size depends on those lists alone.

    One more row, of hash 0 and template -1, pairs with the mark that every text carries.
    """
    rows = [(0, -1, "", 0, 0)]
    for k, known in ((PHRASE_GRAM, [(label, text) for text, label in (PHRASES | NAMES).items()]), (NOTICE_GRAM, NOTICES)):
        for i, hashes, _ in _grams(pa.array([text for _, text in known]), k):
            rows += [(int(h), i + 1000 * k, known[i][0], place, len(hashes)) for place, h in enumerate(hashes.view(np.int64))]
    return spark.createDataFrame(rows, "gram long, template int, label string, place int, grams int")


def text_grams(docs: DataFrame) -> DataFrame:
    """Each text's rolling hashes: those of two words, those of five, and a last 0; with its number of words."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in small_batches(batches, 1, most=1 << 22):
            pairs = list(_grams(batch.column(1), PHRASE_GRAM))
            fives = [h for _, h, _ in _grams(batch.column(1), NOTICE_GRAM)]
            last = np.zeros(1, np.uint64)
            parts = [x for (_, two, _), five in zip(pairs, fives) for x in (two, five, last)]
            ends = np.cumsum([0, *(len(two) + len(five) + 1 for (_, two, _), five in zip(pairs, fives))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(pairs))), batch.column(0), pa.array([n for _, _, n in pairs], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts).view(np.int64)))],
                names=["row", "doc_id", "n_words", "grams"])
            row += len(pairs)

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(
        hash_texts, "row bigint, doc_id bigint, n_words bigint, grams array<bigint>")


def find_licenses(docs: DataFrame) -> DataFrame:
    """Named licenses and license notices of every text.

    All rolling word sequences are joined with those of the phrases and notices. A match votes for a diagonal:
    its place in the text less its place in the template. A phrase stands where its diagonal has all votes.
    Neighbouring diagonals of a notice are merged, and their span is verified: what counts is the share of the
    notice's own word sequences that stand there, each taken once. Only matches are grouped, so a text's length
    does not matter. Columns: doc_id, n_words, n_base (places of phrases), first_word and last_word (their
    least and greatest first word), base_labels, labels and score: the largest share found of any phrase or
    notice that counts. Null and empty texts have no words. Repeated rows each get a row; other columns
    are ignored.
    """
    known = F.broadcast(templates(docs.sparkSession))
    votes = text_grams(docs).select("row", "doc_id", "n_words", F.posexplode("grams").alias("at", "gram")).join(known, "gram")
    pairs = F.greatest(F.col("n_words") - PHRASE_GRAM + 1, F.lit(0))
    is_notice = F.col("template") >= 1000 * NOTICE_GRAM
    votes = votes.withColumn("diagonal", F.when(F.col("template") >= 0, F.col("at") - F.when(is_notice, pairs).otherwise(0) - F.col("place")))
    votes = votes.where((F.col("template") < 0) | (is_notice == (F.col("at") >= pairs)))
    lines = votes.groupBy("row", "doc_id", "n_words", "template", "label", "grams", "diagonal").agg(
        F.count("*").alias("votes"), F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"))
    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(-SHIFT, SHIFT)
    lines = lines.withColumn("held", F.when(is_notice, F.bit_count(F.bit_or("places").over(near))).otherwise(F.col("votes")))
    cover = F.col("held") / F.col("grams")
    is_name = (F.col("template") >= 0) & ~is_notice & (F.col("votes") == F.col("grams"))
    is_base = is_name & (F.col("template") < 1000 * PHRASE_GRAM + len(PHRASES))
    counts = is_name | (is_notice & (cover >= LEAST_COVER))
    join = lambda when: F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")
    return lines.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(is_base).alias("n_base"), F.min(F.when(is_base, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(is_base, F.col("diagonal"))).cast("long").alias("last_word"), join(is_base).alias("base_labels"),
        join(counts).alias("labels"), F.coalesce(F.max(F.when(counts, cover)), F.lit(0.0)).alias("score")).drop("row")
