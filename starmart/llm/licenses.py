"""License texts and notices found in documents by diagonal voting.

Every run of three words of a document is hashed and joined to the places where the same run
stands in a license template. A match votes for a diagonal, the distance between its place in the
document and its place in the template, so an unbroken copy puts all its votes on one diagonal.
An inserted or missing word moves the rest of a copy to a diagonal nearby, and neighbouring
diagonals are merged. A merged span is verified by how much of the template it covers and by its
length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.words import ALPHANUMERIC, blocks, mix, split_words

GRAM = 3
#: Diagonals at most this many words apart belong to one copy.
NEIGHBOURS = 4
#: Share of a template's word runs that a copy must hold, and its length against the template's.
COVERAGE, STRETCH = 0.6, 1.5

#: Short names of licenses; each place where all their words stand in a row counts.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Opening words of common license notices.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
]


def _grams(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of GRAM words that lie within one text, and the index of their first words."""
    starts = np.arange(max(0, len(words) - GRAM + 1))
    text_end = np.repeat(first[1:], np.diff(first))[: len(starts)]
    starts = starts[starts + GRAM <= text_end]
    grams = np.zeros(len(starts), np.uint64)
    for k in range(GRAM):
        grams = mix(grams * np.uint64(0x9E3779B97F4A7C15) + words[starts + k])
    return grams, starts


def _templates(documents: DataFrame, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """gram, template, place, and the template's label, runs of words, and whether it must match exactly."""
    rows = []
    for number, (label, text) in enumerate(phrases + notices):
        grams, places = _grams(*split_words(pa.array([text]), ALPHANUMERIC))
        rows += [
            (g, number, p, label, len(grams), number < len(phrases)) for g, p in zip(grams.view(np.int64).tolist(), places.tolist(), strict=True)
        ]
    return documents.sparkSession.createDataFrame(rows, "gram bigint, template int, place int, label string, runs int, whole boolean")


def _document_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each run of words, and one with the document's own values and no run."""
    names = ["row", "doc_id", "n_words", "start", "gram"]
    row = TaskContext.get().partitionId() << 33
    for block in blocks(batches, limit=1 << 20):
        words, first = split_words(block.column("text"), ALPHANUMERIC)
        rows = row + np.arange(len(block))
        row += len(block)
        none = pa.nulls(len(block), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(rows), block.column("doc_id"), pa.array(np.diff(first)), none, none], names)
        grams, starts = _grams(words, first)
        text = np.searchsorted(first, starts, "right") - 1
        none = pa.nulls(len(grams), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(rows[text]), none, none, pa.array(starts - first[text]), pa.array(grams.view(np.int64))], names)


def _labels(which: Column) -> Column:
    """Distinct labels of the rows that which holds for, sorted and joined by commas."""
    return F.concat_ws(",", F.array_sort(F.collect_set(F.when(which, F.col("label")))))


def scan_licenses(documents: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document (doc_id, text): where license phrases and notices stand.

    Words are runs of digits, letters A-Z in either case, and characters beyond ASCII. phrases and
    notices hold (label, text) of three words or more. Returns doc_id, n_words, n_phrases (places
    of all phrases), first_word and last_word (smallest and largest start of a phrase, from 0, or
    null), phrase_labels and labels (phrases', and phrases' with notices'; distinct and sorted),
    and score (largest share of a template found, 0 to 1). Null and short texts hold no license.
    """
    templates = _templates(documents, phrases, notices)
    grams = documents.select("doc_id", "text").mapInArrow(
        _document_grams, "row bigint, doc_id bigint, n_words bigint, start bigint, gram bigint"
    )
    # The templates are a fixed list of a few hundred rows, which every task can hold.
    joined = grams.join(F.broadcast(templates), "gram", "left").where("template is not null or gram is null")
    votes = (
        joined.withColumn("diagonal", F.col("start") - F.col("place"))
        .groupBy("row", "template", "diagonal")
        .agg(
            *(F.first(c, ignorenulls=True).alias(c) for c in ("doc_id", "n_words", "label", "runs", "whole")),
            F.collect_set("place").alias("places"),
            F.min("start").alias("start"),
            F.max("start").alias("end"),
        )
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.when(F.col("whole") | (F.col("diagonal") - F.lag("diagonal").over(along) > NEIGHBOURS), 1).otherwise(0)
    copies = (
        votes.withColumn("apart", apart)
        .withColumn("copy", F.sum("apart").over(along))
        .groupBy("row", "template", "copy")
        .agg(
            *(F.first(c, ignorenulls=True).alias(c) for c in ("doc_id", "n_words", "label", "runs", "whole")),
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
            F.min("start").alias("start"),
            (F.max("end") - F.min("start") + 1).alias("span"),
        )
    )
    share = F.col("found") / F.col("runs")
    phrase = F.col("whole") & (F.col("found") == F.col("runs"))
    notice = ~F.col("whole") & (share >= COVERAGE) & (F.col("span") <= STRETCH * F.col("runs"))
    return (
        copies.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            F.count(F.when(phrase, 1)).alias("n_phrases"),
            F.min(F.when(phrase, F.col("start"))).alias("first_word"),
            F.max(F.when(phrase, F.col("start"))).alias("last_word"),
            _labels(phrase).alias("phrase_labels"),
            _labels(phrase | notice).alias("labels"),
            F.coalesce(F.max(share), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
