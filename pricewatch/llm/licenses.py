"""Detect licence notices by diagonal voting, using only built-in DataFrame functions.

Every word n-gram of a text is hashed and joined to an index of template n-grams. Hits from the same occurrence share
a diagonal: the position in the text minus the position in the template. Insertions and deletions shift the diagonal
slightly, so nearby diagonals are merged before the span is verified.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pricewatch.functions.text import lower_ascii
from pricewatch.llm.corpus import texts
from pricewatch.sources.workspace import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Limit the size of the template index, which is broadcast and has one row per word.
MAX_TEMPLATE_WORDS = 500_000


class Template(NamedTuple):
    """A licence text and its label. Base templates require an exact match; others allow fuzzy matches."""

    label: str
    text: str
    base: bool = False


# Three key phrases, followed by the names and opening words of common public licences.
TEMPLATES = (
    Template("cc-by", "cc by", base=True),
    Template("gpl", "general public license", base=True),
    Template("reserved", "all rights reserved", base=True),
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0 Universal"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "under the MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


class VotingConfig(NamedTuple):
    """Settings for diagonal voting.

    ``gram`` is the n-gram size in words, capped at the template length. Diagonals up to ``slack`` apart are merged.
    A span's score is the number of matched template words divided by the greater of the span and template lengths.
    """

    gram: int = 3
    slack: int = 4
    min_score: float = 0.76


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    config: VotingConfig = VotingConfig(),
) -> DataFrame:
    """Find licence notices and return ``(doc_id, n_words, spans)`` per document.

    The full texts are scanned once, and only hits are shuffled.

    ``spans`` lists ``(first_word, last_word, label, base, score)`` in text order, with zero-based word positions, and
    is empty for a text without a notice. Spans of different templates may overlap. See ``corpus.texts`` for null and
    duplicate handling.
    """
    template_lengths = [
        len(re.findall(WORD, template.text.lower())) for template in templates
    ]
    if (
        not templates
        or min(template_lengths) == 0
        or sum(template_lengths) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Every template needs words, and all together at most {MAX_TEMPLATE_WORDS}."
        )
    ngram_sizes = sorted({min(config.gram, length) for length in template_lengths})
    index = _build_template_index(docs.sparkSession, templates, ngram_sizes)

    joined = _explode_ngrams(texts(docs), ngram_sizes).join(
        broadcast(index), "hash", "left"
    )
    # Compare the words to rule out hash collisions. Also keep each text's first n-gram to preserve its word count.
    is_hit = when(
        col("template").isNotNull(), expr("slice(gram, 1, size) = wording")
    ).otherwise(False)
    is_first = (coalesce("position", lit(0)) == 0) & (col("size") == ngram_sizes[0])
    filtered = joined.withColumns({"is_hit": is_hit, "is_first": is_first}).filter(
        "is_hit OR is_first"
    )
    scan_results = materialize(filtered.drop("hash", "gram", "wording"))

    spans = _merge_and_filter_spans(
        _aggregate_votes(scan_results.filter("is_hit")), config
    )
    span = struct("first_word", "last_word", "label", "base", "score")
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    result_df = (
        scan_results.filter("is_first")
        .select("doc_id", "n_words")
        .join(spans_by_doc, "doc_id", "left")
    )
    return result_df.withColumn("spans", coalesce("spans", array()))


def _explode_ngrams(df: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Replace ``text`` with ``n_words`` and one ``(position, size, gram, hash)`` row per word and n-gram size."""
    passthrough_cols = [column for column in df.columns if column != "text"]
    tokenized = df.select(
        *passthrough_cols,
        regexp_extract_all(lower_ascii(col("text")), lit(WORD), 0).alias("words"),
    )
    shifted = [
        F.slice("words", shift + 1, F.size("words")).alias(f"word{shift}")
        for shift in range(ngram_sizes[-1])
    ]
    windows = tokenized.select(
        *passthrough_cols,
        F.size("words").cast("bigint").alias("n_words"),
        posexplode_outer(arrays_zip(*shifted)).alias("position", "window"),
    ).withColumn("size", explode(lit(list(ngram_sizes))))
    words = [col(f"window.word{shift}") for shift in range(ngram_sizes[-1])]
    ngram_hash = coalesce(
        *(when(col("size") == size, xxhash64(*words[:size])) for size in ngram_sizes)
    )
    return windows.withColumns({"gram": array(*words), "hash": ngram_hash}).drop(
        "window"
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return one row per template n-gram, with its ``offset`` in the template."""
    literals = [
        struct(*(lit(value).alias(name) for name, value in template._asdict().items()))
        for template in templates
    ]
    templates_df = spark.range(1, numPartitions=1).select(
        posexplode(array(*literals)).alias("template", "row")
    )
    ngrams = _explode_ngrams(templates_df.select("template", "row.*"), ngram_sizes)
    return ngrams.filter(
        f"size = least(n_words, {ngram_sizes[-1]}) AND position + size <= n_words"
    ).selectExpr(
        "hash",
        "slice(gram, 1, size) AS wording",
        "template",
        "label",
        "base",
        "n_words AS length",
        "position AS offset",
    )


def _aggregate_votes(hits: DataFrame) -> DataFrame:
    """Aggregate hits by diagonal into the matched text span and the template word positions it covers."""
    diagonal = expr("position - offset AS diagonal")
    return hits.groupBy("doc_id", "template", "label", "base", "length", diagonal).agg(
        expr("bigint(min(position)) AS first_word"),
        expr("bigint(max(position + size - 1)) AS last_word"),
        expr(
            "array_distinct(flatten(collect_list(sequence(offset, offset + size - 1)))) AS covered"
        ),
    )


def _merge_and_filter_spans(votes: DataFrame, config: VotingConfig) -> DataFrame:
    """Merge nearby diagonals and keep the spans that meet the score threshold.

    A diagonal that covers its entire template is a separate occurrence and is never merged.
    """
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_full_match = F.size("covered") == col("length")
    is_near_previous = col("diagonal") - lag("diagonal").over(window) <= config.slack
    new_band_flag = when(
        is_near_previous & ~is_full_match & ~lag(is_full_match).over(window), 0
    ).otherwise(1)
    banded = votes.withColumn("starts", new_band_flag).withColumn(
        "band", F.sum("starts").over(window)
    )
    spans = banded.groupBy("doc_id", "template", "label", "base", "length", "band").agg(
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        expr("size(array_distinct(flatten(collect_set(covered)))) AS n_covered"),
    )
    scored = spans.withColumn(
        "score", expr("n_covered / greatest(length, last_word - first_word + 1)")
    )
    return scored.filter(
        col("score") >= when(col("base"), 1.0).otherwise(config.min_score)
    )
