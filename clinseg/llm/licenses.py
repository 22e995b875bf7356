"""Licence statements in texts, found by votes on the diagonals of shared word triples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinseg.llm.joins import neighbouring_words
from clinseg.sources.tables import read_table

GRAM = 3
#: Words that may be added or lost within a template before its parts count as two places.
MOST_GAP = 4
#: Share of a template's words that a place has to show in unchanged runs of ``GRAM`` or more.
LEAST_SHARE = 0.8

#: Short phrases that name a licence; they have to be there word for word.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Passages by which common licences and notices can be told, with their labels.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "all rights reserved"),
)

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case.

    Two characters outside ASCII have an ASCII letter in their lower case.  They are replaced before, so that no word
    gains one.
    """
    ours = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("İ"), F.lit("ı")), F.lit("K"), F.lit("ĸ"))
    return F.array_remove(F.split(F.lower(ours), _BETWEEN_WORDS), "")


def _triples(rows: DataFrame, key: str, position: str) -> DataFrame:
    near = [F.col(f"near.w{i}") for i in range(GRAM)]
    return neighbouring_words(rows, key, GRAM, position).select(key, position, F.when(near[-1].isNotNull(), F.xxhash64(*near)).alias("triple"))


def license_places(docs: DataFrame) -> DataFrame:
    """Every document's licence statements: ``doc, template, label, phrase, first_word, last_word, share``.

    ``docs`` has ``doc_id, text``; ``doc`` is a struct of ``doc_id``, ``n_words`` and ``text_hash``.  A document without
    a place has one row with nulls.

    All word triples of a text are joined to the places of the same triples in the templates.  Triples of one copy of
    a template lie on one diagonal, which is their place in the text less that in the template.  In the order of the text,
    a diagonal goes on with the place before it if it is no more than ``MOST_GAP`` words off and goes on in the template too;
    then a few words were added or lost.  Where the template begins anew, so does a place.  A place counts if it shows
    ``LEAST_SHARE`` of the template's words within a stretch not much longer than the template; a phrase needs all on
    one diagonal.  Of templates that overlap in the text, as variants of one licence do, the one with the best share counts.
    """
    known = [(i, label, text, True) for i, (label, text) in enumerate(PHRASES.items())]
    known += [(i, label, text, False) for i, (label, text) in enumerate(TEMPLATES, len(known))]
    templates = docs.sparkSession.createDataFrame(known, "template int, label string, text string, phrase boolean").select(
        F.struct("template", "label", "phrase", (F.size(F.split("text", " ")) - GRAM + 1).alias("triples")).alias("template"), F.split("text", " ").alias("words")
    )
    texts = docs.select("doc_id", "text").select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("id"), license_words(F.col("text")).alias("words"))
    texts = texts.select(F.struct("id.doc_id", "id.text_hash", F.size("words").cast("long").alias("n_words")).alias("doc"), F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit(""))).alias("words"))
    votes = (
        _triples(texts, "doc", "at")
        .join(F.broadcast(_triples(templates, "template", "template_at").filter("triple is not null")), "triple", "left")
        .filter("template is not null or at = 0")  # the first word stands for texts without a place
        .groupBy("doc", "template", (F.col("at") - F.col("template_at")).alias("diagonal"))
        .agg(F.collect_set("template_at").alias("seen"))
    )
    first, last = F.array_min("seen"), F.array_max("seen")
    row = Window.partitionBy("doc", "template").orderBy(F.col("diagonal") + first, "diagonal")
    apart = F.col("template.phrase") | (F.abs(F.col("diagonal") - F.lag("diagonal").over(row)) > MOST_GAP) | (first <= F.lag(last).over(row))
    merged = (
        votes.withColumn("place", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(row))
        .groupBy("doc", "template", "place")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"),
            F.min(F.col("diagonal") + first).alias("first_word"),
            F.max(F.col("diagonal") + last + GRAM - 1).alias("last_word"),
        )
    )
    phrase, size = F.col("template.phrase"), F.col("template.triples") + GRAM - 1
    shown = F.size(F.array_distinct(F.flatten(F.transform("seen", lambda x: F.sequence(x, x + GRAM - 1)))))
    length = F.col("last_word") - F.col("first_word") + 1
    counts = F.when(phrase, F.size("seen") == F.col("template.triples")).otherwise((shown >= LEAST_SHARE * size) & (length <= size + 2 * MOST_GAP))
    places = merged.select("doc", "template", F.when(counts, F.struct("first_word", "last_word", (shown / size).alias("share"), shown.alias("shown"))).alias("place"))
    return _best_of_overlapping(places)


def _best_of_overlapping(places: DataFrame) -> DataFrame:
    """Keep one template of each stretch that overlapping ones cover; phrases and documents without a place stay."""
    kind = F.coalesce(F.col("template.phrase") | F.col("place").isNull(), F.lit(True)).alias("stays")
    in_text = Window.partitionBy("doc", "stays").orderBy("place.first_word", "template")
    before = F.max("place.last_word").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    anew = F.coalesce(F.col("place.first_word") > before, F.lit(True)).cast("int")
    best = Window.partitionBy("doc", "stays", "stretch").orderBy(F.desc("place.share"), F.desc("place.shown"), "template")
    return (
        places.select("*", kind).withColumn("anew", anew).withColumn("stretch", F.sum("anew").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("rank", F.row_number().over(best)).filter("stays or rank = 1").select("doc", "template", "place")
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` for every document.

    ``n_base`` counts the places of the ``PHRASES``; ``first_word`` and ``last_word`` are the smallest and largest word
    at which one starts, or null.  ``labels`` adds those of the longer templates.  ``score`` is the best share of a
    template that a place shows, or 0.  Null and empty texts have no words.  Rows that repeat both ``doc_id`` and text
    are one document.
    """
    place, phrase = F.col("place"), F.col("template.phrase")
    names = lambda when: F.concat_ws(",", F.array_sort(F.collect_set(F.when(when, F.col("template.label")))))
    based = place.isNotNull() & phrase
    return (
        license_places(docs)
        .groupBy("doc")
        .agg(
            F.count_if(based).alias("n_base"),
            F.min(F.when(based, place.first_word)).cast("long").alias("first_word"),
            F.max(F.when(based, place.first_word)).cast("long").alias("last_word"),
            names(based).alias("base_labels"),
            names(place.isNotNull()).alias("labels"),
            F.coalesce(F.max(place.share), F.lit(0.0)).alias("score"),
        )
        .select("doc.doc_id", "doc.n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
