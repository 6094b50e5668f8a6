"""Licence notices in documents, found through a positional index of rare words.

Each known notice is a run of words with a key phrase that it can't do
without, and is indexed by the word of that phrase that is rarest in the
corpus. Each place of such a word in a file says where the notice would start. Notices are accepted where the key phrase stands in the right
place and enough of the other words, weighted by rarity, do too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rillet.llm.common import let, small_side, written
from rillet.sources.tables import read_table

# Phrases whose places are counted, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Public licence notices: label, words of the notice, key phrase.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation",
     "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted", "permission to use copy modify and or distribute this software"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4 0"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
]
VOCABULARY = sorted({word for _, notice, _ in NOTICES for word in notice.split()})
# Each key phrase holds one of these words; a file without any needs no look-up.
TRIGGERS = ["license", "permission", "redistribution", "attribution", "cc", "unencumbered", "rights"]

LEAST_SHARE = 0.6
_NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def license_words(docs: DataFrame) -> DataFrame:
    """(doc_id, row, n_words, found, places) per row of ``docs`` (doc_id, text).

    ``row`` numbers the rows, ``found`` is the set of licence words in the
    text, and ``places`` holds their positions where a licence is possible.
    Words are runs of digits, letters and non-ASCII characters.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), _NO_WORD), "")
    vocabulary = F.array(*map(F.lit, VOCABULARY))
    with_words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words"))
    counted = with_words.select("doc_id", F.size("words").cast("long").alias("n_words"), "words",
                                F.array_intersect("words", vocabulary).alias("found"))
    places = F.filter(F.transform("words", lambda word, at: F.struct(at.cast("long").alias("at"), word.alias("word"))),
                      lambda x: x["word"].isin(VOCABULARY))
    possible = F.arrays_overlap("found", F.array(*map(F.lit, TRIGGERS)))
    return counted.select("doc_id", F.monotonically_increasing_id().alias("row"), "n_words", "found",
                          F.when(possible, places).alias("places"))


def phrase_starts(places: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand one after the other, in order."""
    first, *rest = phrase.split()
    return let(places, lambda p: F.transform(F.filter(p, lambda x, i: (x["word"] == first) & _next(p, x, i, rest)),
                                             lambda x: x["at"]))


def _next(places: Column, at: Column, index: Column, words: list[str]) -> Column:
    """Whether ``words`` take the entries after ``index`` and directly follow its word."""
    same = F.lit(True)
    for k, word in enumerate(words, 1):
        later = F.get(places, index + k)
        same = same & F.coalesce((later["word"] == word) & (later["at"] == at["at"] + k), F.lit(False))
    return same


def word_rarity(files: DataFrame) -> DataFrame:
    """(word, idf) of each licence word over all ``files``."""
    total = files.agg(F.count("*").alias("n"))
    counts = files.select(F.explode("found").alias("word")).groupBy("word").agg(F.count("*").alias("df"))
    return written(counts.select("word", F.log((F.lit(total.first().n) + 1) / F.col("df")).alias("idf")), "word-rarity")


def notice_index(spark: SparkSession, rarity: DataFrame) -> DataFrame:
    """One row per notice whose key phrase the corpus has the words of: the phrase's rarest word, its place,
    and the notice's label, key phrase and weights."""
    notices = spark.range(1).select(F.posexplode(F.array(*[
        F.struct(F.lit(label).alias("label"), F.split(F.lit(notice), " ").alias("notice_words"),
                 F.split(F.lit(key), " ").alias("key"), F.lit(len(notice[:notice.index(key)].split())).alias("key_at"))
        for label, notice, key in NOTICES])).alias("notice", "n")).select("notice", "n.*")
    words = notices.select("*", F.posexplode("notice_words").alias("place", "word")).join(rarity, "word")
    weights = words.groupBy("notice").agg(F.sort_array(F.collect_list(F.struct("place", "word", "idf"))).alias("weights"))
    in_key = F.col("place").between(F.col("key_at"), F.col("key_at") + F.size("key") - 1)
    rarest = words.where(in_key).groupBy("notice", "label", "key", "key_at").agg(
        F.max(F.struct("idf", "word", "place")).alias("rarest"), F.count("*").alias("n"))
    return (rarest.where(F.col("n") == F.size("key")).join(weights, "notice")
            .select("notice", "label", "key", "key_at", "weights", "rarest.word", "rarest.place"))


def found_notices(files: DataFrame) -> DataFrame:
    """(row, label, share) of the notices that stand in ``files``, each file's best share per label."""
    rarity = word_rarity(files)
    index = written(notice_index(files.sparkSession, rarity), "notice-index")
    weight = F.aggregate("weights", F.lit(0.0), lambda total, x: total + x["idf"])
    postings = written(index.select("notice", "label", "key_at", F.size("key").alias("key_size"), F.col("word").alias("rarest"),
                                    weight.alias("weight"), F.inline("weights")), "notice-postings")
    in_key = F.col("place").between(F.col("key_at"), F.col("key_at") + F.col("key_size") - 1)
    # places that agree on where a notice would start count together; repeated notices cost no more than their words
    starts = (files.where("places is not null").select("row", "found", F.inline("places")).join(small_side(postings), "word")
              .where(F.array_contains("found", F.col("rarest")))
              .groupBy("row", "notice", "label", "key_size", "weight", (F.col("at") - F.col("place")).alias("start"))
              .agg(F.sum("idf").alias("standing"), F.count_if(in_key).alias("key_found")))
    return (starts.where(F.col("key_found") == F.col("key_size"))
            .groupBy("row", "label").agg(F.max(F.col("standing") / F.col("weight")).alias("share"))
            .where(F.col("share") >= LEAST_SHARE))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of base phrases), first_word and
    last_word (their smallest and largest start), base_labels, labels (base
    labels and those of notices, sorted, comma-joined) and score (the best
    notice's share of weight in place; 1 for a base phrase alone). NULL and
    empty texts have no words and no labels. Repeated rows stay repeated.
    """
    files = written(license_words(docs), "license-words")
    phrases = F.array(*[F.struct(phrase_starts(F.col("places"), phrase).alias("starts"), F.lit(label).alias("label"))
                        for phrase, label in BASE_PHRASES.items()])
    starts = F.flatten(F.transform("phrases", lambda p: F.coalesce(p["starts"], F.array().cast("array<bigint>"))))
    base = files.select("doc_id", "row", "n_words", phrases.alias("phrases")).select(
        "doc_id", "row", "n_words", starts.alias("starts"),
        F.transform(F.filter("phrases", lambda p: F.size(p["starts"]) > 0), lambda p: p["label"]).alias("base"))
    notices = found_notices(files).groupBy("row").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    joined = base.join(small_side(written(notices, "license-notices")), "row", "left")
    text = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return joined.select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"), F.array_max("starts").alias("last_word"),
        text(F.col("base")).alias("base_labels"),
        text(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
