"""Quality rules, licences, benchmark leaks, languages and shards on small tables."""

import collections
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from rillet.llm import decontamination, language, licenses, quality, sharding

TEXTS = ["", " \n ", "a b c", "a b c a b c", "x x x x x x", "one two three four one two three five", "l1\nl2\nl1\n\n\nl1 \nl2",
         "# * $ % & | < > @", "é É ß 漢 字", "w " * 500, None]


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_follow_their_definition(spark):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id int, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality.measures(docs).select("doc_id", *[F.col("measured")[n] for n in names]).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: plain_counts(text) for i, text in enumerate(TEXTS)}


def prose(rng: random.Random, n: int = 80) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))


def test_sketches_give_quartiles_and_merge(spark):
    values = [(("a", "b")[i % 2], float(i)) for i in range(1, 401)]
    rows = spark.createDataFrame(values, "lang string, v double").select(
        "lang", F.struct(*[F.col("v").alias(m) for m in quality.MEASURES]).alias("measured"))
    fine = quality.sketch(rows, ["lang"])
    whole = quality.merge(fine.withColumn("all", F.lit(1)), ["all"])
    assert sorted(whole.drop("all").collect()) == sorted(quality.sketch(rows, []).collect())
    most = quality.limits(whole, ["all"]).first()["symbol_share"]
    assert most == pytest.approx(300 + 3 * (300 - 100), rel=0.05)


def test_texts_unlike_their_group_are_rejected(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng), "en", "web", "x") for i in range(80)]
    rows += [(100, re.sub(" ", "### ", prose(rng)), "en", "web", "x"), (101, prose(rng).upper(), "en", "web", "x"),
             (102, "too short", "en", "web", "x"), (103, "again and again " * 40, "en", "web", "x"),
             (104, prose(rng), None, None, "x"), (105, None, "en", "web", "x"), (106, prose(rng), "xx", "rare", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    kept = quality.passing_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(80)) | {104, 106}
    assert quality.passing_documents(docs.limit(0)).count() == 0


def test_groups_have_limits_of_their_own(spark):
    rng = random.Random(7)
    marked = lambda share: " ".join(w + "#" * (rng.random() < share) for w in prose(rng).split())
    rows = [(i, marked(0.9), "en", "code") for i in range(60)] + [(100 + i, prose(rng), "en", "web") for i in range(60)]
    rows.append((999, marked(0.9), "en", "web"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.passing_documents(docs).collect()}
    assert kept == {r[0] for r in rows} - {999}


def test_limits_follow_the_texts_and_not_chance(spark):
    rng = random.Random(11)
    # Invented rows of words between bars, with 6 to 9 symbols in 100 characters.
    barred = lambda: " ".join(w + "|" * (i % 5 < 2) for i, w in enumerate(prose(rng, 160).split()))
    rows = [(i, prose(rng, rng.randrange(60, 300)), "en", "web") for i in range(90)]
    rows += [(100 + i, barred(), "en", "web") for i in range(5)]
    rows += [(200, prose(rng) + " R&D for $5 <", "en", "web"), (201, "\n".join([prose(rng, 30)] * 2 + [prose(rng, 90)]), "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shares = quality.measures(docs).where("doc_id between 100 and 199").select("measured.symbol_share").collect()
    assert all(0.06 < r[0] < 0.09 for r in shares)
    assert {r.doc_id for r in quality.passing_documents(docs).collect()} == set(range(90)) | {200, 201}


def test_licences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files")
    cases = {1: ("Under the MIT License or the mit-license.", 2, 2, 6, "mit", "mit"),
             2: ("GNU General Public License, then Apache License", 2, 1, 5, "apache,gpl", "apache,gpl"),
             3: (mit, 0, None, None, "", "mit"),
             4: ("Licensed under CC BY-NC 4.0.", 0, None, None, "", "cc-by-nc"),
             5: ("A license to kill, free of rights", 0, None, None, "", ""),
             6: ("permit license; MIT éLicense", 0, None, None, "", ""),
             7: ("", 0, None, None, "", ""), 8: (None, 0, None, None, "", "")}
    docs = spark.createDataFrame([(i, c[0], "x") for i, c in cases.items()], "doc_id long, text string, labels string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs.union(docs.where("doc_id = 1"))).collect()}
    for i, (_, *wanted) in cases.items():
        r = found[i]
        assert [r.n_base, r.first_word, r.last_word, r.base_labels, r.labels] == wanted, i
        assert (r.score > 0) == (r.labels != "") and r.score <= 1
    assert found[3].n_words == 20 and found[8].n_words == 0
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_all_notices_of_a_file_are_found(spark):
    bsd = ("All rights reserved. Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met")
    rows = [(1, bsd), (2, f"{bsd}: none. Licensed under CC BY-NC 4.0"), (3, " ".join(n for _, n, _ in licenses.NOTICES))]
    rows += [(10 + i, "all rights are reserved by nc, cc and the free license of this software") for i in range(20)]
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == "all-rights-reserved,bsd" and found[2] == "all-rights-reserved,bsd,cc-by-nc"
    assert set(found[3].split(",")) == {label for label, _, _ in licenses.NOTICES}
    assert {found[10 + i] for i in range(20)} == {""}


QUESTION = "Yesterday our friend Anna bought 12 apples and gave 5 of them to Anna before lunch."


@pytest.mark.parametrize("text, held", [
    (QUESTION, True), (f"Before. {QUESTION.lower().replace('anna', 'Anna')} After.", True),
    (QUESTION.replace("Anna", "Zoe").replace("12", "99"), True),
    (QUESTION.replace("Anna", "Zoe", 1), False), ("Our friend went out before lunch and bought bread.", False),
    ("", False), (None, False)])
def test_benchmark_items_are_found_also_with_other_values(spark, text, held):
    items = spark.createDataFrame([(1, QUESTION), (2, "too short"), (3, None)], "item_id long, text string")
    docs = spark.createDataFrame([(5, text, "x"), (None, "something else entirely, of no interest", "y")],
                                 "doc_id long, text string, text_key string")
    found = decontamination.contaminated(docs, items).select("doc_id", "item_id").collect()
    assert found == ([(5, 1)] if held else [])
    clean = decontamination.clean_documents(docs, items)
    assert clean.columns == docs.columns and clean.count() == 2 - held


def test_items_without_a_window_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "What is 17 * 24?"), (2, "Did Ann, Bob, Cleo, Dan, Eve or Finn win 3, 4 or 5?"), (3, "Yes"),
                                   (4, "?")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Solve: what is 17 * 24? Think."), (2, "What is 17 * 25?"), (3, "So did Ann, Bob, Cleo, Dan, Eve or Finn win 3, 4 or 5? No."),
        (4, "yes!"), (5, "Yes, of course it is."), (6, "What is 17 * 24?"), (6, "What is 17 * 24?"), (7, ""), (8, None)],
        "doc_id long, text string")
    found = decontamination.contaminated(docs, items).select("doc_id", "item_id", "covered").collect()
    assert sorted(found) == [(1, 1, 1.0), (3, 2, 1.0), (4, 3, 1.0), (6, 1, 1.0)]
    assert {r.doc_id for r in decontamination.clean_documents(docs, items).collect()} == {2, 5, 7, 8}


def test_benchmark_without_items_leaves_all(spark):
    docs = spark.createDataFrame([(1, QUESTION)], "doc_id long, text string")
    assert decontamination.clean_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == 1


def test_languages_are_told_apart_and_strangers_rejected(spark):
    rng = random.Random(8)
    # Two invented languages with syllables of their own.
    syllables = {"aa": ["ka", "to", "mi", "ru", "se"], "bb": ["sch", "ung", "ein", "lich", "wer"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 4))) for _ in range(60))
    labelled = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
                                     + [(900, None, "aa"), (901, "x", None), (None, "y", "aa")],
                                     "doc_id long, text string, lang string")
    model = language.learn(labelled)
    assert model.languages == ["aa", "bb"]
    rows = [(i, text(lang), lang, False) for i, lang in enumerate(["aa", "bb"] * 20)]
    rows += [(100, "漢字 かな 한국어", None, True), (101, None, "und", True), (102, "12 !?", "und", True), (103, "", "und", True)]
    docs = spark.createDataFrame([(i, t, "zz") for i, t, *_ in rows], "doc_id long, text string, lang string")
    for r in language.predict(docs, model).collect():
        _, _, lang, rejected = rows[r.doc_id if r.doc_id < 100 else r.doc_id - 60]
        assert r.language.rejected == rejected and 0 <= r.language.score <= 1
        assert lang is None or r.language.lang == lang
    assert language.learn(labelled.limit(0)) is None
    assert language.predict(docs, None).where("language.lang != 'und'").count() == 0
    assert language.in_known_language(docs.limit(0)).columns == docs.columns


def test_model_probabilities_add_up(spark):
    import numpy as np
    import pandas as pd

    letters = language.letters_of("abra kadabra abrakad bar")
    table = pd.DataFrame(dict(zip(["g1", "g2", "g3"], language.grams(letters, 3)))).assign(lang="x", n=1)
    model = language.fit(table.groupby(["lang", "g1", "g2", "g3"], as_index=False).n.sum(), 3)
    known = len(model.tables[0][0])
    # After any context the known characters share all but the part kept for unknown ones.
    contexts, weights = model.backoff[0]
    total = np.exp(model.tables[0][1][:, 0]).sum()
    assert total == pytest.approx(1 - np.exp(weights[0, 0]) * (1 - known / language._CHARACTERS), abs=1e-9)


def test_a_long_text_scores_the_same_in_pieces(spark, monkeypatch):
    import pandas as pd

    letters = language.letters_of("abra kadabra abrakad bar")
    table = pd.DataFrame(dict(zip(["g1", "g2", "g3"], language.grams(letters, 3)))).assign(lang="x", n=1)
    model = language.fit(table, 3)
    text = "abrakadabra und bar, " * 30
    whole = model.nats(text)
    for size in (1, 2, 7, 100):
        monkeypatch.setattr(language, "_CHARS_AT_ONCE", size)
        assert model.nats(text) == pytest.approx(whole)


def test_shards_keep_their_limit(spark):
    rng = random.Random(9)
    rows = [(i, "x" * rng.randrange(300), i) for i in range(400)] + [(7, "same" * 20, 0)] * 60 + [(None, None, 1), (1, "y" * 5000, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prefix long")
    placed = sharding.assign_shards(docs, 2000)
    assert sorted(placed.drop("shard").collect(), key=str) == sorted(rows, key=str)
    sizes = {(r.prefix, r.part): r.b for r in placed.groupBy("shard.prefix", "shard.part").agg(F.sum("shard.bytes").alias("b")).collect()}
    assert sorted(sizes.values())[-1] == 5000 and sorted(sizes.values())[-2] <= 2000
    prefixes = {p for p, _ in sizes}
    assert not any(a != b and b.startswith(a) for a in prefixes for b in prefixes)


def test_everything_fits_one_shard(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert [r.shard.prefix for r in sharding.assign_shards(docs).collect()] == ["", ""]
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_ten_thousand_notices_in_one_text(spark):
    label, notice, _ = next(n for n in licenses.NOTICES if n[0] == "unlicense")
    docs = spark.createDataFrame([(1, f"{notice}. " * 10_000), (2, notice)], "doc_id long, text string")
    started = time.monotonic()
    assert {(r.doc_id, r.labels) for r in licenses.scan_licenses(docs).collect()} == {(1, label), (2, label)}
    assert time.monotonic() - started < 60
