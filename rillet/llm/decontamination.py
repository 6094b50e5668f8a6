"""Documents that hold a benchmark item, word for word or with other numbers and names.

Texts become templates: numbers, the units after them and names inside
sentences turn into typed placeholders. Windows of template words are hashed,
and a document's windows are joined with those of all items. Where windows
line up, the words behind the placeholders are compared: each value of the
item must stand for one value in the document throughout.

Items too short or too full of placeholders for any window are looked for word
for word, as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rillet.llm.common import is_empty, let, small_side, written
from rillet.sources.tables import read_table

WINDOW = 5
LEAST_WORDS = 3
LEAST_COVERED = 0.5

# Placeholders are private-use characters, so that no word equals one.
NUMBER, UNIT, NAME = "\ue000", "\ue001", "\ue002"
UNITS = ("mm cm dm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hours minutes seconds days weeks "
         "months years percent dollars euros pounds cents usd eur gbp k c f w kw v a hz mph kmh").split()
_NUMBER = r"\p{N}+(?:[.,]\p{N}+)*"
_LETTERS = r"[\p{L}\p{M}]"


def template(text: Column) -> Column:
    """The lower-case words of a text, with placeholders for numbers, units after them and names.

    A name is a capitalised word that follows a word or a comma, and so starts no sentence.
    """
    named = F.regexp_replace(text, rf"\p{{Lu}}(?<=[\p{{L}}\p{{N}},;] .)\p{{Ll}}{_LETTERS}*", NAME)
    numbered = F.regexp_replace(F.lower(named), _NUMBER, f" {NUMBER} ")
    united = F.when(F.contains(numbered, F.lit(NUMBER)),
                    F.regexp_replace(numbered, rf"(?<={NUMBER} {{1,2}})(?:{'|'.join(UNITS)})(?!{_LETTERS})", UNIT))
    return F.array_remove(F.split(F.coalesce(united, numbered, F.lit("")),
                                  rf"[^\p{{L}}\p{{M}}{NUMBER}-{NAME}]+"), "")


def plain_words(text: Column) -> Column:
    """The words that ``template`` makes its entries from, one for one, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"{_NUMBER}|{_LETTERS}+"), F.lit(0))


def windows(words: Column) -> Column:
    """A 64-bit hash of each window of template words, in order."""
    return let(words, lambda w: F.slice(
        F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, WINDOW)])),
        1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, place, window, n_windows) for the windows with enough words that are no placeholders."""
    words = benchmark.where("text is not null").select("item_id", template(F.col("text")).alias("words"))
    placed = words.select("item_id", "words", F.posexplode(windows(F.col("words"))).alias("place", "window"))
    plain = F.filter(F.slice("words", F.col("place") + 1, WINDOW), lambda w: ~w.isin(NUMBER, UNIT, NAME))
    kept = placed.where(F.size(plain) >= LEAST_WORDS).select("item_id", "place", "window").distinct()
    sizes = kept.groupBy("item_id").agg(F.countDistinct("place").alias("n_windows"))
    return kept.join(sizes, kept.item_id.eqNullSafe(sizes.item_id)).drop(sizes.item_id)


def whole_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, n_words, words) for the items without such a window: how many plain words, and their hash."""
    is_plain = lambda w: ~w.isin(NUMBER, UNIT, NAME)
    has_window = let(template(F.col("text")), lambda words: F.exists(
        F.transform(words, lambda x, i: (i <= F.size(words) - WINDOW)
                    & (F.size(F.filter(F.slice(words, i + 1, WINDOW), is_plain)) >= LEAST_WORDS)), lambda x: x))
    words = benchmark.where("text is not null").where(~has_window).select("item_id", plain_words(F.col("text")).alias("words"))
    return words.where(F.size("words") > 0).select("item_id", F.size("words").alias("n_words"), F.xxhash64("words").alias("words"))


def _held_whole(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, text_key, item_id, covered) for each of ``items`` whose words a document holds in a row.

    One or two words are no sign of an item, unless the document has no others.
    """
    lengths = [r.n_words for r in items.select("n_words").distinct().collect()]
    runs = let(plain_words(F.col("text")), lambda words: F.array_distinct(F.flatten(F.transform(
        F.filter(F.array(*map(F.lit, lengths)),
                 lambda n: (n == F.size(words)) | ((n < F.size(words)) & (n >= LEAST_WORDS))),
        lambda n: F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda at: F.xxhash64(F.slice(words, at, n)))))))
    texts = docs.where("text is not null").select("doc_id", F.md5("text").alias("text_key"), F.explode(runs).alias("words"))
    return (texts.join(small_side(items), "words").select("doc_id", "text_key", "item_id", F.lit(1.0).alias("covered"))
            .distinct())


def _consistent(aligned: DataFrame, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The alignments whose slots agree. Those of items without placeholders need no look at the texts."""
    slots = benchmark.where("text is not null").select(
        F.col("item_id").alias("slot_item"), plain_words(F.col("text")).alias("item_words"),
        let(template(F.col("text")), lambda w: F.filter(
            F.transform(w, lambda x, i: F.when(x.isin(NUMBER, UNIT, NAME), i)), F.isnotnull)).alias("slots"))
    slots = slots.where(F.size("slots") > 0)
    same_item = F.col("item_id").eqNullSafe(F.col("slot_item"))
    slotted = written(aligned.join(slots, same_item), "slotted-alignments")
    plain = aligned.join(slots, same_item, "left_anti")
    if is_empty(slotted):
        return plain
    texts = docs.select(F.md5("text").alias("text_key"), plain_words(F.col("text")).alias("doc_words"))
    texts = texts.join(small_side(written(slotted.select("text_key").distinct(), "slotted-texts")),
                       "text_key", "left_semi").dropDuplicates(["text_key"])
    covered = F.filter("slots", lambda s: F.exists("places", lambda p: (s >= p) & (s < p + WINDOW)))
    pairs = F.transform(covered, lambda s: F.struct(
        F.get("item_words", s).alias("item"), F.get("doc_words", s + F.col("shift")).alias("doc")))
    agree = let(pairs, lambda p: F.size(F.array_distinct(p)) == F.size(F.array_distinct(p["item"])))
    return plain.unionByName(slotted.join(texts, "text_key").where(agree).select(plain.columns))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_key, item_id, covered) for each document and item that it holds.

    ``covered`` is the share of the item's windows found in the document, at
    least ``LEAST_COVERED``; ``text_key`` is the MD5 of the text. Items without
    a window are covered if the document holds all their words in a row. NULL
    and empty texts match nothing. Repeated rows give one result; items with equal
    texts are all named.
    """
    items = written(item_windows(benchmark), "item-windows")
    texts = docs.where("text is not null").select("doc_id", F.md5("text").alias("text_key"),
                                                  windows(template(F.col("text"))).alias("windows"))
    places = texts.select("doc_id", "text_key", F.posexplode("windows").alias("at", "window"))
    aligned = (places.join(small_side(items), "window")
               .groupBy("doc_id", "text_key", "item_id", "n_windows", (F.col("at") - F.col("place")).alias("shift"))
               .agg(F.collect_set("place").alias("places")))
    held = _consistent(written(aligned, "item-alignments"), docs, benchmark)
    covered = F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.first("n_windows")
    found = (held.groupBy("doc_id", "text_key", "item_id").agg(covered.alias("covered"))
             .where(F.col("covered") >= LEAST_COVERED))
    whole = written(whole_items(benchmark), "whole-items")
    return found if is_empty(whole) else found.unionByName(_held_whole(docs, whole)).groupBy(
        "doc_id", "text_key", "item_id").agg(F.max("covered").alias("covered"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    found = written(contaminated(docs, benchmark).select("text_key").distinct(), "contaminated-texts")
    return (docs.select(whole, F.md5("text").alias("text_key"))
            .join(small_side(found), "text_key", "left_anti").select("document.*"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    found = contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "covered")
