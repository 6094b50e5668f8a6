"""Quality rules with limits that adapt to each language and source.

Fixed rules catch texts that are too short or mostly repetition. Beyond them,
each text's measures are compared with those of its own language and source:
a text that lies far above the upper quartile there is rejected. How far is
set by the spread of the group and its language, and by how much the text's
own counts could be chance, so that single symbols or one repeated line don't
stand out where most texts have none.

Quartiles come from quantile sketches: counts of values per bucket, where
bucket bounds grow by a constant factor. Such sketches merge by adding
counts, are the same whatever the order of rows, and give each quantile
within the relative error that the factor sets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rillet.llm.common import WHITE_SPACE, ascii_words, let, written
from rillet.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
CAPITALS = "A-Z"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

BUCKET_FACTOR = 1.02
LEAST_VALUE = 1e-4
MIN_GROUP = 50
SPREADS_ABOVE = 3.0
TAIL_QUANTILE = 0.85
# Measure and what it counts. Words are repeated by whole lines, so those are counted in lines.
MEASURES = {"symbol_share": "n_symbols", "capital_share": "n_capitals", "repeat_share": "n_repeat_lines",
            "dup_line_share": "n_dup_lines", "chars_per_word": "n_words"}


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that the text holds twice or more.

    Windows are compared by a 64-bit hash. Sorting them with their places
    brings equal ones together, so the work grows with n log n.
    """
    def cover(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ranked, lambda r: let(
            F.sort_array(F.filter(F.transform(r, lambda x, k: F.when(
                (x["h"] == F.get(r, k - 1)["h"]) | (x["h"] == F.get(r, k + 1)["h"]), x["i"])), F.isnotnull)),
            lambda found: F.aggregate(
                F.transform(found, lambda at, k: F.least(F.lit(size), F.coalesce(F.get(found, k + 1) - at, F.lit(size)))),
                F.lit(0).cast("long"), lambda total, more: total + more)))

    hashes = let(words, lambda w: F.slice(
        F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, size)])),
        1, F.greatest(F.size(w) - (size - 1), F.lit(0))))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
               .otherwise(cover(h)))


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``measured``: counts and shares of each whole text.

    Words are runs of anything but ASCII white space. A NULL text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    number_of = lambda chars: F.regexp_count(text, F.lit(f"[{chars}]")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    counted = docs.withColumn("words", ascii_words(F.col("text"))).withColumn("measured", F.struct(
        F.size("words").cast("long").alias("n_words"),
        (F.length(text) - number_of(WHITE_SPACE)).alias("word_chars"),
        number_of(SYMBOLS).alias("n_symbols"),
        number_of(CAPITALS).alias("n_capitals"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"))).drop("words")
    m = F.col("measured")
    share = lambda part, whole: F.when(m[whole] > 0, m[part] / m[whole]).otherwise(0.0)
    return counted.withColumn("measured", m.withField("symbol_share", share("n_symbols", "word_chars"))
                              .withField("capital_share", share("n_capitals", "word_chars"))
                              .withField("repeat_share", share("n_repeat_words", "n_words"))
                              .withField("dup_line_share", share("n_dup_lines", "n_lines"))
                              .withField("chars_per_word", share("word_chars", "n_words"))
                              .withField("n_repeat_lines", share("n_repeat_words", "n_words") * m["n_lines"]))


def base_failed() -> Column:
    """Too few words, or over half of them in repeated windows."""
    m = F.col("measured")
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def sketch(measured: DataFrame, keys: list[str]) -> DataFrame:
    """Quantile sketches: (keys, measure, bucket, n) over rows with a column ``measured``."""
    values = F.explode(F.create_map(*[x for name in MEASURES for x in (F.lit(name), F.col("measured")[name])]))
    bucket = F.when(F.col("value") > LEAST_VALUE,
                    F.ceil(F.log(F.col("value") / LEAST_VALUE) / F.log(F.lit(BUCKET_FACTOR)))).otherwise(0)
    return (measured.select(*keys, values.alias("measure", "value"))
            .groupBy(*keys, "measure", bucket.cast("int").alias("bucket")).agg(F.count("*").alias("n")))


def merge(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """The sketches of coarser groups, by adding counts."""
    return sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))


def limits(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, <measure>, ...): the highest accepted value of each measure per group of at least
    ``MIN_GROUP`` texts.

    The spread is that between the group's quartiles, or the upper tail of all
    groups with the same first key if that is wider.
    """
    value = F.when(F.col("bucket") > 0, LEAST_VALUE * F.pow(F.lit(BUCKET_FACTOR), F.col("bucket"))).otherwise(0.0)
    ranked = sketches.withColumn("value", value)
    for name, group in (("own", Window.partitionBy(*keys, "measure")), ("wide", Window.partitionBy(keys[0], "measure"))):
        ranked = (ranked.withColumn(f"{name}_total", F.sum("n").over(group))
                  .withColumn(f"{name}_rank", F.sum("n").over(group.orderBy("bucket")) / F.col(f"{name}_total")))
    quantile = lambda name, q: F.min(F.when(F.col(f"{name}_rank") >= q, F.col("value")))
    tail = quantile("wide", TAIL_QUANTILE).over(group) - quantile("wide", 0.75).over(group)
    spread = F.greatest(quantile("own", 0.75) - quantile("own", 0.25), F.first("tail"))
    return (ranked.withColumn("tail", tail).where(F.col("own_total") >= MIN_GROUP).groupBy(*keys, "measure")
            .agg((quantile("own", 0.75) + SPREADS_ABOVE * spread).alias("most"))
            .groupBy(*keys).pivot("measure", list(MEASURES)).agg(F.first("most")))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """(lang, source, most): limits for each language and source found in ``measured``.

    A pair with too few texts takes the limits of its language, and a language
    with too few those of the whole corpus; without these there is no limit.
    """
    fine = written(sketch(measured, ["lang", "source"]), "quality-sketches")
    by_lang = merge(fine, ["lang"])
    everything = merge(fine, []).withColumn("all", F.lit(True))
    most = lambda df, keys, name: limits(df, keys).select(*keys, F.struct(*MEASURES).alias(name))
    pairs = fine.select("lang", "source").distinct().withColumn("all", F.lit(True))
    own = most(fine, ["lang", "source"], "own").withColumnsRenamed({"lang": "l", "source": "s"})
    wider = most(by_lang, ["lang"], "wider").withColumnRenamed("lang", "l")
    found = (pairs.join(own, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
             .drop("l", "s").join(wider, F.col("lang").eqNullSafe(F.col("l")), "left").drop("l")
             .join(most(everything, ["all"], "widest"), "all", "left"))
    return written(found.select("lang", "source", F.coalesce("own", "wider", "widest").alias("most")),
                   "quality-limits")


def certain(measure: str) -> Column:
    """A measure less the part that chance could add to what it counts."""
    m = F.col("measured")
    return m[measure] * (1 - SPREADS_ABOVE / F.sqrt(F.greatest(m[MEASURES[measure]], F.lit(1))))


def judged(measured: DataFrame, most: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: neither failed by the fixed rules nor above a limit of its group."""
    own = most.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), "most")
    above = reduce(Column.__or__, [
        F.coalesce(certain(m) > F.col("most")[m], F.lit(False)) for m in MEASURES])
    return (measured.join(own, F.col("lang").eqNullSafe(F.col("limit_lang"))
                          & F.col("source").eqNullSafe(F.col("limit_source")), "left")
            .withColumn("kept", ~base_failed() & ~above).drop("limit_lang", "limit_source", "most"))


def passing_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang, source and more) that pass the fixed and the adaptive rules.

    All columns are kept, and repeated rows stay. A NULL language or source is
    a group like any other. An empty table gives an empty result.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    measured = written(measures(docs.select("text", "lang", "source", whole)).drop("text"), "quality-measures")
    return judged(measured, adaptive_limits(measured)).where("kept").select("document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    measured = written(measures(docs).drop("text"), "quality-measures")
    result = judged(measured, adaptive_limits(measured))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return result.select("doc_id", *[F.col("measured")[c].alias(c) for c in counts],
                         base_failed().alias("base_failed"), "kept")
