"""Language identification by character language models.

For each language an interpolated Kneser-Ney model of character n-grams is
learned from labelled documents. A text gets the language whose model needs
the fewest nats per character. Texts that fit even the best model much worse
than labelled documents do are rejected.

All languages share one sorted array of n-gram hashes per order, with a row
of log probabilities per hash, one column per language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rillet.llm.common import written
from rillet.session import ship_package
from rillet.sources.tables import read_table

UNKNOWN = "und"
ORDER = 3
DISCOUNT = 0.75
DOCS_PER_LANGUAGE = 400
SAMPLE_PARTS = 256
CALIBRATION_SHARE = 4
REJECT_QUANTILE, REJECT_MARGIN = 0.99, 2.5
_CHARS_AT_ONCE = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CHARACTERS = 1 << 16  # for a character that no language has, one in so many


@cache
def _letters() -> np.ndarray:
    """By code point: the lower-case letter's code point, or 0 for anything but a letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def letters_of(text: str) -> np.ndarray:
    """Lower-case letters of a text, with 0 for each run of other characters and at the start.

    Empty if the text has no letter.
    """
    codes = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4")]
    kept = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    return kept if len(kept) > 1 else kept[:0]


def grams(letters: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the n-grams that end at each letter from the second on, for n from 1 to ``order``.

    Where the text has fewer letters before, the gram reaches over its start as if it were blank.
    """
    padded = np.concatenate([np.zeros(max(0, order - 2), np.uint32), letters]).astype(np.uint64) + np.uint64(1)
    n, found, hashed = len(letters) - 1, [], None
    for size in range(1, order + 1):
        column = padded[len(padded) - n - size + 1:len(padded) - size + 1]
        hashed = column * _STEP if hashed is None else hashed + column * _power(size)
        found.append(hashed)
    return found


@cache
def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_STEP), n, 1 << 64))


@dataclass
class LanguageModel:
    """``tables[n]``: sorted hashes and log probabilities of the (n+1)-grams seen in any language;
    ``backoff[n]``: sorted hashes of n-gram contexts and the log weights of the shorter gram after them."""

    languages: list[str]
    order: int
    tables: list[tuple[np.ndarray, np.ndarray]]
    backoff: list[tuple[np.ndarray, np.ndarray]]
    limits: np.ndarray

    def nats(self, text: str) -> np.ndarray | None:
        """Nats per character under each language's model; None if the text has no letter."""
        letters = letters_of(text)
        if not len(letters):
            return None
        total, before = np.zeros(len(self.languages)), max(1, self.order - 1)
        for at in range(1, len(letters), _CHARS_AT_ONCE):
            total += self._sum(letters[max(0, at - before):at + _CHARS_AT_ONCE], min(at, before) - 1)
        return -total / (len(letters) - 1)

    def _sum(self, letters: np.ndarray, skip: int) -> np.ndarray:
        sizes = [g[skip:] for g in grams(letters, self.order)]
        total, open_at = np.zeros(len(self.languages)), None
        for n in range(self.order - 1, -1, -1):
            hashes, logs = self.tables[n]
            looked = sizes[n] if open_at is None else sizes[n][open_at]
            row, found = _find(hashes, looked)
            total += np.bincount(row[found], minlength=0) @ logs[:row[found].max() + 1] \
                if found.sum() > len(hashes) else logs[row[found]].sum(0, dtype=np.float64)
            missed = np.flatnonzero(~found)
            open_at = missed if open_at is None else open_at[missed]
            if not len(open_at):
                return total
            if n:
                contexts, weights = self.backoff[n]
                row, found = _find(contexts, _context(sizes[n][open_at], sizes[0][open_at]))
                total += weights[row[found]].sum(0, dtype=np.float64)
        return total - len(open_at) * np.log(_CHARACTERS)


def _context(gram: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of an n-gram without its last character."""
    return gram - last


def _find(sorted_hashes: np.ndarray, looked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row = np.minimum(np.searchsorted(sorted_hashes, looked), len(sorted_hashes) - 1)
    return row, sorted_hashes[row] == looked


def fit(counts: pd.DataFrame, order: int = ORDER, discount: float = DISCOUNT) -> LanguageModel:
    """Interpolated Kneser-Ney models from counts of the longest n-grams.

    ``counts`` has lang, n (count) and g1, ..., g<order>: the hashes of the
    grams of each length that end with the n-gram's last character.
    """
    languages = sorted(counts.lang.unique())
    column = {lang: i for i, lang in enumerate(languages)}
    counts = counts.assign(lang=counts.lang.map(column))
    tables, backoff = [], []
    for n in range(1, order + 1):
        gram = f"g{n}"
        if n == order:
            seen = counts
        else:  # a shorter gram counts once for each different character before it
            seen = counts.drop_duplicates(["lang", f"g{n + 1}"]).assign(n=1)
        hashes = np.unique(seen[gram].to_numpy(np.uint64))
        row = np.searchsorted(hashes, seen[gram].to_numpy(np.uint64))
        count = np.zeros((len(hashes), len(languages)))
        np.add.at(count, (row, seen.lang), seen.n)
        last = np.zeros(len(hashes), np.uint64)
        last[row] = seen.g1.to_numpy(np.uint64)
        contexts, of = np.unique(_context(hashes, last), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, of, count)
        np.add.at(kinds, of, count > 0)
        with np.errstate(invalid="ignore", divide="ignore"):
            weight = np.where(total > 0, discount * kinds / total, 1.0)
            own = np.where(total[of] > 0, np.maximum(count - discount, 0) / total[of], 0.0)
        if n == 1:
            shorter = np.full(count.shape, 1 / _CHARACTERS)
        else:
            tail = counts.drop_duplicates(gram).set_index(gram)[f"g{n - 1}"].loc[hashes].to_numpy(np.uint64)
            shorter = np.exp(tables[-1][1][np.searchsorted(tables[-1][0], tail)])
        tables.append((hashes, np.log(own + weight[of] * shorter)))
        backoff.append((contexts, np.log(weight)))
    return LanguageModel(languages, order, tables, backoff, np.full(len(languages), np.inf))


def _sample(docs: DataFrame, docs_per_language: int) -> DataFrame:
    """(doc_id, lang, nth) of up to so many documents of each language, by the hash of their id.

    Each language is ranked in ``SAMPLE_PARTS`` parts first, so that no task gets all of its ids.
    """
    ids = docs.where("lang is not null and text is not null and doc_id is not null").select(
        "doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    part = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(SAMPLE_PARTS))
    for keys in (["lang", part], ["lang"]):
        order = Window.partitionBy(*keys).orderBy("hash", "doc_id")
        ids = ids.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= docs_per_language)
    return ids.drop("hash")


def learn(labelled: DataFrame, order: int = ORDER, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel | None:
    """A model of the languages in ``labelled`` (doc_id, text, lang), or None if no row has all three.

    Learns from at most ``docs_per_language`` whole documents of each language.
    Three quarters of them give the counts, and the rest, scored by the model,
    give the limit of each language beyond which texts are rejected.
    """
    ship_package(labelled.sparkSession)
    names = [f"g{n}" for n in range(1, order + 1)]
    chosen = written(_sample(labelled, docs_per_language), "language-sample")
    texts = labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = written(texts.select("lang", "text", (F.col("nth") % CALIBRATION_SHARE == 0).alias("check")),
                    "language-sample-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                letters = letters_of(text)
                if len(letters):
                    table = pd.DataFrame(dict(zip(names, (g.view(np.int64) for g in grams(letters, order)))))
                    table = table.groupby(names, as_index=False).size().rename(columns={"size": "n"})
                    yield pa.RecordBatch.from_pandas(table.assign(lang=lang)[["lang", *names, "n"]],
                                                     preserve_index=False)

    schema = ", ".join(["lang string", *(f"{g} long" for g in names), "n long"])
    counts = (texts.where("not check").select("lang", "text").mapInArrow(count, schema)
              .groupBy("lang", *names).agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    counts[names] = counts[names].to_numpy(np.int64).view(np.uint64)
    model = fit(counts, order)
    checks = texts.where("check").toPandas()
    scored = [(lang, nats[model.languages.index(lang)]) for lang, text in zip(checks.lang, checks.text)
              if lang in model.languages and (nats := model.nats(text)) is not None]
    for i, lang in enumerate(model.languages):
        own = [nats for of, nats in scored if of == lang]
        if own:
            model.limits[i] = np.quantile(own, REJECT_QUANTILE) + REJECT_MARGIN
    return model


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with a struct column ``language`` (lang, score, nats, rejected), from its column text alone.

    ``lang`` is ``und`` where the text is NULL or has no letter, or where
    there is no model; such rows are rejected with a score of 0. Otherwise
    ``score`` is the share of the best language in the sum of all languages'
    mean character probabilities. Ties go to the first language by name. A
    column of ``docs`` that is itself called language is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = "lang string, score double, nats double, rejected boolean"

    @F.pandas_udf(kind)
    def classify(texts: pd.Series) -> pd.DataFrame:
        model, rows = shared.value, []
        for text in texts:
            nats = model.nats(text) if model and text else None
            if nats is None:
                rows.append((UNKNOWN, 0.0, None, True))
                continue
            best = int(np.argmin(nats))
            score = 1 / np.exp(nats[best] - nats).sum()
            rows.append((model.languages[best], float(score), float(nats[best]), bool(nats[best] > model.limits[best])))
        return pd.DataFrame(rows, columns=["lang", "score", "nats", "rejected"])

    return docs.withColumn("language", classify("text"))


def _learnable(docs: DataFrame) -> DataFrame:
    """The two thirds of documents, by the checksum of their id, that models learn from."""
    return docs.where(~_held_out())


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang and more) whose text fits one of its languages."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    judged = predict(docs.select("text", whole), learn(_learnable(docs)))
    return judged.where("not language.rejected").select("document.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one third of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    judged = predict(docs.select("doc_id", "text"), learn(_learnable(docs)))
    return judged.select("doc_id", _held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                         F.col("language.score").alias("score"), F.col("language.nats").alias("nats"),
                         F.col("language.rejected").alias("rejected"))
