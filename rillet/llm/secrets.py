"""Secrets in versioned texts, found once per content.

A corpus or repository holds the same content under many paths and in many
versions. Each content (a blob) is addressed by its SHA-256, and a ledger
remembers which rules have searched which blob and what they found. A scan
searches only pairs of blob and rule that the ledger lacks, adds them to it,
and joins the findings back to every row that holds the blob.

A ledger is a folder of Parquet files with the columns ``blob``, ``rules`` (the
versions of the rules that searched it) and ``spans`` (what each of them found).
Rows are only added, each complete in itself, so a scan that was cut short is
finished by the next one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rillet.llm.common import small_batches, small_side, written
from rillet.session import list_folder, scratch_path, ship_package
from rillet.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``measured`` has ``least`` characters or more.

    Letters in the pattern match in either case if ``any_case``, ASCII letters only.
    """

    kind: str
    pattern: str
    measured: int = 0
    least: int = 1
    any_case: bool = False

    @property
    def version(self) -> str:
        """Names the rule as it is now; any change gives another version, for which all blobs are searched again."""
        return f"{self.kind}-{sha256(repr(self).encode()).hexdigest()[:12]}"

    def find(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each match, leftmost first and without overlap."""
        matches = re.finditer(self.pattern, text, re.ASCII | (re.IGNORECASE if self.any_case else 0))
        return [m.span() for m in matches if len(m[self.measured]) >= self.least]


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         measured=2, least=12, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    # the length is part of the pattern, as single hexadecimal letters are everywhere
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Each pattern can begin only where no earlier attempt has read, so long texts take linear time.
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"(?<![A-Za-z0-9_])gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"(?<![A-Za-z0-9-])xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("url_password", r"://[^\s/:@]+:([^\s/:@]+)@", measured=1, least=8),
)

SPANS = "array<struct<kind: string, start: long, end: long>>"
LEDGER_SCHEMA = "blob string, rules array<string>, spans array<struct<rule: string, start: long, end: long>>"
_FOUND = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def blob_address(text: Column) -> Column:
    """SHA-256 of a text; NULL is the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _search(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ledger rows for blobs (blob, text, rules: the versions to search for)."""
    ship_package(blobs.sparkSession)
    by_version = {rule.version: rule for rule in rules}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for text, wanted in zip(batch.column("text"), batch.column("rules").to_pylist()):
                text = text.as_py() or ""
                found.append([{"rule": version, "start": a, "end": b}
                              for version in wanted for a, b in by_version[version].find(text)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), batch.column("rules"), pa.array(found, _FOUND)], ["blob", "rules", "spans"])

    return blobs.select("blob", "text", "rules").mapInArrow(run, LEDGER_SCHEMA)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows, none if it does not exist yet."""
    if not list_folder(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def update_ledger(texts: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Search the blobs of ``texts`` (text) for every rule that has not searched them, and add them to the ledger.

    Copies are combined before the shuffle and searched once.
    """
    spark = texts.sparkSession
    versions = F.array(*[F.lit(rule.version) for rule in rules])
    blobs = texts.select(blob_address(F.col("text")).alias("blob"), "text")
    seen = read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule"))
    if seen.take(1):
        done = written(seen.groupBy("blob").agg(F.collect_set("rule").alias("done")), "searched-blobs")
        blobs = blobs.join(small_side(done), "blob", "left").withColumn(
            "rules", F.array_except(versions, F.coalesce("done", F.array().cast("array<string>"))))
    else:
        blobs = blobs.withColumn("rules", versions)
    unseen = blobs.where(F.size("rules") > 0).groupBy("blob").agg(F.first("text").alias("text"), F.first("rules").alias("rules"))
    _search(unseen, rules).write.mode("append").parquet(ledger)


def find_secrets(rows: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every row of ``rows`` with ``spans``: the secrets in its ``text``, by start and then in the rules' order.

    Starts and ends count code points, ends are exclusive. Only content that
    ``ledger`` does not know is searched. NULL and empty texts have no spans,
    repeated rows stay repeated, and all other columns are kept (``text`` is
    dropped, a column named ``spans`` replaced). An empty table gives an empty
    result.
    """
    spark = rows.sparkSession
    update_ledger(rows.select("text"), ledger, rules)
    # rules in their order; spans of replaced versions have no place in it
    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.version, i)])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    found = (read_ledger(spark, ledger).select("blob", F.explode("spans").alias("s"))
             .select("blob", F.struct(F.col("s.start").alias("start"), order[F.col("s.rule")].alias("place"),
                                      F.col("s.end").alias("end")).alias("s")).where("s.place is not null"))
    spans = F.transform(F.array_sort(F.collect_set("s")),
                        lambda s: F.struct(F.get(kinds, s["place"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    by_blob = written(found.groupBy(F.col("blob").alias("_blob")).agg(spans.alias("_spans")), "findings")
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("text", "spans")]
    return rows.select(*kept, blob_address(F.col("text")).alias("_of")).join(
        small_side(by_blob), F.col("_of") == F.col("_blob"), "left").select(
        *kept, F.coalesce("_spans", F.array().cast(SPANS)).alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == kind)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each common kind, and where all of them are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, scratch_path(spark, "secret-ledger"))
    kinds = [rule.kind for rule in BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
                        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
