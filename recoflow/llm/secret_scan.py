"""Find secrets in texts, reading every distinct text once for each rule.

A ledger remembers under the SHA-256 of each text which versions of which rules
have looked at it and what they found. A scan reads only texts that a rule has
not seen in its present version: one copy of each, however many documents or
versions of a file hold it. What was found is joined back to all of them.

Null text counts as empty. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.operators.tables import materialize
from recoflow.session import work_dir


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose group ``group`` has ``least`` characters or more.

    Raise ``version`` with every change, so that known texts are read again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Formats that their issuers document: key files, signed web tokens, and tokens of code hosts and chat services.
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
LEDGER = "blob string, rules array<string>, spans array<struct<rule:string,start:int,end:int>>"


def content_address(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def matches(rule: Rule, pattern: re.Pattern, text: str) -> Iterator[dict]:
    """Spans of the rule's matches, leftmost first and without overlap."""
    for found in pattern.finditer(text):
        if found.end(rule.group) - found.start(rule.group) >= rule.least:
            yield {"rule": rule.name, "start": found.start(), "end": found.end()}


class SecretLedger:
    """What the rules found in every text so far.

    ``path`` is a folder of Parquet files; opening it again continues the
    ledger. Rows are only appended and each stands for itself, so a scan that
    fails or runs twice does no harm.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        self.spark, self.path, self.rules = spark, path, tuple(rules)
        spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(LEDGER).parquet(self.path)

    def unseen(self, blobs: DataFrame) -> DataFrame:
        """``blobs`` with the names of the rules that have not looked at them, for those that have any."""
        names = F.array(*(F.lit(r.name) for r in self.rules))
        seen = self.read().groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        missing = F.array_except(names, F.coalesce("seen", F.array().cast("array<string>")))
        return (blobs.join(seen, "blob", "left").withColumn("rules", missing).drop("seen")
                .where(F.size("rules") > 0))

    def scan(self, docs: DataFrame, addresses: DataFrame) -> None:
        """Read the texts that any rule has yet to see.

        ``docs`` has doc_id and text, ``addresses`` their doc_id and blob. Of
        equal texts only the one with the smallest doc_id is moved and read
        (each row, where rows repeat with their id).
        """
        first = addresses.groupBy("blob").agg(F.min("doc_id").alias("at"))
        wanted = materialize(self.unseen(first).withColumnRenamed("blob", "of"))
        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        chosen = texts.join(wanted, texts["doc_id"].eqNullSafe(F.col("at"))
                            & (content_address(F.col("text")) == F.col("of"))).select("of", "rules", "text")
        rules = {r.name: r for r in self.rules}

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            patterns = {name: re.compile(r.pattern) for name, r in rules.items()}
            schema = pa.schema([("blob", pa.string()), ("rules", pa.list_(pa.string())), ("spans", pa.list_(pa.struct(
                [("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])
            for batch in batches:
                names = batch.column("rules").to_pylist()
                spans = [[span for name in some for span in matches(rules[name], patterns[name], text.as_py())]
                         for some, text in zip(names, batch.column("text"))]
                yield pa.record_batch([batch.column("of"), pa.array(names, schema.field("rules").type),
                                       pa.array(spans, schema.field("spans").type)], schema=schema)

        chosen.mapInArrow(run, LEDGER).write.mode("append").parquet(self.path)

    def findings(self) -> DataFrame:
        """(blob, spans) of every text in which the present rules found something.

        Spans have start, rank (the rule's place in the list), end and kind,
        in this order.
        """
        names = F.array(*(F.lit(r.name) for r in self.rules))
        kinds = F.array(*(F.lit(r.kind) for r in self.rules))
        span = lambda s: F.struct(s["start"], F.array_position(names, s["rule"]).cast("int").alias("rank"), s["end"],
                                  F.element_at(kinds, F.array_position(names, s["rule"]).cast("int")).alias("kind"))
        current = F.transform(F.filter("spans", lambda s: F.array_contains(names, s["rule"])), span)
        return (self.read().where(F.size("spans") > 0).select("blob", current.alias("spans"))
                .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
                .where(F.size("spans") > 0))


def find_secrets(docs: DataFrame, ledger: SecretLedger) -> DataFrame:
    """(doc_id, blob, spans) of every row of ``docs``, after scanning what the ledger lacks.

    Repeated rows come back each, a row without a secret with no spans. An
    empty table gives no rows. Other columns of ``docs`` are ignored.
    """
    addresses = materialize(docs.select("doc_id", content_address(F.col("text")).alias("blob")))
    ledger.scan(docs, addresses)
    found = materialize(ledger.findings())
    return addresses.join(found, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each base kind, a digest of where they are, and all spans."""
    ledger = SecretLedger(spark, work_dir(spark, "secret-ledger"))
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"), ledger)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["rank"] <= len(BASE_RULES))
    return found.select("doc_id", *(count(r.kind) for r in BASE_RULES),
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
