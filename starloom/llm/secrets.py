"""Secret scanning with an incremental ledger of scanned contents.

A text is a blob, named by the SHA-256 of its content.  The ledger remembers
which (blob, rule, rule version) it has scanned and what was found.  A scan
looks only at pairs that the ledger does not hold, once per blob however many
paths or historical versions carry it, and then joins the findings back to all
of them.  Raising a rule's version scans every blob again for that rule alone.

Matches are located with SQL functions: the same pattern yields the matches
(``regexp_extract_all``) and the text between them (``split``), and the running
sum of their lengths is each match's place.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .common import checked_join, cut_lineage, read_table


@dataclass(frozen=True)
class Rule:
    """A secret's pattern; a match counts if its group ``secret`` has ``min_length`` characters.

    ``mask`` finds what to blank: its group 1 stays, the rest goes.  It matches in
    every text in which the rule finds something.
    """
    name: str
    pattern: str
    min_length: int
    mask: str
    secret: int = 0
    version: int = 1


_LABEL = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
RULES = (
    Rule("assign", _LABEL + r"([A-Za-z0-9+/_.=-]+)", 6, f"({_LABEL})" + r"[A-Za-z0-9+/_.=-]{6,}", secret=1),
    Rule("access", r"AKIA[A-Z0-9]+", 20, r"()AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]+", 24, r"()[0-9a-f]{24,}"),
)

LEDGER_SCHEMA = "blob_id binary, rule string, version int, spans array<struct<start:long,end:long>>"


def blob_id(text: Column) -> Column:
    """The content's address: its SHA-256; null text has none."""
    return F.unhex(F.sha2(text, 256))


def rule_order(rules: tuple[Rule, ...]) -> dict[str, int]:
    return {r.name: i for i, r in enumerate(rules)}


def spans_of(blobs: DataFrame, rule: Rule) -> DataFrame:
    """(blob_id, start, end) of the rule's matches, leftmost first and without overlap.

    Places count code points from 0, the end excluded.  Matches whose secret is
    too short are dropped and not tried again from a later character.
    """
    pattern = F.lit(rule.pattern)
    rows = blobs.where(F.col("text").rlike(rule.mask)).withColumn("row", F.monotonically_increasing_id())
    hits = rows.select(
        "blob_id", "row",
        F.posexplode(F.arrays_zip(
            F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
            F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length).alias("size"),
            F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.secret)), F.length).alias("secret"))).alias("at", "m"))
    read = Window.partitionBy("blob_id", "row").orderBy("at")
    return (
        hits.select("blob_id", "at", "m.secret", "m.size", F.sum(F.col("m.gap") + F.coalesce("m.size", F.lit(0))).over(read).alias("end"))
        .where(F.col("secret") >= rule.min_length)
        .select("blob_id", (F.col("end") - F.col("size")).alias("start"), "end")
        .distinct()
    )


class SecretLedger:
    """Scanned (blob, rule, version) and their findings, kept as Parquet in ``folder``.

    ``folder`` must be reachable by all executors.  Every scan appends; nothing
    is rewritten, so a scan that stops part-way leaves earlier entries valid.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").parquet(self.folder)  # only if there is none

    def entries(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder)

    def scan(self, versions: DataFrame, rules: tuple[Rule, ...] = RULES) -> int:
        """Scan what the ledger has not seen; return how many (blob, rule) pairs that was.

        ``versions`` has ``path`` (any comparable type) and ``text``, one row per
        historical version of a file.
        """
        blobs = versions.where(F.col("text").isNotNull()).select("path", blob_id(F.col("text")).alias("blob_id"))
        known = self.entries().select("blob_id", "rule", "version")
        wanted = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules])
        # One path stands for all that carry the blob, so the texts are neither shuffled nor read twice.
        unseen = cut_lineage(
            blobs.groupBy("blob_id").agg(F.min(F.struct("path"))["path"].alias("path"))
            .select("*", F.explode(wanted).alias("w")).select("blob_id", "path", "w.*")
            .join(known, ["blob_id", "rule", "version"], "left_anti")
            .groupBy("blob_id", "path").agg(F.collect_set("rule").alias("rules")))
        texts = checked_join(versions.select("path", "text", blob_id(F.col("text")).alias("blob_id")),
                             unseen.withColumnRenamed("path", "of"),
                             ["blob_id"]).where(F.col("path").eqNullSafe(F.col("of")))
        found = None
        for rule in rules:
            spans = spans_of(texts.where(F.array_contains("rules", rule.name)), rule)
            spans = spans.select("blob_id", F.lit(rule.name).alias("rule"), F.struct("start", "end").alias("span"))
            found = spans if found is None else found.unionByName(spans)
        found = found.groupBy("blob_id", "rule").agg(F.sort_array(F.collect_list("span")).alias("spans"))
        version = F.create_map(*[x for r in rules for x in (F.lit(r.name), F.lit(r.version))])
        (unseen.select("blob_id", F.explode("rules").alias("rule"))
         .join(found, ["blob_id", "rule"], "left")
         .select("blob_id", "rule", version[F.col("rule")].alias("version"),
                 F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")).alias("spans"))
         .write.mode("append").parquet(self.folder))
        return unseen.select(F.coalesce(F.sum(F.size("rules")), F.lit(0))).first()[0]

    def findings(self, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """(blob_id, found): all places found in a blob, in text order, for blobs with any."""
        current = F.lit(False)
        for r in rules:
            current |= (F.col("rule") == r.name) & (F.col("version") == r.version)
        order = F.create_map(*[x for n, i in rule_order(rules).items() for x in (F.lit(n), F.lit(i))])
        return (
            self.entries().where(current & (F.size("spans") > 0))
            .select("blob_id", "rule", F.explode("spans").alias("s"))
            .select("blob_id", F.struct("s.start", order[F.col("rule")].alias("nth"), "s.end", F.col("rule").alias("kind")).alias("f"))
            .distinct()
            .groupBy("blob_id").agg(F.sort_array(F.collect_list("f")).alias("found"))
        )


def new_ledger(spark: SparkSession) -> SecretLedger:
    """An empty ledger in the shared checkpoint folder."""
    return SecretLedger(spark, f"{checkpoint_dir(spark)}/secret-ledger-{uuid.uuid4().hex}")


def find_secrets(documents: DataFrame, ledger: SecretLedger, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's secrets: (doc_id, found), ``found`` null where there are none.

    Documents with equal texts share one scan.  Null and empty texts have no
    findings, repeated rows repeat their result, and an empty table gives an
    empty result.  Columns other than doc_id and text are ignored.
    """
    ledger.scan(documents.select(F.col("doc_id").alias("path"), "text"), rules)
    named = documents.select("doc_id", blob_id(F.col("text")).alias("blob_id"))
    return checked_join(named, cut_lineage(ledger.findings(rules)), "blob_id", "left").select("doc_id", "found")


def redact_secrets(documents: DataFrame, ledger: SecretLedger, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with the secrets in ``text`` replaced by ``<secret>``, all rows kept.

    ``n_chars``, where present, becomes the new length.  Texts without findings
    stay as they are.
    """
    ledger.scan(documents.select(F.col("doc_id").alias("path"), "text"), rules)
    dirty = cut_lineage(ledger.findings(rules).select("blob_id").withColumn("_dirty", F.lit(True)))
    marked = checked_join(documents.withColumn("blob_id", blob_id(F.col("text"))), dirty, "blob_id", "left")
    clean = F.col("text")
    for rule in rules:
        clean = F.regexp_replace(clean, rule.mask, "$1<secret>")
    out = marked.withColumn("text", F.when(F.col("_dirty"), clean).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("_dirty"), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.select(*[F.col(f"`{c}`") for c in documents.columns])


def spans_text(found: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined; empty without findings."""
    one = F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"]))
    return F.coalesce(F.concat_ws(",", one), F.lit(""))


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, the places found and their digest."""
    found = find_secrets(read_table(spark, source_dir, "documents"), new_ledger(spark))
    count = lambda kind: F.coalesce(
        F.size(F.filter("found", lambda f: f["kind"] == kind)), F.lit(0)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(r.name) for r in RULES],
                        F.sha2(spans_text(F.col("found")), 256).alias("base_sha256"),
                        spans_text(F.col("found")).alias("spans"))
