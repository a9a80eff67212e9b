"""Incrementally scan all file revisions for credentials, without rescanning identical content.

Content is addressed by its SHA-256, as a *blob*. A ledger records which rule versions have run on
each blob and their findings, so later scans run only new rules on known blobs and all rules on new
blobs. The ledger stores offsets, never the secrets themselves. Everything runs in the JVM.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.documents import pack_columns, unpack_columns
from tallyhouse.operators.keyed import salted_join
from tallyhouse.sources.tables import ParquetTable, new_load_name


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. Matches whose capture ``group`` is shorter than
    ``min_length`` are dropped and not searched again.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """A fingerprint of the rule, so that editing it triggers a rescan of all blobs."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Extends the base rules with the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]{1,100}+:[^\s/@]{3,100}+@"),
)

_FINDINGS_SCHEMA = "array<struct<rule: string, start: long, end: long>>"


class SecretLedger:
    """Scan history at ``path``: one row per blob and scan, with the rules run and their findings.

    Each scan appends atomically, so a failed scan is safe to retry. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(
            f"blob string, rules array<string>, findings {_FINDINGS_SCHEMA}"
        )
        self.table = ParquetTable(spark, path, schema)

    def scan(
        self,
        revisions: DataFrame,
        located_by: Sequence[str] = ("path", "revision"),
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Add ``blob`` and ``findings`` to each row of ``revisions``.

        Each row needs ``text`` and the ``located_by`` columns that identify its location. Findings
        are ``(kind, start, end)`` in code points, sorted by start offset, then in ``rules`` order.

        Null text is treated as the empty blob and has no findings. Duplicate rows each get a result.
        """
        rules = list(dict.fromkeys(rules))
        if not rules:
            raise ValueError("a scan needs at least one rule")
        blob_hash = F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob")
        pending_blobs = self._unseen(revisions.select(blob_hash, "text"), rules)
        self.table.append(_scan_blobs(pending_blobs, rules), new_load_name())

        packed = pack_columns(
            revisions, blob_hash, F.xxhash64(*located_by).alias("location")
        )
        joined = salted_join(
            packed, self._findings(rules), ["blob"], ["location"], "left"
        )
        return unpack_columns(
            joined, blob=F.col("blob"), findings=F.coalesce("findings", F.array())
        )

    def _unseen(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the distinct blobs that still need scanning, each with its pending ``rules``."""
        scans = self.table.read().groupBy("blob")
        applied_rules = scans.agg(F.flatten(F.collect_list("rules")).alias("seen"))
        requested_rules = F.lit([rule.version for rule in rules])
        return (
            blobs.dropDuplicates(["blob"])
            .join(applied_rules, "blob", "left")
            .withColumn(
                "rules", F.array_except(requested_rules, F.coalesce("seen", F.array()))
            )
            .filter(F.size("rules") > 0)
        )

    def _findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return ``(blob, findings)`` for blobs with at least one finding from the given ``rules``."""
        rule_position = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule")
        ).cast("int")
        kind = F.element_at(F.lit([rule.kind for rule in rules]), F.col("order")).alias(
            "kind"
        )
        sortable_finding = F.struct(
            "start", "order", F.struct(kind, "start", "end").alias("finding")
        )
        return (
            self.table.read()
            .select("blob", F.inline("findings"))
            .withColumn("order", rule_position)
            .filter(F.col("order") > 0)
            .groupBy("blob")
            .agg(
                F.sort_array(F.collect_list(sortable_finding))["finding"].alias(
                    "findings"
                )
            )
        )


def _matches(rule: Rule) -> Column:
    """Return each match's length, end offset relative to the previous match, and validity flag.

    Spark has no function that returns all match positions, so they are derived from the gaps
    left by splitting ``text`` on the pattern.
    """
    pattern = F.lit(rule.pattern)

    def build_match_struct(match: Column, gap: Column) -> Column:
        is_valid = match.isNotNull()
        if rule.min_length:
            is_valid &= (
                F.length(F.regexp_extract(match, rule.pattern, rule.group))
                >= rule.min_length
            )
        return F.struct(
            F.lit(rule.version).alias("rule"),
            F.length(match).alias("length"),
            (F.length(gap) + F.length(match)).alias("advance"),
            is_valid.alias("counts"),
        )

    matches = F.regexp_extract_all("text", pattern, 0)
    gaps = F.split("text", pattern)
    should_extract = F.array_contains("rules", rule.version) & F.rlike("text", pattern)
    return F.when(
        should_extract, F.zip_with(matches, gaps, build_match_struct)
    ).otherwise(F.array())


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan ``blobs`` and return their ledger rows. All steps reuse the partitioning by blob."""
    matches = blobs.select(
        "blob", "rules", F.posexplode_outer(F.concat(*map(_matches, rules)))
    )
    cumulative_window = Window.partitionBy("blob", "col.rule").orderBy("pos")
    with_offsets = matches.withColumn(
        "end", F.sum("col.advance").over(cumulative_window)
    )
    finding = F.struct(
        "col.rule", (F.col("end") - F.col("col.length")).alias("start"), "end"
    )
    findings = F.collect_list(F.when(F.col("col.counts"), finding)).alias("findings")
    return with_offsets.groupBy("blob").agg(F.first("rules").alias("rules"), findings)
