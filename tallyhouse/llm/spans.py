"""Summarise findings: arrays of ``(kind, start, end)`` in zero-based code points, end exclusive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _format_findings(findings: Column) -> Column:
    formatted = F.transform(
        findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def summarise_findings(
    scanned: DataFrame, base_kinds: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Return each document's counts per base kind, a checksum of those spans, and all spans as text.

    The checksum covers only base kinds, so scans are comparable even if one detects extra kinds.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span.kind.isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_findings(F.col("findings")).alias("spans"),
        *extra_columns,
    )
