"""Detect and mask PII using regex matching, checksum validation and context-word scoring."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import pack_columns, make_text_udf, unpack_columns

_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.35, 0.2
# Context words that suggest a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order serial sku tracking version".split()
)


class Finding(NamedTuple):
    """A detected PII span (in code points, end exclusive) with its kind and confidence score."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of PII.

    Candidates are the leftmost non-overlapping matches of ``pattern``. Matches that ``confirm``
    rejects are not searched again. ``context`` lists words that boost ``score`` when found nearby.

    Two fields are only optimisations. ``clue`` is an RE2 prefilter: texts that don't match it are
    skipped. If the pattern starts with a run of the character class ``opening``, matching is not
    retried inside such a run.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: str
    clue: str
    opening: str = ""

    def find(self, text: str) -> Iterator[Finding]:
        """Yield a scored finding for each validated match in ``text``."""
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.opening}){self.pattern}")
            if self.opening
            else match_regex
        )
        position = 0
        while match := match_regex.match(text, position) or search_regex.search(
            text, position
        ):
            start, position = match.span()
            if self.confirm(match[0]):
                yield Finding(
                    self.kind, start, position, self._weighed(text, start, position)
                )

    def _weighed(self, text: str, start: int, end: int) -> float:
        before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + _CONTEXT_CHARACTERS]
        nearby_words = set(re.findall(r"[^\W\d_]+", f"{before} {after}".lower()))
        has_positive = not nearby_words.isdisjoint(self.context.split())
        has_negative = not nearby_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
        return round(
            min(
                max(self.score + _SUPPORT * has_positive - _DOUBT * has_negative, 0.0),
                1.0,
            ),
            4,
        )


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn check digit of a payment card number (ISO/IEC 7812)."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the length and mod-97 check digits of an IBAN (ISO 13616)."""
    compact = iban.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    return 14 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


def _is_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_PHONE_CONTEXT_WORDS = "phone tel telephone call mobile fax telefon téléphone teléfono"

BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        confirm=bool,
        score=0.85,
        context="email mail contact courriel correo kontakt",
        clue="@",
        opening="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        confirm=_is_ip,
        score=0.6,
        context="ip address host client login adresse dirección",
        clue=r"\.[0-9]+\.[0-9]",
        opening="[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        confirm=_is_card,
        score=0.7,
        context="card credit debit visa mastercard amex kreditkarte carte tarjeta",
        clue=r"[0-9][0-9 -]{13}",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=_is_phone,
        score=0.6,
        context=_PHONE_CONTEXT_WORDS,
        clue=r"\+[0-9]",
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        confirm=passes_mod_97,
        score=0.8,
        context="iban account bank konto compte cuenta",
        clue="[A-Z]{2}[0-9]{2}",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=_is_ssn,
        score=0.3,
        context="ssn social security",
        clue="[0-9]-[0-9]{2}-[0-9]",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        confirm=_is_phone,
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
        clue="[0-9]{3}[ .-][0-9]{4}",
    ),
)

_FINDING_SCHEMA = "struct<kind: string, start: long, end: long, score: double>"
_SCAN_RESULT_SCHEMA = f"findings array<{_FINDING_SCHEMA}>, masked string"


def detect_pii(
    docs: DataFrame,
    min_score: float = 0.4,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``findings`` scoring at least ``min_score``, and ``masked_text`` with them masked.

    Findings are sorted by start offset, then in ``recognizers`` order. Different kinds may overlap
    and are then masked as one span. The default threshold keeps every validated match of a base
    kind; kinds without a checksum or a distinctive format also need a context word.

    Null text has no findings and stays null. Rows are processed independently, regardless of ids
    or duplicates. Running time is linear in the text length.
    """

    def scan_batch(texts: pa.Array) -> Iterator[tuple]:
        texts = texts.fill_null("")
        prefilter_hits = [
            pc.match_substring_regex(texts, recognizer.clue)
            for recognizer in recognizers
        ]
        for value, row_hits in zip(
            texts.cast(pa.large_binary()), np.transpose(prefilter_hits).tolist()
        ):
            text = value.as_py().decode(errors="replace") if any(row_hits) else ""
            applicable = (
                recognizer
                for recognizer, has_hit in zip(recognizers, row_hits)
                if has_hit
            )
            findings = [
                span
                for recognizer in applicable
                for span in recognizer.find(text)
                if span.score >= min_score
            ]
            findings.sort(key=lambda span: span.start)
            yield findings, _mask_findings(text, findings) if findings else None

    scanned = pack_columns(
        docs, make_text_udf(scan_batch, _SCAN_RESULT_SCHEMA)("text").alias("found")
    )
    masked_text = F.coalesce("found.masked", "row_text")
    return unpack_columns(
        scanned, findings=F.col("found.findings"), masked_text=masked_text
    )


def _mask_findings(text: str, findings: list[Finding]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in findings:
        if start >= position:
            parts += [text[position:start], f"<{kind.upper()}>"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
