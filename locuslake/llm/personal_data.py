"""Detect and mask personal data (PII).

Regex patterns match the standard formats of email addresses, IP addresses, card and phone numbers.
A character-level tagger (:mod:`locuslake.llm.span_tagger`) scans every text in full and adds what
the patterns miss: non-standard formats, account numbers and credentials.
"""

import ipaddress
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.functions.sqltext import column
from locuslake.llm.columns import text_or_empty, with_result_columns
from locuslake.llm.excerpts import sample_excerpts
from locuslake.llm.personal_data_examples import generate_synthetic_examples
from locuslake.llm.span_tagger import Span, SpanTagger
from locuslake.llm.tasks import map_arrays
from locuslake.operators.names import unique_column_name

PII_KINDS = ("email", "ip", "card", "phone", "account", "secret")

# The lookbehinds and possessive quantifiers don't affect matches. They avoid rescanning long runs.
PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# The maximum number of delimited parts in one value, and the pattern that matches a part.
MAX_PARTS, PART = 8, re.compile(r"[^\s,;|]+")
EXCERPT_CHARS = 200
MASKING_RESULT_SCHEMA = "spans array<struct<kind string, start int, end int, by_pattern boolean>>, masked string"


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(product // 10 + product % 10 for product in weighted) % 10 == 0


def _is_ip(value: str) -> bool:
    if re.fullmatch(r"[0-9]+(\.[0-9]+){3}", value):
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    try:
        return int(ipaddress.IPv6Address(value)) >= 1 << 112
    except ValueError:
        return False


def _is_plausible(kind: str, value: str) -> bool:
    """Check whether a value is plausible for ``kind``. Applies to both regex and tagger matches."""
    digits = _extract_digits(value)
    match kind:
        case "email":
            return bool(
                re.search(r".(@|\[at\]).", value)
                and re.search(r".(\.|\[dot\]).", value)
            )
        case "ip":
            return _is_ip(value)
        case "card":
            return 14 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 10 <= len(digits) <= 15
        case "account":
            return len(digits) >= 9
    return (
        len(value) >= 10
        and len(value.split()) == 1
        and bool(digits or value.startswith("AKIA"))
    )


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each pattern's leftmost non-overlapping matches that pass validation."""
    has_digits = any(digit in text for digit in "0123456789")
    for kind, pattern in PATTERNS.items():
        if "@" in text if kind == "email" else has_digits:
            matches = (
                match
                for match in pattern.finditer(text)
                if _is_plausible(kind, match[0])
            )
            yield from (Span(kind, *match.span()) for match in matches)


def _resolve_kind(value: str, tagged: str) -> str | None:
    """Return the tagged kind if plausible, otherwise a kind inferred from the value, or None."""
    fallback_kinds = (
        ("ip", "card", "phone") if value.startswith(("+", "(")) else ("ip", "card")
    )
    return next(
        (kind for kind in (tagged, *fallback_kinds) if _is_plausible(kind, value)), None
    )


def _extract_plausible_spans(text: str, tagged: Span) -> Iterator[Span]:
    """Yield the tagged span if it is one plausible value, otherwise its plausible subspans."""
    if _is_plausible(tagged.kind, text[tagged.start : tagged.end]):
        yield tagged
        return
    parts = list(PART.finditer(text, tagged.start, tagged.end))
    cursor = 0
    for i, first in enumerate(parts):
        if first.start() < cursor:
            continue
        for last in parts[i : i + MAX_PARTS]:
            if kind := _resolve_kind(text[first.start() : last.end()], tagged.kind):
                yield Span(kind, first.start(), last.end())
                cursor = last.end()
                break


def _merge_spans(text: str, tagged: Iterable[Span]) -> list[tuple[str, int, int, bool]]:
    """Return regex spans, plus tagged spans with a digit or most of their length outside them."""
    spans = [(*span, True) for span in find_pattern_spans(text)]
    covered = bytearray(len(text))
    for _, start, end, _ in spans:
        covered[start:end] = b"\x01" * (end - start)
    for kind, start, end in (
        value for span in tagged for value in _extract_plausible_spans(text, span)
    ):
        uncovered = "".join(text[i] for i in range(start, end) if not covered[i])
        if 2 * len(uncovered) > end - start or _extract_digits(uncovered):
            spans.append((kind, start, end, False))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def _mask_spans(text: str, spans: Iterable[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def fit_tagger(
    docs: DataFrame,
    max_excerpts: int = 2000,
    n_examples: int = 12000,
    text: str = "text",
) -> SpanTagger:
    """Train a tagger on synthetic values inserted into corpus excerpts. No labels are required.

    Excerpts of ``EXCERPT_CHARS`` characters are taken from at most ``max_excerpts`` texts, sampled
    by hash. Excerpts with a digit or an at sign are skipped, as they may contain unlabelled PII.
    To train on hand-labelled spans, call ``SpanTagger(PII_KINDS).fit`` instead.
    """
    excerpts = sample_excerpts(docs, text, max_excerpts, EXCERPT_CHARS)
    clean_excerpts = [
        excerpt for excerpt in excerpts if re.fullmatch("[^0-9@]+", excerpt)
    ]
    return SpanTagger(PII_KINDS).fit(
        generate_synthetic_examples(clean_excerpts, n_examples)
    )


def mask_personal_data(
    docs: DataFrame, tagger: SpanTagger, text: str = "text"
) -> DataFrame:
    """Scan each text in full for PII and add ``spans`` and ``masked_text`` columns.

    A span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``by_pattern`` flag.
    Spans are sorted by start, then in ``PII_KINDS`` order. Spans of different kinds can overlap, in
    which case they are masked as one. A null text has no spans and stays null. Runtime is linear in
    the text length, and no shuffle is required.
    """

    def detect_and_mask(encoded: pa.Array) -> list[tuple]:
        texts = [data.decode(errors="replace") for data in encoded.to_pylist()]
        spans_per_text = map(_merge_spans, texts, tagger.find(texts))
        return [
            (spans, _mask_spans(text, spans) if spans else None)
            for text, spans in zip(texts, spans_per_text)
        ]

    result_col = unique_column_name(docs, "found")
    annotated = docs.withColumn(
        result_col,
        map_arrays(
            detect_and_mask, MASKING_RESULT_SCHEMA, text_or_empty(text).cast("binary")
        ),
    )
    masked = F.coalesce(F.col(result_col)["masked"], column(text).cast("string"))
    return with_result_columns(
        docs, annotated, spans=F.col(result_col)["spans"], masked_text=masked
    )
