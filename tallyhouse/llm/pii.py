"""PII detection and redaction with offset-preserving deobfuscation.

Detection runs on the original text and again on the deobfuscated text. Spans from the second pass
are mapped back to source offsets. No shuffle is needed, and every pattern runs in time linear in
the text length.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.arrays import map_text_batches
from tallyhouse.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, DeobfuscatedText

PII_TYPES = ("email", "ip", "card", "phone")

_BATCH_BYTES = 4 * 2**20
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "disguised": pa.bool_(),
}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_TOP_LEVEL_DOMAIN = re.compile(r"\.[A-Za-z]{2,}+\Z")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[0-9]++|[ -](?=[0-9]))++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def find_pii(text: ColumnOrName) -> Column:
    """Return the text's PII spans, each with ``kind``, ``start``, ``end`` and a ``disguised`` flag.

    Detects email addresses, IPv4 addresses, card numbers of 14 to 19 digits that pass the Luhn
    check, and international phone numbers of 10 to 15 digits. Offsets are in code points of the
    source text and are end-exclusive. Spans are sorted by start, then by ``PII_TYPES`` order.
    Spans of different types may overlap, and an obfuscated span may extend an unobfuscated one.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows, empty
    tables and other columns do not affect the result.
    """

    def find_in_batch(texts: pa.StringArray) -> Iterator[pa.Array]:
        yield pa.array(_find_spans_in_batch(texts), _SPANS_TYPE)

    return map_text_batches(text, find_in_batch, _SPANS_TYPE, _BATCH_BYTES)


def redact_pii(text: ColumnOrName) -> Column:
    """Replace each span found by ``find_pii`` with a placeholder for its type, such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Null text becomes an empty string.
    """

    def redact_batch(texts: pa.StringArray) -> Iterator[pa.Array]:
        yield pa.array(
            map(_redact_spans, texts.to_pylist(), _find_spans_in_batch(texts)),
            pa.string(),
        )

    return map_text_batches(text, redact_batch, pa.string(), _BATCH_BYTES)


def spans_in(text: str) -> list[Span]:
    spans = list(_detect_spans(text))
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text != text:
        for kind, start, end, _ in _detect_spans(deobfuscated.text):
            if kind != "email" or _TOP_LEVEL_DOMAIN.search(
                deobfuscated.text, start, end
            ):
                spans.append(
                    Span(kind, *deobfuscated.source_span(start, end), disguised=True)
                )
        spans = _drop_redundant_spans(spans)
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def _find_spans_in_batch(texts: pa.StringArray) -> list[list[Span]]:
    """Return the PII spans for each text in a batch.

    Every identifier contains a digit or an @, so a fast prefilter skips texts that have neither
    and show no sign of obfuscation.
    """
    candidate_mask = pc.match_substring_regex(
        texts, f"[0-9@]|{OBFUSCATION_HINT_PATTERN}"
    )
    # Arrow's if_else would be shorter, but it corrupts the strings in a sliced batch.
    candidate_spans = map(spans_in, texts.filter(candidate_mask).to_pylist())
    return [
        next(candidate_spans) if is_candidate else []
        for is_candidate in candidate_mask.to_pylist()
    ]


def _drop_redundant_spans(spans: list[Span]) -> list[Span]:
    """Drop obfuscated spans that are contained in an unobfuscated span of the same type."""
    last_end_by_kind = dict.fromkeys(PII_TYPES, 0)
    filtered_spans = []
    for span in sorted(spans, key=lambda span: (span.start, span.disguised)):
        if span.end > last_end_by_kind[span.kind]:
            filtered_spans.append(span)
        if not span.disguised:
            last_end_by_kind[span.kind] = span.end
    return filtered_spans


def _detect_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches per PII type. Invalid matches are not retried."""
    yield from _find_emails(text)
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each @, as trying every start is quadratic in long words."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
