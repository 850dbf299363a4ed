"""Detect and mask email addresses, IP addresses, card numbers and phone numbers.

The same detectors scan each text twice: once as written, and once after transducers have normalized
escapes, homoglyphs, spelled-out digits and "at" and "dot" obfuscation. Matches from the second pass
are mapped back to offsets in the original text, so masking leaves everything else unchanged.
Rows are processed independently, without a shuffle, in time linear in their length. A single regex
pass over each batch first filters out the texts that cannot contain an identifier.
"""

import re
from collections.abc import Callable, Iterator
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.llm.corpus import pack_document, read_table, unpack_document
from motionmill.llm.transducers import (
    DEOBFUSCATION_TRANSDUCERS,
    ENCODED_CHAR_PREFILTER,
    AT_SIGN_PREFILTER,
    DIGIT_PREFILTER,
    SEPARATOR_PREFILTER,
    RewrittenText,
)
from motionmill.llm.words import make_text_udf
from motionmill.schema import require_columns

_SPANS_TYPE = "array<struct<kind: string, start: int, stop: int, disguised: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        dict(kind=pa.string(), start=pa.int32(), stop=pa.int32(), disguised=pa.bool_())
    )
)
# Upper bound on the length of a card number, phone number or IP address in plain form.
_MAX_NUMBER_LENGTH = 40
# Every identifier contains an at sign, or four digits with only separators between them.
_PREFILTER_PATTERN = f"{ENCODED_CHAR_PREFILTER}|{AT_SIGN_PREFILTER}|{DIGIT_PREFILTER}(?:{SEPARATOR_PREFILTER}*{DIGIT_PREFILTER}){{3}}"


class Span(NamedTuple):
    """A detected identifier, from code point ``start`` to ``stop`` (exclusive)."""

    kind: str
    start: int
    stop: int
    disguised: bool


class Detector:
    """Find the leftmost, non-overlapping matches of ``pattern`` and keep the valid ones.

    ``opening`` is the character class of the pattern's leading run. A match that fails at the start
    of such a run fails everywhere in it, so skipping the rest of the run keeps the search linear.
    """

    def __init__(
        self, pattern: str, is_valid: Callable[[str], bool], opening: str = ""
    ) -> None:
        self._pattern = re.compile(pattern)
        self._is_valid = is_valid
        self._at_run_start = re.compile(
            f"(?<!{opening}){pattern}" if opening else pattern
        )

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the ``(start, stop)`` offsets of each valid match."""
        return (
            match.span() for match in self._matches(text) if self._is_valid(match[0])
        )

    def find_among_words(
        self, text: str, was_word: Callable[[int], bool]
    ) -> Iterator[tuple[int, int]]:
        """Like :meth:`find`, for a text whose number words have been converted to digits.

        A "one" after a card number may not be part of it. An invalid match is therefore retried
        with leading and trailing number words trimmed, yielding a span over all valid submatches.
        """

        def is_trimmable(pos: int) -> bool:
            return not text[pos].isalnum() or was_word(pos)

        for match in self._matches(text):
            if self._is_valid(match[0]):
                yield match.span()
                continue
            positions = range(*match.span())
            starts = [
                positions.start,
                *(pos + 1 for pos in takewhile(is_trimmable, positions)),
            ]
            stops = {positions.stop, *takewhile(is_trimmable, reversed(positions))}
            candidates = (
                (start, start + n)
                for start in starts
                for n in range(_MAX_NUMBER_LENGTH)
            )
            submatches = (
                self._pattern.fullmatch(text, *span)
                for span in candidates
                if span[1] in stops
            )
            if valid_spans := [
                m.span() for m in submatches if m and self._is_valid(m[0])
            ]:
                yield valid_spans[0][0], max(stop for _, stop in valid_spans)

    def _matches(self, text: str) -> Iterator[re.Match]:
        pos = 0
        while match := self._pattern.match(text, pos) or self._at_run_start.search(
            text, pos
        ):
            pos = match.end()
            yield match


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(number: str) -> bool:
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(number: str) -> bool:
    return 9 <= sum(map(str.isdigit, number)) <= 15


DETECTORS = {
    "email": Detector(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool, "[A-Za-z0-9._%+-]"
    ),
    "ip": Detector(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _is_ip, "[0-9]"),
    "card": Detector(r"[0-9]([\x20-]?[0-9])+", _is_card),
    "phone": Detector(r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}


def find_spans(text: str) -> list[Span]:
    """Return all identifiers in a text, ordered by kind and then by position.

    Plain matches are always included. An obfuscated match is added unless plain matches of the same
    kind already cover it.
    """
    normalized = RewrittenText(text, DEOBFUSCATION_TRANSDUCERS)
    spans = []

    def was_word(pos: int) -> bool:
        return text[normalized.source_span(pos, pos + 1)[0]].isalpha()

    for kind, detector in DETECTORS.items():
        kind_spans = [Span(kind, *span, False) for span in detector.find(text)]
        if normalized.text != text:
            covered = {
                pos for span in kind_spans for pos in range(span.start, span.stop)
            }
            normalized_spans = detector.find_among_words(normalized.text, was_word)
            source_spans = {normalized.source_span(*span) for span in normalized_spans}
            obfuscated = (
                span for span in source_spans if not covered.issuperset(range(*span))
            )
            kind_spans += [Span(kind, *span, True) for span in obfuscated]
        spans += sorted(kind_spans)
    return spans


def prefilter_texts(texts: pa.Array) -> dict[int, str]:
    """Return the texts in which :func:`find_spans` may find a match, keyed by batch index."""
    flags = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return {i: texts[i].as_py() for i, is_candidate in enumerate(flags) if is_candidate}


def with_pii_spans(documents: DataFrame) -> DataFrame:
    """Add ``spans``, the result of :func:`find_spans` on ``text``. Null and empty texts have none.

    No other column is read, so null ids, duplicate ids and duplicate rows do not affect the result.
    """
    require_columns(documents, ["text"], "documents")

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = {
            i: find_spans(text) for i, text in prefilter_texts(texts).items()
        }
        return pa.array(
            [spans_by_row.get(i, []) for i in range(len(texts))], _ARROW_SPANS_TYPE
        )

    return unpack_document(
        pack_document(documents, "text"),
        {"spans": make_text_udf(detect_batch, _SPANS_TYPE)("text")},
    )


def redact(documents: DataFrame) -> DataFrame:
    """Replace each identifier in ``text`` with its kind, e.g. ``<EMAIL>``. Null texts stay null.

    Overlapping identifiers share one placeholder, named after the one that starts first.
    """
    require_columns(documents, ["text"], "documents")

    def mask_batch(texts: pa.Array) -> pa.Array:
        masked = {i: _mask_text(text) for i, text in prefilter_texts(texts).items()}
        return pa.array(
            [masked.get(*row) for row in enumerate(texts.to_pylist())], pa.string()
        )

    return unpack_document(
        pack_document(documents, "text"),
        {"text": make_text_udf(mask_batch, "string")("text")},
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return, per document, counts and a digest of the plain identifiers, and the spans of all."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)
        )
        return F.array_join(formatted, ",")

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    counts = {
        kind: F.size(plain_spans) - F.size(F.array_remove(plain_spans.kind, kind))
        for kind in DETECTORS
    }
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return with_pii_spans(documents).select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def _mask_text(text: str) -> str:
    parts, pos = [], 0
    for span in sorted(find_spans(text), key=lambda span: (span.start, -span.stop)):
        if span.start >= pos:
            parts += [text[pos : span.start], f"<{span.kind.upper()}>"]
        pos = max(pos, span.stop)
    return "".join([*parts, text[pos:]])
