"""Test PII detection and redaction. All addresses and numbers in this file are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motionmill.llm.pii import (
    DETECTORS,
    find_spans,
    personal_data,
    redact,
    prefilter_texts,
    with_pii_spans,
)
from motionmill.llm.transducers import DEOBFUSCATION_TRANSDUCERS, RewrittenText
from tests.llm.texts import (
    BLANKS,
    assert_extra_columns_preserved,
    bag,
    make_corpus,
    sort_rows,
    random_text,
)


def reference_pii_matches(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        doubled = (digit * (1 + pos % 2) for pos, digit in enumerate(digits[::-1]))
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"a@.+-_ 1４о😀⑫\u200b",
    *"b.c|255|256|007|4242| at | dot |[at]| (.) |two ".split("|"),
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_plain_spans_match_reference_and_offsets_are_monotonic(text):
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == reference_pii_matches(text)
    normalized = RewrittenText(text, DEOBFUSCATION_TRANSDUCERS)
    source_spans = [
        normalized.source_span(pos, pos + 1) for pos in range(len(normalized.text))
    ]
    assert source_spans == sorted(source_spans)
    assert all(0 <= start < stop <= len(text) for start, stop in source_spans)


OBFUSCATED_PII = [
    ("email", "kim dot lee at example dot org"),
    ("email", "kim [at] example (dot) org"),
    ("email", "kim{AT}mail.example[.]org"),
    ("email", "kim @ example.org"),
    ("email", "kіm＠ехаmрlе.оrg"),
    ("email", "k\u200bim@exam\u00adple.org"),
    ("ip", "192[.]0[.]2[.]7"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("ip", "１９２．０．２．⑫"),
    ("card", "four two four two 4242 ٤٢٤٢ four-two-four-two"),
    ("phone", "plus one two zero two, five five five 0143"),
    ("phone", "+49 drei null fünf fünf fünf null eins vier drei"),
    ("email", "kim at example dot xyz"),
    ("email", "kim at beispiel punkt de"),
    ("card", "４２４２ ４２４２ ４２４２ ４２４２"),
]
CONTEXT_WORDS = st.lists(
    st.sampled_from("one un uno dos nine more thing call".split()), max_size=5
)


@given(CONTEXT_WORDS, st.sampled_from(OBFUSCATED_PII), CONTEXT_WORDS)
def test_detects_obfuscated_pii_regardless_of_surrounding_words(before, case, after):
    (kind, written), start = case, len(" ".join([*before, ""]))
    spans = find_spans(" ".join([*before, written, *after]))
    assert any(
        s.kind == kind and s.start <= start <= s.stop - len(written) for s in spans
    )


@pytest.mark.parametrize(("kind", "written"), OBFUSCATED_PII)
def test_obfuscated_pii_maps_to_source_offsets(kind, written):
    prefix = "😀 ﬁve, one [dot] two\u200b: "
    spans = [
        span for span in find_spans(f"{prefix}{written}; thanks") if span.disguised
    ]
    assert spans == [(kind, len(prefix), len(prefix + written), True)]


@pytest.mark.parametrize(
    "text",
    [
        "look at example.org, or meet me at the dot on the map",
        "someone has one or two phones plus nine cats",
        "1.2.3.256, 4242 4242 4242 4241 and +1 555 0143",
        "4242 4242 4242 4242 4242",
        pytest.param(
            "a" * 1_000_000 + " @ " + "7" * 200_000 + " " * 200_000, id="long runs"
        ),
    ],
)
def test_no_false_positives(text):
    assert find_spans(text) == []


def test_sample_corpus_matches_reference(spark, study, given_texts):
    expected = []
    for doc_id, text in sorted(given_texts.items()):
        spans = reference_pii_matches(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (serialized.count(kind) for kind in DETECTORS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert bag(personal_data(spark, study)) == expected


def test_report_lists_obfuscated_spans_but_counts_only_plain_spans(spark, tmp_path):
    rows = [(1, None), (2, "a [at] b.org c@d.org")]
    make_corpus(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert bag(
        personal_data(spark, str(tmp_path)), "n_email", "base_sha256", "spans"
    ) == [
        (0, hashlib.sha256(b"").hexdigest(), ""),
        (1, hashlib.sha256(b"email:13:20").hexdigest(), "email:0:12,email:13:20"),
    ]


def test_redacts_edge_case_rows(spark):
    long_text = random_text(200_000, 0)
    expected_by_text = {blank: blank for blank in BLANKS} | {
        "😀 kim [at] example.org, 192.0.2.7": "😀 <EMAIL>, <IP>",
        "root@192.0.2.7.example!": "<EMAIL>!",
        f"{long_text} +1 (202) 555-0143": f"{long_text} <PHONE>",
    }
    redacted = redact(
        make_corpus(spark, [(None, text) for text in expected_by_text] * 2)
    )
    assert bag(redacted, "text") == sort_rows(
        [(text,) for text in expected_by_text.values()] * 2
    )
    assert_extra_columns_preserved(redacted)


@pytest.mark.parametrize("texts", [[], BLANKS])
def test_empty_or_blank_input_has_no_spans(spark, texts):
    assert bag(with_pii_spans(make_corpus(spark, enumerate(texts))), "spans") == [
        ([],)
    ] * len(texts)


# These addresses and numbers are synthetic test data.
@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "ann&#64;example&#x2E;org"),
        ("email", "&#97;nn&commat;example&period;or&#103;"),
        ("email", "ann%40example.org"),
        ("phone", "%2B1&nbsp;555&nbsp;010&nbsp;0199"),
    ],
)
def test_escaped_pii_maps_to_source_offsets(kind, written):
    prefix = "Q&amp;A &unknown; 100%: "
    start = len(prefix)
    assert find_spans(f"{prefix}{written} &lt;") == [
        (kind, start, start + len(written), True)
    ]


DIGITS = st.sampled_from(
    ["1", "25", "one", "FÜNF", "Zéro", "two, two", "un-dos", "４", "&#52;"]
)
DOTS = st.sampled_from(
    [".", " dot ", " PUNKT ", "[.]", " ( punto ) ", "{dot}", "<.>", "%2e"]
)
SEPARATORS = DOTS | st.sampled_from(["", " ", "-", ", ", ") (", " - - "])
AT_SIGNS = st.sampled_from(
    ["@", " @ ", " at ", " ARROBA ", "[at]", " ( Arobase ) ", "<at>", "%40"]
)
NAMES = st.sampled_from(["kim", "one two", "a-b", "mail dot example", "\u212aim"])
IDENTIFIERS = st.one_of(
    st.tuples(DIGITS, *[DOTS, DIGITS] * 3),
    st.tuples(st.sampled_from(["+", "plus ", "MÁS"]), *[DIGITS, SEPARATORS] * 9),
    st.tuples(NAMES, AT_SIGNS, NAMES, DOTS, st.sampled_from(["org", "DE", "museum"])),
)


@settings(max_examples=1500)
@given(IDENTIFIERS.map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert prefilter_texts(pa.array([text])) or not find_spans(text)


def test_prefilter_keeps_obfuscated_pii_and_drops_plain_prose():
    obfuscated = [text for _, text in OBFUSCATED_PII]
    assert prefilter_texts(pa.array(["sliced off", *obfuscated])[1:]) == dict(
        enumerate(obfuscated)
    )
    clean_texts = [
        None,
        "",
        "Meet me at one, at the café (room 101).",
        "un point de départ",
    ]
    assert prefilter_texts(pa.array(clean_texts)) == {}
