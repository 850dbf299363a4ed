"""Text deobfuscation that maps character offsets back to the original text."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from urllib.parse import unquote

# A transducer yields (start, stop, replacement) edits for a text, ordered by position.
Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Cyrillic and Greek letters, dashes and full stops, mapped to their ASCII look-alikes.
_HOMOGLYPHS = {
    "аеорсухіјѕԁһ": "aeopcyxijsdh",
    "АВЕКМНОРСТХІЈЅ": "ABEKMHOPCTXIJS",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "‐‑‒–—−。": "------.",
}
_TO_ASCII = str.maketrans("".join(_HOMOGLYPHS), "".join(_HOMOGLYPHS.values()))

# An HTML entity or a percent-encoded character.
_ESCAPE = re.compile(r"&#?[0-9A-Za-z]{2,8};|%[2-7][0-9A-Fa-f]")
# Any character except ASCII and accented Latin-1 letters, which are not treated as obfuscation.
_NON_LATIN_CHAR = re.compile(r"[^\x00-\x7f\xc0-\xff]")

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = rf"(?<![^\W\d])(?:{'|'.join(_DIGIT_BY_NAME)})(?![^\W\d])"
_SPELLED_DIGIT = re.compile(
    rf"({_DIGIT_NAME_PATTERN})(?:,?[ -](?={_DIGIT_NAME_PATTERN}|[0-9]))?", re.IGNORECASE
)

# Spelled-out symbols used in addresses and phone numbers, in the same languages.
_AT = "at|arobase|arroba"
_DOT = "dot|punkt|point|punto"
_PLUS = "plus|más"
_BRACKETED_SEPARATOR = re.compile(
    rf"[(\[{{<] ?(?:(?P<at>{_AT}|@)|{_DOT}|\.) ?[)\]}}>] ?", re.IGNORECASE
)
_SPOKEN_PLUS = re.compile(rf"\b(?:{_PLUS}) ?(?=[0-9])", re.IGNORECASE)
_SPACED_AT = re.compile(r" @ (?<=\w @ )(?=\w)")
# The most common top-level domains.
_TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|info|biz|xyz|app|dev|online|io|ai|co|me|"
    "eu|us|uk|ca|au|nz|de|ch|fr|es|nl|pl|se|dk|ru|cn|jp|br|mx"
)
_SPOKEN_DOT = re.compile(
    rf" (?<=\w )(?:dot|(?<=[0-9] )(?:{_DOT})(?= [0-9])|(?:{_DOT})(?= (?:{_TOP_LEVEL_DOMAINS})\b)) (?=\w)",
    re.IGNORECASE,
)
# A bare "at" is an ordinary word, so only match it when the domain after it is also obfuscated.
_SPOKEN_AT = re.compile(
    rf" (?:{_AT}) (?=[\w.-]++"
    rf"(?:(?: dot [\w-]++){{0,4}} (?:{_DOT}) (?:{_TOP_LEVEL_DOMAINS})\b"
    rf"| ?[(\[{{<] ?(?:{_DOT}|\.) ?[)\]}}>]))",
    re.IGNORECASE,
)

# Prefilters for input that the transducers may decode to an arbitrary character, an at sign, a
# digit, or a digit separator. They allow false positives but no false negatives, and are
# RE2-compatible.
ENCODED_CHAR_PREFILTER = f"{_ESCAPE.pattern}|{_NON_LATIN_CHAR.pattern}"
AT_SIGN_PREFILTER = (
    rf"(?i:@|[(\[{{<] ?(?:{_AT}) ?[)\]}}>]"
    rf"| (?:{_AT}) .*(?: (?:{_DOT}) (?:{_TOP_LEVEL_DOMAINS})|[(\[{{<] ?(?:{_DOT}|\.)))"
)
DIGIT_PREFILTER = f"(?i:[0-9]|{'|'.join(_DIGIT_BY_NAME)})"
SEPARATOR_PREFILTER = rf"(?i:[ ,.()\[\]{{}}<>-]|{_DOT})"


class RewrittenText:
    """The result of applying transducers to ``text`` in sequence, each to the previous output."""

    def __init__(self, text: str, transducers: Sequence[Transducer]) -> None:
        self.text, self._passes = text, []
        for transducer in transducers:
            parts = []
            span_map = []
            read_pos = 0
            write_pos = 0
            for start, stop, replacement in transducer(self.text):
                parts += [self.text[read_pos:start], replacement]
                write_pos += start - read_pos
                span_map.append((write_pos, write_pos + len(replacement), start, stop))
                read_pos = stop
                write_pos = write_pos + len(replacement)
            if span_map:
                self.text = "".join([*parts, self.text[read_pos:]])
                self._passes.append(span_map)

    def source_span(self, start: int, stop: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten ``text`` back to its span in the original."""
        for span_map in reversed(self._passes):
            start = _find_source_span(span_map, start)[0]
            stop = _find_source_span(span_map, stop - 1)[1]
        return start, stop


def escapes(text: str) -> Iterator[Edit]:
    """Yield edits that decode escapes such as ``&#64;``, ``&commat;`` and ``%40``."""
    for match in _ESCAPE.finditer(text):
        character = html.unescape(unquote(match[0]))
        if len(character) == 1:
            yield *match.span(), character


def homoglyphs(text: str) -> Iterator[Edit]:
    """Yield edits that normalize homoglyphs, styled forms and non-ASCII digits to ASCII.

    Invisible characters are removed.
    """
    for match in () if text.isascii() else _NON_LATIN_CHAR.finditer(text):
        character = match[0]
        if unicodedata.category(character) == "Cf":
            normalized = ""
        elif character.isdecimal():
            normalized = str(int(character))
        else:
            normalized = unicodedata.normalize("NFKC", character).translate(_TO_ASCII)
        if normalized.isascii():
            yield *match.span(), normalized


def spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that convert spelled-out digits, e.g. ``five five-one 2`` to ``5512``."""
    for match in _SPELLED_DIGIT.finditer(text):
        if digit := _DIGIT_BY_NAME.get(match[1].lower()):
            yield *match.span(), digit


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Yield edits that replace ``[at]``, ``(dot)``, ``[.]`` and similar with ``@`` or ``.``.

    An optional space on either side is included in the replaced span.
    """
    consumed = 0
    for match in _BRACKETED_SEPARATOR.finditer(text):
        start = match.start() - (
            match.start() > consumed and text[match.start() - 1] == " "
        )
        consumed = match.end()
        yield start, consumed, "@" if match["at"] else "."


def _make_regex_transducer(pattern: re.Pattern, replacement: str) -> Transducer:
    return lambda text: (
        (*match.span(), replacement) for match in pattern.finditer(text)
    )


DEOBFUSCATION_TRANSDUCERS = (
    escapes,
    homoglyphs,
    spelled_digits,
    _make_regex_transducer(_SPOKEN_AT, "@"),
    _make_regex_transducer(_SPACED_AT, "@"),
    bracketed_signs,
    _make_regex_transducer(_SPOKEN_DOT, "."),
    _make_regex_transducer(_SPOKEN_PLUS, "+"),
)


def _find_source_span(
    span_map: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Return the source span of one character, given each edit's output span and source span."""
    index = bisect_right(span_map, position, key=itemgetter(0))
    _, output_stop, start, stop = span_map[index - 1] if index else (0, 0, 0, 0)
    if position < output_stop:
        return start, stop
    return stop + position - output_stop, stop + position - output_stop + 1
