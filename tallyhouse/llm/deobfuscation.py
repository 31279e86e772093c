"""Transducers that reverse common identifier obfuscations while tracking source offsets."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

# Cyrillic and Greek letters, and punctuation, that look like ASCII but don't normalise to it.
_CONFUSABLES = {
    "аеіјорсѕухԁһӏ": "aeijopcsyxdhl",
    "АВЕІЈКМНОРСЅТХ": "ABEIJKMHOPCSTX",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "‐‑‒–−": "-----",
    "。｡": "..",
}
# Unicode blocks with ASCII compatibility (NFKC) forms: typographic spaces and dots, enclosed
# characters, small forms, full-width forms and mathematical letters.
_STYLED_BLOCKS = (
    range(0x00A0, 0x00A1),
    range(0x2000, 0x2060),
    range(0x2460, 0x2500),
    range(0x3000, 0x3001),
    range(0xFE50, 0xFE70),
    range(0xFF00, 0xFF5F),
    range(0x1D400, 0x1D800),
)
_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# Digit words in German, French and Spanish.
_FOREIGN_DIGIT_WORDS = (
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)


class Edit(NamedTuple):
    """Maps the output span from ``start`` to ``end`` to the source span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of a pattern, leaving all other characters unchanged."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, source: str) -> tuple[str, list[Edit]]:
        parts = []
        edits = []
        source_pos = 0
        output_pos = 0
        for match in self.pattern.finditer(source):
            replacement = self.rewrite(match)
            parts += source[source_pos : match.start()], replacement
            start = output_pos + match.start() - source_pos
            source_pos = match.end()
            output_pos = start + len(replacement)
            edits.append(Edit(start, output_pos, *match.span()))
        return "".join([*parts, source[source_pos:]]), edits


class DeobfuscatedText:
    """Text with homoglyphs, invisible characters, digit words and at/dot obfuscation normalized."""

    def __init__(self, source: str) -> None:
        # Homoglyph replacement is one-to-one, so offsets are unchanged.
        self.text = (
            source.translate(_HOMOGLYPHS) if _NON_LATIN.search(source) else source
        )
        self._layers: list[list[Edit]] = []
        for transducer in _TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._layers.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of ``text`` back to its span in the source."""
        for edits in reversed(self._layers):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the source span of the output character at ``position``."""
    if index := bisect_right(edits, position, key=lambda edit: edit.start):
        edit = edits[index - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _build_homoglyph_table() -> dict[int, str]:
    table = {
        ord(glyph): target
        for glyphs, targets in _CONFUSABLES.items()
        for glyph, target in zip(glyphs, targets)
    }
    for block in _STYLED_BLOCKS:
        forms = {
            code_point: unicodedata.normalize("NFKC", chr(code_point))
            for code_point in block
        }
        table |= {
            code_point: form
            for code_point, form in forms.items()
            if len(form) == 1 and form.isascii()
        }
    digits = filter(str.isdecimal, map(chr, range(0x80, 0x10000)))
    return table | {ord(digit): str(int(digit)) for digit in digits}


def _foreign_words_to_digits(run: re.Match) -> str:
    return "".join(_FOREIGN_DIGITS[word] for word in re.split("[ -]", run[0].lower()))


def _bracketed_pattern(word: str) -> str:
    return rf"[ ]{{0,3}} [\[({{<] [ ]? (?:{word}) [ ]? [\])}}>] [ ]{{0,3}}"


_HOMOGLYPHS = _build_homoglyph_table()
_NON_LATIN = re.compile(r"[^\x00-\x9f\xa1-\u02ff]")

_INVISIBLE = re.compile(r"[\xad\u200b-\u200f\u2060-\u2064\ufeff]+")

# Also consume the space or hyphen between consecutive digit words.
_ANY_DIGIT_WORD = "|".join(_DIGIT_WORDS)
_SPELLED_DIGIT = re.compile(
    rf"\b(?ai:({_ANY_DIGIT_WORD}))\b(?:[ -](?=(?ai:{_ANY_DIGIT_WORD})\b))?"
)

_FOREIGN_DIGITS = {
    word: str(digit)
    for words in _FOREIGN_DIGIT_WORDS
    for digit, word in enumerate(words.split())
}
# Several of these, such as "un", are common words, so require at least three in a row.
_ANY_FOREIGN_DIGIT = "|".join(_FOREIGN_DIGITS)
_FOREIGN_RUN = rf"(?:{_ANY_FOREIGN_DIGIT})(?:[ -](?:{_ANY_FOREIGN_DIGIT})){{2,}}"
_FOREIGN_NUMBER = re.compile(rf"\b(?ai:{_FOREIGN_RUN})\b")

# The French "point" is also common in English, so match it only in brackets.
_DOT_WORDS = "dot|punkt|punto"
_AT_WORDS = "arobase|arroba"
_DOT = rf"""{_bracketed_pattern(f"{_DOT_WORDS}|point|[.]")} | \b[ ](?:{_DOT_WORDS}|[.])[ ]\b
    | _dot_ | -dot- | &[#]46;"""
# The bare word "at" is common in prose, so match it only before a name with an obfuscated dot.
_AT = rf"""{_bracketed_pattern(f"at|{_AT_WORDS}|@")} | \b[ ](?:{_AT_WORDS}|@)[ ]\b
    | _at_ | &[#]64; | %40
    | [ ]at[ ] (?!the[ ]|a[ ]) (?=[a-z0-9-]{{1,63}}+(?:{_DOT}))"""
_SYMBOLS_BY_WORD = {"dot": ".", "at": "@", "plus": "+"}
_SPELLED_SYMBOL = re.compile(
    rf"""(?=[\[({{<_&%-] | [ ][ \[({{<.@] | [ ](?:at|{_AT_WORDS}|{_DOT_WORDS})[ ] | plus)
    (?: (?P<dot>{_DOT}) | (?P<at>{_AT}) | (?P<plus>\bplus[ ]?(?=[0-9])) )""",
    re.IGNORECASE | re.VERBOSE | re.ASCII,
)

# RE2 prefilter: matches every text where deobfuscation adds a digit or @, and possibly others.
OBFUSCATION_HINT_PATTERN = (
    r"[^\x00-\xac\xae-\x{2ff}]|[\[({<_]| \. |"
    rf"(?i:\b(?:{_AT_WORDS}|{_DOT_WORDS}|{_ANY_DIGIT_WORD}|{_FOREIGN_RUN})\b)"
)

_TRANSDUCERS = (
    Transducer(_INVISIBLE, lambda match: ""),
    Transducer(_FOREIGN_NUMBER, _foreign_words_to_digits),
    Transducer(_SPELLED_DIGIT, lambda match: str(_DIGIT_WORDS.index(match[1].lower()))),
    Transducer(_SPELLED_SYMBOL, lambda match: _SYMBOLS_BY_WORD[match.lastgroup]),
)
