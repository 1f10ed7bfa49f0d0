"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Plain forms are found by the patterns of KINDS. Disguised ones, such as
``jo (at) mail (dot) example (dot) com``, digits spelled as words or look-alike
letters of other alphabets, are found by rewriting the text step by step into
plain form. Each rewriting remembers which characters it replaced, so what is
found in the rewritten text is reported by its place in the source text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table, text_slices

#: The kinds of data, in the order in which spans at the same place are listed.
KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int]

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

# Letters of the Cyrillic and Greek alphabets and the Latin letters they look like.
LOOK_ALIKES = dict(zip(
    "АВЕЅІЈКМНОРСТУХаеіјорѕсухԁһΑΒΕΖΗΙΚΜΝΟΡΤΥΧοικνρυ",
    "ABESIJKMHOPCTYXaeijopscyxdhABEZHIKMNOPTYXoiknpu", strict=True))
# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    ("zero", "null", "zéro", "cero"), ("one", "eins", "un", "uno"), ("two", "zwei", "deux", "dos"),
    ("three", "drei", "trois", "tres"), ("four", "vier", "quatre", "cuatro"),
    ("five", "fünf", "cinq", "cinco"), ("six", "sechs", "seis"), ("seven", "sieben", "sept", "siete"),
    ("eight", "acht", "huit", "ocho"), ("nine", "neun", "neuf", "nueve"))
# Endings that mark words joined by a bare "at" and "dot" as an address.
TOP_DOMAINS = "com net org edu gov info io co uk de fr es eu"

_DIGIT_OF = {word: str(digit) for digit, words in enumerate(DIGIT_WORDS) for word in words}
_SPELLED = {**_DIGIT_OF, "plus": "+", "dot": ".", "punkt": ".", "point": ".", "punto": "."}
_DIGIT = "(?:" + "|".join(_DIGIT_OF) + "|[0-9])"
_POINT = "(?:dot|punkt|point|punto)"
_ENDING = f"(?:{'|'.join(TOP_DOMAINS.split())})(?![\\w-])"
_SPOKEN_NUMBER = re.compile(
    rf"(?<!\w)(?:plus[ -]+)?{_DIGIT}(?:[ ,-]+(?:{_POINT}[ ,-]+)?{_DIGIT}){{3,}}(?!\w)", re.IGNORECASE)
_SPOKEN_PART = re.compile(r"[^\W\d_]+|[ ,-]+")
_WRAPPED_SIGN = re.compile(rf" ?[(\[{{<] ?(?:(at|@|arroba)|{_POINT}|\.) ?[)\]}}>] ?", re.IGNORECASE)
_BARE_ADDRESS = re.compile(
    rf"(?<=\w)(?: at [a-z0-9-]++(?:(?: dot |\.)[a-z0-9-]++)*? dot "
    rf"| ?@ ?[a-z0-9-]++(?:(?: dot | ?\. ?)[a-z0-9-]++)*?(?: dot | ?\. ?)){_ENDING}", re.IGNORECASE)
_BARE_SIGN = re.compile(r" at | ?@ ?| dot | ?\. ?", re.IGNORECASE)
_LOCAL_DOTS = re.compile(r"(?<!\w)\w++(?: dot \w++){1,4}(?=@)", re.IGNORECASE)
_INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060-\u2064\ufeff]+")
#: Characters that may stand for an ASCII one. Accented Latin letters and common punctuation do not.
_FOREIGN = re.compile("[\u00a0\u00ad\u00b2\u00b3\u00b9\u0370-\u1dff\u2000-\u200f\u2024\u202f\u205f-\u209f"
                      "\u2100-\u218f\u2460-\u24ff\u2e80-\U0010ffff]")
#: What a lower-case text must hold for a rewriting of words to apply.
_SIGN_HINT = re.compile(r"@| dot |[(\[{<] ?(?:at|arroba|dot|punkt|point|punto|\.) ?[)\]}>]")
_NUMBER_HINT = re.compile(rf"{_DIGIT}[ ,-]+{_DIGIT}[ ,-]+(?:{_POINT}[ ,-]+)?{_DIGIT}(?!\w)")


def _emails(text: str) -> Iterator[Span]:
    """Searches from each @ to both sides, so that a long run of letters costs nothing."""
    end = last_at = 0
    for host in _HOST.finditer(text):
        at = host.start()
        before = max(end, text.rfind("@", last_at, at) + 1)
        start = before + len(text[before:at].rstrip(_LOCAL_PART))
        last_at = at
        if start < at:
            end = host.end()
            yield start, end


def _ips(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield m.span()


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(2 * int(d) - 9 * (d > "4") for d in even)) % 10 == 0


def _cards(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGITS.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                yield m.span()


def _phones(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            yield m.span()


_FINDERS: dict[str, Callable[[str], Iterator[Span]]] = dict(
    zip(KINDS, (_emails, _ips, _cards, _phones), strict=True))


class Rewriting:
    """A text in the course of being rewritten, with the way back to its source."""

    def __init__(self, text: str):
        self.text = text
        self._steps: list[list[tuple[int, int, int]]] = []

    def replace(self, edits: Iterable[tuple[int, int, str]]) -> None:
        """Replaces the given ranges, which must ascend and not overlap."""
        parts, step, done, length = [], [], 0, 0
        for start, end, new in edits:
            parts += self.text[done:start], new
            length += start - done
            step.append((length, start, end))
            length += len(new)
            step.append((length, end, end))
            done = end
        if step:
            self.text = "".join([*parts, self.text[done:]])
            self._steps.append(step)

    def replace_characters(self, table: dict[int, int]) -> None:
        """Replaces single characters by single ones, which moves nothing."""
        self.text = self.text.translate(table)

    def source(self, start: int, end: int) -> Span:
        """The range of the source text from which a range of the present text comes."""
        last = end - 1
        for step in reversed(self._steps):
            start, last = _origin(step, start)[0], _origin(step, last)[1] - 1
        return start, last + 1


def _origin(step: list[tuple[int, int, int]], place: int) -> Span:
    """The range from which one step made the character at ``place``.

    A step lists, by their places in its result, where replacements and the
    kept stretches after them begin, with the source range of a replacement or
    the source place of a stretch.
    """
    i = bisect_right(step, place, key=itemgetter(0)) - 1
    if i < 0:
        return place, place + 1
    new, start, end = step[i]
    return (start, end) if start < end else (start + place - new, start + place - new + 1)


class _PlainCharacters(dict):
    """For str.translate: the ASCII character that another one stands for, or itself."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        plain = LOOK_ALIKES.get(char, char)
        if _FOREIGN.match(plain):
            compatible = unicodedata.normalize("NFKC", plain)
            digit = unicodedata.digit(plain, None)
            if len(compatible) == 1 and compatible.isascii():
                plain = compatible
            elif digit is not None:
                plain = str(digit)
        self[code] = ord(plain)
        return self[code]


_PLAIN_CHARACTERS = _PlainCharacters()


def _spoken_numbers(text: str) -> Iterator[tuple[int, int, str]]:
    for number in _SPOKEN_NUMBER.finditer(text):
        if any(map(str.isalpha, number[0])):
            for part in _SPOKEN_PART.finditer(text, *number.span()):
                yield *part.span(), _SPELLED.get(part[0].lower(), "")


def _signs(text: str, addresses: re.Pattern[str]) -> Iterator[tuple[int, int, str]]:
    for address in addresses.finditer(text):
        for sign in _BARE_SIGN.finditer(text, *address.span()):
            plain = "@" if sign[0].strip().lower() in ("at", "@") else "."
            if plain != sign[0]:
                yield *sign.span(), plain


def plain_form(text: str) -> Rewriting:
    """The text with its disguises undone."""
    out = Rewriting(text)
    if not text.isascii() and _FOREIGN.search(text):
        out.replace((*m.span(), "") for m in _INVISIBLE.finditer(text))
        out.replace_characters(_PLAIN_CHARACTERS)
    lower = out.text.lower()
    if _SIGN_HINT.search(lower):
        out.replace((*m.span(), "@" if m[1] else ".") for m in _WRAPPED_SIGN.finditer(out.text))
        out.replace(_signs(out.text, _BARE_ADDRESS))
        out.replace(_signs(out.text, _LOCAL_DOTS))
    if _NUMBER_HINT.search(lower):
        out.replace(_spoken_numbers(out.text))
    return out


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) of all personal data, by start and then by kind.

    Places count code points, the end is exclusive. Plain spans of one kind do
    not overlap; a disguised span may contain a plain one.
    """
    found = [(kind, *span, False) for kind, finder in _FINDERS.items() for span in finder(text)]
    plain = plain_form(text)
    if plain.text != text:
        for kind, finder in _FINDERS.items():
            for start, end in finder(plain.text):
                span = plain.source(start, end)
                whole_words = not (start and plain.text[start - 1].isalnum() or plain.text[end:end + 1].isalnum())
                if whole_words and text[slice(*span)] != plain.text[start:end]:
                    found.append((kind, *span, True))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id and ``spans``, the personal data in each whole text, for every row.

    A null or empty text has no spans. Repeated rows each return; other columns
    of ``docs`` take no part.
    """
    schema = "doc_id long, spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                ("disguised", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [[dict(zip(("kind", "start", "end", "disguised"), s, strict=True)) for s in find_spans(t or "")]
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, spans)],
                                             names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col(text).alias("text")).mapInArrow(find, schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts and a checksum of the plain spans, and all spans."""
    plain = F.filter("spans", lambda s: ~s["disguised"])
    listed = [F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
              for spans in (plain, F.col("spans"))]
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return personal_data(table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(listed[0], 256).alias("base_sha256"), listed[1].alias("spans"),
        F.size(F.filter("spans", lambda s: s["disguised"])).cast("long").alias("n_disguised"))
