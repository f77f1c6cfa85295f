"""Finds personal data in texts, also where it is disguised.

Patterns find e-mail addresses, IP addresses, card and phone numbers as they stand.
Then a chain of transducers undoes common disguises: characters that only look like
ASCII, invisible ones, spelled digits, and words or brackets for the at sign and dot.
The patterns run again on the result, and each transducer maps what they find back to
the characters that it was made from, so every span refers to the text as given.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Possessive runs and the look-behind keep long runs of one character from being tried again at each place.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DIGIT = re.compile(r"[0-9]")

# Cyrillic and Greek letters, each above the Latin one that it looks like.
_ALIKE = str.maketrans(
    "АВЕЅІЈКМНОРСТУХаеѕіјорсухԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρ",
    "ABESIJKMHOPCTYXaesijopcyxdqwABEZHIKMNOPTYXovp",
)
# Digits from zero to nine in the languages that texts are written in.
_SPELLED = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
)
_VALUES = {word: str(i) for words in _SPELLED for i, word in enumerate(words.split())}
_AT = "at|arroba|arobase"
_DOT = "dot|punkt|punto|point"
_NUMBER = "|".join(sorted(_VALUES, key=len, reverse=True))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for found in _DOMAIN.finditer(text):
        # No part of a name holds an at sign, so the names looked at do not overlap.
        before = text[max(free, text.rfind("@", free, found.start()) + 1) : found.start()]
        name = len(before) - len(before.rstrip(_LOCAL))
        if name:
            yield found.start() - name, found.end()
            free = found.end()


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.groups()):
            yield found.span()


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 14:
            digits = found[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                yield found.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for found in _PHONE.finditer(text):
        if 10 <= len(_DIGIT.findall(found[0])) <= 15:
            yield found.span()


_FINDERS = dict(zip(KINDS, (_emails, _addresses, _cards, _phones)))


class Transducer:
    """Replaces what a pattern matches, and maps places in the new text back to the old one."""

    def __init__(self, text: str, pattern: re.Pattern, new: Callable[[re.Match], str]):
        parts, self.starts, self.ends, self.sources = [], [], [], []
        at = size = 0
        for found in pattern.finditer(text):
            piece = new(found)
            size += found.start() - at
            self.starts.append(size)
            size += len(piece)
            self.ends.append(size)
            self.sources.append(found.span())
            parts += [text[at : found.start()], piece]
            at = found.end()
        self.text = "".join([*parts, text[at:]])

    def _back(self, place: int, side: int) -> int:
        """Where the character at ``place`` begins (side 0) or ends (side 1) in the old text."""
        i = bisect_right(self.starts, place) - 1
        if i < 0:
            return place + side
        if place < self.ends[i]:
            return self.sources[i][side]
        return place - self.ends[i] + self.sources[i][1] + side

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self._back(start, 0), self._back(end - 1, 1)


class _Lookalikes(dict):
    """Code points and the ASCII characters that they stand for, worked out when first met."""

    def __missing__(self, code: int) -> int:
        plain = unicodedata.normalize("NFKC", chr(code)).translate(_ALIKE)
        digit = unicodedata.decimal(chr(code), None)
        self[code] = ord(str(digit)) if digit is not None else ord(plain) if len(plain) == 1 and plain.isascii() else code
        return self[code]


_PLAIN = _Lookalikes()
_INVISIBLE = re.compile("[­​-‏⁠-⁤﻿]+")
_BRACKETS = r"\s{{0,3}}[\[({{<]\s{{0,3}}(?:{0})\s{{0,3}}[\])}}>]\s{{0,3}}"
_ANY_DOT = rf"(?:{_BRACKETS.format(_DOT + r'|\.')}|\s{{1,3}}(?:{_DOT})\s{{1,3}})"
# A bare "at" is an ordinary word unless a disguised dot follows the next one, and that one is no article.
_AT_SIGN = re.compile(
    rf"(?i){_BRACKETS.format(_AT + '|@')}"
    rf"|(?<=\w)\s{{1,3}}(?:{_AT})\s{{1,3}}(?!(?:a|an|the)\s)(?=[a-z0-9-]{{1,63}}{_ANY_DOT}[a-z0-9])"
    rf"|(?<=\w)\s{{1,3}}@\s{{0,3}}(?=\w)"
)
_DOT_SIGN = re.compile(rf"(?i)(?<=\w){_ANY_DOT}(?=\w)")
_PLUS = re.compile(rf"(?i)(?<!\w)plus\s{{1,3}}(?=[0-9]|(?:{_NUMBER})\b)")
# Spelled digits in a row lose the space between them.
_SPELLED_DIGIT = re.compile(rf"(?i)(?<![^\W_])({_NUMBER})(?![^\W_])(?:[\s-]{{1,3}}(?=(?:{_NUMBER})(?![^\W_])))?")
_DISGUISE = re.compile(rf"(?i)[\[({{<]\s{{0,3}}(?:{_AT}|{_DOT}|@|\.)\s{{0,3}}[\])}}>]|\s@|\b(?:{_DOT})\b|\b(?:{_NUMBER})[\s-]{{1,3}}(?:{_NUMBER})\b")

_CHAIN: tuple[tuple[re.Pattern, Callable[[re.Match], str]], ...] = (
    (_AT_SIGN, lambda m: "@"),
    (_DOT_SIGN, lambda m: "."),
    (_PLUS, lambda m: "+"),
    (_SPELLED_DIGIT, lambda m: _VALUES[m[1].lower()]),
)


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all that the patterns find once disguises are undone."""
    chain = []
    plain = text
    if not text.isascii():
        chain.append(Transducer(text, _INVISIBLE, lambda m: ""))
        plain = chain[0].text.translate(_PLAIN)
    if _DISGUISE.search(plain):
        for pattern, new in _CHAIN:
            chain.append(Transducer(plain, pattern, new))
            plain = chain[-1].text
    if plain == text:
        return []
    spans = []
    for kind, find in _FINDERS.items():
        for start, end in find(plain):
            for step in reversed(chain):
                start, end = step.source(start, end)
            spans.append((kind, start, end))
    return spans


def personal_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) by start, then kind; places count code points, the end excluded.

    What stands there undisguised is always reported as it stands.  A disguised span is
    left out where it lies within such a one of its kind.
    """
    if not text:
        return []
    found = []
    plain = {kind: list(find(text)) for kind, find in _FINDERS.items()}
    for kind, spans in plain.items():
        found += [(start, KINDS.index(kind), end, False) for start, end in spans]
    for kind, start, end in disguised_spans(text):
        i = bisect_right(plain[kind], (start, len(text) + 1)) - 1
        if i < 0 or plain[kind][i][1] < end:
            found.append((start, KINDS.index(kind), end, True))
    return [(KINDS[kind], start, end, disguised) for start, kind, end, disguised in sorted(found)]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every row: ``spans`` lists kind, start, end and disguised of all personal data in its text.

    A null or empty text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))
        names = [f.name for f in kind.value_type]
        for batch in batches:
            spans = [[dict(zip(names, s)) for s in personal_spans(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long, disguised: boolean>>")
