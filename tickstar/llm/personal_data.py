"""Personal data in texts, also where it is written in disguise.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers
as they stand.  A chain of transducers then rewrites disguises (look-alike
letters, invisible characters, spelled digits, "at" and "dot" for @ and .),
each remembering what it replaced, and the same patterns run over the
rewritten text.  What they find there is mapped back to the characters of the
source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.llm.texts import ready, struct_udf

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+", re.A)
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
# A run of digits is tried from its start only: a later start in it cannot do better.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int]


def emails(text: str) -> list[Span]:
    """Addresses from left to right: the characters around every @, looking at each character once."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL_END.match(text, start - 1, start):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", max(free, at + 1))
    return found


def ip_addresses(text: str) -> list[Span]:
    return [m.span() for m in _IP.finditer(text)
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups())]


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def card_numbers(text: str) -> list[Span]:
    found = []
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(m.span())
    return found


def phone_numbers(text: str) -> list[Span]:
    return [m.span() for m in _PHONE.finditer(text) if 10 <= sum(map(m[0].count, "0123456789")) <= 15]


_FINDERS = dict(zip(KINDS, (emails, ip_addresses, card_numbers, phone_numbers)))


class Rewritten:
    """A text after a transducer, with the way back to the text before it."""

    def __init__(self, source: str, pattern: re.Pattern, replace: Callable[[re.Match], str]):
        self._out, self._source = [0], [(0, 0)]  # where edits end: here, and (start, end) of each in the source
        shift = 0

        def edit(m):
            nonlocal shift
            new = replace(m)
            start = m.start() + shift
            self._out += [start, start + len(new)]
            self._source += [(m.start(), m.end()), (m.end(), m.end())]
            shift += len(new) - len(m[0])
            return new

        self.text = pattern.sub(edit, source)
        self.edited = len(self._out) > 1

    def source_span(self, start: int, end: int) -> Span:
        """The source characters of a span here; an edit that it touches counts whole."""
        def at(position: int, side: int) -> int:
            i = bisect_right(self._out, position) - 1
            first, last = self._source[i]
            return (first, last)[side] if last > first else first + position - self._out[i]

        return at(start, 0), at(end - 1, 1) + (0 if self._inside_edit(end - 1) else 1)

    def _inside_edit(self, position: int) -> bool:
        first, last = self._source[bisect_right(self._out, position) - 1]
        return last > first


# Cyrillic, Greek and other characters that look like an ASCII one.
_ALIKE = {
    "a": "аα", "c": "с", "d": "ԁ", "e": "еε", "h": "һ", "i": "і", "j": "ј", "k": "κ", "l": "ӏ", "n": "η", "o": "оο",
    "p": "рρ", "s": "ѕ", "t": "τ", "u": "υ", "v": "ν", "x": "хχ", "y": "уγ",
    "A": "АΑ", "B": "ВΒ", "C": "С", "E": "ЕΕ", "H": "НΗ", "I": "ІΙ", "J": "Ј", "K": "КΚ", "M": "МΜ", "N": "Ν",
    "O": "ОΟ", "P": "РΡ", "S": "Ѕ", "T": "ТΤ", "X": "ХΧ", "Y": "Υ", "Z": "Ζ",
    ".": "﹒․。", "-": "‐‑‒–—−", "@": "﹫",
}
_LOOKALIKES = {ord(c): plain for plain, others in _ALIKE.items() for c in others}
_LOOKALIKES |= {code: chr(code - 0xFEE0) for code in range(0xFF01, 0xFF5F)}  # full-width forms
_HAS_LOOKALIKE = re.compile("[" + re.escape("".join(map(chr, _LOOKALIKES))) + "]")
_INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]+")

# Digit words of English, German, French and Spanish.
_DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
    "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7",
    "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8",
    "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7",
    "ocho": "8", "nueve": "9",
}
_DIGIT_WORD = r"(?:" + "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True)) + r")"
# A spelled number: four digit words or more, that plus signs and dots may join.
_SPELLED = re.compile(
    rf"(?<!\w)(?:(?:plus|\+)\s*)?(?:{_DIGIT_WORD}|[0-9])(?:[\s-]+(?:(?:dot|point|punkt|punto)[\s-]+)?(?:{_DIGIT_WORD}|[0-9])(?!\w)){{3,}}",
    re.I,
)
_SPELLED_PART = re.compile(r"\w+|\+")

_AT, _DOT = r"(?:at|@|arroba|chez)", r"(?:dot|\.|punkt|punto|point)"
_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
_BRACKETED = re.compile(rf"(?<=[\w]){_OPEN}(?:({_AT})|{_DOT}){_CLOSE}(?=[\w])", re.I)
_SPOKEN = re.compile(r"(?<![\w.%+-])[\w.%+-]+(?:\s+dot\s+[\w%+-]+)*\s+at\s+[\w-]+(?:(?:\s+dot\s+|\.)[\w-]+)*\s+dot\s+[A-Za-z]{2,}(?!\w)", re.I)
_SPOKEN_PART = re.compile(r"\s+(at|dot)\s+", re.I)


def _digits(m: re.Match) -> str:
    parts = [p.lower() for p in _SPELLED_PART.findall(m[0])]
    signs = {"plus": "+", "+": "+", "dot": ".", "point": ".", "punkt": ".", "punto": "."}
    return "".join(_DIGIT_WORDS.get(p) or signs.get(p) or p for p in parts)


def _spoken(m: re.Match) -> str:
    return _SPOKEN_PART.sub(lambda part: "@" if part[1].lower() == "at" else ".", m[0])


def _may_spell(lower: str) -> bool:
    return not _DIGIT_WORDS.keys().isdisjoint(lower.replace("-", " ").split())


# What may be rewritten at all (a cheap look at the lower-cased text), where, and by what.
_TRANSDUCERS = (
    (lambda lower: not lower.isascii(), _INVISIBLE, lambda m: ""),
    (_may_spell, _SPELLED, _digits),
    (lambda lower: any(map(lower.count, "[({<")), _BRACKETED, lambda m: "@" if m[1] else "."),
    (lambda lower: "dot" in lower, _SPOKEN, _spoken),
)


def disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) that the rewritten text shows and no ``plain`` one covers wholly."""
    looks = bool(_HAS_LOOKALIKE.search(text)) if not text.isascii() else False
    current = text.translate(_LOOKALIKES) if looks else text
    steps = []
    lower = current.lower()
    for may_apply, pattern, replace in _TRANSDUCERS:
        if may_apply(lower):
            step = Rewritten(current, pattern, replace)
            if step.edited:
                steps.append(step)
                current, lower = step.text, step.text.lower()
    if not steps and not looks:
        return []
    taken = sorted((start, end) for start, _, end in plain)
    reach = list(accumulate((end for _, end in taken), max))  # how far the spans up to each one get
    found = []
    for kind, name in enumerate(KINDS):
        for start, end in _FINDERS[name](current):
            for step in reversed(steps):
                start, end = step.source_span(start, end)
            i = bisect_right(taken, (start, len(text))) - 1
            if i < 0 or reach[i] < end:
                found.append((start, kind, end))
    return found


def personal_data(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Plain and disguised spans of a text as sorted (start, kind, end); none for a null text."""
    text = text or ""
    plain = sorted((start, kind, end) for kind, name in enumerate(KINDS) for start, end in _FINDERS[name](text))
    return plain, sorted(disguised(text, plain))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``, an array of (kind, start, end, disguised) in order of place.

    Places count code points from 0, the end exclusive.  A null or empty text
    has an empty array.
    """
    def spans(value):
        plain, hidden = personal_data(value)
        rows = sorted([(*s, False) for s in plain] + [(*s, True) for s in hidden])
        return ([{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for a, k, b, d in rows],)

    udf = struct_udf(spans, "spans array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>")
    return ready(docs).withColumn("personal_data", udf(F.col(text))["spans"])
