"""Secrets in texts: known credential forms, and strings that look random.

Known forms (each leftmost and without overlaps, failing ones dropped):

* ``assign``: a name such as ``password`` with a value of 12 or more
  characters; the span is the whole assignment;
* ``access``: an access key id that starts with ``AKIA``, 18 or more characters;
* ``hex``: 16 or more lower-case hexadecimal digits.

Other secrets show as ``entropy`` spans.  A window slides over every long
string of key characters; the counts of its characters are updated step by
step, and where their Shannon entropy reaches the limit of the string's
character class, the string is reported from the first such window to the end
of the last.  Strings on the allow-list, and words joined by marks or capitals,
are not.  Where a string holds a known
form, each part beside it counts as a string of its own.

Positions are code points with an exclusive end.  A null text is empty and has
no spans; repeated rows are reported each.
"""

from __future__ import annotations

import hashlib
import math
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .staging import documents, map_batches

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_LENGTH = 20
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}")
_JOINERS = tuple("+/_=-")
#: Letters and numbers joined by marks, and the words in them; a longer run of letters has to pass the entropy limit.
_JOINED = re.compile(r"([A-Za-z]+|\d+)([-_/+=]+([A-Za-z]+|\d+))*[-_/+=]*")
#: A short number after a word, as in ``Factory2Impl``; it joins words as marks do.
_NUMBERED = re.compile(r"(?<=[a-z])\d{1,4}(?![a-z\d])")
_WORD = re.compile(r"[A-Z]?(?<![a-z])[a-z]{3,18}(?![a-z])|(?<![A-Z])[A-Z]{4,19}(?![A-Z])")
#: A joined string is made of words if they hold this share of its letters; in random ones they hold about half.
WORD_SHARE = 0.8


class CharacterClass(NamedTuple):
    """Strings made of ``pattern`` are random from ``limit`` bits a character in a window of ``window`` characters."""

    pattern: re.Pattern
    window: int
    limit: float


#: The first class that a whole candidate fits decides.
CLASSES = (
    CharacterClass(re.compile(r"[0-9]+"), 20, math.inf),
    CharacterClass(re.compile(r"[0-9A-Fa-f]+"), 20, 3.0),
    CharacterClass(re.compile(r"[A-Za-z]+"), 20, 3.6),
    CharacterClass(re.compile(r"[A-Za-z0-9]+"), 20, 3.6),
    CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]+"), 20, 3.7),
)
_DATE = re.compile(r"\d{4}-\d{2}-\d{2}[-_T]?")
#: Random-looking strings that are no secrets: UUIDs and a repeated character.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"(.)\1+"),
)

Span = tuple[int, int, int]


def known_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of the known forms, in order; kinds are positions in ``KINDS``."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def random_part(string: str, window: int, limit: float) -> tuple[int, int] | None:
    """Start and end of the part of ``string`` covered by windows whose entropy reaches ``limit``."""
    counts: dict[str, int] = {}
    weighted, first, last = 0.0, None, 0
    for at, char in enumerate(string):
        n = counts.get(char, 0)
        counts[char] = n + 1
        weighted += (n + 1) * math.log2(n + 1) - (n * math.log2(n) if n else 0)
        if at >= window:
            n = counts[string[at - window]]
            counts[string[at - window]] = n - 1
            weighted += ((n - 1) * math.log2(n - 1) if n > 1 else 0) - n * math.log2(n)
        if at >= window - 1 and math.log2(window) - weighted / window >= limit:
            first = at - window + 1 if first is None else first
            last = at + 1
    return None if first is None else (first, last)


def _made_of_words(string: str) -> bool:
    """Whether ``string`` is ordinary words and numbers, as in a path or a name in code."""
    string = _NUMBERED.sub("_", string)
    if not _JOINED.fullmatch(string):
        return False
    return sum(len(m[0]) for m in _WORD.finditer(string)) >= WORD_SHARE * sum(map(str.isalpha, string))


def _random_part_of(string: str) -> tuple[int, int] | None:
    """The random part of a string by the limit of its character class; None if it is allowed or made of words."""
    if any(p.fullmatch(string) for p in ALLOWED) or _made_of_words(string):
        return None
    kind = next(c for c in CLASSES if c.pattern.fullmatch(string))
    return random_part(string, kind.window, kind.limit) if kind.limit < math.inf else None


def random_spans(text: str, known: list[Span]) -> list[Span]:
    """``entropy`` spans of ``text`` outside its known forms, which are given in order."""
    found, passed, reach = [], 0, 0
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        parts = []
        while passed < len(known) and known[passed][0] < end:
            parts.append((max(start, reach), known[passed][0]))
            reach = max(reach, known[passed][2])
            passed += 1
        for a, b in [*parts, (max(start, reach), end)]:
            # one mark may join the part to a known form
            if a > start and text.startswith(_JOINERS, a):
                a += 1
            if b < end and text.endswith(_JOINERS, a, b):
                b -= 1
            # of a dated name only the date is passed over
            date = _DATE.match(text, a, b)
            a = date.end() if date else a
            part = _random_part_of(text[a:b]) if b - a >= LEAST_LENGTH else None
            if part:
                found.append((a + part[0], 3, a + part[1]))
    return found


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the number of each known form, their digest, and all spans."""
    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        out: list[list] = [[], [], [], [], []]
        for text in rows.column("text").to_pylist():
            text = text or ""
            known = known_spans(text)
            for column, kind in enumerate((0, 1, 2)):
                out[column].append(sum(k == kind for _, k, _ in known))
            out[3].append(hashlib.sha256(joined(known).encode()).hexdigest())
            out[4].append(joined(sorted(known + random_spans(text, known))))
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, out)],
                                          ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    return map_batches(docs.select("doc_id", "text"), run,
                       "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document."""
    return scan(documents(spark, tables))
