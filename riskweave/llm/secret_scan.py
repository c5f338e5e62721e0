"""Finding secrets in source code, configuration files and prose.

Three fixed patterns catch the usual shapes: a password-like name with a
value, a cloud access key, a long hexadecimal string. On top of them a small
lexer reads assignments of source and configuration syntax as name-literal
pairs and follows constants, also over several names: in ``K = "x7..."`` and later
``db_password = K`` the literal belongs to both names. A private key in PEM form
is a secret whatever it is assigned to. A literal is reported when the names it
reaches are sensitive and it looks like a value rather than a word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, functions as F

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ("assign", "access", "hex", "literal")
REDACTED = "[REDACTED]"
SPANS = "array<struct<kind: string, start: long, end: long, value_start: long>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_MIN_ASSIGNED = 6

#: A declared type such as ``str``, ``Optional[str]`` or ``&'static str | None``. No
#: part runs past a colon, so a line of many names is still read in one pass.
_INNER = r"""[^\[\]<>=:\n"(){};]*+"""
_TYPE = rf"""(?:&(?:'\w++\x20)?)?[\w.]++(?:::[\w.]++)*+(?:[\[<]{_INNER}(?:[\[<]{_INNER}[\]>]{_INNER})*+[\]>])*+\??"""
_TYPED = rf""":[\x20\t]*+{_TYPE}(?:[\x20\t]*+\|[\x20\t]*+{_TYPE})*+(?=[\x20\t]++=|=["'])[\x20\t]*+"""
#: An operator between a name, perhaps with its type, and a quoted string or a bare word.
_PAIR = re.compile(
    r"""(?<![\w.-])([A-Za-z_][\w.-]*+)["'\])]{0,2}[\x20\t]*+"""
    rf"""(?:{_TYPED})?(?::=|=>|[:=](?!=))[\x20\t]*+"""
    # A call may stand around the string, with another string first: getenv("NAME", "default").
    r"""(?:[\w.]++\((?:[\x20\t]*+["'][^"'\n]*+["'][\x20\t]*+,)?[\x20\t]*+(?=[bBrRuUfF]{0,2}["']))?+(?:[bBrRuUfF]{1,2}(?=["']))?+"""
    r"""(?:\"{3}([^"\\]*+(?:(?:\\.|"(?!""))[^"\\]*+)*+)\"{3}|'{3}([^'\\]*+(?:(?:\\.|'(?!''))[^'\\]*+)*+)'{3}"""
    r"""|"(?!")([^"\\\n]*+(?:\\.[^"\\\n]*+)*+)"|'(?!')([^'\\\n]*+(?:\\.[^'\\\n]*+)*+)'|([^\s"',;(){}\[\]]++))""",
    re.A | re.S,
)
_BARE = 6  # the group of a word without quotes
_PRIVATE_KEY = re.compile(r"-----BEGIN[A-Z\x20]*PRIVATE KEY-----.*?-----END[A-Z\x20]*PRIVATE KEY-----", re.S)
#: Parts of names and how strongly they suggest a secret.
NAME_WEIGHTS = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "credential": 3, "credentials": 3, "apikey": 3,
    "privatekey": 3, "token": 2, "auth": 2, "bearer": 2, "signing": 1, "private": 1, "access": 1, "api": 1, "key": 1, "pass": 2,
}
#: The lines around a key in PEM form.
_ARMOUR = re.compile(r"-----(?:BEGIN|END)[A-Z\x20]*+-----")
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int


def name_score(name: str) -> int:
    """Sum of the weights of a name's parts; ``dbApi_key`` has db, api and key."""
    return sum(NAME_WEIGHTS.get(p.lower(), 0) for p in _PARTS.findall(name))


def value_score(value: str) -> int:
    """0 for text that reads as a word, phrase or placeholder, up to 2 for random text."""
    value = _ARMOUR.sub("", value)
    if len(value) < _MIN_ASSIGNED or " " in value or value.startswith(("$", "<", "%", "{")) or "://" in value:
        return 0
    kinds = sum(any(test(c) for c in value) for test in (str.islower, str.isupper, str.isdigit))
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return int(kinds >= 2) + int(entropy >= 3 and kinds >= 2)


def _literals(text: str, begun: set[int]) -> list[Span]:
    """Literals that read as secrets, and all quoted ones at whose start, in
    ``begun``, a fixed pattern already found a secret."""
    pairs = [(m[1], m.lastindex, *m.span(m.lastindex)) for m in _PAIR.finditer(text)]
    scores = [name_score(name) for name, *_ in pairs]
    latest: dict[str, int] = {}
    sources = []  # the nearest earlier assignment of the name that a pair is set from
    for i, (name, group, start, end) in enumerate(pairs):
        sources.append(latest.get(text[start:end]) if group == _BARE else None)
        latest[name] = i
    for i in range(len(pairs) - 1, -1, -1):  # a later name lends its weight to the constant it is set from
        if sources[i] is not None:
            scores[sources[i]] = max(scores[sources[i]], scores[i])
    keys = _PRIVATE_KEY.finditer(text) if "PRIVATE KEY-----" in text else ()
    return [Span("literal", *m.span(), m.start()) for m in keys] + [
        Span("literal", start, end, start)
        for (name, group, start, end), score in zip(pairs, scores)
        if (group < _BARE and start in begun) or (score >= 2 and (worth := value_score(text[start:end])) and score + worth >= 4)
    ]


def find_secrets(text: str | None) -> list[Span]:
    """All spans of a text by start, then kind; offsets are characters, end exclusive."""
    if not text:
        return []
    found = [Span("assign", *m.span(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= _MIN_ASSIGNED]
    found += [Span(kind, *m.span(), m.start()) for kind, pattern in (("access", _ACCESS), ("hex", _HEX)) for m in pattern.finditer(text)]
    if "=" in text or ":" in text or "PRIVATE KEY" in text:
        base = list(found)
        literals = _literals(text, {b.value_start for b in base if b.kind == "assign"})
        found += [s for s in literals if not any(b.start <= s.start and s.end <= b.end for b in base)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def secrets(text: Column) -> Column:
    """The secrets of each whole text, as an array of spans; null counts as empty.

    ``value_start`` is where the secret itself begins inside a span that also
    holds its name.
    """

    def find(texts: pa.Array) -> pa.Array:
        rows = [[s._asdict() for s in find_secrets(t.as_py())] for t in texts]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value_start", pa.int64())])
        return pa.array(rows, pa.list_(kind))

    return F.arrow_udf(find, SPANS).asNondeterministic()(text)


def redact(text: str | None) -> str | None:
    """The text with every secret's value replaced; names stay readable."""
    spans = find_secrets(text)
    if not spans:
        return text
    out, at = [], 0
    for span in sorted(spans, key=lambda s: s.value_start):
        if span.end > at:
            if span.value_start >= at:
                out += [text[at : span.value_start], REDACTED]
            at = span.end
    return "".join([*out, text[at:]])


def redacted(text: Column) -> Column:
    """Each text without the values of its secrets; null stays null."""
    return F.arrow_udf(lambda texts: pa.array([redact(t.as_py()) for t in texts], pa.string()), "string").asNondeterministic()(text)
