"""Secrets in whole texts: keywords first, patterns only where a keyword stands.

One automaton looks for all keywords at once.  A pattern is tried only at the places its
keywords were found, and tokens that carry a checksum count only if it is right.  Long runs
of hexadecimal digits have no keyword and are searched for directly.
"""

from __future__ import annotations

import re
from functools import lru_cache
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets, in the order in which those that start at one place are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A prefix, thirty random characters, and their checksum in six digits of base 62.
GITHUB = re.compile(r"gh[oprsu]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
NPM = re.compile(r"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("gho_", "ghp_", "ghr_", "ghs_", "ghu_"),
    "npm": ("npm_",),
}
_LOWER = {ord(c): ord(c.lower()) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}

SPANS = "array<struct<kind: string, start: int, end: int>>"


def checksum(body: str) -> str:
    """The checksum that ends a token: CRC-32 in six digits of base 62."""
    value, out = crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = DIGITS[digit] + out
    return out


#: The pattern of each kind with a keyword, and what a match must fulfil to count.
_RULES = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 8),
    "access": (ACCESS, lambda m: len(m[0]) >= 16),
    "github": (GITHUB, lambda m: checksum(m[1]) == m[2]),
    "npm": (NPM, lambda m: checksum(m[1]) == m[2]),
}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def secret_spans(text: str | None) -> list[tuple[int, int, str]]:
    """Start, end and kind of each secret, in code points with the end exclusive.

    Matches of one kind do not overlap: the leftmost wins, and a match that fails its check
    still uses up its text.  Secrets of different kinds may overlap.
    """
    if not text:
        return []
    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow in lower case and would shift the rest
        lower = text.translate(_LOWER)
    hits = sorted((end + 1 - size, kind) for end, (kind, size) in _automaton().iter(lower))
    spans = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    free = dict.fromkeys(_RULES, 0)
    for start, kind in hits:
        pattern, holds = _RULES[kind]
        if start >= free[kind] and (match := pattern.match(text, start)):
            free[kind] = match.end()
            if holds(match):
                spans.append((start, match.end(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(text: Column) -> Column:
    """The secrets of a text column: an array of kind, start and end, empty if there are none.

    A null or empty text has none.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": kind, "start": start, "end": end}
                          for start, end, kind in secret_spans(text)]
                         for text in texts.to_pylist()], pa.list_(item))

    return scan(text)


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in a text column by ``mask``; overlapping secrets become one.

    All rows and columns stay.  Null texts stay null, texts without secrets stay as they are,
    and an empty table gives an empty table.
    """

    place = pa.struct([("start", pa.int32()), ("size", pa.int32())])

    @F.arrow_udf("array<struct<start: int, size: int>>")
    def harmless(texts: pa.Array) -> pa.Array:
        """The parts of each text between its secrets; null if it has none."""
        out = []
        for text in texts.to_pylist():
            parts, end = [], 0
            for start, stop, _ in secret_spans(text):
                if start >= end:
                    parts.append({"start": end + 1, "size": start - end})
                end = max(end, stop)
            out.append([*parts, {"start": end + 1, "size": len(text) - end}] if parts else None)
        return pa.array(out, pa.list_(place))

    text, column = F.col(text_col), "parts between secrets"
    kept = F.transform(F.col(column), lambda p: F.substring(text, p["start"], p["size"]))
    return (docs.withColumn(column, harmless(text))
            .withColumn(text_col, F.when(F.col(column).isNull(), text)
                        .otherwise(F.array_join(kept, mask))).drop(column))
