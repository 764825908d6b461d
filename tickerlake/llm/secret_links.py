"""Secrets in texts: plain patterns, and parts of credentials linked by where they stand.

Three patterns are always reported. Two weaker kinds say little alone: a 40-character key
without any label, and the address of a service. They are reported only where complementary
parts of one credential lie in the same scope: the key beside an access identifier, a service
address or a labelled secret, the address beside an identifier, a key or a labelled secret. A
scope reaches a fixed number of characters to both sides of a part.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
SCOPE_CHARS = 200
MASK = "[secret]"

_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_BARE_KEY = re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
_ENDPOINT = re.compile(r"\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://"
                       r"[^\s\"'<>]+")
#: What must stand in scope for a weak part to be reported.
_COMPLEMENTS = {"key": ("access", "endpoint", "assign"), "endpoint": ("access", "key", "assign")}

RESULT = ("n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, "
          "found array<struct<kind:string,start:int,end:int>>")

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Matches of the three plain patterns, by start and then in the order of the kinds."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text)
             if len(m.group(2)) >= 6]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


def linked_spans(text: str, base: list[Span], scope: int = SCOPE_CHARS) -> list[Span]:
    """Weak parts that complementary parts stand near to, outside the spans already found."""
    parts = {"access": [s for s in base if s[2] == "access"],
             "assign": [s for s in base if s[2] == "assign"],
             "key": [(m.start(), m.end(), "key") for m in _BARE_KEY.finditer(text)],
             "endpoint": [(m.start(), m.end(), "endpoint") for m in _ENDPOINT.finditer(text)]
             if "://" in text else []}
    starts = {kind: [s[0] for s in spans] for kind, spans in parts.items()}

    def in_scope(part: Span, kind: str) -> bool:
        i = bisect_left(starts[kind], part[1] + scope)
        return i > 0 and parts[kind][i - 1][1] > part[0] - scope

    base_starts, furthest = [s[0] for s in base], list(accumulate((s[1] for s in base), max))
    linked = []
    for kind, needed in _COMPLEMENTS.items():
        for part in parts[kind]:
            before = bisect_left(base_starts, part[1])
            if before and furthest[before - 1] > part[0]:
                continue  # a plain span overlaps it
            if any(in_scope(part, other) for other in needed):
                linked.append(part)
    return linked


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_texts(column: pa.Array) -> pa.Array:
    rows = []
    for text in column:
        text = text.as_py() or ""
        base = base_spans(text)
        every = sorted(base + linked_spans(text, base), key=lambda s: (
            s[0], (*BASE_KINDS, *_COMPLEMENTS).index(s[2])))
        kinds = [s[2] for s in base]
        rows.append({**{f"n_{k}": kinds.count(k) for k in BASE_KINDS},
                     "base_sha256": hashlib.sha256(_joined(base).encode()).hexdigest(),
                     "spans": _joined(every),
                     "found": [{"kind": k, "start": a, "end": b} for a, b, k in every]})
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return pa.array(rows, pa.struct([
        *((f"n_{k}", pa.int64()) for k in BASE_KINDS), ("base_sha256", pa.string()),
        ("spans", pa.string()), ("found", pa.list_(span))]))


def secrets(text: Column) -> Column:
    """Struct of the secrets in a text: counts, digest of the plain ones, and all spans.

    Positions are code points with exclusive ends. Null and empty texts have none. Spans of
    different kinds may overlap, such as a labelled token that is also a long hex run.
    """
    return F.arrow_udf(scan_texts, RESULT)(text)


def mask_texts(column: pa.Array) -> pa.Array:
    masked = []
    for text in column:
        text = text.as_py()
        if text:
            base = base_spans(text)
            pieces, done = [], 0
            for start, end, _ in sorted(base + linked_spans(text, base)):
                if end > done:
                    if start >= done:
                        pieces += [text[done:start], MASK]
                    done = end
            text = "".join(pieces) + text[done:] if done else text
        masked.append(text)
    return pa.array(masked, pa.string())


def masked(text: Column) -> Column:
    """The text with a mark in place of each secret; overlapping secrets share one mark."""
    return F.arrow_udf(mask_texts, "string")(text)
