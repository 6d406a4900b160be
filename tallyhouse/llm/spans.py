"""Text span utilities. A span has a kind and a half-open range of code point offsets."""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class SpanIndex:
    """An index of spans that supports O(log n) overlap and containment queries."""

    def __init__(self, spans: Iterable[Span]):
        sorted_spans = sorted(spans, key=lambda span: span.start)
        self._starts = [span.start for span in sorted_spans]
        self._reach = list(
            accumulate((span.end for span in sorted_spans), max, initial=0)
        )

    def overlaps(self, start: int, end: int) -> bool:
        return self._reach[bisect_left(self._starts, end)] > start

    def contains(self, start: int, end: int) -> bool:
        return self._reach[bisect_left(self._starts, start + 1)] >= end


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans are merged."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def format_spans(spans: Column, kinds: Sequence[str], by_kind_first: bool) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by start offset and the kind's index in ``kinds``."""

    def to_sortable_struct(span: Column) -> Column:
        sort_keys = [
            F.array_position(F.lit(list(kinds)), span["kind"]).alias("kind"),
            span["start"].alias("start"),
        ]
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            *(sort_keys if by_kind_first else sort_keys[::-1]), label.alias("label")
        )

    return F.array_join(
        F.sort_array(F.transform(spans, to_sortable_struct))["label"], ","
    )
