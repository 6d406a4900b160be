"""PII detection and redaction using validated regex matches, plus a trained tagger for formats the regexes miss."""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.jobs import (
    MEGABYTE,
    bounded_sample,
    map_text_blocks,
    to_struct_array,
    sanitize_text,
)
from tallyhouse.llm.pii_examples import generate_labelled_examples
from tallyhouse.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE, SpanIndex, Span, redact
from tallyhouse.llm.tagger import PADDING, Tagger, encode_symbols, tagged_spans, train

PII_KINDS = ("email", "ip", "card", "phone")
TRAINING_WINDOW = 72

# Common PII formats. The patterns are written to run in linear time on long runs of digits or letters.
LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A tagged span must contain a match for its kind's pattern, so false positives in ordinary text are not redacted.
EVIDENCE_PATTERNS = {
    "email": re.compile(
        r"\w ?(?:@|[(\[]at[)\]]) ?[\w-]+ ?(?:\.|[(\[]dot[)\]]) ?\w", re.IGNORECASE
    ),
    "ip": re.compile(
        r"(?:\d{1,3}\[?\.\]?){3}\d|(?:[0-9a-f]{1,4}::?){4}", re.IGNORECASE
    ),
    "card": re.compile(r"(?:\d\W{0,2}){13}"),
    "phone": re.compile(r"(?:\d\W{0,2}){10}"),
}


def fit_tagger(
    labelled_docs: DataFrame,
    sample_windows: int = 20_000,
    steps: int = 500,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on at most ``sample_windows`` text windows labelled with ``spans`` (kind, start, end).

    Null ``spans`` are treated as empty. Spans whose kind is not in ``PII_KINDS`` are treated as ordinary text.
    """
    texts = labelled_docs.select(sanitize_text().alias("text"), "spans")
    start = F.col("origin")
    end = F.col("origin") + TRAINING_WINDOW
    windows = texts.withColumn(
        "origin",
        F.explode(F.sequence(F.lit(0), F.length("text"), F.lit(TRAINING_WINDOW))),
    )
    window_spans = F.filter(
        "spans",
        lambda span: span["kind"].isin(*PII_KINDS)
        & (span["start"] < end)
        & (span["end"] > start),
    )
    windows = windows.withColumns(
        {"text": F.substring("text", start + 1, TRAINING_WINDOW), "spans": window_spans}
    )
    examples = [
        (
            text,
            [
                Span(span.kind, max(0, span.start - offset), span.end - offset)
                for span in spans or ()
            ],
        )
        for text, spans, offset in bounded_sample(
            windows, sample_windows, seed
        ).collect()
    ]
    return _train_on(examples or [("", [])], steps, seed)


def fit_tagger_to_corpus(
    docs: DataFrame, sample_excerpts: int = 2_000, steps: int = 500, seed: int = 0
) -> Tagger:
    """Train a tagger on synthetic PII injected into at most ``sample_excerpts`` short document excerpts."""
    text = sanitize_text()
    excerpt_length = 4 * TRAINING_WINDOW
    offset = F.pmod(F.hash(text), F.greatest(F.length(text) - excerpt_length, F.lit(1)))
    excerpts = bounded_sample(
        docs.select(F.substring(text, offset + 1, excerpt_length).alias("text")),
        sample_excerpts,
        seed,
    )
    excerpt_texts = [row.text for row in excerpts.collect()]
    return _train_on(
        generate_labelled_examples(excerpt_texts, 24 * steps, TRAINING_WINDOW, seed),
        steps,
        seed,
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id``, ``pattern_spans`` and any additional ``tagged_spans`` for each input row.

    Null or empty text has no spans, and long text is never truncated. Duplicate rows get identical spans,
    a null ``doc_id`` is processed normally, other columns are ignored, and empty input returns no rows.
    Does not shuffle.
    """

    def detect_spans(texts: pa.Array) -> pa.StructArray:
        matched, tagged = _find_pii_spans(texts, tagger)
        return to_struct_array(
            pattern_spans=pa.array(matched, ARROW_SPANS_TYPE),
            tagged_spans=pa.array(tagged, ARROW_SPANS_TYPE),
        )

    spans = map_text_blocks(
        detect_spans,
        "text",
        f"pattern_spans {SPANS_TYPE}, tagged_spans {SPANS_TYPE}",
        MEGABYTE,
    )
    return docs.select("doc_id", spans.alias("spans")).select("doc_id", "spans.*")


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, preserving all rows, columns and nulls."""
    redacted = map_text_blocks(
        partial(_redact, tagger=tagger), "text", "string", MEGABYTE
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each PII kind, excluding those that fail validation."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", IP, _is_ip_address),
        ("card", CARD, _is_card),
        ("phone", PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    search_start = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else start + 1


def _is_ip_address(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    reversed_digits = [
        int(character) for character in reversed(match) if character in digits
    ]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(character in digits for character in match) <= 15


def _train_on(
    examples: Iterable[tuple[str, list[Span]]], steps: int, seed: int
) -> Tagger:
    texts, spans = zip(*examples)
    encoded_texts = encode_symbols(pa.array(texts))
    symbols = np.full((len(texts), TRAINING_WINDOW), PADDING, np.uint8)
    tags = np.zeros(symbols.shape, np.int8)
    for row, length in enumerate(encoded_texts.lengths):
        # Centre short texts in the window so the tagger sees both leading and trailing padding.
        text_slice = slice(
            (TRAINING_WINDOW - length) // 2, (TRAINING_WINDOW + length) // 2
        )
        symbols[row, text_slice] = encoded_texts[row]
        for kind, start, end in spans[row]:
            tags[row, text_slice][start:end] = 1 + PII_KINDS.index(kind)
    return train(symbols, tags, 1 + len(PII_KINDS), steps, seed)


def _find_pii_spans(
    texts: pa.Array, tagger: Tagger
) -> tuple[list[list[Span]], list[list[Span]]]:
    strings = texts.to_pylist()
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    matched = [
        pattern_spans(text) if is_candidate else []
        for text, is_candidate in zip(strings, candidate_mask)
    ]
    span_indexes = list(map(SpanIndex, matched))
    tagged = [[] for _ in strings]
    for row, tag, start, end in tagged_spans(tagger, texts):
        if EVIDENCE_PATTERNS[PII_KINDS[tag - 1]].search(
            strings[row], start, end
        ) and not span_indexes[row].overlaps(start, end):
            tagged[row].append(Span(PII_KINDS[tag - 1], start, end))
    return matched, tagged


def _redact(texts: pa.Array, tagger: Tagger) -> pa.Array:
    texts_with_spans = zip(texts.to_pylist(), *_find_pii_spans(texts, tagger))
    return pa.array(
        [redact(text, matched + tagged) for text, matched, tagged in texts_with_spans],
        pa.string(),
    )
