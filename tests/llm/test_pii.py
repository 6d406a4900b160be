"""Test PII patterns against reference regexes, and the tagger against brute force and held-out spans.

All names, addresses and numbers are synthetic.
"""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.pii import (
    PII_KINDS,
    find_personal_data,
    fit_tagger,
    fit_tagger_to_corpus,
    pattern_spans,
    redact_personal_data,
)
from tallyhouse.llm.pii_examples import generate_labelled_examples
from tallyhouse.llm.spans import SPANS_TYPE
from tallyhouse.llm.tagger import (
    CORE_LENGTH,
    Tagger,
    viterbi_decode,
    initialize_tagger,
    loss_and_gradients,
    tagged_spans,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, canonicalize_rows


def passes_luhn(number: str) -> bool:
    doubled = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(number))
    ]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text, digits: 9 <= len(digits) <= 15,
    ),
}


def brute_force_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def corpus(spark, tiny_dir):
    return spark.read.parquet(f"{tiny_dir}/documents.parquet")


@pytest.fixture(scope="module")
def tagger(corpus):
    return fit_tagger_to_corpus(corpus)


def test_linear_time_patterns_match_reference_regexes():
    rng, kinds = random.Random(0), set()
    parts = [*"a_@..- +(0", "25", "255", "256", "0007", "4111", "b.c", "é", "٣", "1.2"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=25))
        assert pattern_spans(text) == brute_force_pii_spans(text)
        kinds |= {span.kind for span in pattern_spans(text)}
    assert kinds == set(PII_KINDS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = Tagger(
        *(w + rng.normal(0, 0.1, w.shape) for w in initialize_tagger(3, rng))
    )
    symbols = rng.integers(256, size=(9, 4))
    tags = rng.integers(3, size=(9, 4))
    _, gradients = loss_and_gradients(model, symbols, tags)
    for name, weights, gradient in zip(Tagger._fields, model, gradients):
        delta = rng.normal(0, 1e-7, weights.shape)
        perturbed_models = [
            model._replace(**{name: weights + sign * delta}) for sign in (1, -1)
        ]
        loss_plus, loss_minus = (
            loss_and_gradients(perturbed, symbols, tags)[0]
            for perturbed in perturbed_models
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.vdot(gradient, delta), rel=1e-4
        )


def test_viterbi_decode_returns_highest_scoring_path():
    rng = np.random.default_rng(1)
    for _ in range(60):
        scores, transitions = rng.normal(0, 3, (3, 6)), rng.normal(0, 1, (3, 3))
        scores[0] += 2
        allowed = rng.random(6) < 0.9

        def score_path(path):
            return scores[path, range(6)].sum() + sum(
                transitions[tag_pair] for tag_pair in pairwise((0, *path, 0))
            )

        paths = product(*[range(3 if is_allowed else 1) for is_allowed in allowed])
        assert tuple(viterbi_decode(scores, transitions, allowed)) == max(
            paths, key=score_path
        )


def test_exact_match_precision_and_recall_on_held_out_spans(spark, small_dir, tagger):
    held_out_texts = [
        row.text
        for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    ]
    texts, spans = zip(
        *generate_labelled_examples(held_out_texts, 400, 3 * CORE_LENGTH, seed=99)
    )
    expected = {
        (row, 1 + PII_KINDS.index(kind), *bounds)
        for row, row_spans in enumerate(spans)
        for kind, *bounds in row_spans
    }
    predicted = set(tagged_spans(tagger, pa.array(texts)))
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_spans_are_not_split_at_window_boundaries(tagger):
    offsets = range(CORE_LENGTH - 25, CORE_LENGTH + 5)
    texts = [
        f"{random_text(99, 0)[: offset - 1]} 5500 1111 2222 3333 and so on"
        for offset in offsets
    ]
    expected = [
        (row, 1 + PII_KINDS.index("card"), offset, offset + 19)
        for row, offset in enumerate(offsets)
    ]
    assert list(tagged_spans(tagger, pa.array(texts))) == expected


def test_redacts_pattern_and_tagged_spans_in_edge_case_and_long_rows(spark, tagger):
    long_text = f"{'a' * 300_000} {'7' * 20_000} {random_text(50_000, 1)}"
    redactions = {
        "é語 write to kim@mail.example or 192.0.2.1": "é語 write to [EMAIL] or [IP]",
        "\U0001f600 ring (202) 555-0143 in the day": "\U0001f600 ring [PHONE] in the day",
        "it is kim [at] mail [dot] com for now": "it is [EMAIL] for now",
        "both +4222222222222 at once": "both [PHONE] at once",
        f"{long_text} +1 202 555 0100": f"{long_text} [PHONE]",
        "version 2.0. of 2024-05-17 costs $12.50": "version 2.0. of 2024-05-17 costs $12.50",
    }
    rows = [*enumerate(redactions), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    redacted = redact_personal_data(docs, tagger)
    assert redacted.dtypes == docs.dtypes
    expected = [(doc_id, redactions.get(text, text)) for doc_id, text in rows]

    def get_text_suffixes(pairs):
        return canonicalize_rows(
            (doc_id, text and text[-200:]) for doc_id, text in pairs
        )

    assert get_text_suffixes(
        redacted.select("doc_id", "text").collect()
    ) == get_text_suffixes(expected)
    assert find_personal_data(docs, tagger).count() == len(rows)


def test_fit_tagger_learns_from_labelled_spans(spark):
    def make_example(n: int):
        prefix = random_text(5 + n % 20, n)
        number = f"{n * 7919 % 100_000:05d}/{n:05d}"
        return f"{prefix} {number} {random_text(3, -n)}", [
            ("phone", len(prefix) + 1, len(prefix) + 12),
            ("name", 0, 2),
        ]

    labelled = spark.createDataFrame(
        [*map(make_example, range(200)), (None, None)],
        f"text string, spans {SPANS_TYPE}",
    )
    text, (phone_span, _) = make_example(777)
    result = find_personal_data(
        documents(spark, [(1, text)]), fit_tagger(labelled, steps=60)
    ).first()
    assert (result.pattern_spans, result.tagged_spans) == ([], [phone_span])


def test_empty_input_returns_no_rows(spark):
    empty_docs = documents(spark, [])
    assert (
        find_personal_data(
            empty_docs, fit_tagger_to_corpus(empty_docs, steps=2)
        ).collect()
        == []
    )


def test_query_includes_all_pattern_spans_and_does_not_tag_prose(
    spark, tiny_dir, corpus, tagger, monkeypatch
):
    monkeypatch.setattr(queries.pii, "fit_tagger_to_corpus", lambda docs: tagger)
    results = queries.personal_data(spark, tiny_dir).join(corpus, "doc_id").collect()
    assert len(results) == corpus.count()
    for row in results:
        spans = brute_force_pii_spans(row.text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        ]
        assert set(serialized_spans) <= set(row.spans.split(",")) and (
            re.search("[0-9@]", row.text) or not row.spans
        )
