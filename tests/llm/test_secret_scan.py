"""Test secret patterns against reference regexes, and the randomness test battery on random and non-secret tokens.

All keys, passwords and tokens are synthetic.
"""

import hashlib
import random
import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.randomness import (
    ENCODINGS,
    battery_p_value,
    chi_squared_tail,
    infer_encoding,
    runs_p_value,
    serial_p_value,
    uniformity_p_value,
)
from tallyhouse.llm.secret_scan import (
    LAST_STEP,
    find_secrets,
    benjamini_hochberg_cutoff,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, canonicalize_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
NON_SECRETS = [
    "internationalizations",
    "AbstractSingletonProxyFactoryBean",
    "MAXIMUM_CONNECTION_RETRY_COUNT",
    "usr/local/share/applications/editor",
    "state-of-the-art-performance",
    "Donaudampfschifffahrtsgesellschaft",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "3141592653589793238462643",
    "-" * 40,
    "z" * 200_000,
]


def brute_force_secret_scan(doc_id, text):
    text = text or ""
    matches = {
        "assign": [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(match[2]) >= 8
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
        ],
    }
    spans = sorted(
        (m.start(), rank, m.end(), kind)
        for rank, kind in enumerate(matches)
        for m in matches[kind]
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    return (
        doc_id,
        *map(len, matches.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_patterns_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "ToKeN",
        "api_key",
        "APIKEY",
        "passwd",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "é\U0001f600",
    ]
    parts += [
        "AKIA",
        "MADEUP",
        "0123456789abcdef",
        "fedcba987654321",
        "x",
        "\n",
        "token=",
        "secret: ",
    ]
    rows = [(n, "".join(rng.choices(parts, k=40))) for n in range(600)]
    rows += [
        *EDGE_CASE_ROWS,
        (700, f"{random_text(300_000, 0)} password = 'made-up-value'"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = queries.secrets(spark, str(tmp_path)).collect()
    assert canonicalize_rows(row[:5] for row in results) == canonicalize_rows(
        brute_force_secret_scan(*row) for row in rows
    )
    assert all(
        sum(row[column] for row in results) > 5
        for column in ("n_assign", "n_access", "n_hex")
    )
    for row in results:
        pattern_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("random")
        )
        assert hashlib.sha256(pattern_spans.encode()).hexdigest() == row.base_sha256


def test_detects_random_tokens_and_ignores_non_secrets(spark):
    rng = random.Random(1)
    keys = [
        prefix + "".join(rng.choices(ENCODINGS[encoding], k=length))
        for encoding in (
            "upper_hex",
            "base32",
            "base36",
            "base62",
            "base64",
            "base64url",
        )
        for prefix, length in [("", 24), ("", 40), ("made_up_", 32), ("", 400)] * 10
    ]
    rows = [(n, f"é {token}, he said") for n, token in enumerate(keys + NON_SECRETS)]
    spans_by_doc = {
        row.doc_id: row.random_spans
        for row in find_secrets(documents(spark, rows)).collect()
    }
    assert sum(
        spans_by_doc[n] == [("random", 2, 2 + len(key))] for n, key in enumerate(keys)
    ) > 0.95 * len(keys)
    assert [
        token for n, token in enumerate(NON_SECRETS, len(keys)) if spans_by_doc[n]
    ] == []


def test_prose_has_no_random_spans_and_empty_input_returns_no_rows(spark, small_dir):
    assert (
        find_secrets(spark.read.parquet(f"{small_dir}/documents.parquet"))
        .filter("size(random_spans) > 0")
        .isEmpty()
    )
    assert find_secrets(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "encoding, length", [("hex", 32), ("hex", 128), ("base32", 32), ("base64", 24)]
)
def test_p_values_of_random_tokens_are_approximately_uniform(encoding, length):
    rng = random.Random(2)
    alphabet = ENCODINGS[encoding]
    p_values = [
        battery_p_value("".join(rng.choices(alphabet, k=length)), alphabet)
        for _ in range(2000)
    ]
    for alpha in (0.05, 0.5):
        assert sum(p <= alpha for p in p_values) / len(p_values) == pytest.approx(
            alpha, abs=0.05
        )


def test_uniformity_serial_and_runs_tests_detect_non_random_tokens():
    alphabet = ENCODINGS["hex"]
    sequential = alphabet * 6
    alternating = "0a9b1c8d2e7f" * 4
    skewed = "0a00a0aa000a0a00" * 6
    assert (
        uniformity_p_value(sequential, alphabet) == 1
        and uniformity_p_value(skewed, alphabet) < 1e-6
    )
    assert (
        serial_p_value(sequential, alphabet) < 1e-6
        and runs_p_value(alternating, alphabet) < 1e-6
    )


def test_encoding_inference_chi_squared_tail_and_benjamini_hochberg_cutoff():
    assert [
        infer_encoding(token) for token in ("0af", "A7Z", "WORD", "a+Z", "a_Z", "+_")
    ] == [*("hex", "base32", "base62", "base64", "base64url", "any")]
    for statistic, degrees_of_freedom in [
        (3.841, 1),
        (7.815, 3),
        (12.592, 6),
        (82.529, 63),
    ]:
        assert chi_squared_tail(statistic, degrees_of_freedom) == pytest.approx(
            0.05, abs=1e-4
        )
    # With 10 tokens, p = 0.01 exceeds the critical value at rank 1 but not at rank 3.
    assert benjamini_hochberg_cutoff({200: 3, 100: 1, 0: 6}, 0.05) == 200
    assert benjamini_hochberg_cutoff({200: 1, 0: 9}, 0.05) > LAST_STEP
