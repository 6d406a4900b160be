"""Secret detection using regexes for known formats and statistical randomness tests for other tokens."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.jobs import map_text_blocks, checkpoint_reliably, to_struct_array
from tallyhouse.llm.randomness import ENCODINGS, battery_p_value, infer_encoding
from tallyhouse.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE, SpanIndex, Span

# Known secret formats: assignments to credential-like names, cloud access key ids and long hex strings.
PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{12,})",
    "hex": r"([0-9a-f]{32,})",
}
# Matches with a shorter value are dropped, and the matched text is not rescanned.
MIN_SECRET_LENGTH = 8
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

# The tests have too little statistical power on shorter tokens.
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
# Issuer prefixes such as "sk_live_" are not part of the key's random body.
ISSUER_PREFIX_PATTERN = re.compile(r"(?:[a-z]{2,8}[_-]){1,2}(?=.{20})")
# P-values are rounded up into log-scale bins (steps), with this many bins per factor of ten.
STEPS_PER_DECADE = 100
LAST_STEP = 20 * STEPS_PER_DECADE

_CANDIDATES_TYPE = "array<struct<start: long, end: long, stratum: string, step: long>>"
_ARROW_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        [
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("stratum", pa.string()),
            ("step", pa.int64()),
        ]
    )
)


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.02) -> DataFrame:
    """Return ``doc_id``, ``pattern_spans`` and ``random_spans`` for each input row.

    Candidates are tokens of 20 or more key characters that are neither inside a regex match nor purely numeric.
    Each is tested against the null hypothesis that it is random. Structured tokens, such as words, names and
    paths, reject the null and are discarded; the rest are reported. Test power grows with length, so the
    Benjamini-Hochberg procedure runs corpus-wide per stratum (encoding and power-of-two length bucket). In each
    stratum, the expected fraction of discarded tokens that are random is at most about ``false_discovery_rate``.

    Null or empty text has no spans. Duplicate rows get identical spans, a null ``doc_id`` is processed normally,
    other columns are ignored, and empty input returns no rows. Text is scanned once and never shuffled.
    """
    findings = map_text_blocks(
        _scan, "text", f"pattern_spans {SPANS_TYPE}, candidates {_CANDIDATES_TYPE}"
    )
    scanned = checkpoint_reliably(
        docs.select("doc_id", findings.alias("findings")).select("doc_id", "findings.*")
    )

    histograms = defaultdict(dict)
    for stratum, bin_index, count in (
        scanned.select(F.inline("candidates"))
        .groupBy("stratum", "step")
        .count()
        .collect()
    ):
        histograms[stratum][bin_index] = count
    cutoffs = [
        benjamini_hochberg_cutoff(histogram, false_discovery_rate)
        for histogram in histograms.values()
    ]
    cutoff_by_stratum = F.map_from_arrays(
        F.lit(list(histograms)).cast("array<string>"),
        F.lit(cutoffs).cast("array<long>"),
    )

    def to_span(token: Column) -> Column:
        return F.struct(
            F.lit(RANDOM).alias("kind"),
            token["start"].alias("start"),
            token["end"].alias("end"),
        )

    random_tokens = F.filter(
        "candidates", lambda token: token["step"] < cutoff_by_stratum[token["stratum"]]
    )
    return scanned.select(
        "doc_id",
        "pattern_spans",
        F.transform(random_tokens, to_span).alias("random_spans"),
    )


def benjamini_hochberg_cutoff(
    histogram: Mapping[int, int], false_discovery_rate: float
) -> int:
    """Return the bin of the largest p-value within the Benjamini-Hochberg bound ``false_discovery_rate * rank / n``."""
    bins = sorted(histogram, reverse=True)
    ranks = list(accumulate(histogram[bin_index] for bin_index in bins))
    bounds = (false_discovery_rate * rank / ranks[-1] for rank in ranks)
    significant_bins = (
        bin_index
        for bin_index, bound in zip(bins, bounds)
        if 10 ** (-bin_index / STEPS_PER_DECADE) <= bound
    )
    return min(significant_bins, default=LAST_STEP + 1)


def _scan(texts: pa.Array) -> pa.StructArray:
    matched = [[] for _ in range(len(texts))]
    for kind, pattern in PATTERNS.items():
        for row, matches in _find_matches(texts, pattern):
            matched[row] += [
                Span(kind, *match.span())
                for match in matches
                if len(match[1]) >= MIN_SECRET_LENGTH
            ]
    candidates = [[] for _ in range(len(texts))]
    for row, matches in _find_matches(texts, CANDIDATE_PATTERN):
        span_index = SpanIndex(matched[row])
        candidates[row] = [
            _score_candidate(m)
            for m in matches
            if not (m[0].isdigit() or span_index.contains(*m.span()))
        ]
    return to_struct_array(
        pattern_spans=pa.array(matched, ARROW_SPANS_TYPE),
        candidates=pa.array(candidates, _ARROW_CANDIDATES_TYPE),
    )


def _find_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield (row, matches) for each matching text. Arrow prefilters rows much faster, but can't list the matches."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, re.finditer(pattern, texts[row].as_py(), re.ASCII)


def _score_candidate(match: re.Match) -> tuple[int, int, str, int]:
    prefix = ISSUER_PREFIX_PATTERN.match(match[0])
    body = match[0][prefix.end() if prefix else 0 :]
    encoding = infer_encoding(body)
    p_value = max(battery_p_value(body, ENCODINGS[encoding]), 1e-300)
    bin_index = min(LAST_STEP, math.floor(-STEPS_PER_DECADE * math.log10(p_value)))
    return *match.span(), f"{encoding}/{len(body).bit_length()}", bin_index
