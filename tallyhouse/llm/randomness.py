"""Statistical tests of whether a token's characters are drawn uniformly and independently from its alphabet."""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets used to encode keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
    "any": ascii_uppercase + ascii_lowercase + digits + "+/-_",
}
# These letters make up about two thirds of Western European text.
COMMON_LETTERS = "etaoinsr"
# Approximate minimum expected count for a chi-squared cell to be used without pooling.
CELL_SIZE = 5

_CASE = str.maketrans(
    digits + ascii_lowercase + ascii_uppercase + "+/-_",
    "0" * 10 + "a" * 26 + "A" * 26 + "+" * 4,
)
_POOL = _CASE | str.maketrans(
    COMMON_LETTERS + COMMON_LETTERS.upper() + "56789", "e" * 8 + "E" * 8 + "5" * 5
)


def infer_encoding(token: str) -> str:
    """Return the smallest encoding that covers the token. Single-case letters alone don't imply base32 or base36."""
    characters = set(token)
    excluded = {"base32", "base36", "upper_base36"} if token.isalpha() else set()
    return next(
        name
        for name, alphabet in ENCODINGS.items()
        if name not in excluded and characters.issubset(alphabet)
    )


def battery_p_value(token: str, alphabet: str) -> float:
    """Combine the three tests by Fisher's method. P-values are small for structured tokens, uniform for random ones."""
    tests = (uniformity_p_value, runs_p_value, serial_p_value)
    statistic = -2 * sum(math.log(max(test(token, alphabet), 1e-300)) for test in tests)
    return chi_squared_tail(statistic, 2 * len(tests))


def uniformity_p_value(token: str, alphabet: str) -> float:
    """Return the p-value of Pearson's chi-squared test that all characters are equally likely.

    Short tokens have too few observations for one cell per character, so characters are pooled by case and frequency.
    """
    if len(token) < CELL_SIZE * len(alphabet):
        token, alphabet = token.translate(_POOL), alphabet.translate(_POOL)
    observed = Counter(token)
    expected = {
        cell: len(token) * size / len(alphabet)
        for cell, size in Counter(alphabet).items()
    }
    statistic = sum(
        (observed[cell] - count) ** 2 / count for cell, count in expected.items()
    )
    return chi_squared_tail(statistic, len(expected) - 1)


def runs_p_value(token: str, alphabet: str) -> float:
    """Return the p-value of a two-sided runs test over digits, lowercase letters, uppercase letters and symbols."""
    class_probabilities = [
        size / len(alphabet) for size in Counter(alphabet.translate(_CASE)).values()
    ]
    p_same_pair = sum(p**2 for p in class_probabilities)
    p_same_triple = sum(p**3 for p in class_probabilities)
    n_pairs = len(token) - 1
    n_same_pairs = sum(
        left == right for left, right in pairwise(token.translate(_CASE))
    )
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return chi_squared_tail((n_same_pairs - n_pairs * p_same_pair) ** 2 / variance, 1)


def serial_p_value(token: str, alphabet: str) -> float:
    """Return the p-value of a two-sided test for lag-1 serial correlation of character values."""
    values = [alphabet.index(character) for character in token]
    mean = sum(values) / len(values)
    sum_of_squares = sum((value - mean) ** 2 for value in values)
    if not sum_of_squares:
        return 0.0
    correlation = (
        sum((left - mean) * (right - mean) for left, right in pairwise(values))
        / sum_of_squares
    )
    n = len(values)
    return chi_squared_tail(
        (correlation + 1 / n) ** 2 * n * n * (n - 1) / (n - 2) ** 2, 1
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared survival function, P(X > statistic), for ``dof`` degrees of freedom."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    powers = (dof / 2 - step for step in range(1, dof // 2 + 1))
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0))
