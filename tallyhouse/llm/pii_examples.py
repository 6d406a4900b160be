"""Generate training data for an unlabelled corpus by injecting synthetic PII and hard negatives into its text.

Template placeholders: ``#`` is a digit, ``%`` a number up to 255, ``^`` a hex digit and ``~`` a word.
"""

import random
import re
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, digits

from tallyhouse.llm.spans import Span

# Common formats for each PII kind, including ones the regex patterns don't cover.
TEMPLATES = {
    "email": (
        "~@~.com",
        "~.~@~.org",
        "~.##@~#.~.com",
        "~_~##@~.net",
        "~ [at] ~ [dot] com",
        "~.~ (at) ~ (dot) org",
        "~[at]~.com",
        "~(at)~.net",
    ),
    "ip": (
        "%.%.%.%",
        "%.%.%.%",
        "%[.]%[.]%[.]%",
        "2001:^^^^:^^^^:^^^^:^^^:^^^^:^^^^:^^^^",
        "fe80::^^^^:^^^^:^^^^:^^^",
    ),
    "card": (
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ),
}
# Formats that resemble PII but should not be tagged.
HARD_NEGATIVE_TEMPLATES = (
    "#",
    "%",
    "19##",
    "20##,",
    "#.#.",
    "#.##.#",
    "v#.#",
    "$%.##",
    "#,###,###",
    "######",
    "20##-0#-1#",
    "1#.0#.20##",
    "0#/2#/19##",
    "1#:3#:0#",
    "19##-20##",
    "(19##)",
    "[#]",
    "@~",
    "~.com",
    "https://www.~.org/~",
    "(~)",
    "~#",
    '~ = "' + "^" * 40 + '"',
    "^" * 32,
)

# Corpus words containing a digit or an at sign may be real PII, so they can't be used as negative examples.
_POSSIBLE_PII_PATTERN = re.compile(r"[0-9@]")


def generate_labelled_examples(
    texts: Sequence[str], count: int, max_length: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` (text, spans) examples of at most ``max_length`` characters, each based on one of ``texts``."""
    rng = random.Random(seed)
    excerpts = [
        [
            word
            for word in text.split(" ")
            if word and not _POSSIBLE_PII_PATTERN.search(word)
        ]
        for text in texts
    ]
    excerpts = [words for words in excerpts if words] + [
        [_random_letters(rng) for _ in range(50)]
    ]
    for _ in range(count):
        yield _generate_example(
            rng.choice(excerpts),
            rng.choice([max_length, max_length, max_length, max_length // 2]),
            rng,
        )


def _generate_example(
    words: list[str], length: int, rng: random.Random
) -> tuple[str, list[Span]]:
    text = ""
    spans = []
    word_index = rng.randrange(len(words))
    while len(text) < length:
        draw, kind = rng.random(), None
        if draw < 0.16:
            kind = rng.choice(list(TEMPLATES))
            fragment = _fill_template(rng.choice(TEMPLATES[kind]), words, rng)
        elif draw < 0.26:
            fragment = _fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), words, rng)
        else:
            fragment = words[word_index % len(words)][: length - len(text)]
            word_index = word_index + 1
        if len(text) + len(fragment) <= length:
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(fragment)))
            text += fragment + (
                rng.choice([" "] * 6 + [", ", ". ", ".\n", "!! ", "*** "])
                if draw < 0.26
                else " "
            )
    return text[:length], spans


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    def generate_word() -> str:
        word = "".join(filter(ascii_lowercase.__contains__, rng.choice(words).lower()))[
            :10
        ]
        return word if len(word) > 1 and rng.random() < 0.5 else _random_letters(rng)

    generators = {
        "#": lambda: rng.choice(digits),
        "%": lambda: str(rng.randrange(256)),
        "^": lambda: rng.choice(digits + "abcdef"),
        "~": generate_word,
    }
    return "".join(
        generators[character]() if character in generators else character
        for character in template
    )


def _random_letters(rng: random.Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8)))
