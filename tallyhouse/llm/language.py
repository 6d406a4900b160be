"""Language identification using unigram models marginalised over segmentations.

Each language has its own distribution over a fixed vocabulary of subword pieces. A word's probability is summed
over all its segmentations, so it does not depend on one segmentation from a tokenizer tuned for other languages.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.jobs import (
    MEGABYTE,
    block_slices,
    map_row_blocks,
    map_text_blocks,
    checkpoint_reliably,
    to_struct_array,
    sanitize_text,
)
from tallyhouse.llm.segmentation import Lattice, Vocabulary
from tallyhouse.llm.words import split_words

UNDETERMINED = "und"
# Fraction of each language's probability mass that is distributed uniformly over all pieces.
SMOOTHING = 0.01
# Longer words are scored in chunks of this many bytes to avoid floating-point underflow.
PART_BYTES = 36
TEXT_BLOCK_BYTES = 8 * MEGABYTE
WORD_BLOCK_BYTES = 2 * MEGABYTE


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram model. ``probabilities`` has shape (pieces, languages); ``priors`` are document fractions."""

    vocabulary: Vocabulary
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, pieces: Sequence[bytes], iterations: int = 2
) -> LanguageModel:
    """Fit a model to the ``text`` of rows with a non-null ``lang`` by expectation maximisation, initialised uniformly.

    Texts are aggregated once into word counts per language. Each iteration makes one pass over those counts and
    returns an expected count per language and piece. Duplicate rows are all counted, and a null text has no words.
    """
    docs = labelled_docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    doc_counts = dict(sorted(docs.groupBy("lang").count().collect()))
    vocabulary = Vocabulary(pieces)
    uniform = np.full(
        (len(vocabulary), len(doc_counts)), 1 / len(vocabulary), order="F"
    )
    priors = np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
    model = LanguageModel(vocabulary, list(doc_counts), priors, uniform)

    partial_word_counts = map_row_blocks(
        docs, _count_words, "lang string, text string, uses long", TEXT_BLOCK_BYTES
    )
    word_counts = checkpoint_reliably(
        partial_word_counts.groupBy("lang", "text")
        .agg(F.sum("uses").alias("uses"))
        .sortWithinPartitions("lang")
    )
    for _ in range(iterations):
        partial_piece_counts = word_counts.mapInArrow(
            partial(_count_pieces, model=model),
            "piece long, language long, uses double",
        )
        # Sum as decimals so that the total does not depend on aggregation order.
        total = F.sum(F.col("uses").cast("decimal(28,6)")).cast("double")
        piece_counts = (
            partial_piece_counts.groupBy("piece", "language")
            .agg(total.alias("uses"))
            .toArrow()
        )
        counts = uniform.copy(order="F")
        counts[
            piece_counts["piece"].to_numpy(), piece_counts["language"].to_numpy()
        ] += piece_counts["uses"].to_numpy()
        probabilities = (1 - SMOOTHING) * counts / counts.sum(
            axis=0
        ) + SMOOTHING * uniform
        model = LanguageModel(vocabulary, model.languages, priors, probabilities)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and posterior probability ``score``, based only on its full text.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first. Duplicate rows and null ids get no special handling, other columns
    are ignored, and empty input returns no rows. No shuffle is required.
    """
    prediction = map_text_blocks(
        partial(_predict_languages, model=model),
        "text",
        "lang_pred string, score double",
        TEXT_BLOCK_BYTES,
    )
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def log_likelihoods(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return the log probability of each word in each language."""
    scores = np.zeros((len(words), len(model.languages)))
    for block_slice in block_slices(words, WORD_BLOCK_BYTES):
        lattice, chunks = _build_lattice(words[block_slice], model.vocabulary)
        scores[block_slice] = chunks.holding(
            np.log(lattice.likelihoods(model.probabilities))
        ).sums()
    return scores


def _build_lattice(words: pa.Array, vocabulary: Vocabulary) -> tuple[Lattice, Ragged]:
    """Split words into chunks and return the chunks' segmentation lattice and each word's chunk indices.

    Words are prefixed with a space to match the convention used by the vocabulary pieces.
    """
    word_bytes = Ragged.of_bytes(pc.binary_join_element_wise(" ", words, ""))
    chunks = Ragged.of_ranges(
        np.zeros(len(words), np.int64), -(-word_bytes.lengths // PART_BYTES)
    )
    starts = word_bytes.starts[chunks.owners()] + PART_BYTES * chunks.values
    return (
        Lattice(
            Ragged(word_bytes.values, np.append(starts, len(word_bytes.values))),
            vocabulary,
        ),
        chunks,
    )


def _count_words(block: pa.RecordBatch) -> dict:
    words = split_words(pc.utf8_lower(block["text"]))
    languages = block["lang"].dictionary_encode()
    vocab_size = max(1, len(words.distinct))
    language_ids = np.repeat(
        languages.indices.to_numpy().astype(np.int64), words.ids.lengths
    )
    pair_keys, counts = np.unique(
        language_ids * vocab_size + words.ids.values, return_counts=True
    )
    language_ids, word_ids = np.divmod(pair_keys, vocab_size)
    return {
        "lang": languages.dictionary.take(language_ids),
        "text": words.distinct.take(word_ids),
        "uses": counts,
    }


def _count_pieces(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros_like(model.probabilities)
    for batch in batches:
        for language in batch["lang"].unique():
            words = batch.filter(pc.equal(batch["lang"], language))
            language_index = model.languages.index(language.as_py())
            for block_slice in block_slices(words["text"], WORD_BLOCK_BYTES):
                lattice, chunks = _build_lattice(
                    words["text"][block_slice], model.vocabulary
                )
                chunk_weights = words["uses"][block_slice].to_numpy()[chunks.owners()]
                counts[:, language_index] += lattice.expected_counts(
                    model.probabilities[:, language_index], chunk_weights
                )
    piece_index, language_index = np.nonzero(counts)
    yield pa.record_batch(
        {
            "piece": piece_index,
            "language": language_index,
            "uses": counts[piece_index, language_index],
        }
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    if not model.languages:
        return to_struct_array(
            lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
        )
    words = split_words(pc.utf8_lower(texts))
    word_log_probs = log_likelihoods(words.distinct, model)
    log_joint = np.column_stack(
        [words.each(column.copy()).sums() for column in word_log_probs.T]
    ) + np.log(model.priors)
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    predictions = pa.array(model.languages).take(log_joint.argmax(axis=1))
    return to_struct_array(
        lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
        score=pc.if_else(has_letter, posterior, 0.0),
    )
