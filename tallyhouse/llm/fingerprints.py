"""Document fingerprinting with consistent weighted sampling (Ioffe, "Improved Consistent Sampling, Weighted Minhash
and L1 Sketching", 2010).

Terms are a document's ASCII-lowercased words, weighted by term frequency. The probability that two fingerprints
match at a given sample equals the documents' generalised Jaccard similarity: the sum of the per-term minimum
weights divided by the sum of the per-term maximum weights.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import Ragged, mix_hash64
from tallyhouse.llm.jobs import MEGABYTE, map_text_blocks
from tallyhouse.llm.words import split_words

NUM_SAMPLES = 64
SAMPLE_DTYPE = np.dtype(">u4")
# Each random variable takes one of 2 ** DRAW_BITS equally likely values, so that one 64-bit hash yields all three.
DRAW_BITS = 16


def fingerprint_documents(
    docs: DataFrame, samples: int = NUM_SAMPLES, seed: int = 0
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and rows with a null ID.

    Requires no shuffle. Other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", fingerprint("text", samples, seed).alias("fingerprint")
    )


def fingerprint(
    text: Column | str, samples: int = NUM_SAMPLES, seed: int = 0
) -> Column:
    """Compute the full text's weighted MinHash, four bytes per sample. All zeros if it is null or has no words."""
    return map_text_blocks(
        partial(_fingerprint_block, samples=samples, seed=seed),
        text,
        "binary",
        8 * MEGABYTE,
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    width = SAMPLE_DTYPE.itemsize
    positions = F.sequence(F.lit(1), F.length(left), F.lit(width))
    matches = F.filter(
        positions,
        lambda pos: F.substring(left, pos, width) == F.substring(right, pos, width),
    )
    return F.size(matches) / F.size(positions)


def _fingerprint_block(texts: pa.Array, samples: int, seed: int) -> pa.Array:
    pair_ids, term_hashes, weights = _weighted_terms(texts)
    log_weights = np.log(weights).astype(np.float32)
    gamma = _gamma_quantiles()
    non_empty = pair_ids.lengths > 0
    signatures = np.zeros((len(texts), samples), SAMPLE_DTYPE)
    for i, salt in enumerate(
        np.random.SeedSequence(seed).generate_state(samples, np.uint64)
    ):
        keys = _compute_sample_keys(mix_hash64(term_hashes ^ salt), log_weights, gamma)
        signatures[non_empty, i] = np.minimum.reduceat(
            keys.take(pair_ids.values), pair_ids.starts[non_empty]
        ).astype(np.uint32)
    return Ragged(signatures.ravel(), samples * np.arange(len(texts) + 1)).as_binary()


def _weighted_terms(texts: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Dictionary-encode (term, weight) pairs. Return each document's pair IDs, and each pair's term hash and weight."""
    words = split_words(pc.ascii_lower(texts))
    vocab_size = max(1, len(words.distinct))
    doc_term_keys, counts = np.unique(
        words.ids.owners() * vocab_size + words.ids.values, return_counts=True
    )
    pairs = pa.array(
        counts * vocab_size + doc_term_keys % vocab_size
    ).dictionary_encode()
    weights, term_ids = np.divmod(pairs.dictionary.to_numpy(), vocab_size)
    offsets = np.searchsorted(doc_term_keys, vocab_size * np.arange(len(texts) + 1))
    return (
        Ragged(pairs.indices.to_numpy().astype(np.intp), offsets),
        words.distinct_hashes()[term_ids],
        weights,
    )


def _compute_sample_keys(
    hashes: np.ndarray, log_weights: np.ndarray, gamma: np.ndarray
) -> np.ndarray:
    """Compute each weighted term's key for one sample. Each document samples its term with the smallest key.

    The high 32 bits hold Ioffe's ``a``, a positive float whose bit pattern preserves sort order. The low 32 bits
    identify the term and its quantised weight ``t``, both of which must match for two samples to be equal.
    """
    draws = hashes.astype("<u8", copy=False).view("<u2").reshape(-1, 4)
    r = gamma.take(draws[:, 3])
    c = gamma.take(draws[:, 2])
    beta = draws[:, 1] * np.float32(2.0**-DRAW_BITS)
    t = np.floor(log_weights / r + beta)
    key_parts = np.empty((len(hashes), 2), "<u4")
    key_parts[:, 1] = (c * np.exp(r * (beta - t - 1))).view(np.uint32)
    key_parts[:, 0] = hashes.astype(np.uint32) + t.astype(np.uint32)
    return key_parts.view("<u8").ravel()


def _gamma_quantiles() -> np.ndarray:
    """Build a table of equiprobable Gamma(2, 1) quantiles from the survival function ``(1 + x) exp(-x)``."""
    x = np.linspace(0, 16, 1 << DRAW_BITS)
    probabilities = (np.arange(1 << DRAW_BITS) + 0.5) / (1 << DRAW_BITS)
    return np.interp(probabilities, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)
