"""Split blocks of texts into words. A word is a run of characters other than ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import Ragged

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Each text's row of ``ids`` indexes ``distinct``, so each word is processed once."""

    ids: Ragged
    distinct: pa.Array

    def each(self, word_values: np.ndarray) -> Ragged:
        """Map per-distinct-word values to every word occurrence, with one row per text."""
        return self.ids.holding(word_values.take(self.ids.values, axis=0))

    def distinct_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct.to_numpy(zero_copy_only=False)),
            np.uint64,
        )

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word in each text. Hashes are stable across blocks."""
        return self.each(self.distinct_hashes())


def word_count(text: Column | str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_lists(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of words. Null texts produce empty lists."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    counts = Ragged(is_word, parts.offsets.to_numpy()).sums()
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), parts.values.filter(is_word)
    )


def split_words(texts: pa.Array) -> Words:
    return dictionary_encode_words(word_lists(texts))


def dictionary_encode_words(lists: pa.ListArray) -> Words:
    encoded = lists.values.dictionary_encode()
    return Words(
        Ragged(encoded.indices.to_numpy(), lists.offsets.to_numpy().astype(np.int64)),
        encoded.dictionary,
    )


def join_words(words: pa.Array, indices: Ragged) -> pa.Array:
    """Join the words selected by each row of ``indices`` with a single space."""
    lists = pa.ListArray.from_arrays(
        indices.offsets.astype(np.int32), words.take(indices.values)
    )
    return pc.binary_join(lists, " ")
