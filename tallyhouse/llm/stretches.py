"""Co-locate identical windows of a corpus in small shards without shuffling one record per window.

A window's *anchor* is the minimum hash of its shorter n-grams (a minimizer; Roberts et al., 2004), so identical
windows share an anchor. Consecutive windows with the same anchor form a *stretch*. A stretch whose anchor occurs
only once cannot contain a repeated window. The remaining stretches are partitioned into shards by anchor, so all
occurrences of a repeated window land in the same shard.

Stretches are deduplicated and counted before the shuffle, so each is searched once. A skewed anchor with too many
distinct stretches, as at the edges of a very common passage, is split by re-anchoring on longer n-grams.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    Ragged,
    run_offsets,
    mix_hash64,
    sliding_window_reduce,
    window_hashes,
)
from tallyhouse.llm.jobs import (
    KEY_COLUMNS,
    MEGABYTE,
    with_document_key,
    map_row_blocks,
    per_shard,
    shard_count,
    checkpoint_reliably,
)
from tallyhouse.llm.words import join_words, split_words

_KEY_SCHEMA = "key_id long, key_text int"
_STRETCH_SCHEMA = f"{_KEY_SCHEMA}, start long, anchor long, text binary"
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class ByteUnits:
    """Texts represented as sequences of bytes."""

    block_bytes = MEGABYTE // 4

    def __init__(self, texts: pa.Array):
        self.rows = Ragged.of_bytes(texts)

    def codes(self) -> np.ndarray:
        return self.rows.values

    def excerpts(self, positions: Ragged) -> pa.Array:
        return positions.holding(self.rows.values[positions.values]).as_binary()


class WordUnits:
    """Texts represented as sequences of words. Excerpts join their words with a single space."""

    block_bytes = 2 * MEGABYTE

    def __init__(self, texts: pa.Array):
        self._words = split_words(texts)
        self.rows = self._words.ids

    def codes(self) -> np.ndarray:
        return self._words.hashes().values

    def excerpts(self, positions: Ragged) -> pa.Array:
        return join_words(
            self._words.distinct, positions.holding(self.rows.values[positions.values])
        ).cast(pa.binary())


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for a repeated-window search, including the per-shard search function.

    ``find(units, copies, window)`` receives a shard's distinct stretches and their occurrence counts in the corpus.
    It returns the start and end offsets of the ranges of ``units.rows.values`` covered by repeated windows.
    """

    units: type[ByteUnits | WordUnits]
    window: int
    find: Callable[..., tuple[np.ndarray, np.ndarray]]
    shard_bytes: int

    def grams(self) -> list[int]:
        """Return increasing n-gram lengths, up to the full window, where stretches sharing an anchor are identical."""
        lengths = [-(-self.window // 4)]
        while lengths[-1] < self.window:
            lengths.append(self.window - (self.window - lengths[-1]) // 6)
        return lengths


def with_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``repeats`` (possibly overlapping unit ranges, or null if none)."""
    docs = with_document_key(docs)
    repeat_ranges = _locate_repeats(
        _candidate_stretches(docs, search), search, search.grams()[1:]
    )
    repeats = checkpoint_reliably(
        repeat_ranges.groupBy(*KEY_COLUMNS).agg(
            F.collect_set(F.struct("start", "end")).alias("repeats")
        )
    )
    return docs.join(repeats, list(KEY_COLUMNS), "left").select(
        "doc_id", "text", "repeats"
    )


def merged_ranges(repeats: pa.ListArray, rows: Ragged) -> Ragged:
    """Merge each row's overlapping or adjacent ranges into maximal (start, end) pairs."""
    row_indices = repeats.value_parent_indices().to_numpy()
    ranges = repeats.flatten()
    # Leave a one-position gap after each row so that ranges never merge across rows.
    shift = rows.starts[row_indices] + row_indices
    order = np.argsort(ranges.field("start").to_numpy() + shift)
    starts = (ranges.field("start").to_numpy() + shift)[order]
    max_ends = np.maximum.accumulate((ranges.field("end").to_numpy() + shift)[order])
    is_new_range = starts > np.append(-1, max_ends)[:-1]
    pairs = (
        np.column_stack([starts[is_new_range], max_ends[np.roll(is_new_range, -1)]])
        - shift[is_new_range, None]
    )
    return Ragged.of_lengths(
        pairs, np.bincount(row_indices[is_new_range], minlength=len(rows))
    )


def remaining_positions(removed: Ragged, rows: Ragged) -> Ragged:
    """Return the positions of each row's values outside the ``removed`` ranges from ``merged_ranges``."""
    ranges = removed.values + rows.starts[removed.owners(), None]
    starts = np.append(0, ranges[:, 1])
    ends = np.append(ranges[:, 0], len(rows.values))
    lengths = rows.lengths - removed.holding(ranges[:, 1] - ranges[:, 0]).sums()
    return Ragged.of_lengths(Ragged.of_ranges(starts, ends - starts).values, lengths)


def as_range_lists(ranges: Ragged) -> pa.Array:
    pairs = pa.StructArray.from_arrays(list(ranges.values.T), ["start", "end"])
    return pa.ListArray.from_arrays(ranges.offsets.astype(np.int32), pairs)


def _candidate_stretches(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return stretches whose anchor occurs more than once. Only positions are shuffled to identify them."""
    schema = f"{_KEY_SCHEMA}, start int, length int, anchor long, twice boolean"
    positions = checkpoint_reliably(
        map_row_blocks(
            docs,
            partial(_list_stretches, search=search),
            schema,
            search.units.block_bytes,
        )
    )
    anchors = positions.groupBy("anchor").agg(
        ((F.count("*") > 1) | F.bool_or("twice")).alias("shared")
    )
    candidates = positions.join(
        checkpoint_reliably(anchors.filter("shared").select("anchor")),
        "anchor",
        "left_semi",
    )
    candidates_by_doc = checkpoint_reliably(
        candidates.groupBy(*KEY_COLUMNS).agg(
            F.collect_set(F.struct("start", "length", "anchor")).alias("wanted")
        )
    )
    texts = docs.join(
        candidates_by_doc.withColumn("wanted", F.sort_array("wanted")),
        list(KEY_COLUMNS),
    ).drop("doc_id")
    return map_row_blocks(
        texts,
        partial(_extract_candidate_stretches, search=search),
        _STRETCH_SCHEMA,
        search.units.block_bytes,
    )


def _locate_repeats(
    stretches: DataFrame, search: RepeatSearch, longer_grams: list[int]
) -> DataFrame:
    """Return the document key, ``start`` and ``end`` of the repeated range in each stretch.

    Skewed anchors whose distinct stretches exceed the shard size are split on longer n-grams and searched recursively.
    """
    stretches = checkpoint_reliably(stretches.withColumn("digest", F.xxhash64("text")))
    stretch_counts = stretches.groupBy("anchor", "digest", "text").agg(
        F.count("*").alias("copies")
    )
    distinct = checkpoint_reliably(stretch_counts.withColumn("bytes", F.length("text")))
    is_skewed = (
        (F.sum("bytes") > search.shard_bytes)
        & (F.count("*") > 1)
        & F.lit(bool(longer_grams))
    )
    skewed_anchors = checkpoint_reliably(
        distinct.groupBy("anchor").agg(is_skewed.alias("overfull")).filter("overfull")
    )

    n_shards = shard_count(distinct.agg(F.sum("bytes")).first()[0], search.shard_bytes)
    sharded = distinct.join(skewed_anchors, "anchor", "left_anti").withColumn(
        "shard", F.pmod("anchor", F.lit(n_shards))
    )
    matches = per_shard(
        sharded,
        partial(_search_shard, search=search),
        "anchor long, digest long, first long, end long",
    )
    repeat_ranges = stretches.join(
        checkpoint_reliably(matches), ["anchor", "digest"]
    ).select(
        *KEY_COLUMNS,
        (F.col("start") + F.col("end")).alias("end"),
        (F.col("start") + F.col("first")).alias("start"),
    )
    if skewed_anchors.isEmpty():
        return repeat_ranges
    reanchor = partial(_extract_all_stretches, search=search, gram=longer_grams[0])
    reanchored = map_row_blocks(
        stretches.join(skewed_anchors, "anchor", "left_semi"),
        reanchor,
        _STRETCH_SCHEMA,
        MEGABYTE // 8,
    )
    return repeat_ranges.unionByName(
        _locate_repeats(reanchored, search, longer_grams[1:])
    )


def _find_anchored_stretches(
    units: ByteUnits | WordUnits, window: int, gram: int
) -> dict[str, np.ndarray]:
    """Return each stretch's row, start, length and anchor, and whether the anchor repeats within it."""
    hashes = mix_hash64(window_hashes(units.codes(), gram))
    grams_per_window = window - gram + 1
    # Pack the position into the low bits so that the minimum also yields the argmin.
    minimizers = sliding_window_reduce(
        hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
        grams_per_window,
        np.minimum,
    )
    windows = units.rows.window_starts(window)
    anchor_positions = (minimizers[windows.values] & _POSITION_MASK).view(np.int64)
    runs = Ragged(
        anchor_positions, run_offsets(hashes[anchor_positions], windows.owners())
    )

    # Split long runs, since periodic text can keep the same anchor indefinitely.
    splits = Ragged.of_ranges(
        np.zeros(len(runs), np.int64), -(-runs.lengths // grams_per_window)
    )
    first_window = runs.starts[splits.owners()] + grams_per_window * splits.values
    last_window = np.append(first_window, len(anchor_positions))[1:] - 1
    row_indices = windows.row_at(first_window)
    return {
        "row": row_indices,
        "start": windows.values[first_window] - units.rows.starts[row_indices],
        "length": last_window - first_window + window,
        "anchor": mix_hash64(hashes[anchor_positions[first_window]]).view(np.int64),
        "twice": anchor_positions[first_window] != anchor_positions[last_window],
    }


def _list_stretches(block: pa.RecordBatch, search: RepeatSearch) -> dict:
    stretches = _find_anchored_stretches(
        search.units(block["text"]), search.window, search.grams()[0]
    )
    int32_columns = {
        name: stretches[name].astype(np.int32) for name in ("start", "length")
    }
    return (
        _take_keys(block, stretches["row"])
        | int32_columns
        | {"anchor": stretches["anchor"], "twice": stretches["twice"]}
    )


def _extract_candidate_stretches(block: pa.RecordBatch, search: RepeatSearch) -> dict:
    candidates = {
        name: block["wanted"].flatten().field(name).to_numpy()
        for name in ("start", "length", "anchor")
    }
    return _extract_stretches(
        block,
        search.units(block["text"]),
        candidates | {"row": block["wanted"].value_parent_indices().to_numpy()},
    )


def _extract_all_stretches(
    block: pa.RecordBatch, search: RepeatSearch, gram: int
) -> dict:
    units = search.units(block["text"])
    stretches = _find_anchored_stretches(units, search.window, gram)
    return _extract_stretches(block, units, stretches) | {
        "start": stretches["start"] + block["start"].to_numpy()[stretches["row"]]
    }


def _extract_stretches(
    block: pa.RecordBatch,
    units: ByteUnits | WordUnits,
    stretches: dict[str, np.ndarray],
) -> dict:
    start = stretches["start"].astype(np.int64)
    positions = Ragged.of_ranges(
        units.rows.starts[stretches["row"]] + start, stretches["length"]
    )
    return _take_keys(block, stretches["row"]) | {
        "start": start,
        "anchor": stretches["anchor"],
        "text": units.excerpts(positions),
    }


def _take_keys(block: pa.RecordBatch, rows: np.ndarray) -> dict:
    return {name: block[name].take(rows) for name in KEY_COLUMNS}


def _search_shard(shard: pa.RecordBatch, search: RepeatSearch) -> dict:
    """Return at most one repeated range per stretch. Its windows all overlap, so their union is contiguous."""
    units = search.units(shard["text"])
    starts, ends = search.find(units, shard["copies"].to_numpy(), search.window)
    stretch_indices = units.rows.row_at(starts)
    min_starts = units.rows.offsets[1:].copy()
    max_ends = np.zeros(len(shard), np.int64)
    np.minimum.at(min_starts, stretch_indices, starts)
    np.maximum.at(max_ends, stretch_indices, ends)
    matched_rows = np.flatnonzero(max_ends)
    bounds = {
        "first": (min_starts - units.rows.starts)[matched_rows],
        "end": (max_ends - units.rows.starts)[matched_rows],
    }
    return {
        name: shard[name].take(matched_rows) for name in ("anchor", "digest")
    } | bounds
