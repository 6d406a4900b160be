"""Convert documents to sets of hashed word shingles and find the shingles shared between documents."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    Ragged,
    changes,
    duplicate_mask,
    run_offsets,
    mix_hash64,
    tied,
    window_hashes,
)
from tallyhouse.llm.jobs import (
    KEY_COLUMNS,
    ROW_BYTES,
    with_document_key,
    map_row_blocks,
    per_shard,
    shard_count,
    shuffle_partitions,
    checkpoint_reliably,
    to_struct_array,
)
from tallyhouse.llm.words import split_words

# Small enough that a row's index within its block fits in 16 bits, however short the texts are.
BLOCK_BYTES = ROW_BYTES << 15

# Each shuffled row holds either one document profile or many entries packed as binary parallel arrays.
_PROFILE_FIELD = "profile struct<row: long, doc_id: long, key_id: long, key_text: int, size: long, digest: binary>"
_BY_SHINGLE_SCHEMA = f"shard int, shingle binary, place binary, known_shared binary, first_row long, {_PROFILE_FIELD}"
_BY_ROW_SCHEMA = f"shard int, shingle binary, row binary, {_PROFILE_FIELD}"


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts)).hashes()
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 1)
    words = Ragged.of_lengths(padded, words.lengths + pad_lengths)
    windows = words.window_starts(width)
    shingles = windows.holding(
        mix_hash64(window_hashes(words.values, width))[windows.values]
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = changes(shingles.values, shingles.owners())
    return Ragged.of_lengths(
        shingles.values[is_first], shingles.holding(is_first).sums()
    )


def shingle_corpus(
    docs: DataFrame, width: int, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Shingle the corpus once and return DataFrames of document profiles and shared shingles.

    A profile holds a ``row`` number, ``doc_id``, the document key, and the ``size`` and 128-bit ``digest`` of the
    shingle set. The second DataFrame maps the first ``row`` of each set to ``shingles``, a superset of the
    shingles it shares with other sets.

    Most shingles occur once, and one row per shingle would be several times larger than the text. Shingles are
    therefore shuffled as packed arrays, in shards that each represent ``shard_bytes`` of text, and reference their
    document by its index within the block. Each block sends only one occurrence of a shingle to that shingle's
    shard. The others are already known to be shared and are spread across shards to avoid skew from hot shingles.
    """
    (total_bytes,) = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES)
    ).first()
    shards = shard_count(total_bytes, shard_bytes)
    numbered_docs = with_document_key(
        docs, F.monotonically_increasing_id().alias("row")
    )
    by_shingle = map_row_blocks(
        numbered_docs,
        partial(_partition_shingles, width=width, shards=shards),
        _BY_SHINGLE_SCHEMA,
        BLOCK_BYTES,
    )
    # Shards are large, so assign them round-robin; hash partitioning would give some tasks several and others none.
    repartitioned = by_shingle.repartitionById(shuffle_partitions(docs), "shard")
    by_row = checkpoint_reliably(
        per_shard(
            repartitioned,
            partial(_filter_shared_shingles, shards=shards),
            _BY_ROW_SCHEMA,
        )
    )
    is_profile = F.col("shard").isNull()
    shared_shingles = per_shard(
        by_row.filter(~is_profile).drop("profile"),
        _group_shingles_by_row,
        "row long, shingles array<long>",
    )
    return by_row.filter(is_profile).select("profile.*"), shared_shingles


def _partition_shingles(block: pa.RecordBatch, width: int, shards: int) -> dict:
    """Assign shards to every row's profile and to the shingles of the block's first row for each distinct set."""
    sets = shingle_sets(block["text"], width)
    digests = pa.array([xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))])
    profiles = to_struct_array(
        **{name: block[name] for name in ("row", "doc_id", *KEY_COLUMNS)},
        size=sets.lengths,
        digest=digests,
    )
    _, first_indices = np.unique(digests.dictionary_encode().indices, return_index=True)
    shingles = sets.take(first_indices).values
    row_indices = np.repeat(
        first_indices.astype(np.uint16), sets.lengths[first_indices]
    )

    order = np.argsort(shingles)
    is_first, known_shared = np.empty((2, len(order)), bool)
    is_first[order], known_shared[order] = changes(shingles[order]), tied(
        shingles[order]
    )

    row_ids = block["row"].to_numpy()
    row_shards = _shard_for_rows(row_ids, shards)
    shard = np.where(is_first, _shard(shingles, shards), row_shards[row_indices])
    packed = _pack_by_shard(
        shard, shingle=shingles, place=row_indices, known_shared=known_shared
    )
    packed["first_row"] = np.full(len(packed["shard"]), row_ids[0])
    return _concat_by_name(
        packed, {"shard": row_shards.astype(np.int32), "profile": profiles}
    )


def _filter_shared_shingles(shard: pa.RecordBatch, shards: int) -> dict:
    """Keep the shard's shared shingles and reshard them by row id. Profiles pass through unchanged."""
    shingles = _unpack(shard["shingle"], np.uint64)
    known_shared = Ragged.of_bytes(shard["known_shared"])
    shared_indices = np.flatnonzero(known_shared.values | duplicate_mask(shingles))
    first_row_ids = (
        shard["first_row"].take(known_shared.row_at(shared_indices)).to_numpy()
    )
    row_ids = first_row_ids + _unpack(shard["place"], np.uint16)[shared_indices]
    packed = _pack_by_shard(
        _shard_for_rows(row_ids, shards), shingle=shingles[shared_indices], row=row_ids
    )
    return _concat_by_name(packed, {"profile": shard["profile"].drop_null()})


def _group_shingles_by_row(shard: pa.RecordBatch) -> dict:
    row_ids = _unpack(shard["row"], np.int64)
    order = np.argsort(row_ids, kind="stable")
    grouped_shingles = Ragged(
        _unpack(shard["shingle"], np.int64)[order], run_offsets(row_ids[order])
    )
    return {
        "row": row_ids[order[grouped_shingles.starts]],
        "shingles": grouped_shingles.as_lists(),
    }


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id for each hash, using the smallest dtype for faster sorting."""
    return (hashes % np.uint64(shards)).astype(np.min_scalar_type(shards))


def _shard_for_rows(row_ids: np.ndarray, shards: int) -> np.ndarray:
    return _shard(mix_hash64(row_ids.view(np.uint64)), shards)


def _pack_by_shard(shard: np.ndarray, **columns: np.ndarray) -> dict:
    """Return one row per shard, with each column's values packed as binary."""
    order = np.argsort(shard, kind="stable")
    offsets = run_offsets(shard[order])
    packed = {
        name: Ragged(values[order], offsets).as_binary()
        for name, values in columns.items()
    }
    return {"shard": shard[order[offsets[:-1]]].astype(np.int32)} | packed


def _unpack(packed: pa.Array, dtype: type) -> np.ndarray:
    return Ragged.of_bytes(packed).values.view(dtype)


def _concat_by_name(*parts: dict) -> dict:
    """Union the parts by column name, filling missing columns with nulls."""
    table = pa.concat_tables(map(pa.table, parts), promote_options="default")
    return {name: table[name].combine_chunks() for name in table.column_names}
