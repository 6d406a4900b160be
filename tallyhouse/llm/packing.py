"""Best-fit packing of documents into training sequences (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Documents are split only if they exceed the sequence length."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.jobs import (
    MEGABYTE,
    block_slices,
    release_memory,
    replicate_rows,
    shard_count,
    checkpoint_reliably,
    sanitize_text,
)
from tallyhouse.llm.tokens import Encoder

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# A sequence id stores the shard in its upper bits and the index within the shard in this many lower bits.
SEQUENCE_BITS = 36


class BestFitPacker:
    """Best-fit bin packer that uses a segment tree over remaining capacities to find a bin in logarithmic time."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        # Leaf ``r`` stores ``r`` if a bin has exactly that capacity left, else 0. Parents store the max of their children.
        self._most_room = [0] * (2 * self._leaves)
        self._bins_by_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, opening a new bin if needed. Return the bin id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"an item of length {length} can't be packed in bins of {self._capacity}"
            )
        if self._most_room[1] >= length:
            free_space = self._least_room_for(length)
            bin_id = self._bins_by_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_space > length:
            self._bins_by_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self._capacity - free_space

    def _least_room_for(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._bins_by_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: Path, sequence_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces: ``doc_id, piece, start, length, ids``.

    A document that fits in a sequence is one piece. Longer documents are split into full-length pieces, with any
    remainder in the first piece. ``ids`` are little-endian unsigned 32-bit integers. A null or empty text yields
    only ``end_id``. Every row is a separate document, including duplicates and rows with a null ``doc_id``.
    Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_config = tokenizer_path.read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Create the encoder inside the task so that its cache is freed when the task ends.
        encoder = Encoder(tokenizer_config)
        for batch in batches:
            for block_slice in block_slices(batch["text"], 4 * MEGABYTE):
                yield pa.record_batch(
                    _tokenize_and_split(
                        batch[block_slice], encoder, sequence_length, end_id
                    )
                )
            release_memory()

    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(tokenize_batches, PIECES_SCHEMA)


def pack_sequences(
    pieces: DataFrame, sequence_length: int, pieces_per_shard: int = 50_000
) -> DataFrame:
    """Pack pieces by ``length`` using best-fit decreasing, adding ``sequence_id`` and ``offset`` columns.

    Pieces are hash-partitioned into shards that are packed independently. Each shard is a representative sample of
    lengths, so sharding costs about one partly filled sequence per shard. Length ties are broken by row hash, making
    the result independent of partitioning. Duplicate rows are numbered before hashing, so copies of a document are
    spread out instead of sharing a sequence. Existing placements are overwritten; other columns pass through.
    """
    pieces = pieces.drop("sequence_id", "offset")
    piece_counts = checkpoint_reliably(
        pieces.select(F.struct("*").alias("piece")).groupBy("piece").count()
    )
    total_pieces, max_copies = piece_counts.agg(F.sum("count"), F.max("count")).first()
    row_hash = F.xxhash64("piece", "copy")
    shard = F.pmod(row_hash, F.lit(shard_count(total_pieces, pieces_per_shard)))
    sharded_pieces = replicate_rows(piece_counts, "count", max_copies).select(
        shard.alias("shard"), row_hash.alias("lot"), "piece"
    )
    sorted_pieces = sharded_pieces.repartition("shard").sortWithinPartitions(
        "shard", F.desc("piece.length"), "lot"
    )
    output_schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    ).toNullable()
    return sorted_pieces.mapInArrow(
        partial(_assign_to_bins, sequence_length=sequence_length), output_schema
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id``, ``doc_ids``, ``offsets`` and ``ids``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    columns = [
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    ]
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", *columns)
    )


def _tokenize_and_split(
    block: pa.RecordBatch, encoder: Encoder, sequence_length: int, end_id: int
) -> dict:
    tokens = encoder.encode(block["text"])
    doc_lengths = tokens.lengths + 1
    piece_indices = Ragged.of_ranges(
        np.zeros_like(doc_lengths), -(-doc_lengths // sequence_length)
    )
    doc_indices = piece_indices.owners()
    ends = (
        doc_lengths[doc_indices]
        - (piece_indices.lengths[doc_indices] - 1 - piece_indices.values)
        * sequence_length
    )
    starts = np.maximum(ends - sequence_length, 0)
    return {
        "doc_id": block["doc_id"].take(doc_indices),
        "piece": piece_indices.values.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids": Ragged.of_lengths(
            np.insert(tokens.values, tokens.offsets[1:], end_id), ends - starts
        ).as_binary(),
    }


def _assign_to_bins(
    batches: Iterator[pa.RecordBatch], sequence_length: int
) -> Iterator[pa.RecordBatch]:
    """Assign a stream of sorted pieces to bins within each shard, keeping only open bins in memory."""
    current_shard, packer = None, None
    for batch in batches:
        pieces = pa.RecordBatch.from_struct_array(batch["piece"])
        sequence_ids, offsets = [], []
        for shard, length in zip(
            batch["shard"].to_pylist(), pieces["length"].to_pylist()
        ):
            if shard != current_shard:
                current_shard = shard
                packer = BestFitPacker(sequence_length)
            bin_id, offset = packer.place(length)
            sequence_ids.append(shard << SEQUENCE_BITS | bin_id)
            offsets.append(offset)
        pieces = pieces.append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
        yield pieces.append_column("offset", pa.array(offsets, pa.int64()))
