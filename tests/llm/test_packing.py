"""Test token ids against whole-text tokenization, best-fit packing against a linear search, and exact round trips."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    SEQUENCE_BITS,
    BestFitPacker,
    assemble_sequences,
    pack_sequences,
    tokenize_into_pieces,
)
from tallyhouse.llm.tokens import Encoder, tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, canonicalize_rows


def tokenize_whole_texts(
    texts: list[str | None], tokenizer_name: str = queries.TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    ]


def assert_gapless(pieces: list, capacity: int) -> int:
    """Assert that each sequence is filled from offset 0 without gaps or overlaps, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_chunked_encoding_matches_whole_text_encoding(name):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x0b\x1c 　'.,-é語7",
        "  ",
        "\n\n",
        "s",
        "'ll",
        "re",
        "The",
        "\U0001f600",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(8000)
    ] + [None]
    token_ids = Encoder(tokenizer_file(name).read_text(encoding="utf-8")).encode(
        pa.array(texts)
    )
    assert [token_ids[i].tolist() for i in range(len(texts))] == tokenize_whole_texts(
        texts, name
    )


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_packer_matches_linear_search(capacity):
    rng, packer, free_space = random.Random(capacity), BestFitPacker(capacity), []
    for length in (rng.randint(1, capacity) for _ in range(1500)):
        best_fit_space = min(
            (free for free in free_space if free >= length), default=capacity
        )
        bin_id, offset = packer.place(length)
        free_space += [capacity] * (bin_id == len(free_space))
        assert free_space[bin_id] == best_fit_space == capacity - offset
        free_space[bin_id] -= length
    with pytest.raises(ValueError, match="can't be packed"):
        packer.place(capacity + 1)


def test_packed_sequences_round_trip_every_document(spark):
    rows = [(n, " a" * n) for n in (1, 30, 31, 32, 63, 64, 65)] + [
        *EDGE_CASE_ROWS,
        (99, random_text(30_000, 0)),
    ]
    rows += [(100 + n, random_text(n % 9, n)) for n in range(300)]

    def tokenize_and_pack(num_partitions: int):
        pieces_df = tokenize_into_pieces(
            documents(spark, rows, num_partitions),
            tokenizer_file(queries.TOKENIZER),
            32,
            end_id=0,
        )
        return pack_sequences(pieces_df, 32, pieces_per_shard=1000)

    pieces = (packed_df := tokenize_and_pack(2)).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert assert_gapless(pieces, 32) == len(sequences)
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][p.offset :][: p.length].tolist(),
        )
        for p in pieces
    ]
    expected = []
    for (doc_id, _), ids in zip(rows, tokenize_whole_texts([text for _, text in rows])):
        bounds = [0, *range(len(ids) % 32 + 1, len(ids) + 2, 32)]
        expected += [
            (doc_id, n, start, [*ids, 0][start:end])
            for n, (start, end) in enumerate(zip(bounds, bounds[1:]))
        ]
    assert canonicalize_rows(actual) == canonicalize_rows(expected)
    assert canonicalize_rows(tokenize_and_pack(5).collect()) == canonicalize_rows(
        pieces
    )


def test_duplicate_pieces_are_distributed_across_shards(spark):
    pieces = pack_sequences(
        spark.range(4000).selectExpr("1L AS doc_id", "8L AS length"),
        32,
        pieces_per_shard=1000,
    ).collect()
    assert {piece.sequence_id >> SEQUENCE_BITS for piece in pieces} == {0, 1, 2, 3}
    assert len(pieces) == 4000 and assert_gapless(pieces, 32) < 1004


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_plan(documents(spark, [])).collect() == []


def test_packed_pieces_query_wastes_under_one_percent_of_capacity(spark, small_dir):
    doc_ids, texts = zip(
        *spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    tokens_by_doc = {
        doc_id: np.array([*ids, 0], "<u4")
        for doc_id, ids in zip(doc_ids, tokenize_whole_texts(texts))
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert all(
        p.ids_crc32 == zlib.crc32(tokens_by_doc[p.doc_id][p.start :][: p.length])
        for p in pieces
    )
    assert sum(piece.length for piece in pieces) == total_tokens
    assert assert_gapless(pieces, 2048) <= 1.01 * total_tokens / 2048
