"""Load public tokenizer files and encode blocks of texts as token ids."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import Ragged

TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_CACHE_SIZE = 500_000
CHUNK_BATCH_SIZE = 1024

_BYTES = [chr(value) for value in range(256)]
_IS_VISIBLE = np.array(["!" <= character <= "~" for character in _BYTES])
_IS_ALPHANUMERIC = _IS_VISIBLE & np.array([character.isalnum() for character in _BYTES])
_IS_WHITESPACE = np.array([character in " \t\n\r" for character in _BYTES])


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_pieces(rank_file: Path) -> list[bytes]:
    """Read the non-empty tokens from a ``.tiktoken`` vocabulary file."""
    pieces = (
        base64.b64decode(line.split()[0])
        for line in rank_file.read_bytes().splitlines()
    )
    return [piece for piece in pieces if piece]


class Encoder:
    """Encodes texts using a ``tokenizers`` definition, treating special tokens in the input as ordinary text.

    Byte-level BPE never merges across words, so texts are split into chunks at word boundaries and each
    distinct chunk is encoded once and cached. With any other tokenizer, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        if not _splits_like_byte_bpe(self._tokenizer):
            ids = [self._ids_of([text or ""]) for text in texts.to_pylist()]
            return Ragged.of_lengths(np.concatenate(ids), list(map(len, ids)))
        block = Ragged.of_bytes(texts)
        is_boundary = np.zeros(len(block.values) + 1, bool)
        is_boundary[2:-2] = _word_boundaries(block.values)
        is_boundary[block.offsets] = True
        chunks = Ragged(block.values, np.flatnonzero(is_boundary))
        cache_indices = self._learn(chunks.as_binary())
        ids = self._known_ids.take(cache_indices)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(chunks.offsets, block.offsets)]
        )

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Encode and cache any uncached chunks, and return each chunk's cache index."""
        if len(self._known) > CHUNK_CACHE_SIZE:
            self._forget()
        n_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        new_chunks = dict_array.dictionary[n_cached:].cast(pa.string())
        id_batches = (
            self._ids_of(new_chunks[start : start + CHUNK_BATCH_SIZE].to_pylist())
            for start in range(0, len(new_chunks), CHUNK_BATCH_SIZE)
        )
        ids = np.concatenate([self._known_ids.values, *id_batches])
        token_starts = np.append(0, np.cumsum(self._token_bytes[ids]))
        self._known = dict_array.dictionary
        self._known_ids = Ragged(
            ids, np.searchsorted(token_starts, Ragged.of_bytes(self._known).offsets)
        )
        return dict_array.indices.to_numpy()[n_cached:]

    def _ids_of(self, chunks: list[str]) -> np.ndarray:
        """Encode each chunk independently and return the concatenated token ids."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.binary()), Ragged.of_lengths(
            np.zeros(0, TOKEN_ID_DTYPE), []
        )


def _splits_like_byte_bpe(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    preserves_input = tokenizer.normalizer is None and all(
        t.special for t in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        preserves_input
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag the bytes in ``data[2:-1]`` before which a split leaves byte-level pre-tokenization unchanged."""
    visible = _IS_VISIBLE[data]
    alphanumeric = _IS_ALPHANUMERIC[data]
    whitespace = _IS_WHITESPACE[data]
    before_previous = slice(0, -3)
    previous = slice(1, -2)
    current = slice(2, -1)
    following = slice(3, None)
    return (
        (visible[previous] & whitespace[current])
        | ((data[current] == ord(" ")) & visible[following])
        | (alphanumeric[previous] & visible[current] & ~alphanumeric[current])
        | (visible[before_previous] & (data[previous] == ord("\n")) & visible[current])
    )
