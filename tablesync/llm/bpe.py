"""Encoding and decoding with a byte-level BPE vocabulary in the ``tokenizer.json`` format.

Both are row-wise transformations that use a broadcast vocabulary. Each batch of texts is split on
whitespace into *chunks*, and each distinct chunk missing from the worker's cache is encoded once.
Chunks are split into words by the file's own normaliser and pre-tokeniser, so their Unicode tables
apply; ``MergeTable`` then converts the words to tokens.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tablesync.llm.arrays import lengths_to_offsets
from tablesync.llm.batches import to_list_array, to_struct_array, batch_udf, get_lengths
from tablesync.llm.merge_table import MergeTable
from tablesync.llm.words import (
    IS_WHITESPACE,
    build_byte_mask,
    split_at_offsets,
    split_at_boundaries,
    concat_text_bytes,
)

MAX_VOCABULARY_FILE_BYTES = 64 << 20

_MAX_CACHED_CHUNKS = 500_000
_MAX_CACHED_CHUNK_BYTES = 48
_TOKEN_ID_DTYPE = np.dtype("<u4")
# Byte-level vocabularies map these bytes to the same code point, and all others to U+0100 onwards.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
# Split before ASCII whitespace, unless the previous byte could end a Unicode whitespace character.
_WHITESPACE_ENDINGS = bytes(
    chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()
)
_CAN_SPLIT = np.outer(~build_byte_mask(_WHITESPACE_ENDINGS), IS_WHITESPACE)
_PROBE_TEXT = "It's  one,\n\n two \t3.\r\n(Four)\nfive "


def read_vocabulary(path: str | Path) -> bytes:
    """Read a local vocabulary file, raising ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_VOCABULARY_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_FILE_BYTES} bytes")
    return Path(path).read_bytes()


def _bytes_to_unicode() -> list[str]:
    unused_code_points = count(0x100)
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(unused_code_points))
        for byte in range(256)
    ]


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return split_at_offsets(
        ids.astype(_TOKEN_ID_DTYPE).view(np.uint8), offsets * _TOKEN_ID_DTYPE.itemsize
    )


class BpeCodec:
    """BPE encoder and decoder for a vocabulary file. Unsupported options raise ``ValueError``."""

    def __init__(self, path: str | Path):
        self._settings = json.loads(read_vocabulary(path))
        model = self._settings["model"]
        added_tokens = self._settings.pop("added_tokens")
        vocab, merges = model["vocab"], model["merges"]
        model.update(vocab={}, merges=[])
        self._added = {token["content"]: token["id"] for token in added_tokens}
        self._check_support(model, added_tokens, vocab)

        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        vocab_size = max(id_to_token) + 1
        self.table = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs], vocab_size
        )

        # Token id of each byte-level character within a word (row 0) and at its end (row 1).
        byte_chars = _bytes_to_unicode()
        suffix = model.get("end_of_word_suffix") or ""
        self._symbols = np.zeros((2, ord(max(byte_chars)) + 1), np.int64)
        for char in byte_chars:
            self._symbols[:, ord(char)] = vocab[char], vocab[char + suffix]

        tokens = [id_to_token.get(token_id) for token_id in range(vocab_size)]
        self._separator = b"" if self._settings["decoder"] else b" "
        self._decoded = pa.array(
            tokens if self._separator else _tokens_to_bytes(tokens), pa.binary()
        )
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = split_at_boundaries(texts, _CAN_SPLIT)
        distinct_chunks = chunks.distinct.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(
            list(map(self._cache.get, distinct_chunks)), pa.large_binary()
        )
        is_cache_miss = cached_ids.is_null()
        new_chunks = distinct_chunks[is_cache_miss.to_numpy(zero_copy_only=False)]
        new_ids = self._encode_chunks(new_chunks)
        self._remember(new_chunks, new_ids)
        data, offsets = concat_text_bytes(
            pc.replace_with_mask(cached_ids, is_cache_miss, new_ids).take(chunks.ids)
        )
        return to_list_array(
            data.view(_TOKEN_ID_DTYPE).astype(np.int32),
            offsets[chunks.offsets] // _TOKEN_ID_DTYPE.itemsize,
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._decoded.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._decoded)))
        )
        offsets = lengths_to_offsets(get_lengths(ids))
        if token_bytes.null_count:
            offsets = lengths_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            to_list_array(token_bytes.drop_null(), offsets), self._separator
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _encode_chunks(self, chunks: np.ndarray) -> pa.LargeBinaryArray:
        """Return the packed token ids for each chunk."""
        chunk_parts = [self._parts(chunk.decode(errors="replace")) for chunk in chunks]
        flat_parts = list(chain.from_iterable(chunk_parts))
        # Treat each added token as a single-symbol word so that no merge applies to it.
        added_ids = {
            index: part
            for index, part in enumerate(flat_parts)
            if isinstance(part, int)
        }
        for index in added_ids:
            flat_parts[index] = "?"
        lengths = np.fromiter(map(len, flat_parts), np.int64, len(flat_parts))
        code_points = np.frombuffer(
            "".join(flat_parts).encode("utf-32-le"), _TOKEN_ID_DTYPE
        )
        word_ends = lengths.cumsum() - 1
        symbols = self._symbols[0, code_points]
        symbols[word_ends] = self._symbols[1, code_points[word_ends]]
        symbols[word_ends[list(added_ids)]] = list(added_ids.values())

        token_ids, counts = self.table.encode(symbols, lengths)
        return _pack_token_ids(
            token_ids,
            lengths_to_offsets(counts)[
                lengths_to_offsets([len(words) for words in chunk_parts])
            ],
        )

    def _parts(self, chunk: str) -> list[str | int]:
        """Split a chunk into byte-level words and added-token ids, preserving their order."""
        if not self._added_pattern.search(chunk):
            return self._words(chunk)
        parts: list[str | int] = []
        for index, segment in enumerate(self._added_pattern.split(chunk)):
            parts += [self._added[segment]] if index % 2 else self._words(segment)
        return parts

    def _words(self, text: str) -> list[str]:
        normalizer, pre_tokenizer = self._front_end
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]

    def _remember(self, chunks: np.ndarray, ids: pa.LargeBinaryArray) -> None:
        if len(self._cache) + len(chunks) > _MAX_CACHED_CHUNKS:
            self._cache.clear()
        entries = zip(chunks[:_MAX_CACHED_CHUNKS], ids.to_numpy(zero_copy_only=False))
        self._cache.update(
            entry for entry in entries if len(entry[0]) <= _MAX_CACHED_CHUNK_BYTES
        )

    @cached_property
    def _front_end(self):
        tokenizer = Tokenizer.from_str(json.dumps(self._settings))
        return tokenizer.normalizer, tokenizer.pre_tokenizer

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        longest_first = sorted(self._added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def _check_support(
        self, model: dict, added_tokens: list[dict], vocab: dict[str, int]
    ) -> None:
        model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        token_options = ("single_word", "lstrip", "rstrip")
        if self._settings["normalizer"]:
            token_options += ("normalized",)
        if model.get("type", "BPE") != "BPE" or any(map(model.get, model_options)):
            raise ValueError(f"Expected a BPE model without {', '.join(model_options)}")
        if any(any(map(token.get, token_options)) for token in added_tokens):
            raise ValueError(
                f"Expected added tokens without {', '.join(token_options)}"
            )
        if any(char.isspace() for token in self._added for char in token):
            raise ValueError("Expected added tokens without white space")
        is_byte_level = '"ByteLevel"' in json.dumps(self._settings["pre_tokenizer"])
        if not is_byte_level or not all(char in vocab for char in _bytes_to_unicode()):
            raise ValueError(
                "Expected a byte-level pre-tokeniser, and a token for every byte"
            )
        if (self._settings["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel":
            raise ValueError("Expected a byte-level decoder, or none")
        chunks = split_at_boundaries(pa.array([_PROBE_TEXT]), _CAN_SPLIT)
        chunks = chunks.distinct.take(chunks.ids).cast(pa.string()).to_pylist()
        if list(chain.from_iterable(map(self._words, chunks))) != self._words(
            _PROBE_TEXT
        ):
            raise ValueError(
                "Expected a pre-tokeniser that always cuts before white space"
            )


def _tokens_to_bytes(tokens: list[str | None]) -> Iterator[bytes | None]:
    """Yield each token's bytes, falling back to UTF-8 if it is not in the byte-level alphabet."""
    char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
    for token in tokens:
        if token is None:
            yield None
        elif set(token) <= char_to_byte.keys():
            yield bytes(map(char_to_byte.get, token))
        else:
            yield token.encode()


def encode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Tokenise ``text`` into an ``ids`` column, replacing any existing column of that name.

    Texts are not truncated, padded or wrapped in special tokens, but an added token that appears
    in a text is encoded as that token. Null and empty texts produce no ids. All rows are preserved,
    including duplicates.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def bpe_encode(texts: pa.Array) -> pa.ListArray:
        return broadcast_codec.value.encode(texts)

    return docs.withColumn(
        "ids", batch_udf(docs.sparkSession, bpe_encode, "array<int>")("text")
    )


def decode(encoded: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, replacing any existing column of that name.

    If the vocabulary has no decoder, tokens are joined with spaces. Added tokens are kept, unknown
    and null ids are skipped, and a null list decodes to an empty string.
    """
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(codec)

    def bpe_decode(ids: pa.ListArray) -> list[str]:
        return broadcast_codec.value.decode(ids)

    decoded = batch_udf(encoded.sparkSession, bpe_decode, "string")("ids")
    return encoded.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Apply ``encode`` and ``decode`` in a single pass, and also add or replace ``packed_ids``.

    ``packed_ids`` holds the ids as little-endian uint32, the format that data loaders memory-map.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def bpe_round_trip(texts: pa.Array) -> pa.StructArray:
        ids = broadcast_codec.value.encode(texts)
        packed_ids = _pack_token_ids(
            ids.values.to_numpy(), lengths_to_offsets(get_lengths(ids))
        )
        return to_struct_array(
            ids=ids, packed_ids=packed_ids, decoded=broadcast_codec.value.decode(ids)
        )

    return_type = "struct<ids: array<int>, packed_ids: binary, decoded: string>"
    result = batch_udf(docs.sparkSession, bpe_round_trip, return_type)("text")
    return docs.withColumns(
        {name: result[name] for name in ("ids", "packed_ids", "decoded")}
    )
