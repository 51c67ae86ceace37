"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import codecs
import json
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from effortmap.llm.frames import with_text_results
from effortmap.llm.words import binary_array, get_offsets

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_CHUNK_BYTES = 6 << 20
_MAX_CACHE_BYTES = 8 << 20
_PUNCTUATION = ",.;:!?*&%$#"

# An optional space, then Latin or Cyrillic letters that are stable across Unicode versions.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> Path:
    """Return the path of a tokenizer JSON file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_to_pieces(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Return one row per piece: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    Each text is encoded without special tokens, then ``eos_id`` is appended. Documents longer than
    ``capacity`` are split so that only the first piece can be partial. ``ids`` is packed as
    little-endian uint32. A null or empty text yields one piece with one id, and duplicate rows
    yield duplicate pieces. Empty input yields no rows, and other columns are ignored. The
    tokenizer file is only needed on the driver.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = _CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    piece_bytes = capacity * ID_BYTES
    eos = np.array(eos_id, ID_TYPE).tobytes()

    def split_ids(ids: bytes) -> list[tuple[int, bytes]]:
        stops = range(len(ids), 0, -piece_bytes)[::-1]
        return [
            (start // ID_BYTES, ids[start:stop])
            for start, stop in zip([0, *stops], stops)
        ]

    def tokenize_chunk(texts: list[bytes]) -> list[list]:
        return [[split_ids(ids + eos) for ids in encoder.encode(texts)]]

    schema = "pieces array<struct<start long, ids binary>>"
    utf8_docs = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return (
        with_text_results(utf8_docs, schema, tokenize_chunk, _CHUNK_BYTES)
        .select("doc_id", F.posexplode("pieces").alias("piece", "cut"))
        .selectExpr(
            "doc_id",
            "piece",
            "cut.start",
            f"length(cut.ids) DIV {ID_BYTES} AS length",
            "cut.ids",
        )
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when this cannot change the output.

    A plain byte-level tokenizer never merges a word with the following space or punctuation, so
    each word can be encoded independently, along with its leading whitespace. Other tokenizers
    encode full texts. Each task caches the first words it sees, which include the frequent ones.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._by_word = _splits_at_spaces(json.loads(definition))
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self._by_word:
            return [np.array(self._whole(text), ID_TYPE).tobytes() for text in texts]

        (words, bounds), num_cached = _pretokenize(texts), len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(encoded.dictionary[num_cached:])]
        )
        cache_size = (
            np.searchsorted(get_offsets(encoded.dictionary), _MAX_CACHE_BYTES) - 1
        )
        self._words, self._ids = encoded.dictionary[:cache_size], ids[:cache_size]
        word_ids = ids.take(encoded.indices[num_cached:])
        data = memoryview(word_ids.buffers()[2])
        return [
            bytes(data[start:stop])
            for start, stop in pairwise(get_offsets(word_ids)[bounds])
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. Letter-only words skip pre-tokenization."""
        offsets = get_offsets(words)
        data = bytes(memoryview(words.buffers()[2])[offsets[0] : offsets[-1]])
        byte_level_text, _ = codecs.charmap_decode(
            data, "strict", _byte_level_alphabet()
        )
        tokenize_word = self._tokenizer.model.tokenize
        is_plain = pc.match_substring_regex(
            words.cast(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        ranges = pairwise((offsets - offsets[0]).tolist())
        ids, id_offsets = [], [0]
        for (start, stop), plain in zip(
            ranges, is_plain.to_numpy(zero_copy_only=False).tolist()
        ):
            if plain:
                ids += [
                    token.id for token in tokenize_word(byte_level_text[start:stop])
                ]
            else:
                ids += self._whole(data[start:stop])
            id_offsets.append(len(ids))
        return binary_array(np.array(ids, ID_TYPE), np.array(id_offsets) * ID_BYTES)

    def _whole(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _byte_level_alphabet() -> str:
    """Return the byte-to-character table of a byte-level vocabulary, indexed by byte value."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(
        sorted(character for character in alphabet if ord(character) > 255)
    )
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    )


def _pretokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words. Also return each text's first word index, plus a final end offset.

    Splits occur before a space or newline that follows non-whitespace, and before punctuation
    that follows an ASCII letter.
    """
    padded = np.frombuffer(b"".join([b"   ", *texts, b" "]), np.uint8)
    data, previous = padded[3:], padded[2:-1]
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    may_follow_space = (
        (previous <= ord(" ")) | (padded[1:-2] == 0xC2) | (padded[:-3] - 0xE1 < 3)
    )
    is_punctuation = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
    is_boundary = ((data == ord(" ")) | (data == ord("\n"))) & ~may_follow_space
    is_boundary |= is_punctuation[data] & ((previous | 0x20) - ord("a") < 26)
    text_starts = np.cumsum([0, *map(len, texts)])
    is_boundary[text_starts] = True
    word_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, word_offsets), np.searchsorted(word_offsets, text_starts)


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token["rstrip"]
            or token["content"].isalpha()
            or set(token["content"]) & set(f" \n{_PUNCTUATION}")
            for token in definition.get("added_tokens", [])
        )
    )
