"""Count a corpus's tokens and encode them as symbols, in a single pass over the texts.

Texts are tokenized and dictionary-encoded in blocks, so counts and lookups only touch each block's
list of distinct words. The lists are sharded by word hash: identical words reach the same task,
but Spark shuffles one row per block and shard instead of one row per word.

A word list row holds space-separated ``words`` (null if there are none) and packed ``numbers``,
which are word counts before the vocabulary lookup and symbols after it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from effortmap.llm.frames import chunks, text_bytes
from effortmap.llm.maxent import SYMBOL, SYMBOL_CHUNK_BYTES, unpack
from effortmap.llm.words import NON_WHITESPACE_TABLE, SPACE, binary_array
from effortmap.session import shuffle_partitions
from effortmap.sources.scratch import WorkingCopy

UNSEEN = 0

_MIN_SHARDS = 256
_SHARDS_PER_PARTITION = 4
_WORD_LIST_SCHEMA = "block long, shard long, words binary, numbers binary"
_WORD_LIST_COLUMNS = ("block", "shard", "words", "numbers")
_VOCABULARY_BLOCK = -1


class TokenizedBlocks(NamedTuple):
    """Texts encoded as indices into their block's word lists. ``stored`` holds texts and lists."""

    stored: WorkingCopy
    shards: int

    def word_lists(self) -> DataFrame:
        return self.stored.rows.filter("shard IS NOT NULL").select(*_WORD_LIST_COLUMNS)

    def texts(self) -> DataFrame:
        return self.stored.rows.filter("shard IS NULL").drop("words", "numbers")


def tokenize_to_blocks(docs: DataFrame) -> TokenizedBlocks:
    """Tokenize ``text`` and count the words of ``training`` rows, preserving other columns."""
    num_shards = max(
        _MIN_SHARDS, _SHARDS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    )
    with_ids = docs.withColumns(
        {"text": text_bytes(), "row": F.monotonically_increasing_id()}
    )
    schema = StructType.fromDDL(f"{_WORD_LIST_SCHEMA}, places binary")
    for field in with_ids.drop("text").schema:
        schema.add(field.name, field.dataType)
    arrow_schema = to_arrow_schema(schema)

    def pad_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
        nulls = {field.name: pa.nulls(len(batch), field.type) for field in arrow_schema}
        return pa.record_batch(nulls | dict(zip(batch.schema.names, batch.columns)))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            words, indices, bounds = _dictionary_encode_tokens(batch["text"])
            is_train = batch["training"].fill_null(False).to_numpy(zero_copy_only=False)
            counts = np.bincount(
                indices[np.repeat(is_train, np.diff(bounds))], minlength=len(words)
            )
            block = batch["row"][0].as_py()
            word_lists, order = _shard_words(block, words, counts, num_shards)
            remap = np.empty(len(words), SYMBOL)
            remap[order] = np.arange(len(words))
            texts = batch.drop_columns("text").append_column(
                "block", pa.repeat(block, len(batch))
            )
            yield pad_columns(word_lists)
            yield pad_columns(
                texts.append_column(
                    "places", _pack_numbers(remap.take(indices), bounds)
                )
            )

    return TokenizedBlocks(
        WorkingCopy(with_ids.mapInArrow(tokenize_batches, schema)), num_shards
    )


def count_tokens(blocks: TokenizedBlocks) -> DataFrame:
    """Return the ``count`` of each training ``token``. Each task aggregates one shard at a time."""

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batches in _group_sorted_batches(batches, "shard"):
            total = pa.schema({"token": pa.binary(), "count": pa.int64()}).empty_table()
            for batch in shard_batches:
                counts = _unpack_numbers(batch)[0].astype(np.int64)
                partial = pa.table({"token": _words(batch), "count": counts}).filter(
                    counts > 0
                )
                groups = pa.concat_tables([total, partial]).group_by(
                    "token", use_threads=False
                )
                total = groups.aggregate([("count", "sum")]).rename_columns(
                    {"count_sum": "count"}
                )
            yield from total.to_batches()

    by_shard = blocks.word_lists().repartition("shard").sortWithinPartitions("shard")
    return by_shard.mapInArrow(sum_counts, "token binary, count long")


def with_known_symbols(word_lists: pa.RecordBatch, lookup: pa.Table) -> pa.RecordBatch:
    """Encode words with a ``token``-to-``symbol`` lookup, keeping only misses in ``words``."""
    words, (_, bounds) = _words(word_lists), _unpack_numbers(word_lists)
    symbols = _lookup_symbols(words, lookup["token"], lookup["symbol"].to_numpy())
    misses = np.flatnonzero(symbols == UNSEEN)
    unknown = _concat_words(words.take(misses), np.searchsorted(misses, bounds))
    columns = [
        word_lists["block"],
        word_lists["shard"],
        unknown,
        _pack_numbers(symbols, bounds),
    ]
    return pa.record_batch(columns, _WORD_LIST_COLUMNS)


def encode_blocks(
    blocks: TokenizedBlocks, word_lists: DataFrame, vocab: DataFrame
) -> DataFrame:
    """Add ``symbols`` to the texts, using the word lists from :func:`with_known_symbols`.

    Words that are still unknown are looked up in the full ``vocab``.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_batches in _group_sorted_batches(batches, "block"):
            symbols = np.empty(0, SYMBOL)
            for batch in block_batches:
                offset = batch["row"].null_count
                symbols = np.concatenate([symbols, _unpack_numbers(batch[:offset])[0]])
                for texts in chunks(batch["places"][offset:], SYMBOL_CHUNK_BYTES):
                    indices, bounds = unpack(texts)
                    rows = batch.slice(offset, len(texts)).drop_columns(helper_columns)
                    yield rows.append_column(
                        "symbols", _pack_numbers(symbols.take(indices), bounds)
                    )
                    offset += len(texts)

    helper_columns = ["block", "shard", "numbers", "places", "row"]
    resolved = _resolve_unknown_symbols(word_lists, vocab, blocks.shards)
    combined = blocks.texts().unionByName(resolved, allowMissingColumns=True)
    # Word lists have a null ``row``, so they sort before the texts of their block.
    by_block = combined.repartition("block").sortWithinPartitions(
        "block", "row", "shard"
    )
    schema = StructType([*combined.drop(*helper_columns).schema]).add(
        "symbols", "binary"
    )
    return by_block.mapInArrow(encode_batches, schema)


def _resolve_unknown_symbols(
    word_lists: DataFrame, vocab: DataFrame, num_shards: int
) -> DataFrame:
    """Look up symbols for unknown words. Each task holds one vocabulary shard at a time."""

    def shard_vocab(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, symbols in (batch.columns for batch in batches):
            yield _shard_words(
                _VOCABULARY_BLOCK, tokens, symbols.to_numpy(), num_shards
            )[0]

    def resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batches in _group_sorted_batches(batches, "shard"):
            tokens = pa.array([], pa.binary())
            vocab_symbols = np.empty(0, SYMBOL)
            for batch in shard_batches:
                if offset := np.count_nonzero(
                    batch["block"].to_numpy() == _VOCABULARY_BLOCK
                ):
                    tokens = pa.concat_arrays([tokens, _words(batch[:offset])])
                    vocab_symbols = np.concatenate(
                        [vocab_symbols, _unpack_numbers(batch[:offset])[0]]
                    )
                if len(probe := batch[offset:]):
                    symbols, bounds = _unpack_numbers(probe)
                    symbols[symbols == UNSEEN] = _lookup_symbols(
                        _words(probe), tokens, vocab_symbols
                    )
                    keys = probe.select(["block", "shard"])
                    yield keys.append_column("numbers", _pack_numbers(symbols, bounds))

    sharded = vocab.select("token", "symbol").mapInArrow(shard_vocab, _WORD_LIST_SCHEMA)
    by_shard = (
        sharded.union(word_lists)
        .repartition("shard")
        .sortWithinPartitions("shard", "block")
    )
    return by_shard.mapInArrow(
        resolve_batches, "block long, shard long, numbers binary"
    )


def _tokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens and the token count per text. An empty token marks the end of a text."""
    joined = b" ".join([b"", *texts, b""]).translate(NON_WHITESPACE_TABLE)
    edges = np.flatnonzero(np.diff(np.frombuffer(joined, np.uint8) != SPACE))
    starts, stops = edges[::2], edges[1::2]
    offsets = np.insert(np.cumsum(stops - starts), 0, 0)
    ends = np.searchsorted(stops, np.cumsum([len(text) + 1 for text in texts]))
    tokens = binary_array(
        joined.translate(None, b" "), np.insert(offsets, ends, offsets[ends])
    )
    return tokens, np.diff(ends, prepend=0) + 1


def _dictionary_encode_tokens(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's dictionary index, and the text boundaries."""
    tokens, sizes = zip(*map(_tokenize, chunks(texts)))
    encoded = pa.chunked_array(tokens).dictionary_encode().chunks
    indices = np.concatenate([chunk.indices.to_numpy() for chunk in encoded])
    return encoded[-1].dictionary, indices, np.cumsum(np.concatenate([[0], *sizes]))


def _shard_words(
    block: int, words: pa.Array, numbers: np.ndarray, num_shards: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Hash-partition words, returning one word list per non-empty shard and the sort indices."""
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )
    shard_ids = (hashes % num_shards).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard_ids, kind="stable")
    sizes = np.bincount(shard_ids)
    used = np.flatnonzero(sizes)
    bounds = np.insert(np.cumsum(sizes[used]), 0, 0)
    joined = _concat_words(words.take(order), bounds)
    packed = _pack_numbers(numbers[order], bounds)
    return (
        pa.record_batch(
            [np.full(len(used), block), used, joined, packed], _WORD_LIST_COLUMNS
        ),
        order,
    )


def _lookup_symbols(
    words: pa.Array, tokens: pa.Array | pa.ChunkedArray, symbols: np.ndarray
) -> np.ndarray:
    """Return each word's symbol, or ``UNSEEN`` if the word is not in ``tokens``."""
    return np.append(symbols, UNSEEN)[
        pc.index_in(words, tokens).fill_null(-1).to_numpy()
    ]


def _group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one group of batch slices per value of ``key``. The input must be sorted by ``key``."""
    slices = (
        batch[start:stop]
        for batch in filter(len, batches)
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(batch[key])) + 1, len(batch)]
        )
    )
    return (
        group
        for _, group in groupby(slices, lambda batch_slice: batch_slice[key][0].as_py())
    )


def _concat_words(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    is_empty = pa.array(np.diff(bounds) == 0)
    word_lists = pa.LargeListArray.from_arrays(
        bounds, words.cast(pa.binary()), mask=is_empty
    )
    return pc.binary_join(word_lists, b" ")


def _words(word_lists: pa.RecordBatch) -> pa.Array:
    return pc.split_pattern(word_lists["words"].cast(pa.binary()), b" ").flatten()


def _pack_numbers(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    packed = binary_array(numbers.astype(SYMBOL, copy=False), bounds * SYMBOL.itemsize)
    return packed.cast(pa.binary())


def _unpack_numbers(word_lists: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return unpack(word_lists["numbers"].to_pylist())
