"""Corpus-wide unigram and bigram counts, sharded so that no task holds a whole vocabulary or context.

Documents are packed into *blocks*. Each block's distinct words, and later its distinct bigrams, are hash-partitioned
into *shards*. All data from one block to one shard is shuffled as a single row of arrays (a *parcel*), and results
are returned in the same order without their keys. This shuffles a few bytes per token, whereas one row per token
would shuffle ten times as much. Bigrams are sharded by both words to avoid skew from frequent contexts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import (
    INTS,
    LONGS,
    to_list_array,
    flatten_values,
    factorize_pairs,
    to_single_list_array,
    find_runs,
    mix64,
    list_lengths,
)
from ledgerflow.llm.tasks import (
    Batches,
    Columns,
    TempTableStore,
    ddl_to_arrow_schema,
    non_text_columns,
    cast_to_schema,
    map_batches,
    map_groups,
    map_rows,
    iter_text_slices,
)
from ledgerflow.llm.words import Words, hash_strings

BLOCK_TOKENS = 2_000_000
_DOCUMENTS_SCHEMA = "doc_ids array<bigint>, learned array<boolean>, lengths array<bigint>, tokens binary"
_PACKED_SCHEMA = f"{_DOCUMENTS_SCHEMA}, hashes {LONGS}, counts {INTS}, n_tokens bigint, n_words bigint"
_WORDS_SCHEMA = f"word_shard int, block bigint, codes {INTS}, counts {LONGS}, n_words bigint, n_known bigint, total bigint"
_PAIRS_SCHEMA = (
    "pair_shard int, blocks array<bigint>, sizes array<int>, slots binary, "
    f"members {LONGS}, contexts binary, words binary, counts {LONGS}"
)


@dataclass(frozen=True)
class BigramCounts:
    # Per ``block``: its documents, its ``tokens`` as indices into the block vocabulary, and the global word ``ids``.
    blocks: DataFrame
    # Per ``block`` and ``word_shard``: the dictionary ``codes`` that the shard assigned to the block's words.
    # A word's global id is ``code * word_shards + word_shard``.
    codes: DataFrame
    # Per ``word_shard``: the training ``counts``, indexed by code.
    words: DataFrame
    # Per ``pair_shard``: the ``counts`` of bigrams seen more than once in training, whose ``contexts`` and ``words``
    # index the ids in ``members``. For each bigram of each block, ``slots`` holds its count (0 or 1) or its index + 2.
    pairs: DataFrame
    word_shards: int
    pair_shards: int
    training_tokens: int
    vocabulary: int


def count_bigrams(
    texts: DataFrame, temp_store: TempTableStore, block_tokens: int = BLOCK_TOKENS
) -> BigramCounts:
    """Count bigrams in the texts (``doc_id``, ``text``) marked ``learned``, and encode all texts for count lookups.

    Tokens are ASCII-lowercased words plus one end token per text, which is also the context of a text's first
    token. Every token therefore occurs equally often as a context and as a word. Words are keyed by a 64-bit hash.
    """
    packed = map_batches(
        texts,
        partial(_pack_blocks, block_tokens, ddl_to_arrow_schema(_PACKED_SCHEMA)),
        _PACKED_SCHEMA,
    )
    packed = temp_store.put(packed.withColumn("block", F.monotonically_increasing_id()))
    entry_counts = packed.agg(F.sum("n_words"), F.sum("n_tokens")).first()
    word_shards, pair_shards = (
        math.ceil((n_entries or 1) / block_tokens) for n_entries in entry_counts
    )

    schema = f"word_shard int, block bigint, hashes {LONGS}, counts {INTS}"
    parcels = map_rows(
        packed.select("block", "hashes", "counts"),
        partial(_partition_words, word_shards),
        schema,
    )
    words = temp_store.put(
        map_groups("word_shard", _count_words, _WORDS_SCHEMA, parcels)
    )
    max_shard_size, vocab_size, training_tokens = (
        n or 0
        for n in words.agg(F.max("n_words"), F.sum("n_known"), F.sum("total")).first()
    )
    codes = words.filter("block IS NOT NULL").select("block", "word_shard", "codes")

    ids_type = INTS if max_shard_size * word_shards < 2**31 else LONGS
    documents = packed.select("block", "doc_ids", "learned", "lengths", "tokens")
    schema = f"block bigint, {_DOCUMENTS_SCHEMA}, ids {ids_type}"
    blocks = temp_store.put(
        map_groups(
            "block", partial(_with_word_ids, word_shards), schema, documents, codes
        )
    )
    temp_store.discard(packed)

    schema = f"pair_shard int, block bigint, contexts {ids_type}, words {ids_type}, counts {INTS}"
    parcels = map_rows(blocks, partial(_partition_pairs, pair_shards), schema)
    pairs = temp_store.put(
        map_groups(
            "pair_shard", partial(_count_pairs, word_shards), _PAIRS_SCHEMA, parcels
        )
    )
    word_counts = words.filter("block IS NULL").select("word_shard", "counts")
    return BigramCounts(
        blocks,
        codes,
        word_counts,
        pairs,
        word_shards,
        pair_shards,
        training_tokens,
        vocab_size,
    )


class BlockPairs:
    """A block's distinct bigrams in shard order, with the index of the bigram that ends at each token."""

    def __init__(self, block: pa.Table, pair_shards: int):
        self.tokens = decompress_ints(block["tokens"])
        ids = flatten_values(block["ids"])
        context_codes, word_codes, pair_of_token = factorize_pairs(
            np.roll(self.tokens, 1), self.tokens, len(ids)
        )
        contexts = ids[context_codes]
        words = ids[word_codes]
        sorted_keys = np.sort(
            mix64(mix64(ids)[context_codes] ^ words) % pair_shards << 32
            | np.arange(len(words))
        )
        order = sorted_keys & 0xFFFFFFFF
        self.shards = sorted_keys >> 32
        self.contexts = contexts[order]
        self.words = words[order]
        self.pair_of_token = _invert_permutation(order)[pair_of_token]


def split_by_shard(
    name: str, shards: np.ndarray, source_keys: dict[str, int], **values: np.ndarray
) -> Columns:
    """Return one row per run of ``shards``: the shard id in column ``name``, the source keys and its slice of values."""
    run_starts, lengths = find_runs(shards)
    source_columns = {
        column: np.full(len(run_starts), value) for column, value in source_keys.items()
    }
    return {
        name: shards[run_starts],
        **source_columns,
        **{column: to_list_array(array, lengths) for column, array in values.items()},
    }


def compress_ints(values: np.ndarray) -> list[bytes]:
    """Compress 32-bit integers into a single-row column, splitting them into byte planes for better compression."""
    return [
        zstandard.compress(
            values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
        )
    ]


def decompress_ints(compressed: pa.ChunkedArray) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed[0].as_py()), np.uint8
    ).reshape(4, -1)
    return np.stack(list(byte_planes), axis=1).view("<i4").ravel().astype(np.int64)


def _pack_blocks(block_tokens: int, schema: pa.Schema, batches: Batches) -> Batches:
    end_token = hash_strings(pa.array([""]))
    buffer, n_tokens = [], 0
    for batch in batches:
        for offset, length in iter_text_slices(batch["text"]):
            words = Words.split(pc.ascii_lower(batch["text"].slice(offset, length)))
            tokens = np.insert(words.hashes, words.offsets[1:], end_token)
            rows = batch.select(["doc_id", "learned"]).take(offset + np.arange(length))
            buffer.append(
                rows.append_column("tokens", to_list_array(tokens, words.counts + 1))
            )
            n_tokens += len(tokens)
            if n_tokens >= block_tokens:
                yield pa.RecordBatch.from_pydict(
                    cast_to_schema(_block(pa.Table.from_batches(buffer)), schema),
                    schema,
                )
                buffer, n_tokens = [], 0
    if buffer:
        yield pa.RecordBatch.from_pydict(
            cast_to_schema(_block(pa.Table.from_batches(buffer)), schema), schema
        )


def _block(docs: pa.Table) -> Columns:
    hashes, tokens = _dictionary_encode(flatten_values(docs["tokens"]))
    lengths = list_lengths(docs["tokens"])
    is_training = docs["learned"].to_numpy()
    return {
        "doc_ids": to_single_list_array(docs["doc_id"].combine_chunks()),
        "learned": to_single_list_array(is_training),
        "lengths": to_single_list_array(lengths),
        "tokens": compress_ints(tokens),
        "hashes": to_single_list_array(hashes),
        "counts": to_single_list_array(
            np.bincount(tokens[np.repeat(is_training, lengths)], minlength=len(hashes))
        ),
        "n_tokens": [len(tokens)],
        "n_words": [len(hashes)],
    }


def _partition_words(word_shards: int, block: pa.Table) -> Columns:
    """Range-partition a block's words by hash. They are sorted by hash, so they are already in shard order."""
    hashes = flatten_values(block["hashes"])
    source_keys = {"block": block["block"][0].as_py()}
    shards = ((hashes >> 32) + 2**31) * word_shards >> 32
    return split_by_shard(
        "word_shard",
        shards,
        source_keys,
        hashes=hashes,
        counts=flatten_values(block["counts"]),
    )


def _count_words(shard: int, parcels: pa.Table) -> list[Columns]:
    hashes, codes = _dictionary_encode(flatten_values(parcels["hashes"]))
    counts = np.bincount(codes, flatten_values(parcels["counts"])).astype(np.int64)
    totals = {
        "n_words": [len(hashes)],
        "n_known": [np.count_nonzero(counts)],
        "total": [counts.sum()],
    }
    codes_by_block = to_list_array(codes, list_lengths(parcels["hashes"]))
    return [
        {
            "word_shard": parcels["word_shard"],
            "block": parcels["block"],
            "codes": codes_by_block,
        },
        {"word_shard": [shard], "counts": to_single_list_array(counts), **totals},
    ]


def _with_word_ids(
    word_shards: int, block_id: int, block: pa.Table, codes: pa.Table
) -> Columns:
    codes = codes.sort_by("word_shard")
    shards = np.repeat(codes["word_shard"].to_numpy(), list_lengths(codes["codes"]))
    return {
        **non_text_columns(block),
        "ids": to_single_list_array(
            flatten_values(codes["codes"]).astype(np.int64) * word_shards + shards
        ),
    }


def _partition_pairs(pair_shards: int, block: pa.Table) -> Columns:
    pairs = BlockPairs(block, pair_shards)
    is_training = np.repeat(
        flatten_values(block["learned"]), flatten_values(block["lengths"])
    )
    counts = np.bincount(pairs.pair_of_token[is_training], minlength=len(pairs.shards))
    values = {"contexts": pairs.contexts, "words": pairs.words, "counts": counts}
    return split_by_shard(
        "pair_shard", pairs.shards, {"block": block["block"][0].as_py()}, **values
    )


def _count_pairs(word_shards: int, shard: int, parcels: pa.Table) -> Columns:
    ids, codes = _dictionary_encode(
        np.append(flatten_values(parcels["contexts"]), flatten_values(parcels["words"]))
    )
    contexts, words, pair_indices = factorize_pairs(*np.split(codes, 2), len(ids))
    counts = np.bincount(pair_indices, flatten_values(parcels["counts"])).astype(
        np.int64
    )
    is_repeated = counts > 1
    member_ids, codes = _dictionary_encode(
        ids[np.append(contexts[is_repeated], words[is_repeated])]
    )
    order = np.argsort(member_ids % word_shards, kind="stable")
    contexts, words = np.split(_invert_permutation(order)[codes], 2)
    return {
        "pair_shard": [shard],
        "blocks": to_single_list_array(parcels["block"].to_numpy()),
        "sizes": to_single_list_array(list_lengths(parcels["counts"])),
        "slots": compress_ints(
            np.where(is_repeated, np.cumsum(is_repeated) + 1, counts)[pair_indices]
        ),
        "members": to_single_list_array(member_ids[order]),
        "contexts": compress_ints(contexts),
        "words": compress_ints(words),
        "counts": to_single_list_array(counts[is_repeated]),
    }


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    return distinct[order], _invert_permutation(order)[encoded.indices.to_numpy()]


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.arange(len(order))
    return inverse
