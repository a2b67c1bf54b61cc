"""Vectorised word tokenization and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerflow.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    list_lengths,
)

_ASCII_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\pL\pN\pM\x00-\x7f]"
_ODD_MULTIPLIER = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` spans ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Words:
        """Build from one list of strings per text, dropping empty strings."""
        values = lists.flatten()
        is_non_empty = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(is_non_empty),
            lengths_to_offsets(is_non_empty)[lengths_to_offsets(list_lengths(lists))],
        )

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace, without normalisation."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Lowercase texts and split them into runs of Unicode letters and digits."""
        offsets, data = get_string_buffers(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
            )
        )
        normalized_bytes = data.tobytes().translate(_ASCII_SEPARATORS_TO_SPACES)
        return cls.split(
            pa.StringArray.from_buffers(
                len(texts), pa.py_buffer(offsets), pa.py_buffer(normalized_bytes)
            )
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The parent text index of each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        dict_encoded = self.values.dictionary_encode()
        return hash_strings(dict_encoded.dictionary)[dict_encoded.indices.to_numpy()]

    def take(self, indices: np.ndarray) -> Words:
        """Return the words of the texts at the given indices."""
        return Words(
            self.values.take(
                concat_ranges(self.offsets[indices], self.counts[indices])
            ),
            lengths_to_offsets(self.counts[indices]),
        )

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the start index of every word n-gram that lies within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - n + 1, 0))

    def gram_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Only the hashes at ``gram_starts`` are valid."""
        ngram_hashes = self.hashes.copy()
        for shift in range(1, min(n, len(ngram_hashes))):
            ngram_hashes *= _ODD_MULTIPLIER
            ngram_hashes[:-shift] += self.hashes[shift:]
        return mix64(ngram_hashes)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram that lies within a single text."""
        starts = self.gram_starts(n)
        return starts, self.gram_hashes(n)[starts]

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join each span of words into a space-separated string."""
        return pc.binary_join(
            to_list_array(self.values.take(concat_ranges(starts, lengths)), lengths),
            " ",
        )


def hash_strings(strings: pa.Array, seed: int = 42) -> np.ndarray:
    """Return the signed XXH64 hash of each string's UTF-8 bytes. Matches Spark's ``xxhash64`` with the default seed."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    ).view(np.int64)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's offsets, rebased to zero, and its data buffer."""
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return np.zeros(len(strings) + 1, np.int32), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
