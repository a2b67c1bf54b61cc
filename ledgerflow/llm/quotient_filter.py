"""A counting quotient filter (Pandey et al., SIGMOD 2017) that is built and read in bulk.

A fingerprint's high bits (the quotient) select its home slot, and only the low bits (the remainder) are stored.
Remainders with the same quotient form a sorted run that starts at the home slot or the first free slot after
it. Three metadata bits per slot allow decoding: ``occupied`` marks home slots that have a run, ``run_ends`` the
last remainder of each run, and ``counters`` the slots that hold digits of the preceding remainder's count.
A fingerprint seen once uses one slot, and one seen a billion times uses about two.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from ledgerflow.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)

_HEADER_FORMAT = "<BBQ"


@dataclass(frozen=True)
class QuotientFilter:
    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, num_bits: int) -> QuotientFilter:
        """Build a filter that counts fingerprints of ``num_bits`` bits (at most 62)."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True), num_bits)

    @classmethod
    def merged(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        """Sum the counts of filters of any size. Each filter's entries are sorted, so this is a lossless merge."""
        filters = list(filters)
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        run_starts, _ = find_runs(fingerprints[order])
        num_bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls._of_sorted(
            fingerprints[order][run_starts],
            np.add.reduceat(counts[order], run_starts),
            num_bits,
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        home_slots, end_slots, non_counter_slots = map(
            np.flatnonzero, (self.occupied, self.run_ends, ~self.counters)
        )
        # The n-th run belongs to the n-th occupied home slot. A slot is empty if it precedes the home of the next run to end.
        run_indices = np.searchsorted(end_slots, non_counter_slots)
        is_filled = (
            non_counter_slots >= np.append(home_slots, len(self.slots))[run_indices]
        )
        positions = non_counter_slots[is_filled]
        num_digits = (np.diff(non_counter_slots, append=len(self.slots)) - 1)[is_filled]
        counts = np.ones(len(positions), np.int64)
        digit_values = self.slots[concat_ranges(positions + 1, num_digits)] << (
            concat_ranges(0, num_digits) * self.remainder_bits
        )
        np.add.at(counts, parent_indices(num_digits), digit_values)
        return (
            home_slots[run_indices[is_filled]] << self.remainder_bits
            | self.slots[positions],
            counts,
        )

    def to_bytes(self) -> bytes:
        metadata_bits = np.packbits([self.occupied, self.run_ends, self.counters])
        slot_bytes = (
            self.slots.astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : (self.remainder_bits + 7) // 8]
        )
        header = struct.pack(
            _HEADER_FORMAT, self.quotient_bits, self.remainder_bits, len(self.slots)
        )
        return header + metadata_bits.tobytes() + slot_bytes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        quotient_bits, remainder_bits, num_slots = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        metadata_bits, slot_bytes = np.split(body, [(3 * num_slots + 7) // 8])
        slots = np.zeros((num_slots, 8), np.uint8)
        slots[:, : (remainder_bits + 7) // 8] = slot_bytes.reshape(num_slots, -1)
        metadata_bits = (
            np.unpackbits(metadata_bits, count=3 * num_slots)
            .view(bool)
            .reshape(3, num_slots)
        )
        return cls(
            quotient_bits, remainder_bits, *metadata_bits, slots.view("<i8").ravel()
        )

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, num_bits: int
    ) -> QuotientFilter:
        quotient_bits = min(
            int(len(counts) + np.count_nonzero(counts > 1)).bit_length(), num_bits - 1
        )
        remainder_bits = num_bits - quotient_bits
        home_slots = fingerprints >> remainder_bits
        mask = (1 << remainder_bits) - 1
        num_digits = sum(
            (counts - 1) >> shift > 0 for shift in range(0, 63, remainder_bits)
        )
        offsets = lengths_to_offsets(1 + num_digits)[:-1]
        positions = offsets + np.maximum.accumulate(home_slots - offsets)

        num_slots = int(np.max(positions + num_digits + 1, initial=1 << quotient_bits))
        (occupied, run_ends, counters), slots = np.zeros(
            (3, num_slots), bool
        ), np.zeros(num_slots, np.int64)
        run_starts, run_lengths = find_runs(home_slots)
        occupied[home_slots] = run_ends[positions[run_starts + run_lengths - 1]] = (
            counters[concat_ranges(positions + 1, num_digits)]
        ) = True
        slots[positions] = fingerprints & mask
        slots[counters] = (
            np.repeat(counts - 1, num_digits)
            >> (concat_ranges(0, num_digits) * remainder_bits)
            & mask
        )
        return cls(quotient_bits, remainder_bits, occupied, run_ends, counters, slots)
