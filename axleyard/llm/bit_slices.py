"""Bit-sliced Hamming comparison: one machine word holds one bit of 64 different fingerprints."""

from collections.abc import Iterator

import numpy as np

from axleyard.llm.batches import concat_ranges, lengths_to_offsets

_LANES = 64
_ALL_LANES = np.uint64((1 << _LANES) - 1)
_COMPARISON_BATCH_SIZE = 1 << 15


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Word ``[bit, block]`` holds that bit of the block's 64 fingerprints, one per lane.
    """
    padded = np.pad(fingerprints.astype("<u8"), (0, -len(fingerprints) % _LANES))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _lower_lanes_mask(count: np.ndarray) -> np.ndarray:
    mask = (np.uint64(1) << count.clip(0, _LANES - 1).astype(np.uint64)) - np.uint64(1)
    return np.where(count >= _LANES, _ALL_LANES, mask)


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's active lanes; return (probe, lane) pairs within radius.

    Distances accumulate in bit-sliced counters, biased to overflow as soon as the distance
    exceeds the radius. A carry-save adder processes two planes at a time.
    """
    counter_bits = max(1, radius.bit_length())
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full_like(lane_masks, _ALL_LANES * (bias >> n & 1))
        for n in range(counter_bits)
    ]
    probe_indices = np.arange(len(probes))
    for bit in range(0, len(planes), 2):
        a, b = (
            planes[n].take(blocks) ^ (probes >> n & 1) * _ALL_LANES
            for n in (bit, bit + 1)
        )
        carry = a & b | (a ^ b) & counters[0]
        counters[0] ^= a ^ b
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        if 2 * len(active) <= len(lane_masks):
            state = (
                values[active]
                for values in (probe_indices, probes, blocks, lane_masks, *counters)
            )
            probe_indices, probes, blocks, lane_masks, *counters = state
        if not len(lane_masks):
            break
    lanes = np.flatnonzero(
        np.unpackbits(lane_masks.astype("<u8").view(np.uint8), bitorder="little")
    )
    return probe_indices[lanes // _LANES], lanes % _LANES


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of positions ``i < j < ends[i]`` whose fingerprints are within the radius."""
    planes = to_bit_planes(fingerprints)
    positions = np.arange(len(fingerprints))
    first_blocks = (positions + 1) // _LANES
    block_counts = np.where(
        positions + 1 < ends, (ends - 1) // _LANES - first_blocks + 1, 0
    )
    batch_ids = lengths_to_offsets(block_counts)[:-1] // _COMPARISON_BATCH_SIZE
    for batch in np.split(positions, np.flatnonzero(np.diff(batch_ids)) + 1):
        probes = np.repeat(batch, block_counts[batch])
        blocks = concat_ranges(first_blocks[batch], block_counts[batch])
        block_starts = blocks * _LANES
        lane_masks = _lower_lanes_mask(
            ends[probes] - block_starts
        ) & ~_lower_lanes_mask(probes + 1 - block_starts)
        matched, lanes = _find_lanes_within_radius(
            planes, fingerprints[probes], blocks, lane_masks, radius
        )
        yield probes[matched], block_starts[matched] + lanes


def find_component_roots(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest position in each position's connected component.

    The edges are the pairs from ``find_pairs_within_radius``.
    """
    roots = np.arange(len(fingerprints))
    for left, right in find_pairs_within_radius(fingerprints, ends, radius):
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return roots
