"""Suffix sorting for batches of repetitive texts, using prefix-free parsing (Boucher et al., 2019).

A *trigger* is a short byte window whose rolling hash is below a threshold. A *phrase* runs from the
start of one trigger to the end of the next. The distinct phrases form the *dictionary*, and the texts
encoded as phrase ids form the *parse*. For repetitive texts, both are much smaller than the input.

A phrase suffix longer than a trigger ends in a trigger and has none in its interior, so it cannot be a
prefix of another. Two text suffixes can therefore be compared by the ranks of their phrase suffixes in
the dictionary's suffix array, breaking ties by the ranks of the next phrases in the parse's suffix array.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)

TRIGGER_BYTES = 8
MEAN_PHRASE_BYTES = 48


class PrefixFreeParse(NamedTuple):
    """A parsed batch of texts. Phrase ``i`` starts at ``starts[i]`` and has dictionary index ``parse[i]``."""

    dictionary: np.ndarray
    dictionary_offsets: np.ndarray
    parse: np.ndarray
    parse_offsets: np.ndarray
    starts: np.ndarray


def parse_texts(data: np.ndarray, offsets: np.ndarray) -> PrefixFreeParse:
    """Split concatenated, non-empty texts into phrases. Phrases never cross text boundaries."""
    triggers = np.flatnonzero(
        rolling_hashes(data, TRIGGER_BYTES) < np.uint64(2**64 // MEAN_PHRASE_BYTES)
    )
    triggers = triggers[
        triggers + TRIGGER_BYTES <= offsets[np.searchsorted(offsets, triggers, "right")]
    ]
    starts = np.union1d(offsets[:-1], triggers)
    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    lengths = (
        np.minimum(np.append(starts[1:], len(data)) + TRIGGER_BYTES, text_ends) - starts
    )
    phrases = to_binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    ).dictionary_encode()
    return PrefixFreeParse(
        *get_string_buffers(phrases.dictionary),
        phrases.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts
    )


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Sort ``positions`` by the suffix starting at each one. A suffix stops at the end of its own text."""
    parsed = parse_texts(data, offsets)
    dictionary_ranks = suffix_ranks(parsed.dictionary, parsed.dictionary_offsets)
    dictionary_starts = parsed.dictionary_offsets[parsed.parse]
    next_phrase_ranks = np.roll(
        suffix_ranks(dictionary_ranks[dictionary_starts], parsed.parse_offsets), -1
    )
    next_phrase_ranks[parsed.parse_offsets[1:] - 1] = 0

    phrase_idx = np.searchsorted(parsed.starts, positions, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        dictionary_starts[phrase_idx] + positions - parsed.starts[phrase_idx]
    ]
    return positions[
        np.argsort(phrase_suffix_ranks << 32 | next_phrase_ranks[phrase_idx])
    ]


def find_repeated_positions(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the positions that start a ``width``-byte substring that also occurs elsewhere."""
    order = sort_suffixes(
        data,
        offsets,
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0)),
    )
    # Equal substrings are adjacent in suffix order. Probing two bytes filters out nearly all non-matching pairs.
    left, right = order[:-1], order[1:]
    for probe in (width - 1, width // 2):
        probe_matches = data[left + probe] == data[right + probe]
        left = left[probe_matches]
        right = right[probe_matches]
    windows = sliding_window_view(data, width)
    is_repeated = np.zeros(len(data), bool)
    for batch_idx in np.array_split(
        np.arange(len(left)), 1 + len(left) * width // 2**19
    ):
        match_idx = batch_idx[
            (windows[left[batch_idx]] == windows[right[batch_idx]]).all(1)
        ]
        is_repeated[left[match_idx]] = is_repeated[right[match_idx]] = True
    return is_repeated


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the inverse suffix array of concatenated sequences. Ranks are 1-based, and equal suffixes share a rank.

    The first pass sorts on as many symbols as fit in a machine word. Later passes use prefix doubling,
    applied only to suffixes that are still tied and have not ended.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(symbols))
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    prefix_length = 63 // symbol_bits
    keys = np.zeros(len(symbols), np.int64)
    padded = np.append(symbols, np.zeros(prefix_length, np.int64)) + 1
    for step in range(prefix_length):
        keys = keys << symbol_bits | padded[step : step + len(symbols)] * (
            suffix_lengths > step
        )

    ranks = np.zeros(len(symbols) + 1, np.int64)
    tied = np.arange(len(symbols))
    rank_slots = np.arange(1, len(symbols) + 1)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(rank_slots * is_run_start)
        is_unique = is_run_start & np.append(is_run_start[1:], True)
        is_unresolved = ~is_unique & (suffix_lengths[tied] >= prefix_length)
        tied = tied[is_unresolved]
        rank_slots = rank_slots[is_unresolved]
        keys = (
            ranks[tied] << 32
            | ranks[
                np.where(suffix_lengths[tied] > prefix_length, tied + prefix_length, -1)
            ]
        )
        prefix_length *= 2
    return ranks[:-1]
