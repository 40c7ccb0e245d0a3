"""A run-length compressed Burrows-Wheeler transform (BWT) index with streaming matching statistics.

The BWT of a repetitive text has few runs of equal symbols. The index stores one entry per run,
with suffix array samples at both run boundaries (Gagie et al., "Fully Functional Suffix
Trees and Optimal Text Searching in BWT-Runs Bounded Space", JACM 2020). Matching statistics
follow Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome References" (2021).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from keytide.llm.arrays import mark_run_starts, lengths_to_offsets, find_runs

# Symbol 0 is reserved for the end-of-text sentinel.
_SEPARATOR, _FIRST_SYMBOL = 1, 2
_END_OF_PATTERN = -1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a small-integer text that ends with a unique minimum sentinel.

    Each pass packs the ranks of several adjacent prefixes into one sort key and sorts only the
    suffixes that are still tied.
    """
    rank_bits = len(text).bit_length()
    ranks_per_key = 63 // rank_bits
    rank = lengths_to_offsets(np.bincount(text))[text]
    suffix_array, tied, positions = (np.arange(len(text)) for _ in range(3))
    prefix_len = 1
    while len(tied):
        keys = rank[tied]
        for step in range(1, ranks_per_key):
            keys = keys << rank_bits | rank.take(tied + step * prefix_len, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[positions] = tied = tied[sort_order]
        is_run_start = mark_run_starts(keys[sort_order])
        rank[tied] = np.maximum.accumulate(positions * is_run_start)
        is_unique = is_run_start & np.append(is_run_start[1:], True)
        tied = tied[~is_unique]
        positions = positions[~is_unique]
        prefix_len = prefix_len * ranks_per_key
    return suffix_array


class RunLengthIndex:
    """A BWT index of strings, given as concatenated non-negative ``symbols`` and ``lengths``."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self._text = np.pad(_insert_separators(symbols, lengths, _SEPARATOR), (0, 1))
        text_positions = (build_suffix_array(self._text) - 1) % len(self._text)
        bwt = self._text[text_positions]
        starts, sizes = find_runs(mark_run_starts(bwt))
        # Once sorted by symbol, the runs map to consecutive rows under the LF mapping.
        keys = self._key(bwt[starts], starts)
        order = np.argsort(keys)
        starts = starts[order]
        self._sizes = sizes[order]
        self._keys = keys[order]
        self._mapped_rows = lengths_to_offsets(self._sizes)
        self._first_samples, self._last_samples = (
            text_positions[starts],
            text_positions[starts + self._sizes - 1],
        )

    @property
    def run_count(self) -> int:
        return len(self._keys)

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, cap: int
    ) -> np.ndarray:
        """Return the length of the longest match starting at each pattern position, up to ``cap``.

        All patterns are scanned backwards together, so each step is vectorized across them.
        """
        patterns = np.pad(
            _insert_separators(symbols, lengths, _END_OF_PATTERN), (0, cap)
        )
        pattern_windows = sliding_window_view(patterns, cap)
        text_windows = sliding_window_view(np.pad(self._text, (0, cap)), cap)
        statistics = np.zeros(len(patterns), np.int32)

        longest_first = np.argsort(-lengths, kind="stable")
        pos = lengths_to_offsets(lengths + 1)[1:][longest_first] - 1
        row, match_len = np.zeros((2, len(pos)), np.int64)
        for n_active in len(lengths) - np.cumsum(np.bincount(lengths))[:-1]:
            pos = pos[:n_active] - 1
            row = row[:n_active]
            match_len = match_len[:n_active] + 1
            search_keys = self._key(patterns[pos], row)
            run = np.searchsorted(self._keys, search_keys, "right") - 1
            run_offset = search_keys - self._keys[run]
            row = self._mapped_rows[run] + run_offset
            mismatches = np.flatnonzero(run_offset >= self._sizes[run])
            if len(mismatches):
                lookahead = pattern_windows[pos[mismatches]]
                row[mismatches], match_len[mismatches] = self._jump(
                    run[mismatches], lookahead, text_windows
                )
            statistics[pos] = match_len
        return np.minimum(statistics[patterns >= _FIRST_SYMBOL], cap)

    def _key(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return symbol.astype(np.int64) * len(self._text) + row

    def _jump(
        self, prev_run: np.ndarray, lookahead: np.ndarray, text_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Resume after a mismatch at the adjacent run boundary with the longer common prefix."""
        next_run = np.minimum(prev_run + 1, self.run_count - 1)
        prev_lcp = _common_prefix_length(
            lookahead, text_windows[self._last_samples[prev_run]]
        )
        next_lcp = _common_prefix_length(
            lookahead, text_windows[self._first_samples[next_run]]
        )
        row = np.where(
            prev_lcp >= next_lcp,
            self._mapped_rows[prev_run + 1] - 1,
            self._mapped_rows[next_run],
        )
        return row, np.maximum(prev_lcp, next_lcp)


def _insert_separators(
    symbols: np.ndarray, lengths: np.ndarray, separator: int
) -> np.ndarray:
    return np.insert(
        symbols.astype(np.int32) + _FIRST_SYMBOL,
        lengths_to_offsets(lengths)[1:],
        separator,
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    is_mismatch = np.ones((len(left), left.shape[1] + 1), bool)
    np.not_equal(left, right, out=is_mismatch[:, :-1])
    return is_mismatch.argmax(axis=1)
