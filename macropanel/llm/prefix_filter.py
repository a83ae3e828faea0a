"""Set similarity join within a single tile, using the PPJoin+ filters (Xiao et al., 2008)."""

import numpy as np
import pyarrow as pa

from macropanel.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from macropanel.llm.texts import flatten

LINKS_SCHEMA = "high bigint, low bigint"
LINK_COUNTS_SCHEMA = "node bigint, n_links bigint"

# Equivalent to recursively splitting a suffix at its middle token to a depth of four.
_SUFFIX_PARTS = 16


class Tile:
    """Sets of shared tokens sorted by ascending frequency, with an inverted index of prefixes."""

    def __init__(self, sets: pa.Table, percent: int):
        data, offsets = flatten(sets["tokens"].combine_chunks())
        unique_tokens, self.tokens = np.unique(
            np.frombuffer(data, np.int64), return_inverse=True
        )
        self.percent = percent
        self.token_count = len(unique_tokens)
        self.starts = offsets[:-1] // 8
        self.ends = offsets[1:] // 8
        self.sizes = sets["n_shingles"].to_numpy()
        self.owner = lengths_to_segment_ids(self.ends - self.starts)
        self.by_owner = self.owner * self.token_count + self.tokens

        self.prefix_ends = self.ends - -(-percent * self.sizes // 100) + 1
        prefix_positions = concat_ranges(
            self.starts, (self.prefix_ends - self.starts) * sets["indexed"].to_numpy()
        )
        self.index = prefix_positions[self.tokens[prefix_positions].argsort()]
        self.index_tokens = self.tokens[self.index]

    def sharing_a_prefix_token(
        self, probe: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the distinct indexed sets that share a prefix token with the probe.

        Returns the candidates and the first common token's positions in the probe and in each one.
        """
        prefix = self.tokens[self.starts[probe] : self.prefix_ends[probe]]
        low, high = np.searchsorted(self.index_tokens, [prefix, prefix + 1])
        postings = self.index[concat_ranges(low, high - low)]
        candidates, first_match = np.unique(self.owner[postings], return_index=True)
        return (
            candidates,
            self.starts[probe] + lengths_to_segment_ids(high - low)[first_match],
            postings[first_match],
        )

    def least_overlap(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the minimum overlap each pair needs to meet the similarity threshold."""
        return -(
            -self.percent
            * (self.sizes[probe] + self.sizes[candidates])
            // (100 + self.percent)
        )

    def filtered(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ):
        """Return candidates that pass the length, positional and suffix filters, likeliest first."""
        probe_size = self.sizes[probe]
        candidate_sizes = self.sizes[candidates]
        min_overlap = self.least_overlap(probe, candidates)
        length_mask = 100 * np.minimum(
            probe_size, candidate_sizes
        ) >= self.percent * np.maximum(probe_size, candidate_sizes)
        position_mask = (
            np.minimum(
                self.ends[probe] - probe_pos, self.ends[candidates] - candidate_pos
            )
            >= min_overlap
        )
        mask = length_mask & position_mask
        candidates = candidates[mask]
        probe_pos = probe_pos[mask]
        candidate_pos = candidate_pos[mask]
        min_overlap = min_overlap[mask]

        # Split both suffixes at the same pivots: the smaller part of each pair bounds its overlap.
        start, end = self.starts[probe], self.ends[probe]
        probe_splits = (
            start + np.arange(_SUFFIX_PARTS + 1) * (end - start) // _SUFFIX_PARTS
        )
        pivots = np.append(self.tokens[probe_splits[:-1]], self.token_count)
        candidate_splits = np.searchsorted(
            self.by_owner, candidates[:, None] * self.token_count + pivots
        )
        probe_part_sizes = np.diff(np.maximum(probe_splits, probe_pos[:, None]))
        candidate_part_sizes = np.diff(
            np.maximum(candidate_splits, candidate_pos[:, None])
        )
        slack = (
            np.minimum(probe_part_sizes, candidate_part_sizes).sum(axis=1) - min_overlap
        )
        return candidates[np.argsort(-slack)[: np.count_nonzero(slack >= 0)]]

    def verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact overlap with the probe meets the threshold."""
        in_probe = np.zeros(self.token_count, bool)
        in_probe[self.tokens[self.starts[probe] : self.ends[probe]]] = True
        lengths = self.ends[candidates] - self.starts[candidates]
        is_common = in_probe[
            self.tokens[concat_ranges(self.starts[candidates], lengths)]
        ]
        overlap = np.add.reduceat(
            is_common, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        return candidates[overlap >= self.least_overlap(probe, candidates)]


def link_tile(sets: pa.Table, percent: int) -> pa.Table:
    """Return edges connecting each ``probing`` set's component to those of similar ``indexed`` sets.

    Verification is skipped for pairs known to be in the same ``component``, and for pairs already
    compared, meaning that both sets have the same ``anchor`` and one of them has ``is_core`` set.
    """
    sets = sets.sort_by([("indexed", "descending")])
    tile = Tile(sets, percent)
    nodes = sets["node"].to_numpy()
    anchor = sets["anchor"].to_numpy()
    is_core = sets["is_core"].to_numpy()
    component = sets["component"].to_numpy().copy()
    links = []
    for probe in np.flatnonzero(sets["probing"].to_numpy()):
        candidates, probe_pos, candidate_pos = tile.sharing_a_prefix_token(probe)
        already_compared = (anchor[candidates] == anchor[probe]) & (
            is_core[candidates] | is_core[probe]
        )
        needs_check = (
            (candidates < probe)
            & (component[candidates] != component[probe])
            & ~already_compared
        )
        if not needs_check.any():
            continue
        pending = tile.filtered(
            probe,
            candidates[needs_check],
            probe_pos[needs_check],
            candidate_pos[needs_check],
        )
        batch_size = 1
        while len(pending):
            for match in tile.verified(probe, pending[:batch_size]):
                if component[match] != component[probe]:
                    component[component == component[match]] = component[probe]
                    links.append((nodes[probe], nodes[match]))
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            pending = pending[component[pending] != component[probe]]
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"high": endpoints.max(axis=1), "low": endpoints.min(axis=1)})


def count_tile_links(sets: pa.Table, percent: int) -> pa.Table:
    """For each set, sum the ``copies`` of the sets similar to it. Verifies every candidate pair."""
    sets = sets.sort_by([("indexed", "descending")])
    tile = Tile(sets, percent)
    copies = sets["copies"].to_numpy()
    link_counts = np.zeros(len(sets), np.int64)
    for probe in np.flatnonzero(sets["probing"].to_numpy()):
        candidates, probe_pos, candidate_pos = tile.sharing_a_prefix_token(probe)
        needs_check = candidates < probe
        filtered_candidates = tile.filtered(
            probe,
            candidates[needs_check],
            probe_pos[needs_check],
            candidate_pos[needs_check],
        )
        matches = tile.verified(probe, filtered_candidates)
        link_counts[probe] += copies[matches].sum()
        link_counts[matches] += copies[probe]
    return pa.table({"node": sets["node"], "n_links": link_counts})
