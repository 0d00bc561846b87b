"""A size-bounded group of token sets: one row of the token-group matrix and its member sets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from batchgate.llm.arrays import (
    sizes_to_segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sum,
)
from batchgate.llm.linking import build_edge_report

GROUP_TYPE = (
    "struct<nodes: array<long>, copies: array<long>, sizes: array<long>,"
    " tokens: array<long>, cells: array<int>>"
)
PROBE_FIELDS = ("token", "component", "members", "lanes", "size", "reach")
MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SetGroup:
    """Dictionary-encoded sets: ``tokens`` is their sorted union, ``cells`` each member's indices into it."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(
        cls, nodes: np.ndarray, copies: np.ndarray, sizes: np.ndarray, sets: np.ndarray
    ) -> SetGroup:
        tokens, token_ids = np.unique(sets, return_inverse=True)
        return cls(nodes, copies, sizes, tokens, token_ids.astype(np.int32))

    @classmethod
    def from_arrow(cls, group: pa.StructScalar) -> SetGroup:
        return cls(**{name: values.values.to_numpy() for name, values in group.items()})

    @property
    def lanes(self) -> np.ndarray:
        """A single-bit mask for each member. Bits are reused after the first 64 members."""
        return 1 << np.arange(len(self.nodes)) % 64

    def subset(self, mask: np.ndarray) -> SetGroup:
        sets = self.tokens[self.cells[np.repeat(mask, self.sizes)]]
        return SetGroup.of(self.nodes[mask], self.copies[mask], self.sizes[mask], sets)

    def probes(
        self, frequencies: np.ndarray, components: np.ndarray, threshold_pct: int
    ) -> dict[str, np.ndarray]:
        """Return the members' rarest tokens that also occur in other groups, one entry per token and component.

        Prefix filter: the rarest token shared by two similar sets is among these (Chaudhuri et al.,
        ICDE 2006). Positional filter: their overlap is limited to the tokens from that position on, so a
        matching set cannot be larger than ``reach`` (Xiao et al., WWW 2008). Each entry holds the minimum
        ``size`` and maximum ``reach`` of its members.
        """
        member_ids = sizes_to_segment_ids(self.sizes)
        token_ids = self.cells[
            np.lexsort((self.cells, frequencies[self.cells], member_ids))
        ]
        remaining = self.sizes[member_ids] - concat_ranges(0, self.sizes)
        prefix = np.flatnonzero(
            (100 * remaining >= threshold_pct * self.sizes[member_ids])
            & (frequencies[token_ids] > 1)
        )
        prefix = prefix[np.lexsort((components[member_ids[prefix]], token_ids[prefix]))]
        members = member_ids[prefix]
        token_ids = token_ids[prefix]
        remaining = remaining[prefix]
        starts = np.flatnonzero(
            run_start_mask(token_ids) | run_start_mask(components[members])
        )
        return {
            "token": self.tokens[token_ids[starts]],
            "component": components[members[starts]],
            "members": np.diff(starts, append=len(members)),
            "lanes": np.bitwise_or.reduceat(self.lanes[members], starts),
            "size": np.minimum.reduceat(self.sizes[members], starts),
            "reach": np.maximum.reduceat(
                (100 + threshold_pct) * remaining // threshold_pct
                - self.sizes[members],
                starts,
            ),
        }

    def links_within(self, threshold_pct: int) -> dict[str, np.ndarray]:
        is_similar = self._similar(
            self.sizes, sizes_to_segment_ids(self.sizes), self.cells, threshold_pct
        )
        return build_edge_report(
            self.nodes, self.copies, *np.nonzero(np.triu(is_similar, 1))
        )

    def links_from(
        self, queries: SetGroup, threshold_pct: int
    ) -> dict[str, np.ndarray] | None:
        """Return the edge report for queries and similar members, or None if all queries are pruned.

        Queries are pruned by their overlap with the group's union, an upper bound for any single member.
        """
        positions = np.searchsorted(self.tokens, queries.tokens)
        in_union = (self.tokens.take(positions, mode="clip") == queries.tokens)[
            queries.cells
        ]
        overlap_bounds = segment_sum(in_union.astype(np.int64), queries.sizes)
        is_candidate = 100 * overlap_bounds >= threshold_pct * queries.sizes
        if not is_candidate.any():
            return None
        token_ids = positions[
            queries.cells[in_union & np.repeat(is_candidate, queries.sizes)]
        ]
        is_similar = self._similar(
            queries.sizes[is_candidate],
            sizes_to_segment_ids(overlap_bounds[is_candidate]),
            token_ids,
            threshold_pct,
        )
        query_ids, member_ids = np.nonzero(is_similar)
        nodes = np.concatenate([self.nodes, queries.nodes[is_candidate]])
        copies = np.concatenate([self.copies, queries.copies[is_candidate]])
        return build_edge_report(nodes, copies, member_ids, len(self.nodes) + query_ids)

    def _similar(
        self,
        sizes: np.ndarray,
        rows: np.ndarray,
        token_ids: np.ndarray,
        threshold_pct: int,
    ) -> np.ndarray:
        """Test exact Jaccard similarity between the given sets and all members via incidence matrix products."""
        chunk_size = min(
            len(self.tokens), max(1, MATRIX_CELLS // (len(sizes) + len(self.sizes)))
        )

        def build_incidence(
            num_sets: int, rows: np.ndarray, token_ids: np.ndarray, start: int
        ) -> np.ndarray:
            in_chunk = (start <= token_ids) & (token_ids < start + chunk_size)
            matrix = np.zeros((num_sets, chunk_size), np.float32)
            matrix[rows[in_chunk], token_ids[in_chunk] - start] = 1
            return matrix

        member_ids = sizes_to_segment_ids(self.sizes)
        overlap = np.zeros((len(sizes), len(self.sizes)), np.int64)
        for start in range(0, len(self.tokens), chunk_size):
            member_matrix = build_incidence(
                len(self.sizes), member_ids, self.cells, start
            )
            overlap += (
                build_incidence(len(sizes), rows, token_ids, start) @ member_matrix.T
            ).astype(np.int64)
        return 100 * overlap >= threshold_pct * (sizes[:, None] + self.sizes - overlap)
