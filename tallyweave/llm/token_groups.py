"""One row of the token-group matrix: a bounded group of similar sets and the union of their tokens.

A query's overlap with the union is an upper bound on its overlap with any member, so members are
compared only with queries whose bound meets the threshold (Li, Yu and Koudas, VLDB 2021).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MAX_MEMBERS = 256
# A group stops accepting members once its matrix (members x tokens) would exceed this size.
MAX_CELLS = 1 << 24


@dataclass(frozen=True)
class Group:
    """A group of token sets, stored as a membership matrix.

    Member i has node id ``number + i``, represents ``copies[i]`` rows and contains
    ``tokens[has[i]]``.
    """

    number: int
    copies: np.ndarray
    tokens: np.ndarray
    has: np.ndarray

    @staticmethod
    def stored_form(token_sets: list[np.ndarray]) -> dict:
        """Serialise sets as their sorted union (``tokens``) and a membership bitmap (``has``)."""
        tokens = np.unique(
            np.concatenate(token_sets).view(np.int64), return_counts=True
        )[0]
        membership = np.zeros((len(token_sets), len(tokens)), bool)
        for row, token_set in zip(membership, token_sets):
            row[np.searchsorted(tokens, token_set.view(np.int64))] = True
        return {"tokens": tokens, "has": np.packbits(membership).tobytes()}

    @classmethod
    def read(cls, row: pa.StructScalar) -> "Group":
        """Deserialise a group from a row with ``group``, ``copies``, ``tokens`` and ``has``."""
        copies = row["copies"].values.to_numpy()
        tokens = row["tokens"].values.to_numpy()
        bitmap = np.frombuffer(row["has"].as_buffer(), np.uint8)
        membership = np.unpackbits(bitmap, count=len(copies) * len(tokens)).view(bool)
        return cls(
            row["group"].as_py(), copies, tokens, membership.reshape(len(copies), -1)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each member."""
        return self.has.sum(axis=1)

    def probes(self, group_counts: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Return the tokens to look up in the matrix, given the number of groups containing each.

        Uses prefix filtering: take just enough of each member's rarest tokens that the rest cannot
        meet the threshold. Two matching sets therefore always share a probe token.
        """
        rarest_first = np.argsort(group_counts, kind="stable")
        sizes = self.sizes
        membership = self.has[:, rarest_first]
        prefix_lengths = sizes * (100 - threshold_pct) // 100 + 1
        in_prefix = (
            membership
            & (membership.cumsum(axis=1, dtype=np.int32) <= prefix_lengths[:, None])
        ).any(axis=0)
        return self.tokens[rarest_first[in_prefix & (group_counts[rarest_first] > 1)]]

    def links_to(
        self, other: "Group", threshold_pct: int
    ) -> Iterator[tuple[int, int, int]]:
        """Match members by Jaccard similarity against ``other``, which may be this group.

        Yields ``(node, root, rows)`` for each matched member of either group, where ``root`` is the
        smallest node id connected to it by these matches and ``rows`` is the number of rows its
        neighbours represent. Individual pairs are never emitted.
        """
        _, self_indices, other_indices = np.intersect1d(
            self.tokens, other.tokens, True, return_indices=True
        )
        shared = self.has[:, self_indices]
        sizes = self.sizes
        other_sizes = other.sizes
        max_overlaps = shared.sum(axis=1)
        candidates = np.flatnonzero(
            100 * max_overlaps >= threshold_pct * np.maximum(sizes, other_sizes.min())
        )
        if not len(candidates):
            return
        exact_dtype = np.float32 if len(self_indices) < 1 << 24 else np.float64
        overlaps = shared[candidates].astype(exact_dtype) @ other.has[
            :, other_indices
        ].T.astype(exact_dtype)
        overlaps = overlaps.astype(np.int64)
        is_match = 100 * overlaps >= threshold_pct * (
            sizes[candidates, None] + other_sizes - overlaps
        )
        nodes = self.number + candidates
        other_nodes = other.number + np.arange(len(other_sizes))

        roots, sentinel = nodes, nodes.max() + 1
        while True:
            other_roots = np.where(is_match, roots[:, None], sentinel).min(axis=0)
            prev_roots = roots
            roots = np.where(is_match, other_roots, roots[:, None]).min(axis=1)
            if np.array_equal(prev_roots, roots):
                break
        is_match &= nodes[:, None] != other_nodes
        sides = [(nodes, roots, is_match @ other.copies)]
        if other is not self:
            sides.append((other_nodes, other_roots, self.copies[candidates] @ is_match))
        for side in sides:
            yield from (
                row for row in zip(*(column.tolist() for column in side)) if row[2]
            )
