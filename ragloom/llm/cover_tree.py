"""An array-backed cover tree over one bounded block of vectors (Beygelzimer, Kakade and Langford 2006)."""

import io
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from ragloom.llm.batches import segment_positions

# The covering radius shrinks by this factor at each level.
BASE = 1.3
# Inflates the radii enough to absorb floating-point rounding error.
_MARGIN = 1 + 1e-9


@dataclass(frozen=True)
class CoverTree:
    """A cover tree rooted at node 0. Each node holds ``size`` points from index ``start``; the first is its centre.

    All of a node's points lie within ``radius`` of its centre. Its ``fan_out`` children are numbered consecutively
    from ``first_child``. The first child shares the parent's centre, and sibling centres are further apart than
    their radii. A leaf lists itself as its only child.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    fan_out: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "CoverTree":
        """Build a tree over integer points. A node is a leaf if its points are at most ``leaf_size`` or all equal."""
        vectors = points.astype(np.float64)
        order = np.arange(len(points))
        spans, nodes = [(0, len(points))], []
        for node_id, (start, size) in enumerate(spans):
            members = order[start : start + size]
            offsets = vectors[members] - vectors[members[0]]
            sq_distances = np.einsum("ij,ij->i", offsets, offsets)
            radius = np.sqrt(sq_distances.max())
            if size <= leaf_size or radius == 0:
                nodes.append((start, size, radius * _MARGIN, node_id, 1))
                continue
            ball_ids = _assign_to_balls(offsets, sq_distances, radius / BASE)
            members[:] = members[np.argsort(ball_ids, kind="stable")]
            child_sizes = np.bincount(ball_ids)
            nodes.append((start, size, radius * _MARGIN, len(spans), len(child_sizes)))
            spans += zip(
                (start + np.cumsum(child_sizes) - child_sizes).tolist(),
                child_sizes.tolist(),
            )
        min_dtype = np.min_scalar_type(-int(np.abs(points).max(initial=0)) - 1)
        return cls(
            ids[order], points[order].astype(min_dtype), *map(np.array, zip(*nodes))
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "CoverTree":
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{name: getattr(self, name) for name in self.__dataclass_fields__}
        )
        return buffer.getvalue()

    @cached_property
    def centres(self) -> np.ndarray:
        """The centre of each node."""
        return self.points[self.start].astype(np.float64)

    @cached_property
    def centre_norms(self) -> np.ndarray:
        """The L2 norm of each node's centre."""
        return np.linalg.norm(self.centres, axis=1)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of the given nodes, which together cover the same points."""
        return segment_positions(self.first_child[nodes], self.fan_out[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices into ``ids`` and ``points`` of all points under the given nodes."""
        return segment_positions(self.start[nodes], self.size[nodes])


def _assign_to_balls(
    offsets: np.ndarray, sq_norms: np.ndarray, radius: float
) -> np.ndarray:
    """Return each point's ball id, greedily taking the first uncovered point as the centre of the next ball."""
    ball_ids, uncovered = np.empty(len(offsets), np.intp), np.ones(len(offsets), bool)
    indices, num_balls = np.arange(len(offsets)), 0
    while len(indices):
        centre = uncovered.argmax()
        covered = uncovered & (
            sq_norms - 2 * (offsets @ offsets[centre]) + sq_norms[centre]
            <= radius * radius
        )
        ball_ids[indices[covered]], num_balls = num_balls, num_balls + 1
        uncovered &= ~covered
        if 4 * uncovered.sum() < 3 * len(indices):
            indices, offsets, sq_norms, uncovered = (
                arr[uncovered] for arr in (indices, offsets, sq_norms, uncovered)
            )
    return ball_ids
