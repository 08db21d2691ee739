"""RaBitQ binary quantisation: one bit per dimension, with error-bounded inner product estimates (Gao and Long, 2024).

Each vector is centred, L2-normalised and randomly rotated, and only the sign bits are stored. Two scalars correct for
the loss: ``radius``, the distance from the centre, and ``alignment``, the cosine between its direction and its signs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

ROTATION_PASSES = 4
# Bounds are relaxed by this relative tolerance, which is well above float32 rounding error.
_ROUNDING_TOLERANCE = 1e-4
_ELEMENTS_PER_BATCH = 1 << 15


class QuantisedVectors(NamedTuple):
    """Quantised vectors of the same dimension, one per row: packed sign bits and two correction scalars."""

    bits: np.ndarray
    radius: np.ndarray
    alignment: np.ndarray

    def cosines(self, directions: np.ndarray) -> np.ndarray:
        """Estimate the cosine similarity between each row of the rotated ``directions`` and each quantised vector."""
        dim = directions.shape[1]
        signs = np.unpackbits(self.bits, axis=1, count=dim).astype(np.float32) * 2 - 1
        return directions @ (signs / (self.alignment[:, None] * np.float32(dim**0.5))).T

    def errors(self, dim: int, error_factor: float) -> np.ndarray:
        """Return each vector's error bound: ``error_factor`` standard deviations, capped at the worst-case error."""
        tangent = (
            np.sqrt(np.maximum(1 - self.alignment**2, _ROUNDING_TOLERANCE))
            / self.alignment
        )
        return tangent * min(1.0, error_factor / max(dim - 1, 1) ** 0.5)


@dataclass(frozen=True)
class Quantiser:
    """Binary quantiser with a rotation ``seed`` and ``centres`` keyed by dimension. Missing centres default to zero."""

    centres: Mapping[int, np.ndarray]
    seed: int = 0

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Apply a matrix-free random rotation by repeated permutation, sign flips and orthonormal Hartley transform."""
        rng = np.random.default_rng(self.seed)
        dim = vectors.shape[1]
        for _ in range(ROTATION_PASSES):
            permuted = vectors[:, rng.permutation(dim)] * rng.choice([-1.0, 1.0], dim)
            spectrum = np.fft.fft(permuted, norm="ortho")
            vectors = spectrum.real - spectrum.imag
        return vectors

    def polar(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's distance from the centre and its rotated direction (zero for the centre itself)."""
        with np.errstate(all="ignore"):
            residuals = vectors.astype(np.float64) - self.centres.get(
                vectors.shape[1], 0.0
            )
            radius = np.linalg.norm(residuals, axis=1)
            unit_vectors = np.nan_to_num(
                residuals / radius[:, None], posinf=0.0, neginf=0.0
            )
        return radius, self.rotate(unit_vectors).astype(np.float32)

    def encode(self, vectors: np.ndarray) -> QuantisedVectors:
        radius, directions = self.polar(vectors)
        alignment = np.abs(directions).sum(axis=1) / np.float32(vectors.shape[1] ** 0.5)
        return QuantisedVectors(
            np.packbits(directions > 0, axis=1),
            radius,
            np.where(alignment > 0, alignment, np.float32(1)),
        )


class TopKSearch:
    """Track the ``count`` nearest neighbours seen so far for a batch of queries of the same dimension.

    A row is reranked by exact distance only if its lower bound does not exceed the query's current k-th distance.
    """

    def __init__(
        self,
        quantiser: Quantiser,
        ids: np.ndarray,
        vectors: np.ndarray,
        count: int,
        error_factor: float,
    ):
        self._ids = ids
        self._vectors = vectors
        self._count = count
        self._error_factor = error_factor
        self._radius, self._directions = quantiser.polar(vectors)
        self._queries = np.zeros(0, np.int64)
        self._scores = np.zeros(0)
        self._found = np.zeros(0, np.int64)
        self._last_score = np.full(len(ids), np.inf)
        self._last_id = np.full(len(ids), np.iinfo(np.int64).max)
        self.reranked = 0

    def scan(
        self, ids: np.ndarray, vectors: np.ndarray, codes: QuantisedVectors
    ) -> None:
        with np.errstate(all="ignore"):
            # An overflowed bound is NaN and compares as false, so it never prunes a candidate.
            is_pruned = self._lower_bounds(codes) > self._last_score[:, None] ** 2
            query_idx, row_idx = np.nonzero(~is_pruned & (self._ids[:, None] != ids))
            distances = self._distances(query_idx, vectors, row_idx)
            candidate_ids = ids[row_idx]
        self.reranked += len(row_idx)
        kth_distance = self._last_score[query_idx]
        qualifies = (distances < kth_distance) | (
            (distances == kth_distance) & (candidate_ids <= self._last_id[query_idx])
        )
        if qualifies.any():
            self._admit(
                query_idx[qualifies], distances[qualifies], candidate_ids[qualifies]
            )

    def neighbours(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query IDs, neighbour IDs and distances."""
        return self._ids[self._queries], self._found, self._scores

    def _lower_bounds(self, codes: QuantisedVectors) -> np.ndarray:
        """Compute lower bounds on squared distances by the law of cosines, using each cosine's upper bound."""
        max_cosines = codes.cosines(self._directions) + codes.errors(
            self._vectors.shape[1], self._error_factor
        )
        radius = self._radius[:, None]
        return (1 - _ROUNDING_TOLERANCE) * (radius**2 + codes.radius**2) - (
            2 * radius
        ) * codes.radius * max_cosines

    def _distances(
        self, query_idx: np.ndarray, vectors: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        squared_distances = np.empty(len(row_idx))
        batch_size = max(1, _ELEMENTS_PER_BATCH // vectors.shape[1])
        query_vectors = self._vectors.astype(np.float64)
        candidate_vectors = vectors.astype(np.float64)
        for start in range(0, len(row_idx), batch_size):
            batch = slice(start, start + batch_size)
            differences = query_vectors.take(query_idx[batch], axis=0)
            differences -= candidate_vectors.take(row_idx[batch], axis=0)
            squared_distances[batch] = np.einsum("ij,ij->i", differences, differences)
        return np.sqrt(squared_distances)

    def _admit(
        self, query_idx: np.ndarray, distances: np.ndarray, candidate_ids: np.ndarray
    ) -> None:
        query_idx = np.r_[self._queries, query_idx]
        distances = np.r_[self._scores, distances]
        candidate_ids = np.r_[self._found, candidate_ids]
        order = np.lexsort((candidate_ids, distances, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k_idx = order[rank < self._count]
        kth_idx = order[rank == self._count - 1]
        self._queries, self._scores, self._found = (
            query_idx[top_k_idx],
            distances[top_k_idx],
            candidate_ids[top_k_idx],
        )
        self._last_score[query_idx[kth_idx]], self._last_id[query_idx[kth_idx]] = (
            distances[kth_idx],
            candidate_ids[kth_idx],
        )
