"""Binary quantization of unit vectors for unbiased inner product estimation.

A code stores the sign bits of a vector under several independent random rotations. The signs for
one rotation define a hypercube vertex, and the stored correction factor is the cosine between that
vertex and the vector. Dividing the vertex by its factor gives the vector plus an orthogonal error
of known norm and uniformly random direction. Errors are independent across rotations, so the inner
product of two reconstructions from different rotations is unbiased.
"""

import math
from functools import lru_cache

import numpy as np

_MIN_CODE_BITS = 512


class RotationCodec:
    """Codec for a fixed vector dimension. Rotations are derived from the seed, never shipped."""

    def __init__(self, dimensions: int, seed: int):
        self._dimensions = dimensions
        self._count = 2 * math.ceil(_MIN_CODE_BITS / (2 * dimensions))
        self.bits = self._count * dimensions
        rng = np.random.default_rng([seed, dimensions])
        q, r = np.linalg.qr(rng.normal(size=(self._count, dimensions, dimensions)))
        rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]
        self._axes = np.hstack(rotations)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's packed sign bits and per-rotation correction factors."""
        rotated = unit_vectors @ self._axes
        l1_norms = (
            np.abs(rotated)
            .reshape(len(unit_vectors), self._count, self._dimensions)
            .sum(axis=2)
        )
        return np.packbits(rotated > 0, axis=1), l1_norms / math.sqrt(self._dimensions)

    def signs(self, codes: np.ndarray) -> np.ndarray:
        return np.unpackbits(codes, axis=1, count=self.bits)

    def estimate(
        self,
        signs: np.ndarray,
        factors: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return unbiased cosine similarity estimates between rows at ``left`` and ``right``."""
        scales = 2 / (self._count * math.sqrt(self._dimensions) * factors)
        vertices = (2 * signs.astype(np.float32) - 1) * np.repeat(
            scales, self._dimensions, axis=1
        )
        half = self.bits // 2
        axes = self._axes.T.astype(np.float32)
        first = vertices[:, :half] @ axes[:half]
        second = vertices[:, half:] @ axes[half:]
        return (first[left] @ second[right].T + second[left] @ first[right].T) / 2

    def deviation(
        self, factors: np.ndarray, left: np.ndarray, right: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Bound the standard deviation of :meth:`estimate` at a true similarity of ``cosine``."""
        error = np.sqrt((factors**-2 - 1).clip(min=0).sum(axis=1)) / self._count
        a, b = error[left, None], error[right]
        combined_error = (a + b) * math.sqrt(1 - cosine**2) + 2 * a * b
        return combined_error / math.sqrt(max(self._dimensions - 1, 1))


@lru_cache(maxsize=8)
def codec_for(dimensions: int, seed: int) -> RotationCodec:
    return RotationCodec(dimensions, seed)
