"""Binary vector codes from iterative quantisation (ITQ; Gong and Lazebnik, 2011), split into hash table keys."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAX_TABLES = 256
MAX_KEY_BITS = 26

# Hamming distances are computed on a code's head: a prefix of this size, regardless of the number of tables.
HEAD_BYTES = 16

_ROTATION_BITS = 64
_ITERATIONS = 20
_TRIAL_PAIRS = 4096


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def to_unit_vectors(vectors: Sequence[np.ndarray], dimensions: int) -> np.ndarray:
    """Stack and L2-normalise vectors. Other sizes are folded modulo ``dimensions``, roughly preserving angles."""
    rows = [
        (
            vector
            if len(vector) == dimensions
            else np.bincount(np.arange(len(vector)) % dimensions, vector, dimensions)
        )
        for vector in vectors
    ]
    return _l2_normalize(np.array(rows))


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation that minimises the quantisation error of centred points, from a random start."""
    rotation = np.linalg.qr(rng.standard_normal((projected.shape[1],) * 2))[0].astype(
        projected.dtype
    )
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(projected.T @ np.copysign(1, projected @ rotation))
        rotation = u @ vt
    return rotation


def _generate_trial_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with synthetic neighbours at exactly ``cosine``, each rotated towards another sample."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
    directions = targets + 1e-3 * rng.standard_normal(targets.shape)
    directions = _l2_normalize(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, _l2_normalize(
        cosine * anchors + math.sqrt(1 - cosine**2) * directions
    )


class Quantiser(NamedTuple):
    """ITQ model with ``bits`` hyperplanes through the mean per table, and a Hamming ``radius`` for code heads."""

    mean: np.ndarray
    planes: np.ndarray
    bits: int
    tables: int
    radius: int = 0

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a packed code that holds every table's key and is at least ``HEAD_BYTES`` long."""
        planes = self.planes[:, : max(self.bits * self.tables, 8 * HEAD_BYTES)]
        return np.packbits((vectors - self.mean) @ planes > 0, axis=1)

    def split(self, codes: np.ndarray) -> np.ndarray:
        """Split each code into one key per table. A code truncated to its head yields only the first tables' keys."""
        num_tables = min(self.tables, 8 * codes.shape[1] // max(self.bits, 1))
        sign_bits = np.unpackbits(codes, axis=1)[:, : num_tables * self.bits]
        return sign_bits.reshape(len(codes), num_tables, self.bits) @ (
            1 << np.arange(self.bits)
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return one key per table for each unit vector."""
        return self.split(self.codes(vectors))

    def close(self, codes: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the codes whose heads are within the Hamming radius."""
        words = np.ascontiguousarray(codes[:, :HEAD_BYTES]).view(np.uint64).T
        return (
            sum(np.bitwise_count(word[:, None] ^ word) for word in words) <= self.radius
        )

    @classmethod
    def fit(
        cls, sample: np.ndarray, buckets: float, cosine: float, recall: float
    ) -> "Quantiser":
        """Learn enough rotations for pairs with similarity ``cosine`` to share a key with probability ``recall``.

        Keys are sized for the number of ``buckets``, and shortened if ``MAX_TABLES`` tables cannot reach the recall.
        """
        rng = np.random.default_rng(0)
        mean = sample.mean(axis=0)
        components = np.linalg.eigh((sample - mean).T @ (sample - mean))[1][
            :, -_ROTATION_BITS:
        ]
        projected = ((sample - mean) @ components).astype(np.float32)
        anchors, neighbours = _generate_trial_pairs(sample, cosine, rng)

        planes = np.zeros((len(mean), 0))
        key_bits = min(math.ceil(math.log2(max(buckets, 16))), MAX_KEY_BITS)
        num_tables = 8
        while True:
            while planes.shape[1] < max(key_bits * num_tables, 8 * HEAD_BYTES):
                planes = np.hstack(
                    [planes, components @ learn_rotation(projected, rng)]
                )
            model = cls(mean, planes, key_bits, num_tables)
            recall_curve = np.logical_or.accumulate(
                model.keys(anchors) == model.keys(neighbours), axis=1
            ).mean(axis=0)
            if recall_curve[-1] >= recall:
                num_tables = int(np.argmax(recall_curve >= recall)) + 1
                differing_bits = np.bitwise_count(
                    model.codes(anchors) ^ model.codes(neighbours)
                )
                radius = math.ceil(
                    np.quantile(differing_bits[:, :HEAD_BYTES].sum(axis=1), 0.998)
                )
                return model._replace(tables=num_tables, radius=radius)
            key_bits, num_tables = (
                (key_bits, 2 * num_tables)
                if num_tables < MAX_TABLES
                else (key_bits - 1, num_tables)
            )
