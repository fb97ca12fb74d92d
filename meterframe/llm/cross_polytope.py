"""Cross-polytope hashing: close directions share an entry of one of several hash tables.

A vector is rotated at random, by sign changes and fast Hadamard transforms, and named by the
axis it then lies closest to. One entry joins the axes of several rotations. Next to a
vector's own entry in a table, the entries it would get after the smallest changes are
probed too, which saves tables.
"""

from __future__ import annotations

from itertools import product

import numpy as np

# Entries per vector and table, its own among them.
PROBES = 8
# Axes of a rotation that a vector may be named by: the closest ones.
AXES = 3
# Rows hashed at a time.
ROWS = 1024


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row, whose length is a power of two."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        left, right = pairs[:, :, :1], pairs[:, :, 1:]
        rows = np.concatenate([left + right, left - right], axis=2)
        half *= 2
    return rows.reshape(count, size)


class CrossPolytopeTables:
    """``tables`` hash tables whose entries join the axes of ``rotations`` rotations each."""

    def __init__(self, dimensions: int, rotations: int, tables: int, seed: int = 11):
        self.size = max(4, 1 << (dimensions - 1).bit_length())
        signs = np.random.default_rng(seed).integers(0, 2, (tables, rotations, 3, self.size))
        self.signs = 2.0 * signs - 1.0
        self.choices = np.array(list(product(range(AXES), repeat=rotations)))

    def entries(self, units: np.ndarray) -> np.ndarray:
        """The ``(tables, PROBES)`` entries of every row of unit vectors, as signed longs."""
        parts = [self._entries(units[k : k + ROWS]) for k in range(0, len(units), ROWS)]
        return np.concatenate(parts) if parts else np.empty((0, len(self.signs), PROBES), np.int64)

    def _entries(self, units: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(units), self.size))
        padded[:, : units.shape[1]] = units
        found = []
        for number, table in enumerate(self.signs):
            axes, costs = zip(*(self._closest_axes(padded, signs) for signs in table))
            cost = sum(c[:, self.choices[:, k]] for k, c in enumerate(costs))
            probed = np.argsort(cost, axis=1, kind="stable")[:, :PROBES]
            entry = np.full(probed.shape, (number + 1) << 32, dtype=np.uint64)
            for k, axis in enumerate(axes):
                chosen = np.take_along_axis(axis, self.choices[probed, k], axis=1)
                # Equal names of different axes would only add candidates.
                entry = (entry ^ chosen.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                entry ^= entry >> np.uint64(29)
            found.append(entry.view(np.int64))
        return np.stack(found, axis=1)

    def _closest_axes(self, rows: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The closest axes of every rotated row, and how much farther each is than the closest."""
        for flips in signs:
            rows = hadamard(rows * flips) / np.sqrt(self.size)
        far = np.abs(rows)
        axes = np.argsort(-far, axis=1, kind="stable")[:, :AXES]
        reach = np.take_along_axis(far, axes, axis=1)
        negative = np.take_along_axis(rows, axes, axis=1) < 0
        return 2 * axes + negative, (reach[:, :1] - reach) ** 2


def tables_for(dimensions: int, vectors: int, cosine: float, recall: float) -> CrossPolytopeTables:
    """Tables in which ``recall`` of the pairs exactly ``cosine`` apart share an entry.

    The more vectors there are, the more rotations an entry joins, so that unrelated vectors
    rarely share one. How many tables that takes is measured on random pairs, not on the data.
    """
    size = max(4, 1 << (dimensions - 1).bit_length())
    rotations = 1
    while (2 * size) ** rotations < vectors * PROBES and rotations < 6:
        rotations += 1
    rotations = max(rotations, 2)  # one rotation has too few axes to probe
    rng = np.random.default_rng(5)
    first, other = (rng.standard_normal((2000, size)) for _ in range(2))
    first /= np.linalg.norm(first, axis=1)[:, None]
    other -= (first * other).sum(axis=1)[:, None] * first
    other /= np.linalg.norm(other, axis=1)[:, None]
    second = cosine * first + np.sqrt(1 - cosine**2) * other
    tables = 4
    while True:
        built = CrossPolytopeTables(size, rotations, tables)
        a, b = built.entries(first), built.entries(second)
        met = (a[:, :, :, None] == b[:, :, None, :]).any(axis=(1, 2, 3))
        if met.mean() >= recall:
            return built
        tables += max(1, tables // 4)
