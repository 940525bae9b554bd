"""Isotonic calibration: turns raw scores into probabilities without changing their order."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Share of the raw score's rank that stays in the result, so that scores on one step keep their order.
SLOPE = 0.01


class Calibration(NamedTuple):
    """A non-decreasing curve through ``(x, y)``; raw scores outside take its ends."""

    x: np.ndarray
    y: np.ndarray

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        spread = max(float(self.x[-1] - self.x[0]), 1e-9)
        place = 1 / (1 + np.exp(-np.clip((raw - self.x[0]) / spread - 0.5, -30, 30)))
        return (1 - SLOPE) * np.interp(raw, self.x, self.y) + SLOPE * place


def isotonic(x: np.ndarray, n: np.ndarray, positives: np.ndarray) -> Calibration:
    """Fit by pooling adjacent violators.  ``x``: distinct raw scores, with ``n`` rows each, ``positives`` of them labelled 1."""
    if not len(x):
        return Calibration(np.array([0.0]), np.array([0.5]))
    blocks: list[list[float]] = []
    for i in np.argsort(x):
        blocks.append([float(x[i]) * n[i], float(n[i]), float(positives[i])])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return Calibration(sums[:, 0] / sums[:, 1], sums[:, 2] / sums[:, 1])
