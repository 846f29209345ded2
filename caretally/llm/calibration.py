"""Platt scaling for converting raw model scores to probabilities (Platt, 1999)."""

from typing import NamedTuple

import numpy as np

_STEPS = 200


class Calibration(NamedTuple):
    """Platt scaling parameters. The log-odds of a score are ``bias + scale * score``."""

    bias: float
    scale: float

    def probability(self, scores):
        """Return the calibrated probability for a score or an array of scores."""
        return (
            1 + np.tanh((self.bias + self.scale * np.asarray(scores, float)) / 2)
        ) / 2

    def refitted(self, scores, labels) -> "Calibration":
        """Fit a maximum a posteriori calibration with this one as the prior. With no examples, return the prior."""
        design_matrix = np.column_stack(
            [np.ones(len(scores)), np.asarray(scores, float)]
        )
        weights = np.array(self, float)
        for _ in range(_STEPS):
            predicted = Calibration(*weights).probability(design_matrix[:, 1])
            gradient = (
                design_matrix.T @ (predicted - np.asarray(labels, float))
                + weights
                - self
            )
            hessian = design_matrix.T * (
                predicted * (1 - predicted)
            ) @ design_matrix + np.eye(2)
            newton_step = np.linalg.solve(hessian, gradient)
            weights -= newton_step / (1 + np.linalg.norm(newton_step))
        return Calibration(*weights.tolist())
