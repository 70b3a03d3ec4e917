"""Convergence checks and Newton refinement for multinomial logistic regression.

An optimiser that monitors the mean loss stops long before the weights of a very small cluster converge, and a tighter
tolerance only makes its line search fail on rounding error. The gradient of the summed loss is a reliable criterion,
so Newton steps are applied until it is within tolerance. Each costs one Spark job, and two or three are usually enough.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dissensus.operators.points import arrow_to_matrix

MAX_STEPS = 100

_GRADIENT_BOUND = 1e-6
# Per-example allowance for floating-point error in the gradient.
_GRADIENT_NOISE = 1e-13


class ConvergenceError(RuntimeError):
    """Raised when a model fails to converge."""


def get_gradient_tolerance(examples: int) -> float:
    """Return the largest gradient norm at which a fit is considered converged."""
    return _GRADIENT_BOUND + _GRADIENT_NOISE * examples


def _compute_batch_derivatives(
    batch: pa.RecordBatch, parameters: np.ndarray
) -> np.ndarray:
    """Return the batch's log loss gradient (first row) stacked on its Hessian (remaining rows)."""
    design = np.column_stack([arrow_to_matrix(batch["inputs"]), np.ones(len(batch))])
    weighted_design = design * batch["weight"].to_numpy()[:, None]
    one_hot = np.eye(len(parameters))
    logits = design @ parameters.T
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    gradient = (probabilities - one_hot[batch["label"].to_numpy()]).T @ weighted_design
    softmax_jacobian = probabilities[:, :, None] * (one_hot - probabilities[:, None, :])
    hessian = np.einsum(
        "nab,ni,nj->aibj", softmax_jacobian, weighted_design, design, optimize=True
    )
    return np.vstack([gradient.ravel(), hessian.reshape(parameters.size, -1)])


def compute_gradient_and_hessian(
    cells: DataFrame, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and Hessian of the summed log loss plus an L2 penalty of half the squared weights.

    `cells` has `inputs`, a zero-based `label` and a `weight`. `parameters` has each class's weights, then its intercept.
    """

    def sum_partition_derivatives(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        zeros = np.zeros((parameters.size + 1, parameters.size))
        totals = sum(
            (_compute_batch_derivatives(batch, parameters) for batch in batches), zeros
        )
        yield pa.record_batch({"totals": [totals.tobytes()]})

    partial_sums = [
        np.frombuffer(row.totals)
        for row in cells.mapInArrow(
            sum_partition_derivatives, "totals binary"
        ).collect()
    ]
    totals = sum(partial_sums).reshape(-1, parameters.size)
    penalty_mask = np.ones_like(parameters)
    penalty_mask[:, -1] = 0
    return totals[0] + (penalty_mask * parameters).ravel(), totals[1:] + np.diag(
        penalty_mask.ravel()
    )


def converge(cells: DataFrame, parameters: np.ndarray, examples: int) -> np.ndarray:
    """Take Newton steps until the gradient norm meets `get_gradient_tolerance`, halving any that don't reduce it."""
    # The loss is invariant to shifting all intercepts equally. Add curvature in that direction to prevent steps along it.
    intercept_mask = np.zeros_like(parameters)
    intercept_mask[:, -1] = 1
    step = np.zeros_like(parameters)
    best_norm = np.inf
    for _ in range(MAX_STEPS):
        gradient, hessian = compute_gradient_and_hessian(cells, parameters - step)
        norm = np.linalg.norm(gradient)
        if norm <= get_gradient_tolerance(examples):
            return parameters - step
        if norm < best_norm:
            parameters, best_norm = parameters - step, norm
            step = np.linalg.solve(
                hessian + np.outer(intercept_mask, intercept_mask), gradient
            ).reshape(parameters.shape)
        else:
            step /= 2
    raise ConvergenceError(
        f"the logistic regression's gradient still has the norm {best_norm:.3g} after {MAX_STEPS} steps"
    )
