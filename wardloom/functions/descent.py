"""L-BFGS optimiser (Nocedal and Wright, 2006) for objectives that run a Spark job per evaluation.

The constants match MLlib's, so both take the same steps from the same initial weights.
"""

import math
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_MEMORY, _TRIALS = 10, 10
_DECREASE, _CURVATURE, _WIDENING = 1e-4, 0.9, 1.5
_FLAT_GRADIENT, _SMALLEST_MOVE = 1e-8, 1e-10

# Maps weights to (loss, gradient).
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class Point(NamedTuple):
    """A weight vector with the loss and gradient evaluated at it."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float


def minimise_lbfgs(objective: Objective, point: Point, max_iter: int) -> Point:
    """Run up to `max_iter` iterations, stopping on a near-zero gradient or two consecutive line search failures."""
    history = deque(maxlen=_MEMORY)
    n_iter = 0
    failures = 0
    while (
        n_iter < max_iter
        and failures < 2
        and np.linalg.norm(point.gradient) > _FLAT_GRADIENT
    ):
        direction = _lbfgs_direction(point.gradient, history)
        next_point = _wolfe_line_search(
            objective,
            point,
            direction,
            1.0 if n_iter else 1 / np.linalg.norm(direction),
        )
        if next_point is None:
            history.clear()
            failures += 1
        else:
            history.appendleft(
                (
                    next_point.weights - point.weights,
                    next_point.gradient - point.gradient,
                )
            )
            point = next_point
            n_iter = n_iter + 1
            failures = 0
    return point


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion.

    `history` holds (weight delta, gradient delta) pairs, newest first.
    """
    direction, alphas = -gradient, []
    for weight_delta, grad_delta in history:
        alphas.append(weight_delta @ direction / (weight_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        weight_delta, grad_delta = history[0]
        direction *= weight_delta @ grad_delta / (grad_delta @ grad_delta)
    for weight_delta, grad_delta in reversed(history):
        direction += (
            alphas.pop() - grad_delta @ direction / (weight_delta @ grad_delta)
        ) * weight_delta
    return direction


def _wolfe_line_search(
    objective: Objective, start: Point, direction: np.ndarray, step_size: float
) -> Point | None:
    """Return a point along `direction` that meets the strong Wolfe conditions, or None if the bounded search fails."""
    origin = _LineSearchTrial(0.0, start.loss, start.gradient @ direction)
    low, high, trials_left = origin, None, _TRIALS
    while origin.slope <= 0 and trials_left and math.isfinite(step_size):
        weights = start.weights + step_size * direction
        point = Point(weights, *objective(weights))
        trial = _LineSearchTrial(step_size, point.loss, point.gradient @ direction)
        was_unbracketed = high is None
        trials_left -= 1
        if was_unbracketed and not math.isfinite(trial.loss):
            step_size /= 2
            continue
        if (
            trial.loss > origin.loss + _DECREASE * step_size * origin.slope
            or trial.loss >= low.loss
        ):
            high = trial
        elif abs(trial.slope) <= _CURVATURE * abs(origin.slope):
            return (
                point
                if step_size * np.linalg.norm(start.gradient) >= _SMALLEST_MOVE
                else None
            )
        else:
            has_overshot = (
                trial.slope * (1 if was_unbracketed else high.length - low.length) >= 0
            )
            low, high = trial, low if has_overshot else high
        if high is None:
            step_size *= _WIDENING
        else:
            step_size = _interpolate_cubic(*sorted((low, high)))
            trials_left = _TRIALS if was_unbracketed else trials_left
    return None


def _interpolate_cubic(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the step size minimising the cubic through two trials, clipped to the middle 80% of their interval."""
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
    minimiser = right.length - width * (right.slope + d2 - d1) / (
        right.slope - left.slope + 2 * d2
    )
    return np.clip(minimiser, left.length + 0.1 * width, left.length + 0.9 * width)
