"""L-BFGS optimiser (Nocedal 1980) for loss functions that have no Spark ML estimator."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iterations: int = 150,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Find parameters that locally minimise `objective`, which must return (loss, gradient)."""
    params = initial_params
    loss, gradient = objective(params)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while True:
            step = step_size * direction
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step_size /= 2
            if step_size < _MIN_STEP_SIZE:
                return params
        grad_delta = new_gradient - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta, step @ grad_delta))
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ result / curvature)
        result -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    result *= curvature / (grad_delta @ grad_delta)
    for step, grad_delta, curvature in history:
        result += (alphas.pop() - grad_delta @ result / curvature) * step
    return result
