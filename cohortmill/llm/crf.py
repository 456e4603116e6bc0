"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

A tag sequence's score is the sum of the ``emission`` scores of tokens tagged 1, plus a
``transition`` score for each adjacent pair tagged 1. Any binary transition matrix reduces to this.
"""

import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_LOG_ODDS = 60.0
_LBFGS_HISTORY_SIZE = 10


class Marginals(NamedTuple):
    """Per-token P(tag = 1), P(tag = 1 and previous tag = 1), and contribution to log Z."""

    single: np.ndarray
    with_previous: np.ndarray
    log_partition: np.ndarray


def forward_backward(
    emission: np.ndarray, is_first: np.ndarray, transition: float
) -> Marginals:
    """Compute exact marginals for concatenated sequences, with ``is_first`` marking each start."""
    odds = np.exp(np.clip(emission, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    edge_potentials = np.where(
        is_first, 1.0, math.exp(np.clip(transition, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    )
    forward = _filtered_odds(odds, edge_potentials)
    backward = _filtered_odds(odds[::-1], np.roll(edge_potentials, -1)[::-1])[::-1]
    posterior_odds = forward * backward / odds
    unary = posterior_odds / (1 + posterior_odds)
    previous_odds = edge_potentials * np.roll(forward, 1)
    pairwise = np.where(is_first, 0.0, unary * previous_odds / (1 + previous_odds))
    return Marginals(unary, pairwise, np.log1p(forward))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_iterations: int,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimize a convex function with L-BFGS; ``objective`` returns its value and gradient.

    Stops early once the relative improvement is at most ``tolerance``.
    """
    point, (value, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_newton_estimate(gradient, history)
        while True:
            new_value, new_gradient = objective(point + step)
            if (
                new_value <= value + 1e-4 * _dot(gradient, step)
                or not np.abs(step).max() > 1e-12
            ):
                break
            step /= 2
        gradient_delta = new_gradient - gradient
        if (curvature := _dot(step, gradient_delta)) > 0:
            history.append((step, gradient_delta, curvature))
        converged = value - new_value <= tolerance * abs(new_value)
        point = point + step
        value = new_value
        gradient = new_gradient
        if converged:
            break
    return point


def _newton_estimate(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Approximate the inverse Hessian times the gradient with the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.abs(gradient).max(), 1.0)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= curvature / _dot(gradient_delta, gradient_delta)
    for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(gradient_delta, direction) / curvature) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.einsum("i,i", a, b))


def _filtered_odds(odds: np.ndarray, edge_potentials: np.ndarray) -> np.ndarray:
    """Evaluate ``f = odds * (1 + edge_potential * f_prev) / (1 + f_prev)`` for all tokens.

    Uses a blocked scan, vectorized across blocks. The first pass computes each block's mapping from
    incoming to outgoing odds, which determines its input. The second pass fills in every token.
    """
    n_tokens = len(odds)
    block_size = math.isqrt(n_tokens // 16) + 1
    n_blocks = -(-n_tokens // block_size)
    odds, edge_potentials = (
        np.pad(values, (0, n_blocks * block_size - n_tokens), constant_values=1)
        .reshape(n_blocks, block_size)
        .T.copy()
        for values in (odds, edge_potentials)
    )
    ones = np.ones(n_blocks)
    zeros = np.zeros(n_blocks)
    untagged = np.stack([ones, zeros])
    tagged = np.stack([zeros, ones])
    for token_odds, edge_potential in zip(odds, edge_potentials):
        untagged, tagged = untagged + tagged, token_odds * (
            untagged + edge_potential * tagged
        )
        scale = 1 / untagged[0]
        untagged *= scale
        tagged *= scale

    incoming_odds = [0.0]
    for a, b, c, d in zip(*tagged.tolist(), *untagged.tolist()):
        incoming_odds.append((a + b * incoming_odds[-1]) / (c + d * incoming_odds[-1]))
    filtered = np.array(incoming_odds[:-1])
    for token_odds, edge_potential in zip(odds, edge_potentials):
        token_odds *= (1 + edge_potential * filtered) / (1 + filtered)
        filtered = token_odds
    return odds.T.ravel()[:n_tokens]
