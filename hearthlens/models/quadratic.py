"""Solvers for the small quadratic programs used in each step of penalised regression and in model blending."""

import numpy as np

MAX_SWEEPS = 30

# A problem has converged once its largest gradient violation is within either tolerance.
# The relative tolerance is a fraction of the initial violation.
RELATIVE_GRADIENT_TOLERANCE = 1e-3
ABSOLUTE_GRADIENT_TOLERANCE = 1e-9


def solve(matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Call ``numpy.linalg.solve`` safely in a process that has launched a JVM.

    The fork stops OpenBLAS's threads, and its LU routine in version 0.3.30 deadlocks when restarting them.
    Running a matrix multiplication first restarts them safely.
    """
    np.ones((128, 128)) @ np.ones((128, 128))
    return np.linalg.solve(matrices, rhs)


def _coordinate_descent_sweep(
    hessian: np.ndarray, linear: np.ndarray, l1_penalty: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    """Run one sweep of coordinate descent, which determines the active set of non-zero coefficients."""
    for term in range(coefs.shape[1]):
        diagonal = hessian[:, term, term]
        partial_residual = (
            linear[:, term]
            - np.vecdot(hessian[:, term], coefs)
            + diagonal * coefs[:, term]
        )
        coefs[:, term] = (
            np.sign(partial_residual)
            * np.maximum(np.abs(partial_residual) - l1_penalty[:, term], 0)
            / diagonal
        )
    return coefs


def _active_set_step(
    hessian: np.ndarray, linear: np.ndarray, l1_penalty: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    """Step towards the exact minimum over the active set, stopping where a penalised coefficient would change sign."""
    is_active = (coefs != 0) | (l1_penalty == 0)
    active_hessian = np.where(
        is_active[:, :, None] & is_active[:, None, :], hessian, np.eye(coefs.shape[1])
    )
    target = solve(
        active_hessian, ((linear - l1_penalty * np.sign(coefs)) * is_active)[:, :, None]
    )[:, :, 0]
    changes_sign = (l1_penalty > 0) & (target * coefs < 0)
    step_sizes = np.divide(
        coefs, coefs - target, out=np.ones_like(coefs), where=changes_sign
    )
    return coefs + step_sizes.min(axis=1, keepdims=True) * (target - coefs)


def _max_kkt_violation(
    hessian: np.ndarray, linear: np.ndarray, l1_penalty: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    neg_gradient = linear - np.matvec(hessian, coefs)
    return np.where(
        coefs == 0,
        np.abs(neg_gradient) - l1_penalty,
        np.abs(neg_gradient - l1_penalty * np.sign(coefs)),
    ).max(axis=1)


def minimise_with_lasso(
    hessian: np.ndarray,
    linear: np.ndarray,
    l1_penalty: np.ndarray,
    initial_coefs: np.ndarray,
) -> np.ndarray:
    """Find the ``b`` that minimises ``b' hessian b / 2 - linear' b + l1_penalty' |b|`` for each problem in a batch."""
    if not l1_penalty.any():
        return solve(hessian, linear[:, :, None])[:, :, 0]
    solutions = initial_coefs.copy()
    pending = np.arange(len(initial_coefs))
    tolerance = np.maximum(
        RELATIVE_GRADIENT_TOLERANCE
        * _max_kkt_violation(hessian, linear, l1_penalty, initial_coefs),
        ABSOLUTE_GRADIENT_TOLERANCE,
    )
    for _ in range(MAX_SWEEPS):
        coefs = solutions[pending] = _active_set_step(
            hessian,
            linear,
            l1_penalty,
            _coordinate_descent_sweep(hessian, linear, l1_penalty, solutions[pending]),
        )
        unconverged = (
            _max_kkt_violation(hessian, linear, l1_penalty, coefs) > tolerance[pending]
        )
        if not unconverged.any():
            break
        pending = pending[unconverged]
        hessian = hessian[unconverged]
        linear = linear[unconverged]
        l1_penalty = l1_penalty[unconverged]
    return solutions


def minimise_on_simplex(gram: np.ndarray) -> np.ndarray:
    """Find the non-negative weights summing to 1 that minimise ``w' gram w``, using the method of Wolfe (1976).

    The duality gap bounds how far the objective is from its minimum, and the search stops once it is negligible.
    """
    weights = np.eye(len(gram))[np.diag(gram).argmin()]
    while True:
        gradient = gram @ weights
        previous_objective = weights @ gram @ weights
        if previous_objective - gradient.min() <= ABSOLUTE_GRADIENT_TOLERANCE:
            return weights
        is_active = (weights > 0) | (np.arange(len(weights)) == gradient.argmin())
        while True:
            target = np.zeros_like(weights)
            target[is_active] = solve(
                gram[np.ix_(is_active, is_active)]
                + 1
                + 1e-14 * np.eye(is_active.sum()),
                np.ones(is_active.sum()),
            )
            target /= target.sum()
            step_sizes = np.divide(
                weights,
                weights - target,
                out=np.full_like(weights, np.inf),
                where=target < 0,
            )
            if step_sizes.min() == np.inf:
                break
            is_active[step_sizes.argmin()] = False
            weights = (
                np.maximum(weights + step_sizes.min() * (target - weights), 0)
                * is_active
            )
        weights = target
        if weights @ gram @ weights >= previous_objective:
            return weights
