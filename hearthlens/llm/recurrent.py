"""A NumPy implementation of a bidirectional GRU with attention pooling, and an Adam optimiser to train it.

Arrays have shape (step, feature, window), so each gate for a batch of windows is one contiguous block.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return np.tanh(values * 0.5) * 0.5 + 0.5


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Return small random initial weights. The first axis of the GRU weights is the direction (forward, backward)."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(hidden_size, 2 * hidden_size),
        "query": sample_normal(hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """One forward pass over a batch of windows. ``mask`` is true for steps that hold a word rather than padding."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ):
        num_steps, _, batch_size = inputs.shape
        hidden_size = weights["recurrent"].shape[-1]
        self._weights = weights
        self._inputs = inputs
        self._trace = []
        self._states = np.empty((num_steps, 2 * hidden_size, batch_size), inputs.dtype)
        for direction, step_order in enumerate(
            (range(num_steps), reversed(range(num_steps)))
        ):
            state = np.zeros((hidden_size, batch_size), inputs.dtype)
            for step in step_order:
                input_proj = (
                    weights["input"][direction] @ inputs[step]
                    + weights["gate_bias"][direction]
                )
                hidden_proj = weights["recurrent"][direction] @ state
                gates = sigmoid(input_proj[:-hidden_size] + hidden_proj[:-hidden_size])
                candidate = np.tanh(
                    input_proj[-hidden_size:]
                    + gates[:hidden_size] * hidden_proj[-hidden_size:]
                )
                if for_training:
                    self._trace.append(
                        (
                            direction,
                            step,
                            state,
                            gates,
                            hidden_proj[-hidden_size:],
                            candidate,
                        )
                    )
                state = candidate + gates[hidden_size:] * (state - candidate)
                self._states[
                    step, direction * hidden_size : (direction + 1) * hidden_size
                ] = state

        self._keys = np.tanh(weights["attention"] @ self._states)
        scores = np.where(mask, weights["query"] @ self._keys, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        self.attention = attention / attention.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self.logits = (self.attention * self._votes).sum(axis=0) + weights[
            "output_bias"
        ]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return the gradients with respect to the weights and the inputs, using backpropagation through time."""
        weights, states = self._weights, self._states
        hidden_size = weights["recurrent"].shape[-1]
        d_step_logits = self.attention * d_logits
        d_scores = d_step_logits * (
            self._votes - (self.logits - weights["output_bias"])
        )
        d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - self._keys**2)
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"].T @ d_keys
        )
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "gate_bias")
        } | {
            "attention": np.tensordot(d_keys, states, ([0, 2], [0, 2])),
            "query": np.einsum("sw,sfw->f", d_scores, self._keys),
            "output": np.einsum("sw,sfw->f", d_step_logits, states),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = np.zeros_like(self._inputs)
        d_carry = [0, 0]
        for direction, step, h_prev, gates, hidden_proj, candidate in reversed(
            self._trace
        ):
            reset = gates[:hidden_size]
            update = gates[hidden_size:]
            d_state = (
                d_states[step, direction * hidden_size : (direction + 1) * hidden_size]
                + d_carry[direction]
            )
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_gates = (
                np.concatenate(
                    [d_candidate * hidden_proj, d_state * (h_prev - candidate)]
                )
                * gates
                * (1 - gates)
            )
            d_input_proj = np.concatenate([d_gates, d_candidate])
            d_hidden_proj = np.concatenate([d_gates, d_candidate * reset])
            grads["input"][direction] += d_input_proj @ self._inputs[step].T
            grads["gate_bias"][direction] += d_input_proj.sum(axis=1, keepdims=True)
            grads["recurrent"][direction] += d_hidden_proj @ h_prev.T
            d_inputs[step] += weights["input"][direction].T @ d_input_proj
            d_carry[direction] = (
                d_state * update + weights["recurrent"][direction].T @ d_hidden_proj
            )
        return grads, d_inputs


class Adam:
    """The Adam optimiser (Kingma and Ba). Updates ``weights`` in place, with a separate learning rate for each."""

    def __init__(self, weights: Weights, learning_rates: dict[str, float]):
        self._weights = weights
        self._rates = learning_rates
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights) -> None:
        """Apply one optimisation step using the given gradients."""
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                self._rates[name]
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
