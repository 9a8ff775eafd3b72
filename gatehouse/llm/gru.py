"""Forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (time, window, feature). Internally the window axis is last, so each gate is a
contiguous block, and both directions are computed together along a leading axis.
"""

import numpy as np

from gatehouse.llm.labelled import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "attention": (2 * n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * n_hidden, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """Compute ``logits`` for a batch of windows and cache activations for backpropagation."""

    def __init__(self, weights: Weights, inputs: np.ndarray):
        n = weights["recurrent"].shape[-1]
        self._weights = weights
        self._n_hidden = n
        self._steps = []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        state = np.zeros((2, n, inputs.shape[1]), inputs.dtype)
        self._states = np.empty((len(inputs), 2 * n, inputs.shape[1]), inputs.dtype)
        for t, step_inputs in enumerate(self._inputs):
            x_proj = weights["input"] @ step_inputs.mT + weights["gate_bias"]
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, : 2 * n] + h_proj[:, : 2 * n])
            candidate = np.tanh(x_proj[:, 2 * n :] + gates[:, :n] * h_proj[:, 2 * n :])
            self._steps.append(
                (state, gates[:, :n], gates[:, n:], h_proj[:, 2 * n :], candidate)
            )
            state = candidate + gates[:, n:] * (state - candidate)
            self._states[t, :n], self._states[-1 - t, n:] = state

        scores = weights["attention"] @ self._states
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._values = weights["output"] @ self._states
        self._pooled = (self._attention * self._values).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the weight and input gradients."""
        weights, n = self._weights, self._n_hidden
        d_values = self._attention * d_logits
        d_scores = d_values * (self._values - self._pooled)
        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        grads["output_bias"] += d_logits.sum()
        d_states = 0
        for name, d_proj in (("output", d_values), ("attention", d_scores)):
            grads[name] += (self._states @ d_proj[:, :, None]).sum(axis=(0, 2))
            d_states = d_states + weights[name][:, None] * d_proj[:, None]

        d_inputs, d_state = np.empty_like(self._inputs), 0
        for t in reversed(range(len(self._steps))):
            prev_state, reset, update, h_proj, candidate = self._steps[t]
            d_state = d_state + np.stack([d_states[t, :n], d_states[-1 - t, n:]])
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_x_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_h_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            grads["input"] += d_x_proj @ self._inputs[t]
            grads["recurrent"] += d_h_proj @ prev_state.mT
            grads["gate_bias"] += d_x_proj.sum(axis=2, keepdims=True)
            d_inputs[t] = d_x_proj.mT @ weights["input"]
            d_state = d_state * update + weights["recurrent"].mT @ d_h_proj
        return grads, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._n_steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._n_steps += 1
        learning_rate *= (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.001 * (gradients[name] ** 2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
