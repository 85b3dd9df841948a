"""A bidirectional GRU layer with attention pooling that outputs one logit per sequence.

Inputs have shape (step, feature, sequence). Internally, an extra axis holds the two directions, which are computed
together.
"""

from dataclasses import dataclass

import numpy as np

from rosterwire.llm.training import Weights, random_weights, softmax


def initial_weights(rng: np.random.Generator, n_inputs: int, n_hidden: int) -> Weights:
    """Initialize the weights. The first three arrays stack their rows as reset gate, update gate, candidate state."""
    return {
        "input": random_weights(rng, 2, 3 * n_hidden, n_inputs, scale=n_inputs**-0.5),
        "recurrent": random_weights(
            rng, 2, 3 * n_hidden, n_hidden, scale=0.5 * n_hidden**-0.5
        ),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": np.zeros(2 * n_hidden, np.float32),
        "output": np.zeros(2 * n_hidden, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


@dataclass(frozen=True)
class _GruStep:
    inputs: np.ndarray
    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class GruPass:
    """A forward pass over a batch of sequences. Set ``for_training`` to cache activations for :meth:`backward`."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, for_training: bool = False
    ) -> None:
        self._weights = weights
        self._steps: list[_GruStep] = []
        n_steps, _, n_sequences = inputs.shape
        n_hidden = weights["recurrent"].shape[2]
        states = np.empty((n_steps, 2, n_hidden, n_sequences), inputs.dtype)
        state = np.zeros_like(states[0])
        for t in range(n_steps):
            step = self._step(inputs[[t, -1 - t]], state)
            state = step.candidate + step.update * (state - step.candidate)
            states[t, 0], states[-1 - t, 1] = state
            if for_training:
                self._steps.append(step)

        self._states = states.reshape(n_steps, 2 * n_hidden, n_sequences)
        self.attention = softmax(weights["attention"] @ self._states, axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled_votes = (self.attention * self._votes).sum(0)
        self.logits = self._pooled_votes + weights["output_bias"]

    def _step(self, inputs: np.ndarray, prev_state: np.ndarray) -> _GruStep:
        n_hidden = prev_state.shape[1]
        input_proj = self._weights["input"] @ inputs
        input_proj += self._weights["gate_bias"]
        hidden_proj = self._weights["recurrent"] @ prev_state
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2. The weights absorb the factor of two.
        gates = np.tanh(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden])
        gates += 1
        gates *= 0.5
        reset = gates[:, :n_hidden]
        update = gates[:, n_hidden:]
        candidate_proj = hidden_proj[:, -n_hidden:]
        return _GruStep(
            inputs,
            prev_state,
            reset,
            update,
            candidate_proj,
            np.tanh(input_proj[:, -n_hidden:] + reset * candidate_proj),
        )

    def backward(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the logit gradients and return the weight and input gradients."""
        weights, n_steps = self._weights, len(self._steps)
        d_step_logits = self.attention * d_logits
        d_attn_scores = d_step_logits * (self._votes - self._pooled_votes)
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "gate_bias")
        }
        grads["attention"] = np.einsum("tfs,ts->f", self._states, d_attn_scores)
        grads["output"] = np.einsum("tfs,ts->f", self._states, d_step_logits)
        grads["output_bias"] = d_logits.sum(keepdims=True)

        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_attn_scores[:, None]
        )
        d_forward, d_backward = np.split(d_states, 2, axis=1)
        d_states = np.stack([d_forward, d_backward[::-1]], axis=1)
        d_inputs = np.empty((n_steps, *self._steps[0].inputs.shape), d_states.dtype)
        d_state = 0
        for t, step in reversed(list(enumerate(self._steps))):
            d_state = d_state + d_states[t]
            d_candidate = d_state * (1 - step.update) * (1 - step.candidate**2)
            d_update = (
                d_state
                * (step.before - step.candidate)
                * 2
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
            d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * step.reset], axis=1
            )
            grads["input"] += d_input_proj @ step.inputs.swapaxes(1, 2)
            grads["recurrent"] += d_hidden_proj @ step.before.swapaxes(1, 2)
            grads["gate_bias"] += d_input_proj.sum(2, keepdims=True)
            d_inputs[t] = weights["input"].swapaxes(1, 2) @ d_input_proj
            d_state = (
                d_state * step.update
                + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj
            )
        return grads, d_inputs[:, 0] + d_inputs[::-1, 1]
