"""A byte-level bidirectional GRU (Cho et al., 2014), trained with backpropagation through time.

Texts are split into fixed-length segments and processed in batches. Array axes, where present, are ordered as time,
direction, gate, segment and hidden unit. The gates are update, reset and candidate.

A text of any length is processed as a single sequence in each direction: each segment starts from the final hidden
state of the one before it. Training truncates gradients at segment boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from quotelake.llm.words import concat_ranges

SEGMENT_LENGTH = 64
PAD = 256
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 64
# Hidden states are considered equal if every unit is within this tolerance.
STATE_TOLERANCE = 1e-5
# Forces the update gate to zero for any hidden state, so padding leaves the state unchanged and gets no gradient.
_CLOSED_GATE_LOGIT = -1e4


def split_into_segments(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``SEGMENT_LENGTH``-byte segments, with each text's last one padded, and each segment's text index."""
    sizes = np.diff(bounds)
    segment_counts = -(-sizes // SEGMENT_LENGTH)
    symbols = np.full(segment_counts.sum() * SEGMENT_LENGTH, PAD, np.int16)
    symbols[
        concat_ranges(
            (np.cumsum(segment_counts) - segment_counts) * SEGMENT_LENGTH, sizes
        )
    ] = data
    return symbols.reshape(-1, SEGMENT_LENGTH), np.repeat(
        np.arange(len(sizes)), segment_counts
    )


def _bidirectional_indices(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Return input weight row indices for the ``forward`` segments and the time-reversed ``backward`` segments."""
    return np.stack([forward.T, backward.T[::-1]], axis=1)[:, :, None] + np.arange(
        6
    ).reshape(2, 3, 1) * (PAD + 1)


def _as_records(states: np.ndarray) -> np.ndarray:
    """View each state vector as a single element, which is much faster to copy than its individual units."""
    return states.view(f"V{states.itemsize * states.shape[-1]}")[..., 0]


class ByteNetwork:
    """Bidirectional GRU that predicts class probabilities for each byte from its left and right context."""

    def __init__(
        self,
        num_classes: int,
        hidden: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ):
        self.weights = {
            "input": rng.normal(0, 0.3, (2, 3, PAD + 1, hidden)).astype(dtype),
            "recurrent": rng.normal(0, hidden**-0.5, (2, 3, hidden, hidden)).astype(
                dtype
            ),
            "output": rng.normal(0, hidden**-0.5, (2, num_classes, hidden)).astype(
                dtype
            ),
            "bias": np.zeros((num_classes, 1), dtype),
        }
        self.weights["input"][:, 0, PAD] = _CLOSED_GATE_LOGIT

    def _blank_states(self, num_segments: int) -> np.ndarray:
        input_weights = self.weights["input"]
        return np.zeros((2, num_segments, input_weights.shape[-1]), input_weights.dtype)

    def _run(
        self, inputs: np.ndarray, state: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return the hidden states after each time step, given ``inputs`` from ``_bidirectional_indices``."""
        input_weights = self.weights["input"].reshape(-1, state.shape[-1])
        recurrent_weights = self.weights["recurrent"]
        states = np.empty((len(inputs), *state.shape), input_weights.dtype)
        for step, input_indices in enumerate(inputs):
            gates = input_weights.take(input_indices, axis=0)
            hidden_proj = state[:, None] @ recurrent_weights
            sigmoid_gates = gates[:, :2]
            candidate = gates[:, 2]
            sigmoid_gates += hidden_proj[:, :2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += sigmoid_gates[:, 1] * hidden_proj[:, 2]
            np.tanh(candidate, out=candidate)
            if tape is not None:
                tape.append((state, gates, hidden_proj[:, 2]))
            delta = candidate - state
            delta *= sigmoid_gates[:, 0]
            state = np.add(state, delta, out=states[step])
        return states

    def _entry_states(
        self, segments: np.ndarray, text_indices: np.ndarray, state_cache: np.ndarray
    ) -> np.ndarray:
        """Compute each segment's initial hidden state in both directions, given all of its text up to that point.

        Chunks of consecutive segments are processed in parallel from a zero state. Segments whose initial state
        differs from their predecessor's final state are then recomputed until convergence. This is usually fast, as
        the influence of old context decays. Otherwise, the chunk size doubles until one chunk covers all segments.
        ``state_cache`` is filled in place with all hidden states of the leading segments.
        """
        count = len(segments)
        has_next = np.stack(
            [
                np.append(np.diff(order) == 0, False)
                for order in (text_indices, text_indices[::-1])
            ]
        )[..., None]
        initial_states = self._blank_states(count + 1)
        stale = np.arange(count + 1) < count
        chunk_size = -(-count // _INFERENCE_BATCH_SIZE)
        while stale.any():
            for offset in range(min(chunk_size, count)):
                pending = (
                    np.flatnonzero(stale[offset::chunk_size]) * chunk_size + offset
                )
                if len(pending):
                    states = self._run(
                        _bidirectional_indices(
                            segments[pending], segments[count - 1 - pending]
                        ),
                        initial_states[:, pending],
                    )
                    for direction, indices in enumerate([pending, count - 1 - pending]):
                        in_cache = indices < state_cache.shape[1]
                        _as_records(state_cache)[direction, indices[in_cache]] = (
                            _as_records(states)[:, direction].T[in_cache]
                        )
                    final_states = states[-1] * has_next[:, pending]
                    changed = (
                        np.abs(final_states - initial_states[:, pending + 1]).max(
                            axis=(0, 2)
                        )
                        > STATE_TOLERANCE
                    )
                    stale[pending] = False
                    stale[pending[changed] + 1] = True
                    initial_states[:, pending[changed] + 1] = final_states[:, changed]
            chunk_size *= 2
        return np.stack([initial_states[0, :count], initial_states[1, :count][::-1]])

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        scores = self.weights["output"] @ states.swapaxes(2, 3)
        scores = scores[:, 0] + scores[::-1, 1] + self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def label(
        self, segments: np.ndarray, text_indices: np.ndarray, cache_size: int = 20_480
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice and its probabilities, shaped (position, class, segment) and zero for padding.

        Hidden states are cached for the first ``cache_size`` segments and recomputed for the rest.
        """
        zero_states = self._blank_states(min(len(segments), cache_size))
        state_cache = np.empty(
            (*zero_states.shape[:2], SEGMENT_LENGTH, zero_states.shape[2]),
            zero_states.dtype,
        )
        initial_states = self._entry_states(segments, text_indices, state_cache)
        for start in range(0, len(segments), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(
                start, min(start + _INFERENCE_BATCH_SIZE, len(segments))
            )
            batch = segments[batch_slice]
            cached_states = state_cache[:, batch_slice].transpose(2, 0, 1, 3)
            states = (
                cached_states
                if batch_slice.stop <= cache_size
                else self._run(
                    _bidirectional_indices(batch, batch), initial_states[:, batch_slice]
                )
            )
            yield batch_slice, self._probabilities(states) * (batch.T != PAD)[:, None]

    def gradients(
        self, segments: np.ndarray, labels: np.ndarray, initial_states: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray], np.ndarray]:
        """Return the mean per-byte cross-entropy loss, its gradient for each weight, and the final hidden states."""
        tape = []
        input_indices = _bidirectional_indices(segments, segments)
        states = self._run(input_indices, initial_states, tape)
        grad_logits = self._probabilities(states)
        target_index = (slice(None), labels, np.arange(len(segments)))
        loss_weights = ((segments.T != PAD) / (segments != PAD).sum()).astype(
            states.dtype
        )
        loss = -float((np.log(grad_logits[target_index] + 1e-12) * loss_weights).sum())
        grad_logits[target_index] -= 1
        grad_logits *= loss_weights[:, None]
        grad_by_direction = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_output = grad_by_direction.swapaxes(2, 3) @ self.weights["output"]

        recurrent_transposed = np.ascontiguousarray(
            self.weights["recurrent"].swapaxes(2, 3)
        )
        grad_inputs = np.empty((len(tape), *tape[0][1].shape), states.dtype)
        grad_recurrent = np.zeros_like(recurrent_transposed)
        grad_from_next = 0
        for step in reversed(range(len(tape))):
            prev_state, gates, hidden_proj = tape[step]
            update = gates[:, 0]
            reset = gates[:, 1]
            candidate = gates[:, 2]
            grad_state = grad_from_output[step] + grad_from_next
            grad_gates = grad_inputs[step]
            grad_gates[:, 2] = grad_state * update * (1 - candidate**2)
            grad_gates[:, 1] = grad_gates[:, 2] * hidden_proj * 2 * reset * (1 - reset)
            grad_gates[:, 0] = (
                grad_state * (candidate - prev_state) * 2 * update * (1 - update)
            )
            grad_hidden_proj = grad_gates.copy()
            grad_hidden_proj[:, 2] *= reset
            grad_recurrent += prev_state.swapaxes(1, 2)[:, None] @ grad_hidden_proj
            grad_from_next = grad_state * (1 - update) + (
                grad_hidden_proj @ recurrent_transposed
            ).sum(axis=1)

        input_weights = self.weights["input"]
        flat_indices = input_indices[..., None] * input_weights.shape[-1] + np.arange(
            input_weights.shape[-1]
        )
        gradients = {
            "input": np.bincount(
                flat_indices.ravel(), grad_inputs.ravel(), input_weights.size
            ).reshape(input_weights.shape),
            "recurrent": grad_recurrent,
            "output": (grad_by_direction @ states).sum(axis=0),
            "bias": grad_logits.sum(axis=(0, 2))[:, None],
        }
        return loss, gradients, states[-1]

    def fit(
        self,
        segments: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train with Adam, using class-balanced sampling and a learning rate that decays linearly to zero.

        About half the segments start from an unrelated segment's final state, so the network learns to handle
        class transitions.
        """
        final_states = self._blank_states(_TRAINING_BATCH_SIZE)
        cumulative_weights = np.cumsum(1 / np.bincount(labels)[labels])
        first_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        for step in range(1, steps + 1):
            batch = np.searchsorted(
                cumulative_weights,
                rng.uniform(0, cumulative_weights[-1], _TRAINING_BATCH_SIZE),
            )
            learning_rate = (
                0.04
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            initial_states = final_states * (rng.random((len(batch), 1)) < 0.5)
            _, gradients, final_states = self.gradients(
                segments[batch], labels[batch], initial_states
            )
            for name, gradient in gradients.items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    learning_rate
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
