"""A character-level bidirectional LSTM with CRF transitions (Lample et al., 2016), in NumPy.

Arrays are batched and time-major, with the batch dimension last. Tag 0 means "outside any span".
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from bounceback.llm.arrays import changes, expand_counts, runs

# Each ASCII character has its own symbol, except digits, which share one. Non-ASCII characters map to the last symbol.
_SYMBOLS = np.arange(129, dtype=np.uint8)
_SYMBOLS[ord("0") : ord("9") + 1] = ord("0")

WINDOW = 384
# Characters of context that a window takes from its neighbour on each side.
MARGIN = 24
_WINDOWS_PER_BATCH = 1_024


def encode_symbols(codes: np.ndarray) -> np.ndarray:
    """Map each code point to its input symbol id."""
    return _SYMBOLS.take(codes, mode="clip")


class Weights(NamedTuple):
    """BiLSTM-CRF model parameters.

    `cells` maps [embedding, hidden state, 1] to the input, forget and output gates and the candidate state.
    `cells` and `readout` have one matrix per direction. `transitions[a, b]` scores tag b after tag a.
    """

    embedding: np.ndarray
    cells: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def initial(
        cls, n_tags: int, embedding: int, hidden: int, rng: np.random.Generator
    ) -> "Weights":
        cells = rng.normal(
            0, (embedding + hidden) ** -0.5, (2, 4 * hidden, embedding + hidden + 1)
        )
        cells[:, hidden : 2 * hidden, -1] = 1.0
        readout = rng.normal(0, hidden**-0.5, (2, n_tags, hidden))
        bias = 2.0 * np.eye(n_tags, 1)
        # Penalise transitions between span types up front: they are rare, and a short run would be slow to learn that.
        transitions = np.eye(n_tags)
        transitions[1:, 1:] -= 20 * (1 - np.eye(n_tags - 1))
        params = (
            rng.normal(0, 1, (embedding, len(_SYMBOLS))),
            cells,
            readout,
            bias,
            transitions,
        )
        return cls(*(param.astype(np.float32) for param in params))


class _StepCache(NamedTuple):
    """Activations of one time step in both directions, cached for the backward pass."""

    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed: np.ndarray


def emissions(
    weights: Weights, symbols: np.ndarray, cache: list[_StepCache] | None = None
) -> np.ndarray:
    """Compute emission scores, shaped (time, tag, batch). Both directions run in the same loop."""
    seq_len, batch_size = symbols.shape
    embed_dim = len(weights.embedding)
    hidden_dim = weights.readout.shape[2]
    dtype = weights.cells.dtype
    # sigmoid(x) = (tanh(x / 2) + 1) / 2, so a single tanh call activates all four gates.
    cells = (
        weights.cells
        * np.repeat([0.5, 1.0], [3 * hidden_dim, hidden_dim]).astype(dtype)[:, None]
    )
    inputs = np.zeros((2, embed_dim + hidden_dim + 1, batch_size), dtype)
    gates = np.empty((2, 4 * hidden_dim, batch_size), dtype)
    inputs[:, -1] = 1
    hidden_state = inputs[:, embed_dim:-1]
    sigmoids = gates[:, : 3 * hidden_dim]
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    cell = np.zeros_like(hidden_state)
    scores = np.empty((2, seq_len, len(weights.bias), batch_size), dtype)
    for t in range(seq_len):
        for direction, position in enumerate((t, seq_len - 1 - t)):
            weights.embedding.take(
                symbols[position],
                axis=1,
                out=inputs[direction, :embed_dim],
                mode="clip",
            )
        np.tanh(np.matmul(cells, inputs, out=gates), out=gates)
        sigmoids *= 0.5
        sigmoids += 0.5
        prev_cell, cell = cell, forget_gate * cell
        cell += input_gate * candidate
        cell_tanh = np.tanh(cell)
        if cache is not None:
            cache.append(_StepCache(inputs.copy(), gates.copy(), prev_cell, cell_tanh))
        np.matmul(
            weights.readout,
            np.multiply(output_gate, cell_tanh, out=hidden_state),
            out=scores[:, t],
        )
    return scores[0] + scores[1, ::-1] + weights.bias


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the highest-scoring tag path for each sequence, shaped (time, batch)."""
    path_scores = scores.copy()
    for t in range(1, len(path_scores)):
        path_scores[t] += np.maximum.reduce(
            path_scores[t - 1, :, None] + transitions[:, :, None]
        )
    tags = np.empty((len(path_scores), path_scores.shape[2]), np.int8)
    tags[-1] = path_scores[-1].argmax(axis=0)
    for t in range(len(path_scores) - 2, -1, -1):
        tags[t] = (path_scores[t] + transitions.take(tags[t + 1], axis=1)).argmax(
            axis=0
        )
    return tags


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood and its gradients w.r.t. scores and transitions, using forward-backward."""
    scores = scores - scores.max(axis=1, keepdims=True).astype(np.float64)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty(tags.shape)
    for t in range(len(exp_scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_scores /= scales[:, None]
    for t in range(len(exp_scores) - 2, -1, -1):
        backward[t] = exp_transitions @ (exp_scores[t + 1] * backward[t + 1])
    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    expected_counts = exp_transitions * np.tensordot(
        forward[:-1], (exp_scores * backward)[1:], ((0, 2), (0, 2))
    )
    observed_counts = np.tensordot(one_hot[:-1], one_hot[1:], ((0, 2), (0, 2)))
    loss = (
        np.log(scales).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    return float(loss), forward * backward - one_hot, expected_counts - observed_counts


def loss_and_gradient(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the negative log-likelihood of the tags and its gradient, using backpropagation through time."""
    cache: list[_StepCache] = []
    loss, d_scores, d_transitions = _crf_loss(
        emissions(weights, symbols, cache), weights.transitions, tags
    )
    inputs, gates, prev_cell, cell_tanh = map(np.stack, zip(*cache, strict=True))
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    embed_dim = len(weights.embedding)

    d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1).astype(gates.dtype)
    d_hidden = weights.readout.mT @ d_outputs
    # Local gate derivatives. The loop scales them by the cell gradient (the hidden state gradient for the output gate).
    d_gates = gates * (1 - gates)
    d_input_gate, d_forget_gate, d_output_gate, d_candidate = np.split(
        d_gates, 4, axis=2
    )
    d_input_gate *= candidate
    d_forget_gate *= prev_cell
    d_output_gate *= cell_tanh
    d_candidate[:] = input_gate * (1 - candidate**2)
    dh_dc = output_gate * (1 - cell_tanh**2)
    recurrent_weights = weights.cells[:, :, embed_dim:-1].mT.copy()
    d_cell = np.zeros_like(cell_tanh[0])
    for t in range(len(gates) - 1, -1, -1):
        d_cell += d_hidden[t] * dh_dc[t]
        for d_gate in (d_input_gate, d_forget_gate, d_candidate):
            d_gate[t] *= d_cell
        d_output_gate[t] *= d_hidden[t]
        d_cell *= forget_gate[t]
        if t:
            d_hidden[t - 1] += recurrent_weights @ d_gates[t]

    d_inputs = weights.cells[:, :, :embed_dim].mT @ d_gates
    d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).transpose(1, 0, 2)
    return loss, Weights(
        embedding=np.stack(
            [
                np.bincount(symbols.ravel(), row.ravel(), len(_SYMBOLS))
                for row in d_embedded
            ]
        ),
        cells=(d_gates @ inputs.mT).sum(axis=0),
        readout=(d_outputs @ (output_gate * cell_tanh).mT).sum(axis=0),
        bias=d_scores.sum(axis=(0, 2))[:, None],
        transitions=d_transitions,
    )


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters."""

    embedding: int = 8
    hidden: int = 12
    steps: int = 500
    batch: int = 32
    rate: float = 0.04


def train(
    symbols: np.ndarray,
    tags: np.ndarray,
    sample_probs: np.ndarray,
    n_tags: int,
    settings: TrainingConfig = TrainingConfig(),
) -> Weights:
    """Train the model with Adam on tagged windows, shaped (time, window), sampled according to `sample_probs`."""
    rng = np.random.default_rng(0)
    weights = Weights.initial(n_tags, settings.embedding, settings.hidden, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, settings.steps + 1):
        batch_indices = rng.choice(len(sample_probs), settings.batch, p=sample_probs)
        _, grads = loss_and_gradient(
            weights, symbols[:, batch_indices], tags[:, batch_indices]
        )
        clip_scale = 1 / max(
            settings.batch, np.sqrt(sum((grad**2).sum() for grad in grads))
        )
        step_size = (
            settings.rate
            * min(1, 2 - 2 * step / settings.steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.01 * ((clip_scale * grad) ** 2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return weights


def tag_texts(
    weights: Weights, symbols: np.ndarray, offsets: np.ndarray, window: int = WINDOW
) -> np.ndarray:
    """Tag every symbol in a batch of texts. Each text ends in a newline, which is also the padding symbol.

    Windows are decoded independently, and each contributes the tags of its centre. Where adjacent windows disagree
    near their boundary, the whole run is decoded again as one sequence from the concatenated centre scores.
    """
    stride = window - 2 * MARGIN
    text_indices, window_indices = expand_counts(-(-np.diff(offsets) // stride))
    # Pad each text to a multiple of the stride, so that a window is a contiguous slice plus its margins.
    symbol_positions = np.flatnonzero(
        np.arange(stride)
        < (np.diff(offsets)[text_indices] - window_indices * stride)[:, None]
    )
    windows = np.full((len(text_indices), window), ord("\n"), np.uint8)
    centres = np.full(len(text_indices) * stride, ord("\n"), np.uint8)
    centres[symbol_positions] = symbols
    windows[:, MARGIN:-MARGIN] = centres = centres.reshape(-1, stride)
    non_first = np.flatnonzero(~changes(text_indices))
    windows[non_first, :MARGIN], windows[non_first - 1, -MARGIN:] = (
        centres[non_first - 1, -MARGIN:],
        centres[non_first, :MARGIN],
    )

    batches = np.array_split(windows, -(-len(windows) // _WINDOWS_PER_BATCH))
    tags = np.concatenate(
        [
            viterbi(emissions(weights, batch.T.copy()), weights.transitions).T
            for batch in batches
        ]
    )
    boundary = slice(MARGIN // 2, MARGIN + MARGIN // 2)
    has_conflict = np.zeros(len(text_indices), bool)
    has_conflict[non_first] = (
        tags[non_first, boundary] != tags[non_first - 1, stride:][:, boundary]
    ).any(axis=1)
    for start, end in zip(*runs(has_conflict), strict=True):
        scores = emissions(weights, windows[start - 1 : end].T.copy()).astype(
            np.float64
        )
        centre_scores = (
            scores[MARGIN:-MARGIN].transpose(2, 0, 1).reshape(-1, scores.shape[1])
        )
        merged_scores = np.concatenate(
            [scores[:MARGIN, :, 0], centre_scores, scores[-MARGIN:, :, -1]]
        )
        decoded = viterbi(merged_scores[:, :, None], weights.transitions)[
            MARGIN:-MARGIN
        ]
        tags[start - 1 : end, MARGIN:-MARGIN] = decoded.reshape(-1, stride)
    return tags[:, MARGIN:-MARGIN].ravel()[symbol_positions]
