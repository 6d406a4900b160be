"""A character-level BiLSTM-CRF tagger (Lample et al., 2016), small enough to run over an entire corpus.

Gates use hard sigmoid and cells use hard tanh, which are much cheaper than the smooth activations. Arrays have
the batch on the last axis and the two LSTM directions on the first. Tag 0 is the outside (O) tag.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import Ragged, find_true_runs

VOCAB_SIZE = 256
EMBEDDING_DIM = 7
HIDDEN_DIM = 12
PADDING = ord("\n")
# Only a window's core is scored. The margins on either side overlap adjacent windows to provide context.
CORE_LENGTH = 200
CONTEXT_MARGIN = 20
WINDOW_BATCH_SIZE = 1400
# Transitions are clipped to this bound so that emission scores alone determine the path through ordinary text.
MAX_TRANSITION = 1.0


class Tagger(NamedTuple):
    """Model weights. The same structure is also used for their gradients."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


class _LSTMStep(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed: np.ndarray
    hidden: np.ndarray


def encode_symbols(texts: pa.Array) -> Ragged:
    """Encode each character as its leading UTF-8 byte, which preserves ASCII and otherwise indicates the script."""
    data = Ragged.of_bytes(texts)
    is_lead_byte = (data.values & 0xC0) != 0x80
    return Ragged.of_lengths(
        data.values[is_lead_byte], data.holding(is_lead_byte).sums()
    )


def train(
    symbols: np.ndarray,
    tags: np.ndarray,
    n_tags: int,
    steps: int,
    seed: int,
    batch_size: int = 48,
) -> Tagger:
    """Maximise the likelihood of tagged windows, one per row, using Adam with learning rate decay."""
    rng = np.random.default_rng(seed)
    tagger = initialize_tagger(n_tags, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step in range(1, steps + 1):
        rows = rng.integers(len(symbols), size=batch_size)
        _, grads = loss_and_gradients(tagger, symbols[rows].T, tags[rows].T)
        grad_norm = np.sqrt(sum(np.vdot(grad, grad) for grad in grads))
        learning_rate = 0.03 * min(1, 2 * (1 - step / steps) + 0.02)
        for weights, grad, first_moment, second_moment in zip(
            tagger, grads, first_moments, second_moments
        ):
            clipped_grad = grad / max(1.0, grad_norm / 0.25)
            first_moment += 0.1 * (clipped_grad - first_moment)
            second_moment += 0.01 * (clipped_grad**2 - second_moment)
            weights -= (
                learning_rate
                * (first_moment / (1 - 0.9**step))
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
        tagger.transitions.clip(-MAX_TRANSITION, MAX_TRANSITION, out=tagger.transitions)
    return tagger


def initialize_tagger(n_tags: int, rng: np.random.Generator) -> Tagger:
    recurrent = rng.normal(0, 0.2, (2, 4, HIDDEN_DIM, EMBEDDING_DIM + HIDDEN_DIM + 1))
    recurrent[:, :3] /= 4
    # Biases for the input, forget and output gates and the candidate cell state.
    recurrent[..., -1] = np.array([0.5, 0.75, 0.5, 0.0])[:, None]
    weights = (
        rng.normal(0, 0.3, (EMBEDDING_DIM, VOCAB_SIZE)),
        recurrent.reshape(2, 4 * HIDDEN_DIM, -1),
        rng.normal(0, 0.3, (n_tags, 2, HIDDEN_DIM)).swapaxes(0, 1),
        np.zeros((n_tags, 1)),
        np.zeros((n_tags, n_tags)),
    )
    return Tagger(*(np.ascontiguousarray(array, np.float32) for array in weights))


def loss_and_gradients(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Return the per-character negative log-likelihood and its gradients for windows of shape (time, batch)."""
    steps = list(_run_bilstm(tagger, symbols))
    hidden = np.stack([step.hidden for step in steps])
    loss, grad_scores, grad_transitions = _crf_loss(
        _emissions(tagger, tagger.output @ hidden), tagger.transitions, tags
    )

    grad_direction_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1)
    grad_hidden = tagger.output.mT @ grad_direction_scores
    grad_gates = np.empty((len(steps), *steps[0].gates.shape), hidden.dtype)
    grad_inputs = np.empty((len(steps), *steps[0].inputs.shape), hidden.dtype)
    grad_hidden_next, grad_cell = 0.0, 0.0
    for t, step in reversed(list(enumerate(steps))):
        input_gate, forget_gate, output_gate, candidate = _split_gates(step.gates)
        grad_hidden_total = grad_hidden[t] + grad_hidden_next
        grad_cell = grad_cell + grad_hidden_total * output_gate * (
            np.abs(step.squashed) < 1
        )
        grad_activations = [
            grad_cell * candidate,
            grad_cell * step.cell_before,
            grad_hidden_total * step.squashed,
            grad_cell * input_gate,
        ]
        unsaturated = (np.abs(step.gates) < 1) & (step.gates != 0)
        np.multiply(
            np.concatenate(grad_activations, axis=1), unsaturated, out=grad_gates[t]
        )
        np.matmul(tagger.recurrent.mT, grad_gates[t], out=grad_inputs[t])
        grad_hidden_next = grad_inputs[t, :, EMBEDDING_DIM:-1]
        grad_cell = grad_cell * forget_gate

    grad_embedded = (
        grad_inputs[:, 0, :EMBEDDING_DIM] + grad_inputs[::-1, 1, :EMBEDDING_DIM]
    ).swapaxes(0, 1)
    return loss, Tagger(
        embedding=np.stack(
            [
                np.bincount(symbols.ravel(), row.ravel(), VOCAB_SIZE)
                for row in grad_embedded
            ]
        ),
        recurrent=(grad_gates @ np.stack([step.inputs for step in steps]).mT).sum(
            axis=0
        ),
        output=(grad_direction_scores @ hidden.mT).sum(axis=0),
        bias=grad_scores.sum(axis=(0, 2))[:, None],
        transitions=grad_transitions,
    )


def tagged_spans(
    tagger: Tagger, texts: pa.Array
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(row, tag, start, end)`` for the spans on each text's Viterbi path.

    The network processes every character in overlapping windows. Each character is scored by the window whose
    core contains it. A single path is decoded across all of a text's windows, so spans may cross window boundaries.
    """
    symbols = encode_symbols(texts)
    # At least one padding position follows each text, which keeps the paths of adjacent texts independent.
    windows = Ragged.of_ranges(
        np.zeros(len(symbols), np.int64), symbols.lengths // CORE_LENGTH + 1
    )
    offsets = CORE_LENGTH * windows.starts + CONTEXT_MARGIN * np.arange(len(symbols))
    padded = np.full(
        CORE_LENGTH * len(windows.values) + CONTEXT_MARGIN * (len(symbols) + 1),
        PADDING,
        np.uint8,
    )
    in_text = np.zeros(CORE_LENGTH * len(windows.values), bool)
    for row, (offset, text_start, length) in enumerate(
        zip(offsets, CORE_LENGTH * windows.starts, symbols.lengths)
    ):
        padded[offset + CONTEXT_MARGIN :][:length], in_text[text_start:][:length] = (
            symbols[row],
            True,
        )
    window_symbols = sliding_window_view(padded, CORE_LENGTH + 2 * CONTEXT_MARGIN)[
        offsets[windows.owners()] + CORE_LENGTH * windows.values
    ]

    scores = np.empty((len(tagger.bias), len(window_symbols), CORE_LENGTH), np.float32)
    for start in range(0, len(window_symbols), WINDOW_BATCH_SIZE):
        batch = slice(start, start + WINDOW_BATCH_SIZE)
        scores[:, batch] = _core_scores(tagger, window_symbols[batch].T.copy())
    path = viterbi_decode(scores.reshape(len(scores), -1), tagger.transitions, in_text)
    for tag in range(1, len(scores)):
        starts, ends = find_true_runs(path == tag)
        rows = windows.row_at(starts // CORE_LENGTH)
        text_start = CORE_LENGTH * windows.starts[rows]
        for row, start, end in np.column_stack(
            [rows, starts - text_start, ends - text_start]
        ).tolist():
            yield row, tag, start, end


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the Viterbi path for scores of shape (tag, position), forcing the O tag where ``mask`` is false.

    A position is tagged O if O outscores every other tag by more than any possible gain from transitions. So is
    any run between such positions in which no other tag ever leads. This pruning is exact and resolves nearly
    all of a text. The remaining runs are decoded as one batch.
    """
    margin = scores[1:].max(axis=0) - scores[0]
    max_gain = (transitions - transitions[:, :1]).max() + (
        transitions - transitions[:1]
    ).max()
    starts, ends = find_true_runs(mask & (margin + max_gain >= 0))
    candidate_positions = np.flatnonzero(
        margin + 2 * (transitions.max() - transitions[0, 0]) > 0
    )
    needs_decoding = np.searchsorted(candidate_positions, starts) < np.searchsorted(
        candidate_positions, ends
    )
    starts = starts[needs_decoding]
    ends = ends[needs_decoding]
    longest_first = np.argsort(starts - ends)
    starts, lengths = starts[longest_first], (ends - starts)[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    best_scores = np.full((len(transitions), len(starts)), -np.inf)
    best_scores[0] = 0
    backpointers = []
    for t, count in enumerate(active_counts):
        next_scores = best_scores[:, None, :count] + transitions[:, :, None]
        backpointers.append(next_scores.argmax(axis=0).astype(np.int8))
        best_scores[:, :count] = next_scores.max(axis=0) + scores[:, starts[:count] + t]
    path = np.zeros(len(mask), np.int8)
    tags = (best_scores + transitions[:, :1]).argmax(axis=0)
    for t, count in reversed(list(enumerate(active_counts))):
        path[starts[:count] + t] = tags[:count]
        tags[:count] = backpointers[t][tags[:count], np.arange(count)]
    return path


def _run_bilstm(tagger: Tagger, symbols: np.ndarray) -> Iterator[_LSTMStep]:
    """Yield each LSTM step for input of shape (time, batch). Direction 0 runs forward and direction 1 backward."""

    def allocate_buffer(n_rows: int) -> np.ndarray:
        # Rows are outermost in memory so that each gate is contiguous across both directions.
        return np.empty((n_rows, 2, symbols.shape[1]), tagger.recurrent.dtype).swapaxes(
            0, 1
        )

    hidden = cell = np.zeros_like(allocate_buffer(HIDDEN_DIM))
    for step_symbols in np.stack([symbols, symbols[::-1]], axis=1):
        inputs = allocate_buffer(EMBEDDING_DIM + HIDDEN_DIM + 1)
        gates = allocate_buffer(4 * HIDDEN_DIM)
        tagger.embedding.take(
            step_symbols,
            axis=1,
            out=inputs[:, :EMBEDDING_DIM].swapaxes(0, 1),
            mode="wrap",
        )
        inputs[:, EMBEDDING_DIM:-1], inputs[:, -1] = hidden, 1
        np.matmul(tagger.recurrent, inputs, out=gates)
        gates[:, : 3 * HIDDEN_DIM].clip(0, 1, out=gates[:, : 3 * HIDDEN_DIM])
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        prev_cell, cell = cell, forget_gate * cell
        cell += input_gate * candidate.clip(-1, 1, out=candidate)
        cell_activation = cell.clip(-1, 1)
        hidden = output_gate * cell_activation
        yield _LSTMStep(inputs, gates, prev_cell, cell_activation, hidden)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[:, start : start + HIDDEN_DIM]
        for start in range(0, 4 * HIDDEN_DIM, HIDDEN_DIM)
    ]


def _emissions(tagger: Tagger, direction_scores: np.ndarray) -> np.ndarray:
    """Align and sum the forward and backward scores into emission scores of shape (time, tag, batch)."""
    return direction_scores[:, 0] + direction_scores[::-1, 1] + tagger.bias


def _core_scores(tagger: Tagger, symbols: np.ndarray) -> np.ndarray:
    """Return emission scores of shape (tag, window, core position). Neither direction needs to run past the core."""
    steps = zip(range(CONTEXT_MARGIN + CORE_LENGTH), _run_bilstm(tagger, symbols))
    direction_scores = np.stack(
        [tagger.output @ step.hidden for t, step in steps if t >= CONTEXT_MARGIN]
    )
    return _emissions(tagger, direction_scores).transpose(1, 2, 0)


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its emission and transition gradients with the scaled forward-backward algorithm."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(scores)
    backward = np.ones_like(scores)
    scales = np.empty_like(scores[:, :1])
    for t in range(len(scores)):
        unscaled = exp_scores[t] * (exp_transitions.T @ forward[t - 1] if t else 1)
        scales[t] = unscaled.sum(axis=0)
        forward[t] = unscaled / scales[t]
    exp_scores /= scales
    for t in range(len(scores) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])

    gold = (tags[:, None, :] == np.arange(len(exp_transitions))[:, None]).astype(
        scores.dtype
    )
    gold_transitions = (gold[:-1] @ gold[1:].mT).sum(axis=0)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - np.vdot(gold, scores)
        - np.vdot(gold_transitions, transitions)
    )
    return (
        loss / tags.size,
        (forward * backward - gold) / tags.size,
        (expected_transitions - gold_transitions) / tags.size,
    )
