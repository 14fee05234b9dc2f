"""A character-level BiLSTM-CRF tagger (Lample et al., 2016), small enough to run over a full corpus.

Tags use the BIO scheme: 0 is outside any span, and kind k uses 2k + 1 for a span's first character and 2k + 2 for the
rest. Scores are relative to tag 0. Arrays keep the batch of windows on the last axis and stack both directions, so
each recurrent step takes only a few large vectorized operations.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from centavo.llm.arrays import Ragged, index_ranges, is_run_start

EMBEDDING, HIDDEN = 7, 8
# Each window labels CORE characters and reads CONTEXT more on each side, which the adjacent windows label.
CORE, CONTEXT = 256, 32

# ASCII characters map to themselves. All others map to four extra symbols: one per class below, plus a fallback.
_CLASSES = (str.isalpha, str.isdigit, str.isspace)
_PADDING = ord("\n")
_WINDOWS_PER_BATCH = 1024
# Clipping the transitions and training tag 0 with a margin lets emission scores alone decide most characters.
_MAX_TRANSITION, _MARGIN = 1.0, np.float32(1.5)


def _character_class(point: int) -> int:
    return next(
        (index for index, predicate in enumerate(_CLASSES) if predicate(chr(point))),
        len(_CLASSES),
    )


# A symbol's embedding is the sum of its own row and its class row, so unseen characters fall back to their class.
_SYMBOL_FEATURES = np.hstack(
    [np.eye(132), np.eye(4)[[*map(_character_class, range(128)), *range(4)]]],
    dtype=np.float32,
)


def encode_symbols(texts: list[str]) -> Ragged:
    """Encode each text as one symbol id per code point."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    symbols = code_points.astype(np.uint8)
    non_ascii = np.flatnonzero(code_points > 127)
    distinct, inverse = np.unique(code_points[non_ascii], return_inverse=True)
    symbols[non_ascii] = np.array(
        [128 + _character_class(point) for point in distinct.tolist()], np.uint8
    )[inverse]
    return Ragged.of_sizes(symbols, [len(text) for text in texts])


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF weights and inference.

    ``recurrence`` maps (hidden state, input, 1) to the input, forget and output gates and the candidate cell state.
    """

    embedding: np.ndarray
    recurrence: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: Ragged) -> np.ndarray:
        """Return a (text, kind, start, end) row for each span on the Viterbi path of each encoded text.

        Each character is scored by the window whose core contains it, and a single path is decoded across all windows
        to avoid conflicting labels. Where tag 0 leads by more than any two transitions could offset, the best path
        must use it, so only the segments between those characters need decoding.
        """
        counts = -(-texts.sizes // CORE)
        padded = Ragged.of_sizes(
            np.full((counts + 1).sum() * CORE + CORE, _PADDING, np.uint8),
            (counts + 1) * CORE,
        )
        for row, symbols in zip(padded, texts):
            row[CONTEXT : CONTEXT + len(symbols)] = symbols
        starts = CORE * index_ranges(padded.offsets[:-1] // CORE, counts)
        if not len(starts):
            return np.empty((0, 4), np.int64)
        batches = np.array_split(starts, -(-len(starts) // _WINDOWS_PER_BATCH))
        indices, scores = map(
            np.concatenate,
            zip(*(self._undecided(padded.values, batch) for batch in batches)),
        )
        rows = np.searchsorted(padded.offsets, indices, "right") - 1
        positions = indices - padded.offsets[rows]
        in_bounds = positions < texts.sizes[rows]
        rows = rows[in_bounds]
        positions = positions[in_bounds]
        new_segment = np.diff(indices[in_bounds], prepend=-2) > 1

        tags = viterbi_decode(
            scores[in_bounds], np.flatnonzero(new_segment), self.transitions
        )
        kinds = (tags - 1) // 2
        run_starts = np.flatnonzero(new_segment | is_run_start(kinds) | (tags % 2 == 1))
        ends = positions[run_starts] + np.diff(run_starts, append=len(tags))
        return np.column_stack(
            [rows[run_starts], kinds[run_starts], positions[run_starts], ends]
        )[tags[run_starts] > 0]

    def steps(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Run the BiLSTM over (position, window) symbols, yielding the same four reused buffers after each step."""
        embeddings = _SYMBOL_FEATURES @ self.embedding
        batch_size = windows.shape[1]
        # sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, so one tanh call covers all three gates and the candidate.
        weights = (
            self.recurrence * np.repeat(np.float32([0.5, 0.5, 0.5, 1]), HIDDEN)[:, None]
        )
        inputs = np.ones((2, HIDDEN + EMBEDDING + 1, batch_size), np.float32)
        gates = np.empty((2, 4 * HIDDEN, batch_size), np.float32)
        cell, hidden = np.zeros((2, 2, HIDDEN, batch_size), np.float32)
        (in_gate, forget_gate, out_gate, candidate), sigmoid_gates = (
            np.split(gates, 4, axis=1),
            gates[:, : 3 * HIDDEN],
        )
        for step_symbols in np.stack([windows, windows[::-1]], axis=1):
            inputs[:, :HIDDEN] = hidden
            inputs[:, HIDDEN:-1] = embeddings.take(step_symbols, axis=0).swapaxes(1, 2)
            np.tanh(np.matmul(weights, inputs, out=gates), out=gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            cell *= forget_gate
            cell += np.multiply(in_gate, candidate, out=hidden)
            np.multiply(np.tanh(cell, out=hidden), out_gate, out=hidden)
            yield inputs, gates, cell, hidden

    def _undecided(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions where the best path may use a nonzero tag, and their scores for all tags."""
        windows = np.lib.stride_tricks.sliding_window_view(symbols, CORE + 2 * CONTEXT)[
            starts
        ].T
        states = np.empty((CORE, 2, HIDDEN, len(starts)), np.float32)
        for position, (*_, hidden) in zip(range(-CONTEXT, CORE), self.steps(windows)):
            if position >= 0:
                states[position, 0], states[-1 - position, 1] = hidden
        scores = self.output @ states.reshape(CORE, 2 * HIDDEN, -1)
        entry_gain = self.transitions - self.transitions[:, :1]
        exit_gain = self.transitions - self.transitions[:1]
        thresholds = -self.bias - (entry_gain.max(axis=0) + exit_gain.max(axis=1))[1:]
        window, position = np.nonzero((scores >= thresholds[:, None]).any(axis=1).T)
        return starts[window] + position, np.pad(
            scores[position, :, window] + self.bias, ((0, 0), (1, 0))
        )


def viterbi_decode(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode consecutive segments of (position, tag) scores, assuming tag 0 before and after each segment."""
    lengths = np.diff(starts, append=len(scores))
    # A segment stays at tag 0 if every other tag's score trails by more than the best transitions could offset.
    ambiguous = np.maximum.reduceat(scores[:, 1:], starts).max(axis=1) >= 2 * (
        transitions[0, 0] - transitions.max()
    )
    starts = starts[ambiguous]
    lengths = lengths[ambiguous]
    path_scores = transitions[0] + scores[starts].astype(np.float64)
    backpointers = np.zeros(scores.shape, np.int8)
    tags = np.zeros(len(scores), np.int64)
    for step in range(1, lengths.max(initial=0)):
        active = np.flatnonzero(lengths > step)
        candidate_scores = path_scores[active, :, None] + transitions
        backpointers[starts[active] + step] = candidate_scores.argmax(axis=1)
        path_scores[active] = (
            candidate_scores.max(axis=1) + scores[starts[active] + step]
        )
    tags[starts + lengths - 1] = (path_scores + transitions[:, 0]).argmax(axis=1)
    for step in range(lengths.max(initial=0) - 1, 0, -1):
        positions = starts[lengths > step] + step
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags


def fit_tagger(
    windows: np.ndarray,
    tags: np.ndarray,
    kinds: int,
    updates: int = 400,
    batch_size: int = 48,
    lr: float = 0.03,
) -> Tagger:
    """Fit a tagger by maximising the likelihood of the (window, position) tags with Adam. Training is deterministic."""
    rng = np.random.default_rng(0)

    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    tagger = Tagger(
        embedding=np.vstack(
            [init_weights(0, 132, EMBEDDING), init_weights(1, 4, EMBEDDING)]
        ),
        recurrence=init_weights(0.3, 2, 4 * HIDDEN, HIDDEN + EMBEDDING + 1),
        output=init_weights(0.3, 2 * kinds, 2 * HIDDEN),
        bias=init_weights(0, 2 * kinds) - 3,
        transitions=init_weights(0, 2 * kinds + 1, 2 * kinds + 1),
    )
    tagger.recurrence[:, HIDDEN : 2 * HIDDEN, -1] = 1.5
    moment1, moment2 = (
        {name: np.zeros_like(param) for name, param in vars(tagger).items()}
        for _ in range(2)
    )
    for update in range(1, updates + 1):
        batch_indices = rng.integers(len(windows), size=batch_size)
        _, grads = log_likelihood(
            tagger, windows[batch_indices].T, tags[batch_indices].T
        )
        scale = 1 / max(
            np.sqrt(sum(np.square(grad).sum() for grad in grads.values())), batch_size
        )
        step_size = (
            lr
            * min(1, 3 * (1 - update / updates) + 0.05)
            * np.sqrt(1 - 0.99**update)
            / (1 - 0.9**update)
        )
        for name, param in vars(tagger).items():
            moment1[name] += 0.1 * (scale * grads[name] - moment1[name])
            moment2[name] += 0.01 * (np.square(scale * grads[name]) - moment2[name])
            param += step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
        np.clip(
            tagger.transitions,
            -_MAX_TRANSITION,
            _MAX_TRANSITION,
            out=tagger.transitions,
        )
    return tagger


def log_likelihood(
    tagger: Tagger, windows: np.ndarray, tags: np.ndarray
) -> tuple[float, dict[str, np.ndarray]]:
    """Return the margin-adjusted log-likelihood of the (position, window) tags and its gradient per weight array."""
    activations = [
        [buffer.copy() for buffer in buffers] for buffers in tagger.steps(windows)
    ]
    inputs, gates, cells, hidden = map(np.stack, zip(*activations))
    states = np.concatenate([hidden[:, 0], hidden[::-1, 1]], axis=1)
    span_scores = (
        tagger.output @ states + tagger.bias[:, None] + _MARGIN * (tags == 0)[:, None]
    )
    scores = np.pad(span_scores, ((0, 0), (1, 0), (0, 0)))
    log_prob, d_scores, d_transitions = _forward_backward(
        scores, tags, tagger.transitions
    )

    d_states = tagger.output.T @ d_scores[:, 1:]
    d_hidden = np.stack([d_states[:, :HIDDEN], d_states[::-1, HIDDEN:]], axis=1)
    (in_gate, forget_gate, out_gate, candidate), tanh_cells = np.split(
        gates, 4, axis=2
    ), np.tanh(cells)
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    d_in_gate = candidate * in_gate * (1 - in_gate)
    d_forget_gate = prev_cells * forget_gate * (1 - forget_gate)
    d_gates = np.concatenate(
        [
            d_in_gate,
            d_forget_gate,
            hidden * (1 - out_gate),
            in_gate * (1 - candidate**2),
        ],
        axis=2,
    )
    d_hidden_d_cell = out_gate * (1 - tanh_cells**2)
    d_inputs = np.empty_like(inputs)
    d_cell = 0
    d_hidden_next = 0
    for step in reversed(range(len(windows))):
        d_output = d_hidden[step] + d_hidden_next
        d_cell = d_cell + d_output * d_hidden_d_cell[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_output, d_cell], axis=1)
        d_hidden_next = np.matmul(
            tagger.recurrence.mT, d_gates[step], out=d_inputs[step]
        )[:, :HIDDEN]
        d_cell = d_cell * forget_gate[step]

    d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1])[:, HIDDEN:-1].swapaxes(0, 1)
    d_embeddings = np.stack(
        [
            np.bincount(windows.ravel(), grad.ravel(), len(_SYMBOL_FEATURES))
            for grad in d_embedded
        ]
    )
    return log_prob, {
        "embedding": (d_embeddings @ _SYMBOL_FEATURES).T,
        "recurrence": (d_gates @ inputs.mT).sum(axis=0),
        "output": (d_scores[:, 1:] @ states.mT).sum(axis=0),
        "bias": d_scores[:, 1:].sum(axis=(0, 2)),
        "transitions": d_transitions,
    }


def _forward_backward(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF log-likelihood and its score and transition gradients (observed minus expected counts)."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(np.maximum(scores - max_scores, -30))
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = exp_scores.copy()
    for step in range(1, len(scores)):
        forward[step] *= exp_transitions.T @ (
            forward[step - 1] / forward[step - 1].sum(axis=0)
        )
    norms = forward.sum(axis=1, keepdims=True)
    forward /= norms
    backward /= norms
    for step in reversed(range(len(scores) - 1)):
        backward[step] *= exp_transitions @ backward[step + 1]

    one_hot = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
        scores.dtype
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    log_prob = (
        (one_hot * (scores - max_scores)).sum()
        + (observed_counts * transitions).sum()
        - np.log(norms).sum()
    )
    expected_counts = exp_transitions * (forward[:-1] @ backward[1:].mT).sum(axis=0)
    return (
        float(log_prob),
        one_hot - forward * backward * norms / exp_scores,
        observed_counts - expected_counts,
    )
