"""A small character-level bidirectional LSTM with a CRF on top, in numpy.

Arrays hold features first and sequences last, so each step of many sequences
is a few operations on contiguous rows. Gates use (1 + tanh(z)) / 2.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8


class Tagger:
    """Weights of both directions, label scores and label transitions."""

    def __init__(self, classes: int, labels: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        h = HIDDEN

        def drawn(*shape):
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.inputs = drawn(2, 4 * h, classes)  # by direction, gate, character class
        self.inputs[:, h:2 * h] += 1  # remember at first
        self.states = drawn(2, 4 * h, h)
        self.outputs = drawn(2, labels, h)
        self.bias = np.zeros((labels, 1), np.float32)
        self.moves = np.zeros((labels, labels), np.float32)  # from label, to label

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.outputs, self.bias, self.moves]


def _by_class(inputs: np.ndarray) -> np.ndarray:
    """Input weights with a row for each class, which are much faster to look up."""
    return np.ascontiguousarray(inputs.T)


def _step(by_class, states, x, h, c):
    """One LSTM step: activated gates (input, forget, output, new), cell, its tanh, state."""
    n = HIDDEN
    gates = states @ h
    gates += np.take(by_class, x, axis=0).T
    np.tanh(gates, out=gates)
    gates[:3 * n] *= 0.5
    gates[:3 * n] += 0.5
    c = gates[n:2 * n] * c
    c += gates[:n] * gates[3 * n:]
    bent = np.tanh(c)
    return gates, c, bent, gates[2 * n:3 * n] * bent


def emissions(tagger: Tagger, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Label scores (step, label, sequence). Sequences are columns, longest first."""
    steps, count = x.shape
    out = np.zeros((steps, len(tagger.bias), count), np.float32) + tagger.bias
    active = np.searchsorted(-lengths, -np.arange(steps), "left")  # still running at a step
    for way in (0, 1):
        by_class = _by_class(tagger.inputs[way])
        h, c = np.zeros((2, HIDDEN, count), np.float32)
        for t in range(steps)[::1 if way == 0 else -1]:
            own = slice(int(active[t]))  # backwards, shorter sequences join at their ends
            _, c[:, own], _, h[:, own] = _step(by_class, tagger.states[way], x[t, own],
                                               h[:, own], c[:, own])
            out[t, :, own] += tagger.outputs[way] @ h[:, own]
    return out


def decode(tagger: Tagger, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The best labels (step, sequence). Label 0 stands for nothing found.

    Sequences in which no step could gain by leaving label 0, even with the best
    transitions into, within and out of a span, are all 0 without a search.
    """
    steps, _, count = scores.shape
    labels = np.zeros((steps, count), np.uint8)
    moves = tagger.moves - tagger.moves[0, 0]
    into, within, out = moves[0, 1:].max(), moves[1:, 1:].max(), moves[1:, 0].max()
    # a span at an edge of the sequence lacks one of the transitions, or both
    gain = scores[:, 1:].max(axis=1) - scores[:, 0] + max(0, into, within, out, into + out)
    some = np.flatnonzero((gain > 0).any(axis=0))
    if not len(some):
        return labels
    scores, lengths = scores[:, :, some], lengths[some]
    best, back = scores[0], np.zeros(scores.shape, np.uint8)
    for t in range(1, steps):
        paths = best[:, None] + tagger.moves[:, :, None]
        running = t < lengths
        back[t] = np.where(running, paths.argmax(axis=0), np.arange(len(best))[:, None])
        best = np.where(running, paths.max(axis=0) + scores[t], best)
    label, each = best.argmax(axis=0), np.arange(len(some))
    found = np.zeros((steps, len(some)), np.uint8)
    for t in range(steps - 1, -1, -1):
        found[t] = np.where(t < lengths, label, 0)
        label = back[t, label, each]
    labels[:, some] = found
    return labels


def _crf_gradient(tagger: Tagger, scores: np.ndarray, y: np.ndarray):
    """Gradients of the mean negative log-likelihood by scores and transitions."""
    steps, labels, count = scores.shape
    moves, each = np.exp(tagger.moves), np.arange(count)
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[0] = local[0] / local[0].sum(axis=0)
    for t in range(1, steps):
        a = (moves.T @ ahead[t - 1]) * local[t]
        ahead[t] = a / a.sum(axis=0)
    for t in range(steps - 2, -1, -1):
        b = moves @ (behind[t + 1] * local[t + 1])
        behind[t] = b / b.sum(axis=0)
    expected = ahead * behind
    expected /= expected.sum(axis=1, keepdims=True)
    by_moves = np.zeros_like(tagger.moves)
    for t in range(1, steps):
        pair = ahead[t - 1][:, None] * moves[:, :, None] * (behind[t] * local[t])[None]
        by_moves += (pair / pair.sum(axis=(0, 1))).sum(axis=2)
        np.subtract.at(by_moves, (y[t - 1], y[t]), 1)
    for t in range(steps):
        expected[t, y[t], each] -= 1
    return expected / count, by_moves / count


def _gradients(tagger: Tagger, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of all weights over sequences of equal length."""
    steps, count = x.shape
    zero = np.zeros((HIDDEN, count), np.float32)
    scores = np.zeros((steps, len(tagger.bias), count), np.float32) + tagger.bias
    kept: list[list] = [[], []]
    for way in (0, 1):
        by_class = _by_class(tagger.inputs[way])
        h, c = zero, zero
        for t in range(steps)[::1 if way == 0 else -1]:
            gates, new, bent, state = _step(by_class, tagger.states[way], x[t], h, c)
            kept[way].append((t, gates, c, bent, h, state))
            h, c = state, new
            scores[t] += tagger.outputs[way] @ h
    by_scores, by_moves = _crf_gradient(tagger, scores, y)
    grads = [np.zeros_like(w) for w in tagger.weights()]
    grads[3] += by_scores.sum(axis=(0, 2))[:, None]
    grads[4] += by_moves
    n, hot = HIDDEN, np.eye(tagger.inputs.shape[2], dtype=np.float32)
    for way in (0, 1):
        by_h, by_c = zero, zero
        for t, gates, before, bent, h, state in reversed(kept[way]):
            grads[2][way] += by_scores[t] @ state.T
            by_h = by_h + tagger.outputs[way].T @ by_scores[t]
            i, f, o, g = gates[:n], gates[n:2 * n], gates[2 * n:3 * n], gates[3 * n:]
            by_c = by_c + by_h * o * (1 - bent ** 2)
            by_z = np.concatenate([by_c * g * 2 * i * (1 - i), by_c * before * 2 * f * (1 - f),
                                   by_h * bent * 2 * o * (1 - o), by_c * i * (1 - g ** 2)])
            grads[0][way] += by_z @ hot[x[t]]
            grads[1][way] += by_z @ h.T
            by_h, by_c = tagger.states[way].T @ by_z, by_c * f
    return grads


def train(x: np.ndarray, y: np.ndarray, classes: int, labels: int, rounds: int = 240,
          batch: int = 256, rate: float = 0.03, seed: int = 5) -> Tagger:
    """Fit a tagger to sequences (columns) of classes ``x`` with labels ``y``, by Adam."""
    tagger, rng = Tagger(classes, labels, seed), np.random.default_rng(seed)
    means = [np.zeros_like(w) for w in tagger.weights()]
    squares = [np.zeros_like(w) for w in tagger.weights()]
    for k in range(1, rounds + 1 if x.shape[1] else 1):
        own = rng.integers(0, x.shape[1], batch)
        step = rate * min(1.0, 2 * (1 - k / (rounds + 1)))
        for w, g, m, s in zip(tagger.weights(), _gradients(tagger, x[:, own], y[:, own]),
                              means, squares):
            g = np.clip(g, -1, 1)
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= step * (m / (1 - 0.9 ** k)) / (np.sqrt(s / (1 - 0.99 ** k)) + 1e-6)
    return tagger
