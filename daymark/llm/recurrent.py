"""A small gated recurrent language model in numpy, trained by truncated backpropagation.

A token is a class alone, or a class and a place in it. The model predicts the class from its state,
then the place among the class's words, so that no softmax runs over the whole vocabulary. Symbols
below `classes * CLASS_SIZE` are words with a place; each symbol from there on is a class of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN = 16
WORD_CLASSES = 32
CLASS_SIZE = 32
WORDS = WORD_CLASSES * CLASS_SIZE
STREAMS = 256
WINDOW = 20
LEARNING_RATE = 0.01
LARGEST_WEIGHT = 4  # keeps every exponential below the largest 32-bit number
TOKENS_AT_ONCE = 1 << 12

Weights = dict[str, np.ndarray]


def new_weights(counts: np.ndarray) -> Weights:
    """Start as the distribution of single symbols; `counts` has one number for each of them."""
    random = np.random.default_rng(0)
    other = len(counts) - WORDS
    words = counts[:WORDS].reshape(WORD_CLASSES, CLASS_SIZE)
    by_class = np.concatenate([words.sum(axis=1), counts[WORDS:]])

    def draw(*shape: int) -> np.ndarray:
        return random.normal(0, 0.1, shape).astype(np.float32)

    return {
        "input": draw(WORDS + other, 3 * HIDDEN),
        "state": draw(HIDDEN, 3 * HIDDEN),
        "class": draw(HIDDEN, WORD_CLASSES + other),
        "class_bias": np.log((by_class + 0.1) / (by_class + 0.1).sum()).astype(np.float32),
        "word": draw(WORD_CLASSES, HIDDEN, CLASS_SIZE) * 0.1,
        "word_bias": np.log((words + 1e-6) / (words + 1e-6).sum(axis=1, keepdims=True)).astype(np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _step(weights: Weights, before: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state after one more symbol, with what its gradient needs."""
    given, kept = weights["input"][symbols], before @ weights["state"]
    gates = _sigmoid(given[:, : 2 * HIDDEN] + kept[:, : 2 * HIDDEN])
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    memory = kept[:, 2 * HIDDEN :]
    new = np.tanh(given[:, 2 * HIDDEN :] + reset * memory)
    return new + keep * (before - new), keep, reset, memory, new


def _exponentials(states: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of a layer's outputs, and their sum for each state."""
    scores = states @ weights
    scores += bias
    np.exp(scores, out=scores)
    return scores, scores.sum(axis=1)


def _by_class(symbols: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray]]]:
    """The class of each symbol, and the positions of the words of each class."""
    classes = np.where(symbols < WORDS, symbols // CLASS_SIZE, symbols - WORDS + WORD_CLASSES)
    order = np.argsort(classes.astype(np.int16), kind="stable")
    ends = np.searchsorted(classes[order], np.arange(WORD_CLASSES + 1))
    return classes, ((c, order[ends[c] : ends[c + 1]]) for c in range(WORD_CLASSES) if ends[c] < ends[c + 1])


def log_probabilities(weights: Weights, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each symbol in its state."""
    classes, groups = _by_class(symbols)
    shares, sums = _exponentials(states, weights["class"], weights["class_bias"])
    found = shares[np.arange(len(symbols)), classes] / sums
    for c, at in groups:
        shares, sums = _exponentials(states[at], weights["word"][c], weights["word_bias"][c])
        found[at] *= shares[np.arange(len(at)), symbols[at] % CLASS_SIZE] / sums
    return np.log(found.astype(np.float64) + 1e-38)


def score_documents(weights: Weights, symbols: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """Natural logarithm of each document's probability; `symbols` holds the documents one after another.

    Documents run side by side, longest first, and windows hand their states on, so a document is read
    as a whole. Its first symbol is predicted from the state after `end`. No length may be zero.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    totals = np.zeros(len(lengths))
    state = np.zeros((len(lengths), HIDDEN), np.float32)
    before = np.full(len(lengths), end)
    states, targets, rows, held = [], [], [], 0
    for at in range(lengths[0] if len(lengths) else 0):
        running = np.searchsorted(-lengths, -at, side="left")  # documents longer than `at`
        state = _step(weights, state[:running], before[:running])[0]
        before = symbols[starts[:running] + at]
        states.append(state)
        targets.append(before)
        rows.append(np.arange(running))
        held += running
        if held >= TOKENS_AT_ONCE or at + 1 == lengths[0]:
            found = log_probabilities(weights, np.concatenate(states), np.concatenate(targets))
            totals += np.bincount(np.concatenate(rows), found, len(totals))
            states, targets, rows, held = [], [], [], 0
    result = np.empty(len(lengths))
    result[order] = totals
    return result


def _output_gradients(weights: Weights, states: np.ndarray, symbols: np.ndarray, slopes: Weights) -> np.ndarray:
    """Fill in the output layer's gradients and return those of the states."""
    classes, groups = _by_class(symbols)
    share = np.float32(1 / len(symbols))
    errors, sums = _exponentials(states, weights["class"], weights["class_bias"])
    errors /= sums[:, None]
    errors[np.arange(len(symbols)), classes] -= 1
    errors *= share
    slopes["class"], slopes["class_bias"] = states.T @ errors, errors.sum(axis=0)
    back = errors @ weights["class"].T
    slopes["word"], slopes["word_bias"] = np.zeros_like(weights["word"]), np.zeros_like(weights["word_bias"])
    for c, at in groups:
        errors, sums = _exponentials(states[at], weights["word"][c], weights["word_bias"][c])
        errors /= sums[:, None]
        errors[np.arange(len(at)), symbols[at] % CLASS_SIZE] -= 1
        errors *= share
        slopes["word"][c], slopes["word_bias"][c] = states[at].T @ errors, errors.sum(axis=0)
        back[at] += errors @ weights["word"][c].T
    return back


def _gradients(
    weights: Weights, state: np.ndarray, given: np.ndarray, targets: np.ndarray, end: int
) -> tuple[np.ndarray, Weights]:
    """Run one window of parallel streams and go back through it; returns the last state and the gradients."""
    steps, befores = [], []
    for symbols in given:
        state = np.where((symbols == end)[:, None], np.float32(0), state)  # a new document starts from nothing
        befores.append(state)
        steps.append(_step(weights, state, symbols))
        state = steps[-1][0]
    slopes: Weights = {}
    back = _output_gradients(weights, np.concatenate([s[0] for s in steps]), targets.ravel(), slopes)
    back = back.reshape(len(given), -1, HIDDEN)
    to_input = np.empty((len(given), given.shape[1], 3 * HIDDEN), np.float32)
    slopes["state"] = np.zeros_like(weights["state"])
    later = np.zeros_like(state)
    for t in range(len(given) - 1, -1, -1):
        _, keep, reset, memory, new = steps[t]
        later = later + back[t]
        to_new = later * (1 - keep) * (1 - new * new)
        to_keep = later * (befores[t] - new) * keep * (1 - keep)
        to_reset = to_new * memory * reset * (1 - reset)
        to_input[t] = np.hstack([to_keep, to_reset, to_new])
        to_kept = np.hstack([to_keep, to_reset, to_new * reset])
        slopes["state"] += befores[t].T @ to_kept
        later = later * keep + to_kept @ weights["state"].T
        later[given[t] == end] = 0
    order = np.argsort(given.ravel(), kind="stable")
    used, first = np.unique(given.ravel()[order], return_index=True)
    slopes["input"] = np.zeros_like(weights["input"])
    slopes["input"][used] = np.add.reduceat(to_input.reshape(-1, 3 * HIDDEN)[order], first, axis=0)
    return state, slopes


def train(weights: Weights, symbols: np.ndarray, end: int, least_tokens: int = 0) -> Weights:
    """Continue training on documents that lie one after another, each closed by `end`.

    They are read once, or as often as `least_tokens` needs, in parallel streams of one length; the last
    stream is filled up from the beginning. Backpropagation goes
    back WINDOW tokens; states go on from window to window. Steps are sized by Adam's rule.
    """
    weights = {name: values.copy() for name, values in weights.items()}
    streams = max(1, min(STREAMS, len(symbols) // WINDOW))
    length = -(-len(symbols) // streams)
    if length == 0:
        return weights
    targets = np.resize(symbols, (streams, length)).T
    given = np.vstack([np.full((1, streams), end), targets[:-1]])
    first = {name: np.zeros_like(values) for name, values in weights.items()}
    second = {name: np.zeros_like(values) for name, values in weights.items()}
    count = 0
    for _ in range(max(1, -(-least_tokens // len(symbols)))):
        state = np.zeros((streams, HIDDEN), np.float32)
        for at in range(0, length, WINDOW):
            count += 1
            state, slopes = _gradients(weights, state, given[at : at + WINDOW], targets[at : at + WINDOW], end)
            rate = LEARNING_RATE * np.sqrt(1 - 0.99**count) / (1 - 0.9**count)
            for name, slope in slopes.items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope * slope - second[name])
                weights[name] -= rate * first[name] / (np.sqrt(second[name]) + 1e-6)
                if not name.endswith("bias"):
                    np.clip(weights[name], -LARGEST_WEIGHT, LARGEST_WEIGHT, out=weights[name])
    return weights
