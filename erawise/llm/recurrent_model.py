"""A small gated recurrent language model in numpy.

Words are numbers, the most frequent first, in classes of neighbouring numbers. The next word's
probability is that of its class times that of the word within the class, so a word costs two short
softmaxes instead of a long one. A new model predicts by word counts alone; training adds
what the words before tell. The state at the end of a window of words starts the next one, both in
training, where errors flow back within the window only, and in scoring, where a text's probability
thus depends on all of its words.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

import numpy as np

HIDDEN, WINDOW = 16, 16
# Places of the training text that are read side by side.
LANES = 512
# Words that are held before they are learned from, or before their states are scored.
TRAINED_WORDS, HELD_WORDS = 1 << 20, 1 << 15


@cache
def class_bounds(n_words: int) -> np.ndarray:
    """The first number of each class and the end; classes grow by a tenth each, as rare words need few sums."""
    sizes = np.ceil(8 * 1.1 ** np.arange(n_words)[:200]).astype(np.int64)
    ends = np.cumsum(sizes)
    return np.array([0, *ends[ends < n_words], n_words])


def new_model(counts: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """A model of ``len(counts)`` words, 65,536 at most; ``counts`` says how often each occurs."""
    n = counts + 0.1
    bounds = class_bounds(len(n))
    per_class = np.add.reduceat(n, bounds[:-1])
    draw = lambda *shape: np.random.default_rng(seed).normal(0, 0.1, shape)
    model = {"input": draw(len(n), 3 * HIDDEN), "state": draw(HIDDEN, 3 * HIDDEN),
             "class": np.zeros((HIDDEN, len(per_class))), "class_bias": np.log(per_class / n.sum()),
             "word": np.zeros((len(n), HIDDEN)), "word_bias": np.log(n / np.repeat(per_class, np.diff(bounds)))}
    return {k: v.astype(np.float32) for k, v in model.items()}


def new_squares(model: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Sums of squared gradients, which set the step sizes; one a word for what a word puts in."""
    return {k: np.full_like(v[:, :1] if k == "input" else v, 1e-6) for k, v in model.items()}


def _step(model: dict, state: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    given, own = model["input"][words], state @ model["state"]
    gates = 1 / (1 + np.exp(-(given[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])))
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    fresh = np.tanh(given[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
    return fresh + keep * (state - fresh), keep, reset, fresh, own[:, 2 * HIDDEN:]


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    odds = np.exp(logits, out=logits)
    odds /= odds.sum(axis=1, keepdims=True)
    return odds


def _log_chances(model: dict, states: np.ndarray, words: np.ndarray, grads: dict | None = None):
    """Natural logarithms of the words' probabilities; with ``grads``, also the states' gradients."""
    bounds = class_bounds(len(model["word"]))
    order, rows = np.argsort(words, kind="stable"), np.arange(len(words))
    states, words = states[order], words[order].astype(np.int64)
    ends = np.searchsorted(words, bounds)
    groups = np.repeat(np.arange(len(bounds) - 1), np.diff(ends))
    chance = _softmax(states @ model["class"] + model["class_bias"])
    logs, back = np.log(chance[rows, groups] + 1e-30), None
    if grads is not None:
        chance[rows, groups] -= 1
        grads["class"], grads["class_bias"] = states.T @ chance, chance.sum(axis=0)
        back = chance @ model["class"].T
    for k in np.flatnonzero(np.diff(ends)):
        own, inner = slice(ends[k], ends[k + 1]), slice(bounds[k], bounds[k + 1])
        chance = _softmax(states[own] @ model["word"][inner].T + model["word_bias"][inner])
        at = rows[:ends[k + 1] - ends[k]], words[own] - bounds[k]
        logs[own] += np.log(chance[at] + 1e-30)
        if grads is not None:
            chance[at] -= 1
            grads["word"][inner], grads["word_bias"][inner] = chance.T @ states[own], chance.sum(axis=0)
            back[own] += chance @ model["word"][inner]
    placed = np.empty_like(order)
    placed[order] = rows
    return logs[placed], None if back is None else back[placed]


def _windows(texts: list[np.ndarray]):
    """``texts`` side by side: their order, then for each window a list of the words at each step."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    sizes = np.array([len(texts[i]) for i in order])
    flat, starts = np.concatenate([texts[i] for i in order]), np.cumsum(sizes) - sizes
    steps = sizes[0] if len(sizes) else 0
    running = np.searchsorted(-sizes, -np.arange(steps), side="left")
    windows = ([flat[starts[:running[t]] + t] for t in range(at, min(at + WINDOW, steps))]
               for at in range(0, steps, WINDOW))
    return order, windows


def score(model: dict, texts: list[np.ndarray]) -> np.ndarray:
    """The natural logarithm of each text's probability."""
    total = np.zeros(len(texts))
    if not texts:
        return total
    order, windows = _windows(texts)
    state, held, count = np.zeros((len(texts), HIDDEN), np.float32), [], 0

    def settle() -> None:
        logs, _ = _log_chances(model, *(np.concatenate(part) for part in list(zip(*held))[:2]))
        total[:] += np.bincount(np.concatenate([order[:len(w)] for _, w in held]), logs, len(texts))
        held.clear()

    for window in windows:
        for words in window:
            n = len(words)
            held.append((state[:n], words))
            state, count = _step(model, state[:n], words)[0], count + n
            if count >= HELD_WORDS:
                settle()
                count = 0
    if held:
        settle()
    return total


def learn(model: dict, squares: dict, texts: Iterable[np.ndarray], rate: float = 0.05) -> int:
    """Fit ``model`` in place by truncated backpropagation over ``texts``; returns their words.

    Texts follow one another and are then cut into lanes of equal length, so that long ones don't
    run alone. The state is cleared where a text starts.
    """
    held, count, total = [], 0, 0

    def settle() -> None:
        words = np.concatenate(held)
        carried = np.ones(len(words), np.float32)
        carried[np.cumsum([0, *map(len, held[:-1])])] = 0
        lanes = min(LANES, -(-len(words) // WINDOW))
        state = np.zeros((lanes, HIDDEN), np.float32)
        cut = [_windows(np.array_split(part, lanes))[1] for part in (words, carried)]
        for window in zip(*cut):
            state = _learn(model, squares, state, *window, rate)
        held.clear()

    for text in texts:
        if len(text):
            held.append(text)
            count, total = count + len(text), total + len(text)
        if count >= TRAINED_WORDS:
            settle()
            count = 0
    if held:
        settle()
    return total


def _learn(model: dict, squares: dict, state: np.ndarray, window: list[np.ndarray], carried: list[np.ndarray],
           rate: float) -> np.ndarray:
    """One window forwards and backwards; returns the state that the next window starts from."""
    befores, steps = [], []
    for words, carry in zip(window, carried):
        befores.append(state[:len(words)] * carry[:, None])
        steps.append(_step(model, befores[-1], words))
        state = steps[-1][0]
    flat = np.concatenate(window)
    grads = {k: np.zeros_like(v) for k, v in model.items() if k != "input"}
    _, back = _log_chances(model, np.concatenate(befores), flat, grads)
    parts = np.split(back, np.cumsum([len(w) for w in window])[:-1])
    later, put_in = np.zeros_like(state), []
    for before, carry, (_, keep, reset, fresh, own), part in reversed([*zip(befores, carried, steps, parts)]):
        due = np.zeros_like(before)
        due[:len(later)] = later
        inner = due * (1 - keep) * (1 - fresh ** 2)
        given = np.concatenate([due * (before - fresh) * keep * (1 - keep),
                                inner * own * reset * (1 - reset), inner], axis=1)
        put_in.append(given)
        through = given.copy()
        through[:, 2 * HIDDEN:] *= reset
        grads["state"] += before.T @ through
        later = (due * keep + through @ model["state"].T + part) * carry[:, None]
    for k, grad in grads.items():
        grad = np.clip(grad / len(flat), -1, 1)
        squares[k] += grad ** 2
        model[k] -= rate * grad / np.sqrt(squares[k])
    order = np.argsort(flat, kind="stable")
    words, starts = np.unique(flat[order], return_index=True)
    grad = np.add.reduceat(np.concatenate(put_in[::-1])[order], starts) / len(flat)
    squares["input"][words] += (grad ** 2).mean(axis=1, keepdims=True)
    model["input"][words] -= rate * grad / np.sqrt(squares["input"][words])
    return state
