"""A small causal self-attention model over token classes, in numpy.

One attention layer reads a window of classes and gives, at each position, the
chances of the next class. All windows of a batch go through at once; a mask
keeps each position from seeing later ones.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 16
OVERLAP = 4
"""Positions that a window only reads, since the window before it scored them."""
WIDTH = 16
PRODUCT_ROWS = 32
"""Scoring multiplies so many rows at once. Larger products would start threads in every
task, which cost more than they do."""


def cut_windows(classes: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets and which targets to score, for one text.

    Each window repeats the last ``OVERLAP`` inputs of the one before, so every
    token is scored once and all but a text's first have context. ``start`` is
    the class that stands before the text and fills the last window.
    """
    step = WINDOW - OVERLAP
    count = max(1, -(-(len(classes) - OVERLAP) // step))
    padded = np.full(1 + OVERLAP + count * step, start, classes.dtype)
    padded[1 : 1 + len(classes)] = classes
    at = np.arange(count)[:, None] * step + np.arange(WINDOW)
    scored = (at < len(classes)) & ((np.arange(WINDOW) >= OVERLAP) | (np.arange(count)[:, None] == 0))
    return padded[at], padded[at + 1], scored


def new_model(classes: int, seed: int = 0) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    shapes = {"token": (classes, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, classes)}
    model = {name: draw.normal(0, 0.3 if name == "token" else 0.1, shape).astype(np.float32) for name, shape in shapes.items()}
    return model | {"bias": np.zeros(classes, np.float32)}


_MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)
_SEEN = np.tril(np.ones((WINDOW, WINDOW), np.float32))


def _attend(model: dict, inputs: np.ndarray) -> tuple:
    x = model["token"][inputs] + model["place"]
    q, k, v = (x @ model[name] for name in ("query", "key", "value"))
    weights = (q * np.float32(WIDTH**-0.5)) @ k.transpose(0, 2, 1)
    weights += _MASK
    weights -= weights.max(axis=-1, keepdims=True)
    np.exp(weights, out=weights)
    weights /= weights.sum(axis=-1, keepdims=True)
    return x, q, k, v, weights, x + weights @ v


class Reader(NamedTuple):
    """A trained model, laid out for scoring."""

    rows: np.ndarray
    """For each place and class: query, key, value, a one that sums the weights, and the input itself."""
    out: np.ndarray
    bias: np.ndarray
    steep: bool
    """Whether a weight's exponential could leave the range of its type."""
    sums: np.ndarray
    """Adds up the chances of all classes, and those of one group of classes."""


def reader(model: dict, group: np.ndarray | None = None) -> Reader:
    """Project every class at every place once, so scoring only looks projections up.

    ``group`` marks the classes whose joint chance ``chances_and_group`` gives
    (all, if not given).
    """
    x = model["token"] + model["place"][:, None]
    query, key, value = (x @ model[name] for name in ("query", "key", "value"))
    query = query * np.float32(WIDTH**-0.5)
    longest = np.linalg.norm(query, axis=-1).max() * np.linalg.norm(key, axis=-1).max()
    rows = np.concatenate([query, key, value, np.ones((*x.shape[:2], 1), x.dtype), x], axis=-1)
    every = np.ones(len(model["bias"]), x.dtype)
    sums = np.stack([every, every if group is None else group.astype(x.dtype)], axis=1)
    return Reader(rows.reshape(-1, rows.shape[-1]), model["out"], model["bias"], bool(longest > 60), sums)


def log_chances(model: Reader, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray, batch: int = 64) -> np.ndarray:
    """Natural log chance of each scored target, in order; ``batch`` windows fit a core's cache."""
    return chances_and_group(model, inputs, targets, scored, batch)[:, 0]


def chances_and_group(model: Reader, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray, batch: int = 64) -> np.ndarray:
    """Per scored target, the natural logs of its chance and of the chance that any class of the group stands there."""
    parts = (slice(low, low + batch) for low in range(0, len(inputs), batch))
    return np.concatenate([_log_chances(model, inputs[p], targets[p], scored[p]) for p in parts])


def _log_chances(model: Reader, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> np.ndarray:
    found = model.rows[inputs + np.arange(WINDOW) * (len(model.rows) // WINDOW)]
    query, key, value, x = np.split(found, (WIDTH, 2 * WIDTH, 3 * WIDTH + 1), axis=-1)
    weights = query @ key.transpose(0, 2, 1)
    if model.steep:
        weights += _MASK
        weights -= weights.max(axis=-1, keepdims=True)
    np.exp(weights, out=weights)
    weights *= _SEEN
    mixed = weights @ value
    hidden = (x + mixed[..., :WIDTH] / mixed[..., WIDTH:])[scored]
    blocks = np.zeros((-(-len(hidden) // PRODUCT_ROWS), PRODUCT_ROWS, WIDTH), hidden.dtype)
    blocks.reshape(-1, WIDTH)[: len(hidden)] = hidden
    logits = blocks @ model.out
    logits += model.bias
    if logits.max(initial=0) > 60:  # the exponentials would overflow
        logits -= logits.max(axis=-1, keepdims=True)
    own = logits.reshape(-1, logits.shape[-1])[np.arange(len(hidden)), targets[scored]]
    np.exp(logits, out=logits)
    total, group = np.log(np.maximum(logits @ model.sums, np.float32(1e-30))).reshape(-1, 2)[: len(hidden)].T
    return np.stack([own - total, group - total], axis=1)


def _sums(classes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """The rows added up per class."""
    return np.stack([np.bincount(classes, column, count) for column in rows.T], axis=1)


def gradients(model: dict, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> tuple[float, dict]:
    """Mean loss over the scored targets, and its gradient for every parameter."""
    x, q, k, v, weights, hidden = _attend(model, inputs)
    chosen, targets = hidden[scored], targets[scored]
    chance = chosen @ model["out"]
    chance += model["bias"]
    chance -= chance.max(axis=1, keepdims=True)
    np.exp(chance, out=chance)
    # The large table of chances is scaled through the small factors of its products.
    scale = 1 / (chance @ np.ones(chance.shape[1], chance.dtype))
    loss = -float(np.log(chance[np.arange(len(chance)), targets] * scale + 1e-30).mean())
    scale, share = scale[:, None] / len(chance), 1 / len(chance)
    found = _sums(targets, chosen, chance.shape[1]) * share
    grad = {"out": (chosen * scale).T @ chance - found.T, "bias": scale[:, 0] @ chance - np.bincount(targets, minlength=chance.shape[1]) * share}
    d_hidden = np.zeros_like(hidden)
    d_hidden[scored] = (chance @ model["out"].T) * scale - model["out"].T[targets] * hidden.dtype.type(share)
    d_weights = d_hidden @ v.transpose(0, 2, 1)
    d_scores = weights * (d_weights - (d_weights * weights).sum(axis=-1, keepdims=True)) / np.float32(WIDTH**0.5)
    parts = {"query": d_scores @ k, "key": d_scores.transpose(0, 2, 1) @ q, "value": weights.transpose(0, 2, 1) @ d_hidden}
    d_x = d_hidden.copy()
    flat = x.reshape(-1, WIDTH)
    for name, part in parts.items():
        grad[name] = flat.T @ part.reshape(-1, WIDTH)
        d_x += part @ model[name].T
    grad["place"] = d_x.sum(axis=0)
    grad["token"] = _sums(inputs.ravel(), d_x.reshape(-1, WIDTH), len(model["token"]))
    return loss, grad


class Adam:
    """Gradient steps scaled by running means of the gradients; changes ``model`` in place."""

    def __init__(self, model: dict):
        self.model, self.steps = model, 0
        self.mean, self.square = ({n: np.zeros_like(p) for n, p in model.items()} for _ in range(2))

    def step(self, pace: float, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> None:
        _, grad = gradients(self.model, inputs, targets, scored)
        self.steps += 1
        for name, g in grad.items():
            mean, square = self.mean[name], self.square[name]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self.model[name] -= (pace * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)).astype(np.float32)


def fit(model: dict, texts: list[np.ndarray], start: int, steps: int, batch: int = 128, rate: float = 0.01, seed: int = 0) -> dict:
    """Train over random windows of the texts, with a rate that falls to zero."""
    if not texts:
        return model
    inputs, targets, scored = (np.concatenate(part) for part in zip(*(cut_windows(t, start) for t in texts), strict=True))
    draw = np.random.default_rng(seed)
    trainer = Adam(model)
    for step in range(1, steps + 1):
        chosen = draw.integers(0, len(inputs), batch)
        trainer.step(rate * (1 - step / (steps + 1)), inputs[chosen], targets[chosen], scored[chosen])
    return model
