"""A small bidirectional LSTM that labels every step of a sequence, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(inputs: int, hidden: int, seed: int = 0) -> Weights:
    random = np.random.default_rng(seed)
    shapes = {f"{name}_{way}": shape for way in ("on", "back") for name, shape in (
        ("in", (inputs, 4 * hidden)), ("state", (hidden, 4 * hidden)), ("bias", (4 * hidden,)))}
    weights = {k: random.normal(0, 0.3 / np.sqrt(shape[0]), shape) for k, shape in shapes.items()}
    return weights | {"out": random.normal(0, 0.1, 2 * hidden), "cut": np.zeros(1)}


def _run(x: np.ndarray, mask: np.ndarray, weights: Weights, way: str) -> tuple[np.ndarray, list]:
    """States after each step of ``x`` (steps, rows, inputs); masked steps leave the state as it is."""
    hidden = weights[f"state_{way}"].shape[0]
    h = c = np.zeros((x.shape[1], hidden))
    driven = x @ weights[f"in_{way}"] + weights[f"bias_{way}"]
    states, kept = np.zeros((*x.shape[:2], hidden)), []
    for t in range(len(x)):
        gates = driven[t] + h @ weights[f"state_{way}"]
        i, f, o = (sigmoid(gates[:, k * hidden:(k + 1) * hidden] + (k == 1)) for k in range(3))
        g = np.tanh(gates[:, 3 * hidden:])
        m = mask[t][:, None]
        new = f * c + i * g
        squashed = np.tanh(new)
        kept.append((h, c, i, f, o, g, squashed, m))
        c, h = m * new + (1 - m) * c, m * o * squashed + (1 - m) * h
        states[t] = h
    return states, kept


def _back(x: np.ndarray, kept: list, pull: np.ndarray, weights: Weights, way: str) -> Weights:
    """Gradients of one direction, given those of its states."""
    deep = np.zeros_like(weights[f"state_{way}"])
    gates = np.zeros((*pull.shape[:2], 4 * pull.shape[2]))
    dh = dc = np.zeros(pull.shape[1:])
    for t in range(len(pull) - 1, -1, -1):
        h, c, i, f, o, g, squashed, m = kept[t]
        dh = dh + pull[t]
        inner, rest = m * dh, (1 - m) * dh
        cell = m * dc + inner * o * (1 - squashed**2)
        gates[t] = np.concatenate(
            [cell * g * i * (1 - i), cell * c * f * (1 - f), inner * squashed * o * (1 - o), cell * i * (1 - g**2)], 1)
        deep += h.T @ gates[t]
        dh, dc = gates[t] @ weights[f"state_{way}"].T + rest, cell * f + (1 - m) * dc
    return {f"in_{way}": np.einsum("tri,trg->ig", x, gates), f"state_{way}": deep, f"bias_{way}": gates.sum((0, 1))}


def chances(x: np.ndarray, mask: np.ndarray, weights: Weights) -> np.ndarray:
    """The chance of label 1 at every step, read from both directions."""
    on, _ = _run(x, mask, weights, "on")
    back, _ = _run(x[::-1], mask[::-1], weights, "back")
    return sigmoid(np.concatenate([on, back[::-1]], 2) @ weights["out"] + weights["cut"])


def gradients(x: np.ndarray, mask: np.ndarray, labels: np.ndarray, weights: Weights) -> Weights:
    """Gradients of the mean log loss."""
    on, kept_on = _run(x, mask, weights, "on")
    back, kept_back = _run(x[::-1], mask[::-1], weights, "back")
    both = np.concatenate([on, back[::-1]], 2)
    off = (sigmoid(both @ weights["out"] + weights["cut"]) - labels) * mask / max(mask.sum(), 1)
    pull = off[:, :, None] * weights["out"]
    hidden = on.shape[2]
    return {"out": np.einsum("tr,trh->h", off, both), "cut": off.sum(keepdims=True)[0]} | _back(
        x, kept_on, pull[:, :, :hidden], weights, "on") | _back(
        x[::-1], kept_back, pull[::-1, :, hidden:], weights, "back")


def fit(batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], inputs: int, hidden: int, passes: int) -> Weights:
    """Train on batches of (steps, mask, labels) with Adam."""
    weights = new_weights(inputs, hidden)
    speed = {k: np.zeros_like(v) for k, v in weights.items()}
    seen = {k: np.zeros_like(v) for k, v in weights.items()}
    step = 0
    for _ in range(passes):
        for x, mask, labels in batches:
            step += 1
            for k, grad in gradients(x, mask, labels, weights).items():
                speed[k] += 0.1 * (grad - speed[k])
                seen[k] += 0.01 * (grad**2 - seen[k])
                weights[k] -= 0.02 * speed[k] / (1 - 0.9**step) / (np.sqrt(seen[k] / (1 - 0.99**step)) + 1e-8)
    return weights
