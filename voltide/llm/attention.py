"""A small causal self-attention model of token sequences, in numpy.

Tokens are numbered by frequency.  A token's vector asks the vectors of those before it, weighted also by how far back
they lie; what it gathers and itself pass through one hidden layer.  The next token is then predicted in two
steps, which spares most of the vocabulary: either one of the most frequent tokens or a group of equally frequent
ones, and then the token within the group.

Sequences are read in overlapping windows.  Every window predicts its second half only, so each token is scored
once and has at least half a window of context.
"""

from __future__ import annotations

import math

import numpy as np

WINDOW = 32
STEP = WINDOW // 2
WIDTH = 16
HIDDEN = 32
#: How a window's last positions see earlier ones: distance back, and whether that lies in the past at all.
_BACK = np.arange(STEP)[:, None] + STEP - 1 - np.arange(WINDOW)
_SEEN = (_BACK >= 0).astype(np.float32)
_BACK = np.maximum(_BACK, 0)
#: Logits beyond this count as this, far above what a trained model has.
BOUND = 60

Weights = dict[str, np.ndarray]


def group_size(n: int) -> int:
    return max(1, math.isqrt(max(n - 1, 0)) + 1)


def new_weights(counts: np.ndarray, seed: int = 0) -> Weights:
    """A model that predicts each token by its frequency alone; ``counts`` are those of the tokens, descending, each at least one."""
    rng, n, size = np.random.default_rng(seed), len(counts), group_size(len(counts))
    share = np.log(counts / counts.sum())
    groups = np.add.reduceat(counts, np.arange(size, n, size)) if n > size else np.zeros(0)

    def random(*shape: int, scale: float = 1.0) -> np.ndarray:
        return (rng.normal(0, scale / math.sqrt(shape[0]), shape)).astype(np.float32)

    return {
        # One vector more stands for what lies outside the text.
        "tokens": rng.normal(0, 0.3, (n + 1, WIDTH)).astype(np.float32),
        "ask": random(WIDTH, WIDTH), "answer": random(WIDTH, WIDTH), "give": random(WIDTH, WIDTH, scale=0.5), "back": np.zeros(WINDOW, np.float32),
        "hidden": random(WIDTH, HIDDEN), "hidden_bias": np.zeros(HIDDEN, np.float32), "shown": random(HIDDEN, WIDTH, scale=0.3),
        "next": np.zeros((n, WIDTH), np.float32), "next_bias": share.astype(np.float32),
        "group": np.zeros((len(groups), WIDTH), np.float32), "group_bias": np.log(groups / counts.sum()).astype(np.float32),
    }


def windows(sequence: np.ndarray, outside: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows over a sequence, and the tokens to predict after their last positions; -1 past the end."""
    n = -(-len(sequence) // STEP)
    padded = np.full(STEP + n * STEP, outside, np.int32)
    padded[STEP : STEP + len(sequence)] = sequence
    targets = padded[STEP:].copy()
    targets[len(sequence) :] = -1
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP], targets.reshape(n, STEP)


def _exponentials(logits: np.ndarray) -> np.ndarray:
    """Exponentials in place, of logits held within `BOUND` so that none gets lost; returns their sums."""
    np.exp(logits, out=logits)
    return logits @ np.ones(logits.shape[-1], logits.dtype)


def _chosen(logits: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithm of the probability of each row's chosen column, and the sums by which to divide the exponentials left in place."""
    np.clip(logits, -BOUND, BOUND, out=logits)
    own = logits[np.arange(len(column)), column]
    total = _exponentials(logits)
    return own - np.log(total), total


def _by_group(targets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, list[tuple[slice, slice]]]:
    """The column of each target in the first step; the rows that need the second one, by group; and each group's rows there and its members."""
    group = targets // size
    order = np.argsort(group, kind="stable")
    ends = np.searchsorted(group[order], np.arange(1, group.max(initial=0) + 2))
    found = [(slice(a - ends[0], b - ends[0]), slice(g * size, (g + 1) * size)) for g, (a, b) in enumerate(zip(ends, ends[1:]), 1) if b > a]
    return np.where(group == 0, targets, size + group - 1), order[ends[0] :], found


def log_likelihood(w: Weights, context: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural logarithm of each target's probability; 0 for targets of -1."""
    return _pass(w, context, targets, None)


def gradients(w: Weights, context: np.ndarray, targets: np.ndarray) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
    """By weight: the rows that the windows use, and how the loss grows with them."""
    found: dict = {}
    _pass(w, context, targets, found)
    return found


def _pass(w: Weights, context: np.ndarray, targets: np.ndarray, grads: dict | None) -> np.ndarray:
    every, last = slice(None), slice(STEP - 1, WINDOW - 1)
    seen = w["tokens"].take(context, 0)
    own = seen[:, last]
    asked, keys, values = own @ w["ask"], seen @ w["answer"], seen @ w["give"]
    weight = asked @ keys.transpose(0, 2, 1)
    weight *= 1 / math.sqrt(WIDTH)
    weight += w["back"][_BACK]
    np.clip(weight, -BOUND, BOUND, out=weight)
    np.exp(weight, out=weight)
    weight *= _SEEN
    weight /= (weight @ np.ones(WINDOW, weight.dtype))[..., None]
    mixed = (own + weight @ values).reshape(-1, WIDTH)
    hidden = mixed @ w["hidden"]
    hidden += w["hidden_bias"]
    np.maximum(hidden, 0, out=hidden)
    state = mixed + hidden @ w["shown"]

    flat = targets.reshape(-1)
    known = np.flatnonzero(flat >= 0)
    wanted = flat[known]
    state_known = state if len(known) == len(state) else state[known]
    size = group_size(len(w["next"]))
    column, tail, groups = _by_group(wanted, size)
    first, bias = np.concatenate([w["next"][:size], w["group"]]), np.concatenate([w["next_bias"][:size], w["group_bias"]])
    chance = state_known @ first.T
    chance += bias
    found, total = _chosen(chance, column)
    if grads is not None:
        chance /= total[:, None]
        chance[np.arange(len(column)), column] -= 1
        d_first, d_bias = chance.T @ state_known, chance.sum(0)
        d_next, d_next_bias = np.zeros_like(w["next"]), np.zeros_like(w["next_bias"])
        d_next[:size], d_next_bias[:size] = d_first[:size], d_bias[:size]
        grads |= {"group": (every, d_first[size:]), "group_bias": (every, d_bias[size:]), "next": (every, d_next), "next_bias": (every, d_next_bias)}
        d_state = chance @ first
    state_tail, column = state_known[tail], wanted[tail] % size
    chance = np.full((len(tail), size), -BOUND, state.dtype)
    for rows, members in groups:
        within = chance[rows, : len(w["next"][members])]
        np.matmul(state_tail[rows], w["next"][members].T, out=within)
        within += w["next_bias"][members]
    found_tail, total = _chosen(chance, column)
    found[tail] += found_tail
    if grads is not None:
        chance /= total[:, None]
        chance[np.arange(len(tail)), column] -= 1
        for rows, members in groups:
            within = chance[rows, : len(w["next"][members])]
            d_next[members], d_next_bias[members] = within.T @ state_tail[rows], within.sum(0)
            d_state[tail[rows]] += within @ w["next"][members]
    result = np.zeros(len(flat))
    result[known] = found
    if grads is None:
        return result.reshape(targets.shape)

    d = np.zeros_like(state)
    d[known] = d_state
    d_hidden = (d @ w["shown"].T) * (hidden > 0)
    grads |= {"shown": (every, hidden.T @ d), "hidden": (every, mixed.T @ d_hidden), "hidden_bias": (every, d_hidden.sum(0))}
    d = (d + d_hidden @ w["hidden"].T).reshape(own.shape)
    d_weight, d_values = d @ values.transpose(0, 2, 1), weight.transpose(0, 2, 1) @ d
    d_weight = weight * (d_weight - (d_weight * weight).sum(-1, keepdims=True))
    grads["back"] = (every, np.bincount(_BACK.ravel(), d_weight.sum(0).ravel(), WINDOW).astype(np.float32))
    d_weight *= 1 / math.sqrt(WIDTH)
    d_asked, d_keys = d_weight @ keys, d_weight.transpose(0, 2, 1) @ asked

    def outer(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.reshape(-1, WIDTH).T @ b.reshape(-1, WIDTH)

    grads |= {"ask": (every, outer(own, d_asked)), "answer": (every, outer(seen, d_keys)), "give": (every, outer(seen, d_values))}
    d_seen = d_keys @ w["answer"].T + d_values @ w["give"].T
    d_seen[:, last] += d + d_asked @ w["ask"].T
    order = np.argsort(context, axis=None, kind="stable")
    tokens = context.reshape(-1)[order]
    starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
    grads["tokens"] = (tokens[starts], np.add.reduceat(d_seen.reshape(-1, WIDTH)[order], starts))
    return result.reshape(targets.shape)


def learn(w: Weights, squares: Weights, context: np.ndarray, targets: np.ndarray, rate: float) -> None:
    """One step down the mean loss, in place; ``squares`` sums up squared slopes, which shorten later steps."""
    for name, (rows, slope) in gradients(w, context, targets).items():
        slope = slope / targets.size
        squares[name][rows] += slope * slope
        w[name][rows] -= rate * slope / np.sqrt(squares[name][rows] + 1e-8)
