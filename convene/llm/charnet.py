"""A small convolutional network over characters, in numpy: how likely a marked stretch is of each kind."""

from __future__ import annotations

import numpy as np

#: Characters before, of and after the marked stretch that a window shows.
BEFORE, PIECE, AFTER = 24, 40, 8
SIZE = BEFORE + PIECE + AFTER
#: Characters that a filter sees at once.
REACH = 5

Parameters = dict[str, np.ndarray]


def initial(kinds: int, width: int = 8, filters: int = 24, hidden: int = 16, seed: int = 3) -> Parameters:
    """Random parameters. Characters outside the marked stretch have vectors of their own."""
    rng = np.random.default_rng(seed)
    shapes = {"embed": (256, width), "filter": (REACH * width, filters), "mix": (2 * filters, hidden), "out": (hidden, kinds)}
    made = {k: (rng.standard_normal(s) / np.sqrt(s[0] if k != "embed" else 1)).astype(np.float32) for k, s in shapes.items()}
    return made | {"shift": np.zeros(filters, np.float32), "bias": np.zeros(hidden, np.float32), "prior": np.zeros(kinds, np.float32)}


def _forward(p: Parameters, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    n, width = len(codes), p["embed"].shape[1]
    x = p["embed"][codes].reshape(n, -1)
    # Row i of a window's view holds its characters i to i + REACH - 1.
    view = np.lib.stride_tricks.as_strided(
        x, (n, SIZE - REACH + 1, REACH * width), (x.strides[0], width * x.itemsize, x.itemsize), writeable=False)
    seen = np.ascontiguousarray(view).reshape(-1, REACH * width)
    maps = np.maximum(seen @ p["filter"] + p["shift"], 0).reshape(n, SIZE - REACH + 1, -1)
    pooled = np.concatenate([maps.max(axis=1), maps.mean(axis=1)], axis=1)
    h = np.tanh(pooled @ p["mix"] + p["bias"])
    return seen, maps, pooled, h, h @ p["out"] + p["prior"]


def logits(p: Parameters, codes: np.ndarray, batch: int = 512) -> np.ndarray:
    """Log odds of every kind for each window of SIZE codes."""
    return np.concatenate([_forward(p, codes[i:i + batch])[-1] for i in range(0, len(codes), batch)] or [np.zeros((0, len(p["prior"])), np.float32)])


def _gradient(p: Parameters, codes: np.ndarray, wanted: np.ndarray) -> Parameters:
    seen, maps, pooled, h, z = _forward(p, codes)
    n, width, filters = len(codes), p["embed"].shape[1], p["filter"].shape[1]
    dz = np.nan_to_num(1 / (1 + np.exp(-z)) - wanted) / n
    dh = (dz @ p["out"].T) * (1 - h * h)
    dp = dh @ p["mix"].T
    dm = np.repeat(dp[:, None, filters:] / maps.shape[1], maps.shape[1], axis=1)
    best = maps.argmax(axis=1)[:, None]
    np.put_along_axis(dm, best, np.take_along_axis(dm, best, 1) + dp[:, None, :filters], 1)
    dm = (dm * (maps > 0)).reshape(-1, filters)
    ds = (dm @ p["filter"].T).reshape(n, maps.shape[1], REACH, width)
    dx = np.zeros((n, SIZE, width), np.float32)
    for i in range(REACH):
        dx[:, i:i + maps.shape[1]] += ds[:, :, i]
    flat = codes.ravel()
    embed = np.stack([np.bincount(flat, dx[:, :, i].ravel(), 256) for i in range(width)], axis=1)
    return {"embed": embed, "filter": seen.T @ dm, "shift": dm.sum(axis=0), "mix": pooled.T @ dh, "bias": dh.sum(axis=0),
            "out": h.T @ dz, "prior": dz.sum(axis=0)}


def train(p: Parameters, codes: np.ndarray, wanted: np.ndarray, passes: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 3) -> Parameters:
    """Parameters after ``passes`` of Adam over the windows in a seeded order.

    ``wanted`` has 1 for each kind that a window is of, 0 for others, and NaN where the window can't tell.
    """
    p, rng = {k: v.copy() for k, v in p.items()}, np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    steps = passes * -(-len(codes) // batch)
    order = (part for _ in range(passes) for part in np.split(rng.permutation(len(codes)), range(batch, len(codes), batch)))
    for step, part in enumerate(order, 1):
        slow = rate * (1 - 0.95 * step / steps)
        for k, g in _gradient(p, codes[part], wanted[part]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            p[k] -= (slow * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return p
