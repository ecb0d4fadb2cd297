"""A bidirectional gated recurrent network with attention pooling, in numpy.

Each word enters as the embedding of the word itself, if it is known, next to the mean
embedding of its character trigrams.  ``Network.train`` fits all parameters by gradient
descent; ``Network.logits`` scores many windows at once.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 12
PART = 8                 # size of the word and of the character embedding
TRIGRAMS = 2048          # buckets of character trigrams
LENGTH = 32              # words in a window


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run_gru(inputs: np.ndarray, u: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after each step for projected inputs of shape (steps, windows, 3 * HIDDEN)."""
    h, states, cache = np.zeros((inputs.shape[1], HIDDEN), dtype=u.dtype), [], []
    for x in inputs:
        a = h @ u
        gates = sigmoid(x[:, :2 * HIDDEN] + a[:, :2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        n = np.tanh(x[:, 2 * HIDDEN:] + r * a[:, 2 * HIDDEN:])
        if keep:
            cache.append((h, z, r, n, a[:, 2 * HIDDEN:]))
        h = n + z * (h - n)
        states.append(h)
    return np.stack(states), cache


def gru_gradients(d_states: np.ndarray, u: np.ndarray, cache: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of ``u``."""
    d_inputs, d_u, dh = np.zeros((*d_states.shape[:2], 3 * HIDDEN), dtype=u.dtype), np.zeros_like(u), 0
    for t in range(len(cache) - 1, -1, -1):
        h, z, r, n, a = cache[t]
        dh = dh + d_states[t]
        dn = dh * (1 - z) * (1 - n * n)
        d_gates = np.concatenate([dh * (h - n) * z * (1 - z), dn * a * r * (1 - r)], axis=1)
        d_inputs[t] = np.concatenate([d_gates, dn], axis=1)
        da = np.concatenate([d_gates, dn * r], axis=1)
        d_u += h.T @ da
        dh = dh * z + da @ u.T
    return d_inputs, d_u


def trigram_table(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character trigrams of the words, in order, and where each word's begin."""
    padded = [b"<" + w + b">" for w in words]
    data = np.frombuffer(b"".join(padded) + b"  ", dtype=np.uint8).astype(np.uint32)
    code = ((data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]) * np.uint32(2654435761)
    sizes = np.array([len(p) for p in padded])
    begin = np.cumsum(sizes) - sizes
    n = sizes - 2
    at = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
    return (code >> np.uint32(21))[at].astype(np.int64), np.cumsum(n) - n


class Network:
    def __init__(self, log_odds: dict[bytes, float], seed: int = 3):
        """Known words start from how much more often labelled texts of class 1 hold them."""
        draw = np.random.default_rng(seed)
        self.known = {w: i + 1 for i, w in enumerate(log_odds)}
        words = draw.normal(0, 0.1, (len(log_odds) + 1, PART))
        words[1:, 0] = list(log_odds.values())
        scale = 1 / np.sqrt(2 * PART)
        self.p = {k: v.astype(np.float32) for k, v in {
            "words": words, "trigrams": draw.normal(0, 0.1, (TRIGRAMS, PART)),
            "w0": draw.normal(0, scale, (2 * PART, 3 * HIDDEN)), "w1": draw.normal(0, scale, (2 * PART, 3 * HIDDEN)),
            "b0": np.zeros(3 * HIDDEN), "b1": np.zeros(3 * HIDDEN),
            "u0": draw.normal(0, 0.25, (HIDDEN, 3 * HIDDEN)), "u1": draw.normal(0, 0.25, (HIDDEN, 3 * HIDDEN)),
            "a": draw.normal(0, 0.25, (2 * HIDDEN, HIDDEN)), "v": draw.normal(0, 0.25, HIDDEN),
            "out": draw.normal(0, 0.25, 2 * HIDDEN), "bias": np.zeros(1)}.items()}
        self.shift = 0.0

    def embed(self, words: list[bytes]) -> tuple[np.ndarray, tuple]:
        ids = np.array([self.known.get(w, 0) for w in words], dtype=np.int64)
        grams, begin = trigram_table(words)
        counts = np.diff(np.append(begin, len(grams)))
        chars = np.add.reduceat(self.p["trigrams"][grams], begin, axis=0) / counts[:, None].astype(np.float32)
        return np.concatenate([self.p["words"][ids], chars], axis=1), (ids, grams, counts)

    def project(self, table: np.ndarray) -> list[np.ndarray]:
        """Inputs of both directions for every word, and last for padding, which keeps the state."""
        rest = np.concatenate([np.full(HIDDEN, 30), np.zeros(2 * HIDDEN)]).astype(np.float32)[None]
        return [np.concatenate([table @ self.p[f"w{k}"] + self.p[f"b{k}"], rest]) for k in (0, 1)]

    def pool(self, states: np.ndarray, pad: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        u = np.tanh(states @ self.p["a"])
        score = np.where(pad, np.float32(-1e9), u @ self.p["v"])
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        return (share[..., None] * states).sum(axis=0), share, u

    def logits(self, words: list[bytes], windows: np.ndarray, batch: int = 4096) -> np.ndarray:
        """Scores of windows, given as rows of word numbers; len(words) stands for padding."""
        inputs = self.project(self.embed(words)[0])
        out = np.zeros(len(windows), dtype=np.float32)
        for a in range(0, len(windows), batch):
            ids = windows[a:a + batch].T
            ahead = run_gru(inputs[0][ids], self.p["u0"])[0]
            back = run_gru(inputs[1][ids[::-1]], self.p["u1"])[0][::-1]
            pooled = self.pool(np.concatenate([ahead, back], axis=2), ids == len(words))[0]
            out[a:a + batch] = pooled @ self.p["out"] + self.p["bias"]
        return out

    def gradients(self, words: list[bytes], windows: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        p, ids = self.p, windows.T
        table, (known, grams, counts) = self.embed(words)
        inputs = self.project(table)
        ahead, cache0 = run_gru(inputs[0][ids], p["u0"], keep=True)
        back, cache1 = run_gru(inputs[1][ids[::-1]], p["u1"], keep=True)
        states = np.concatenate([ahead, back[::-1]], axis=2)
        pooled, share, u = self.pool(states, ids == len(words))
        d = ((sigmoid(pooled @ p["out"] + p["bias"]) - truth) / len(truth)).astype(np.float32)
        g = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * p["out"]
        d_share = (states * d_pooled).sum(axis=2)
        d_score = share * (d_share - (share * d_share).sum(axis=0))
        d_u = d_score[..., None] * p["v"] * (1 - u * u)
        g["v"] = (d_score[..., None] * u).sum(axis=(0, 1))
        g["a"] = np.einsum("tbi,tbj->ij", states, d_u)
        d_states = share[..., None] * d_pooled + d_u @ p["a"].T
        d_table = np.zeros((len(words) + 1, 2 * PART), dtype=np.float32)
        for k, (part, order, cache) in enumerate(((d_states[..., :HIDDEN], ids, cache0),
                                                  (d_states[::-1, :, HIDDEN:], ids[::-1], cache1))):
            d_inputs, g[f"u{k}"] = gru_gradients(part, p[f"u{k}"], cache)
            flat = np.zeros((len(words) + 1, 3 * HIDDEN), dtype=np.float32)
            np.add.at(flat, order.ravel(), d_inputs.reshape(-1, 3 * HIDDEN))
            g[f"w{k}"], g[f"b{k}"] = table.T @ flat[:-1], flat[:-1].sum(axis=0)
            d_table[:-1] += flat[:-1] @ p[f"w{k}"].T
        g["words"], g["trigrams"] = np.zeros_like(p["words"]), np.zeros_like(p["trigrams"])
        np.add.at(g["words"], known, d_table[:-1, :PART])
        np.add.at(g["trigrams"], grams, np.repeat(d_table[:-1, PART:] / counts[:, None], counts, axis=0))
        return g

    def train(self, windows: list[list[bytes]], truth: np.ndarray, steps: int = 400, batch: int = 128,
              rate: float = 1e-2, seed: int = 4) -> None:
        """Adam over shuffled batches; rerunning gives the same network."""
        draw, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for _ in range(-(-steps * batch // len(windows))):
            order = draw.permutation(len(windows))
            for a in range(0, len(order), batch):
                own = order[a:a + batch]
                words, rows = number_words([windows[i] for i in own])
                step += 1
                for k, g in self.gradients(words, rows, truth[own]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    self.p[k] -= (rate * first[k] / (1 - 0.9 ** step)
                                  / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


def number_words(windows: list[list[bytes]]) -> tuple[list[bytes], np.ndarray]:
    """Distinct words, and each window as numbers of them, padded to LENGTH."""
    index: dict[bytes, int] = {}
    rows = [[index.setdefault(w, len(index)) for w in window] for window in windows]
    return list(index), np.array([r + [len(index)] * (LENGTH - len(r)) for r in rows], dtype=np.int64)
