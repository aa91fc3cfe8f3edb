"""Character tagger: a bidirectional LSTM whose scores feed a linear-chain CRF, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Lstm:
    """One direction over a batch: inputs (time, batch, in), states (time, batch, hidden)."""

    def __init__(self, n_in: int, n_hidden: int, rng: np.random.Generator):
        self.h = n_hidden
        self.w = (rng.standard_normal((n_in + n_hidden, 4 * n_hidden)) / np.sqrt(n_in + n_hidden)).astype(np.float32)
        self.b = np.zeros(4 * n_hidden, dtype=np.float32)
        self.b[n_hidden:2 * n_hidden] = 1

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        steps, batch, n_in = x.shape
        h = c = np.zeros((batch, self.h), dtype=np.float32)
        pre = x @ self.w[:n_in] + self.b
        out, kept = np.empty((steps, batch, self.h), dtype=np.float32), []
        for t in range(steps):
            z = pre[t] + h @ self.w[n_in:]
            s = _sigmoid(z[:, :3 * self.h])
            i, f, o = s[:, :self.h], s[:, self.h:2 * self.h], s[:, 2 * self.h:]
            g = np.tanh(z[:, 3 * self.h:])
            before, c = (h, c), f * c + i * g
            tc = np.tanh(c)
            h = o * tc
            out[t] = h
            kept.append((before, i, f, o, g, tc))
        return out, kept

    def backward(self, x: np.ndarray, kept: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gradients of the weights, the bias and the inputs."""
        steps, batch, n_in = x.shape
        dz_all = np.empty((steps, batch, 4 * self.h), dtype=np.float32)
        h_all = np.empty((steps, batch, self.h), dtype=np.float32)
        dh = dc = np.zeros((batch, self.h), dtype=np.float32)
        for t in range(steps - 1, -1, -1):
            (h0, c0), i, f, o, g, tc = kept[t]
            dh = dh + d_out[t]
            dc = dc + dh * o * (1 - tc * tc)
            dz = np.hstack([dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)])
            dz_all[t], h_all[t] = dz, h0
            dh, dc = dz @ self.w[n_in:].T, dc * f
        flat = dz_all.reshape(-1, 4 * self.h)
        dw = np.vstack([x.reshape(-1, n_in).T @ flat, h_all.reshape(-1, self.h).T @ flat])
        return dw, flat.sum(axis=0), dz_all @ self.w[:n_in].T


class Tagger:
    """Tags every symbol of equally long windows; symbols and tags are small integers, windows are (batch, time)."""

    def __init__(self, n_symbols: int, n_tags: int, width: int = 12, hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.embed = (0.3 * rng.standard_normal((n_symbols, width))).astype(np.float32)
        self.ahead, self.back = Lstm(width, hidden, rng), Lstm(width, hidden, rng)
        self.out = (rng.standard_normal((2 * hidden, n_tags)) / np.sqrt(2 * hidden)).astype(np.float32)
        self.bias = np.zeros(n_tags, dtype=np.float32)
        self.move = np.zeros((n_tags, n_tags), dtype=np.float32)

    def _weights(self) -> list[np.ndarray]:
        return [self.embed, self.ahead.w, self.ahead.b, self.back.w, self.back.b, self.out, self.bias, self.move]

    def _forward(self, symbols: np.ndarray) -> tuple:
        x = self.embed[symbols.T]
        a, kept_a = self.ahead.forward(x)
        b, kept_b = self.back.forward(x[::-1])
        states = np.concatenate([a, b[::-1]], axis=2)
        return x, kept_a, kept_b, states, states @ self.out + self.bias

    def _crf(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the negative log-likelihood for the scores and the moves between tags."""
        steps, batch, n = scores.shape
        move = np.exp(self.move)
        up = np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, back = np.empty_like(up), np.empty_like(up)
        ahead[0] = up[0] / up[0].sum(axis=1, keepdims=True)
        for t in range(1, steps):
            a = ahead[t - 1] @ move * up[t]
            ahead[t] = a / a.sum(axis=1, keepdims=True)
        back[-1] = 1
        for t in range(steps - 2, -1, -1):
            b = (back[t + 1] * up[t + 1]) @ move.T
            back[t] = b / b.sum(axis=1, keepdims=True)
        share = ahead * back
        share /= share.sum(axis=2, keepdims=True)
        pair = ahead[:-1, :, :, None] * move * (back[1:] * up[1:])[:, :, None, :]
        d_move = (pair / pair.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
        np.add.at(d_move, (tags.T[:-1].ravel(), tags.T[1:].ravel()), -1)
        share[np.arange(steps)[:, None], np.arange(batch), tags.T] -= 1
        return share, d_move

    def fit(self, symbols: np.ndarray, tags: np.ndarray, steps: int, batch: int = 48, rate: float = 0.015, seed: int = 6) -> Tagger:
        rng = np.random.default_rng(seed)
        first = [np.zeros_like(w) for w in self._weights()]
        second = [np.zeros_like(w) for w in self._weights()]
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(symbols), batch)
            x, kept_a, kept_b, states, scores = self._forward(symbols[pick])
            d_scores, d_move = self._crf(scores, tags[pick])
            d_states = d_scores @ self.out.T
            h = self.ahead.h
            wa, ba, xa = self.ahead.backward(x, kept_a, d_states[:, :, :h])
            wb, bb, xb = self.back.backward(x[::-1], kept_b, d_states[::-1, :, h:])
            d_embed = np.zeros_like(self.embed)
            np.add.at(d_embed, symbols[pick].T, xa + xb[::-1])
            d_out = np.einsum("tbh,tbk->hk", states, d_scores)
            grads = [d_embed, wa, ba, wb, bb, d_out, d_scores.sum(axis=(0, 1)), d_move]
            size = np.sqrt(sum(float((g * g).sum()) for g in grads)) / batch
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1))) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for w, g, m, v in zip(self._weights(), grads, first, second, strict=True):
                g = g / batch / max(1.0, size / 5)
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= (pace * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
        return self

    def tag(self, symbols: np.ndarray) -> np.ndarray:
        """The likeliest tags of every window (Viterbi)."""
        scores = self._forward(symbols)[-1]
        steps, batch, n = scores.shape
        best, come = scores[0], np.empty((steps, batch, n), dtype=np.int8)
        for t in range(1, steps):
            ways = best[:, :, None] + self.move
            come[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        path = np.empty((steps, batch), dtype=np.int64)
        path[-1] = best.argmax(axis=1)
        for t in range(steps - 1, 0, -1):
            path[t - 1] = come[t][np.arange(batch), path[t]]
        return path.T
