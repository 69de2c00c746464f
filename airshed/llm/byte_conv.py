"""A small convolutional network over bytes, trained and applied in numpy.

A text is cut into overlapping windows of fixed length. Filters of one or more
widths slide over a window; each keeps its largest response, and a linear layer
turns these into class scores. A filter over one-hot bytes is a table look-up,
and the gradient of a maximum reaches a single position, so both directions
are cheap without a deep-learning library.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

PAD = 256  # stands behind the end of a text; its weights stay zero


@dataclass
class ByteConvNet:
    """``tables[i]`` has one row of filter weights per offset and byte (offset * 257 + byte)."""

    window: int
    widths: tuple[int, ...]
    tables: list[np.ndarray]
    biases: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def windows(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All windows of the texts, and for each the index of its text. An empty text has one window of padding."""
        step = self.window - max(self.widths) + 1  # so that a filter sees every position
        counts = np.array([max(1, -(-(len(t) - max(self.widths) + 1) // step)) for t in texts], np.int64)
        out = np.full((int(counts.sum()), self.window), PAD, np.int32)
        row = 0
        for text, count in zip(texts, counts, strict=True):
            data = np.frombuffer(text, np.uint8)
            for start in range(0, count * step, step):
                part = data[start : start + self.window]
                out[row, : len(part)] = part
                row += 1
        return out, np.repeat(np.arange(len(texts)), counts)

    def pooled(self, windows: np.ndarray, positions: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest response of each filter per window and, if asked for, where it lies."""
        largest, where = [], []
        for width, table in zip(self.widths, self.tables, strict=True):
            n = self.window - width + 1
            responses = table[windows[:, :n]]
            for k in range(1, width):
                responses += table[windows[:, k : k + n] + k * (PAD + 1)]
            if positions:
                where.append(responses.argmax(1))
            largest.append(responses.max(1))
        return np.maximum(np.concatenate(largest, 1) + self.biases, 0), where

    def window_scores(self, windows: np.ndarray, block: int = 64) -> np.ndarray:
        """Log probabilities per window; blocks keep the responses in the processor's cache."""
        parts = [self.pooled(windows[i : i + block])[0] @ self.dense + self.dense_bias for i in range(0, len(windows), block)]
        return log_softmax(np.concatenate(parts))

    def predict(self, texts: Sequence[bytes], most: int = 4096) -> np.ndarray:
        """Class probabilities per text: the mean of its windows' log probabilities, normalised.

        Texts are scored in groups of about ``most`` windows; a longer text is scored on its own, in parts.
        """
        sums, counts = np.zeros((len(texts), len(self.dense_bias))), np.zeros(len(texts))
        overlap, span = max(self.widths) - 1, (self.window - max(self.widths) + 1) * most
        group: list[tuple[int, bytes]] = []

        def flush() -> None:
            if group:
                windows, owner = self.windows([part for _, part in group])
                owner = np.array([i for i, _ in group])[owner]
                np.add.at(sums, owner, self.window_scores(windows))
                np.add.at(counts, owner, 1)
                group.clear()

        held = 0
        for i, text in enumerate(texts):
            for start in range(0, max(1, len(text) - overlap), span):
                part = text[start : start + span + overlap]
                if held + len(part) > span:
                    flush()
                    held = 0
                group.append((i, part))
                held += len(part)
        flush()
        return np.exp(log_softmax(sums / np.maximum(counts, 1)[:, None]))


def log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(1, keepdims=True))


def train(
    texts: Sequence[bytes], labels: np.ndarray, classes: int, *, widths: tuple[int, ...], filters: int, window: int, epochs: int = 6, rate: float = 0.01, seed: int = 7
) -> ByteConvNet:
    """Fit a network on labelled texts (``labels`` are class indices) with Adam on the cross-entropy.

    ``filters`` is the number of filters of each width. The result depends on
    the arguments alone.
    """
    random = np.random.default_rng(seed)
    tables = [random.normal(0, 0.3 / width, (width * (PAD + 1), filters)).astype(np.float32) for width in widths]
    for table in tables:
        table[PAD :: PAD + 1] = 0
    total = filters * len(widths)
    net = ByteConvNet(window, widths, tables, np.zeros(total, np.float32), random.normal(0, 0.3, (total, classes)).astype(np.float32), np.zeros(classes, np.float32))
    windows, owner = net.windows(texts)
    targets = np.asarray(labels)[owner]
    parameters = [*net.tables, net.biases, net.dense, net.dense_bias]
    first, second, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    batches = max(1, len(windows) // 64)
    for epoch in range(epochs):
        for rows in np.array_split(random.permutation(len(windows)), batches):
            pooled, where = net.pooled(windows[rows], positions=True)
            error = np.exp(log_softmax(pooled @ net.dense + net.dense_bias))
            error[np.arange(len(rows)), targets[rows]] -= 1
            error /= len(rows)
            back = (error @ net.dense.T) * (pooled > 0)
            gradients = []
            for i, width in enumerate(widths):
                share = back[:, i * filters : (i + 1) * filters]
                gradient = np.zeros_like(net.tables[i])
                columns = np.broadcast_to(np.arange(filters), share.shape)
                for k in range(width):
                    seen = windows[rows[:, None], where[i] + k] + k * (PAD + 1)
                    np.add.at(gradient, (seen, columns), share)
                gradient[PAD :: PAD + 1] = 0
                gradients.append(gradient)
            gradients += [back.sum(0), pooled.T @ error, error.sum(0)]
            step += 1
            pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for p, g, m, v in zip(parameters, gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (pace * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return net
