"""A small neural network that predicts a masked symbol from its left and right context.

Context embeddings are concatenated and passed through one tanh layer. The softmax is factored into a class and a
member of that class (Goodman 2001), so an exact probability needs 128 outputs instead of 4,096. Arrays hold one
example per column, which lets NumPy reduce along whole rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions, with `radius` context symbols per side. The last hidden unit is a bias fixed at 1."""

    radius: int = 2
    embedding: int = 12
    hidden: int = 24
    classes: int = 64
    members: int = 64

    @property
    def symbols(self) -> int:
        """Output vocabulary size. Also the ID of the extra padding symbol for positions outside the text."""
        return self.classes * self.members

    @property
    def layers(self) -> list[tuple[int, ...]]:
        return [
            (self.symbols + 1, self.embedding),
            (self.hidden, 2 * self.radius * self.embedding),
            (self.classes, self.hidden),
            (self.classes, self.members, self.hidden),
        ]


class _ForwardPass(NamedTuple):
    """Intermediate results of a forward pass, with examples sorted by class using the indices in `order`."""

    order: np.ndarray
    spans: list[tuple[int, slice]]
    inputs: np.ndarray
    hidden: np.ndarray
    chances: tuple[np.ndarray, np.ndarray]
    answers: tuple[np.ndarray, np.ndarray]


class WindowNetwork:
    """Network whose layers are views into one flat `parameters` vector, used for averaging and storage."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray | None = None):
        ends = np.cumsum([math.prod(layer) for layer in shape.layers])
        self.shape = shape
        self.parameters = (
            np.zeros(ends[-1], np.float32)
            if parameters is None
            else parameters.astype(np.float32)
        )
        views = (
            part.reshape(layer)
            for part, layer in zip(np.split(self.parameters, ends[:-1]), shape.layers)
        )
        self.embeddings, self.mixing, self.class_weights, self.member_weights = views

    @classmethod
    def untrained(
        cls, shape: NetworkShape, counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialize a network whose predictions approximate the unigram distribution in `counts`."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.parameters[:] = rng.normal(0, 0.1, len(network.parameters))
        smoothed = counts.reshape(shape.classes, shape.members) + 0.1
        network.class_weights[:, -1] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        network.member_weights[:, :, -1] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target given its row in `contexts`."""
        forward = self._forward(contexts, targets)
        columns = np.arange(len(targets))
        log_probs = np.zeros(len(targets))
        for probs, labels in zip(forward.chances, forward.answers):
            log_probs[forward.order] += np.log(
                np.maximum(probs[labels, columns], np.finfo(np.float32).tiny)
            )
        return log_probs

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood, in the same layout as `parameters`."""
        forward = self._forward(contexts, targets)
        grads = WindowNetwork(self.shape)
        for probs, labels in zip(forward.chances, forward.answers):
            probs[labels, np.arange(len(targets))] -= 1
        class_errors, member_errors = forward.chances

        grads.class_weights[:] = class_errors @ forward.hidden.T
        hidden_errors = self.class_weights.T @ class_errors
        for class_id, span in forward.spans:
            grads.member_weights[class_id] = (
                member_errors[:, span] @ forward.hidden[:, span].T
            )
            hidden_errors[:, span] += (
                self.member_weights[class_id].T @ member_errors[:, span]
            )
        hidden_errors *= 1 - forward.hidden**2

        grads.mixing[:] = hidden_errors @ forward.inputs
        input_errors = (hidden_errors.T @ self.mixing).ravel()
        indices = (
            np.arange(self.embeddings.size)
            .reshape(self.embeddings.shape)
            .take(contexts[forward.order], axis=0)
        )
        np.add.at(grads.embeddings.reshape(-1), indices.ravel(), input_errors)
        return grads.parameters

    def _forward(self, contexts: np.ndarray, targets: np.ndarray) -> _ForwardPass:
        order = np.argsort(targets, kind="stable")
        classes, members = np.divmod(targets[order], self.shape.members)
        bounds = np.searchsorted(classes, np.arange(self.shape.classes + 1)).tolist()
        spans = [
            (class_id, slice(*ends))
            for class_id, ends in enumerate(zip(bounds, bounds[1:]))
            if ends[0] < ends[1]
        ]

        inputs = self.embeddings.take(contexts.take(order, axis=0), axis=0).reshape(
            len(targets), -1
        )
        hidden = np.tanh(self.mixing @ inputs.T)
        hidden[-1] = 1
        member_logits = np.empty((self.shape.members, len(targets)), np.float32)
        for class_id, span in spans:
            np.matmul(
                self.member_weights[class_id],
                hidden[:, span],
                out=member_logits[:, span],
            )
        probs = _softmax(self.class_weights @ hidden), _softmax(member_logits)
        return _ForwardPass(order, spans, inputs, hidden, probs, (classes, members))


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits
