"""Deficit round-robin scheduling over token queues, computable from any output position.

Each round visits the queues in order. A queue adds its quantum to its deficit, emits as many whole
tokens as the deficit allows, and carries over the remainder. Empty queues are skipped, so their
share is redistributed proportionally. Since a queue can be split at any token, it has emitted
exactly ``floor(rounds * quantum)`` tokens after any number of rounds. Each task can therefore
compute its starting deficits without waiting for earlier windows.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

# Quanta and deficits are fixed-point fractions of a token. The largest quantum is one token.
FIXED_POINT_SCALE = 1 << 20


class RoundRobinSchedule(NamedTuple):
    """The token count and quantum of each queue. Quanta are scaled by ``FIXED_POINT_SCALE``."""

    tokens: np.ndarray
    quanta: np.ndarray

    @classmethod
    def weighted(cls, tokens: Sequence[int], weights: Sequence[float]) -> Self:
        """Build a schedule proportional to ``weights``. Quanta are at least 1 so all queues drain."""
        quanta = np.rint(
            np.divide(weights, max(weights) or 1) * FIXED_POINT_SCALE
        ).clip(1)
        return cls(np.array(tokens, np.int64), quanta.astype(np.int64))

    def sent_in_rounds(self, rounds: np.ndarray) -> np.ndarray:
        """Return each queue's emitted token count after each given number of complete rounds."""
        cycles, remainder = np.divmod(rounds[:, None], FIXED_POINT_SCALE)
        return np.minimum(
            cycles * self.quanta + remainder * self.quanta // FIXED_POINT_SCALE,
            self.tokens,
        )

    def sent_before(self, positions: np.ndarray) -> np.ndarray:
        """Return each queue's emitted token count before each given output position."""
        max_rounds = max(
            int(t) * FIXED_POINT_SCALE // int(q) + 1
            for t, q in zip(self.tokens, self.quanta)
        )
        rounds = np.zeros_like(positions)
        for bit in reversed(range(max_rounds.bit_length())):
            candidate = rounds + (1 << bit)
            rounds = np.where(
                self.sent_in_rounds(candidate).sum(axis=1) < positions,
                candidate,
                rounds,
            )
        sent = self.sent_in_rounds(rounds)
        next_round_tokens = self.sent_in_rounds(rounds + 1) - sent
        remaining = (positions - sent.sum(axis=1))[:, None] - (
            next_round_tokens.cumsum(axis=1) - next_round_tokens
        )
        return sent + remaining.clip(0, next_round_tokens)
