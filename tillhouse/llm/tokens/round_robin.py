"""Closed-form deficit round-robin scheduling over token queues.

Based on Shreedhar and Varghese, "Efficient fair queuing using deficit round robin" (SIGCOMM 1995).
In each cycle, every queue adds its quantum to its deficit, sends that many whole tokens, and carries
over the fractional remainder. The quanta sum to one window. When a queue is exhausted, a new phase
starts with the remaining quanta rescaled to fill the window.

Within a phase, the number of tokens sent after any number of cycles takes one multiplication. A task
can therefore position any segment of any queue, deficits included, without replaying earlier cycles.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

# Fixed-point units per token for quanta and deficits; 2^35 cycles still fit in 64 bits.
QUANTUM_SCALE = 2**28

# Number of (cycle, queue) pairs computed per chunk, to limit memory use with thousands of queues.
CHUNK_CELLS = 2**16


class Phase(NamedTuple):
    """A run of cycles with the same active queues and quanta, plus the initial state of each queue."""

    cycles: int
    sent: np.ndarray
    deficits: np.ndarray
    quanta: np.ndarray


class Schedule:
    """Maps every token in every queue to its position in the output stream.

    Queues with a zero share wait until all others are exhausted, and are then weighted by length.
    """

    def __init__(self, lengths: Sequence[int], shares: Sequence[Fraction], window: int):
        self.lengths = np.array(lengths, np.int64)
        self.window = window
        self.phases: list[Phase] = []
        sent = deficits = np.zeros_like(self.lengths)
        while any(remaining := (self.lengths - sent).tolist()):
            weights = [
                share if tokens else 0
                for share, tokens in zip(shares, remaining, strict=True)
            ]
            weights = weights if any(weights) else remaining
            total = sum(weights)
            quanta = [weight * window * QUANTUM_SCALE // total for weight in weights]
            units_needed = [
                tokens * QUANTUM_SCALE - deficit
                for tokens, deficit in zip(remaining, deficits.tolist(), strict=True)
            ]
            cycles = min(
                -(-units // quantum)
                for units, quantum in zip(units_needed, quanta, strict=True)
                if quantum
            )
            self.phases.append(
                phase := Phase(cycles, sent, deficits, np.array(quanta, np.int64))
            )
            sent = self._sent(phase, cycles)
            deficits = (
                deficits + cycles * (phase.quanta % QUANTUM_SCALE)
            ) % QUANTUM_SCALE

    def _sent(self, phase: Phase, cycles: int | np.ndarray) -> np.ndarray:
        """Return the cumulative number of tokens sent by each queue after ``cycles`` cycles of ``phase``."""
        whole, fractional = np.divmod(phase.quanta, QUANTUM_SCALE)
        token_budget = (
            cycles * whole + (phase.deficits + cycles * fractional) // QUANTUM_SCALE
        )
        return np.minimum(phase.sent + token_budget, self.lengths)

    def turns(self, queue: int, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the queue and output start offsets of each turn that sends the queue's tokens in ``[start, stop)``."""
        queue_offsets, output_offsets = [], []
        for phase in self.phases:
            phase_start = max(start, int(phase.sent[queue]))
            phase_stop = min(stop, int(self._sent(phase, phase.cycles)[queue]))
            if phase_start < phase_stop:
                cycles = self._sending_cycles(phase, queue, phase_start, phase_stop)
                for chunk in np.array_split(
                    cycles[:, None], len(cycles) * len(self.lengths) // CHUNK_CELLS + 1
                ):
                    sent_before = self._sent(phase, chunk)
                    sent_after = self._sent(phase, chunk + 1)
                    queue_offsets.append(sent_before[:, queue].copy())
                    output_offsets.append(
                        sent_after[:, :queue].sum(axis=1)
                        + sent_before[:, queue:].sum(axis=1)
                    )
        return np.concatenate(queue_offsets), np.concatenate(output_offsets)

    @staticmethod
    def _sending_cycles(phase: Phase, queue: int, start: int, stop: int) -> np.ndarray:
        sent, deficit, quantum = (
            int(state[queue]) for state in (phase.sent, phase.deficits, phase.quanta)
        )

        def find_cycle(token_offset: int) -> int:
            return ((token_offset - sent + 1) * QUANTUM_SCALE - deficit - 1) // quantum

        if quantum < QUANTUM_SCALE:
            return np.array(
                [find_cycle(token_offset) for token_offset in range(start, stop)]
            )
        return np.arange(find_cycle(start), find_cycle(stop - 1) + 1)
