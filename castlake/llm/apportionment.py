"""Proportional allocation using exact rational arithmetic."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: Fraction, weights: Sequence, caps: Sequence
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other shares."""
    weights = list(map(Fraction, weights))
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    eligible_indices = (index for index, weight in enumerate(weights) if weight > 0)
    for index in sorted(
        eligible_indices, key=lambda index: caps[index] / weights[index]
    ):
        shares[index] = min(
            Fraction(caps[index]), total * weights[index] / remaining_weight
        )
        total -= shares[index]
        remaining_weight -= weights[index]
    return shares


def sainte_lague(votes: Sequence, seats: int) -> list[int]:
    """Allocate seats by highest quotient, votes / (2 * seats held + 1), breaking ties by index.

    Most seats are assigned up front with a divisor that cannot over-allocate, so the running time
    depends on the number of parties rather than seats. If there are no votes, no seats are assigned.
    """
    votes = list(map(Fraction, votes))
    if not any(votes):
        return [0] * len(votes)
    seats_per_vote = max(0, seats - Fraction(len(votes), 2)) / sum(votes)
    allocated = [math.floor(vote * seats_per_vote + Fraction(1, 2)) for vote in votes]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -votes[party] / (2 * allocated[party] + 1), party

    heap = [make_heap_entry(party) for party in range(len(votes))]
    heapq.heapify(heap)
    for _ in range(seats - sum(allocated)):
        _, party = heap[0]
        allocated[party] += 1
        heapq.heapreplace(heap, make_heap_entry(party))
    return allocated
