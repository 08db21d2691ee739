"""Shapley values as the exact solution of a weighted least-squares problem (Charnes et al., 1988).

Among additive models whose terms sum to the value of the grand coalition, Shapley values give the best fit to all
coalition values under the Shapley kernel. A coalition is a bitmask of players, and the empty coalition has value 0.
"""

from __future__ import annotations

from fractions import Fraction
from math import comb

Matrix = list[list[Fraction]]


def kernel_weight(n_players: int, coalition: int) -> Fraction:
    """Return the weight of a coalition's squared error. The empty and grand coalitions fit exactly, so they get 0."""
    size = coalition.bit_count()
    if size in (0, n_players):
        return Fraction(0)
    return Fraction(n_players - 1, comb(n_players, size) * size * (n_players - size))


def compute_shapley_coefficients(n_players: int) -> Matrix:
    """Return the coefficient of each coalition's value in each player's Shapley value.

    The normal equations, augmented with the efficiency constraint and its Lagrange multiplier, have the same matrix
    for every game and a right-hand side that is linear in the coalition values. A single solve with one column per
    coalition therefore covers all games.
    """
    coalitions = range(1 << n_players)
    players = range(n_players)
    weighted = [
        [kernel_weight(n_players, mask) * (mask >> player & 1) for mask in coalitions]
        for player in players
    ]
    gram = [
        [
            sum(row[mask] for mask in coalitions if mask >> player & 1)
            for player in players
        ]
        for row in weighted
    ]
    lhs = [
        *([*row, Fraction(1)] for row in gram),
        [Fraction(1)] * n_players + [Fraction(0)],
    ]
    rhs = [*weighted, [Fraction(mask == coalitions[-1]) for mask in coalitions]]
    return solve_linear_system(lhs, rhs)[:n_players]


def solve_linear_system(lhs: Matrix, rhs: Matrix) -> Matrix:
    """Solve ``lhs @ x == rhs`` for ``x`` by Gauss-Jordan elimination. ``lhs`` must be invertible."""
    rows, size = [
        [*lhs_row, *rhs_row] for lhs_row, rhs_row in zip(lhs, rhs, strict=True)
    ], len(lhs)
    for column in range(size):
        pivot_row = rows.pop(next(i for i in range(column, size) if rows[i][column]))
        pivot_row = [value / pivot_row[column] for value in pivot_row]
        rows = [
            [
                value - row[column] * pivot_value
                for value, pivot_value in zip(row, pivot_row, strict=True)
            ]
            for row in rows
        ]
        rows.insert(column, pivot_row)
    return [row[size:] for row in rows]
