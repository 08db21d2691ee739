"""Persistent strings for edit scripts, with shared prefixes and logarithmic-time comparison."""

from __future__ import annotations

# Base and Mersenne prime modulus of the rolling hash.
HASH_BASE = 1_000_003
HASH_MODULUS = (1 << 61) - 1


class LinkedString:
    """A string stored as its last ``symbol`` and a link to its prefix. ``LinkedString()`` is the empty string.

    Appending does not copy the prefix. ``ancestors[n]`` is the prefix that is ``2 ** n`` symbols shorter (binary
    lifting), and ``digest`` is a rolling hash of all symbols.
    """

    __slots__ = ("ancestors", "digest", "length", "symbol")

    def __init__(self, before: LinkedString | None = None, symbol: str = ""):
        self.symbol = symbol
        self.length = 0
        self.digest = 0
        self.ancestors = []
        if before is not None:
            self.length = before.length + 1
            self.digest = (before.digest * HASH_BASE + ord(symbol)) % HASH_MODULUS
            self.ancestors.append(before)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def __str__(self) -> str:
        symbols, node = [], self
        while node.length:
            symbols.append(node.symbol)
            node = node.ancestors[0]
        return "".join(reversed(symbols))

    def prefix(self, length: int) -> LinkedString:
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def __lt__(self, other: LinkedString) -> bool:
        """Compare lexicographically. Both strings must share the same empty root node."""
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].digest != right.ancestors[level].digest
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        # According to the hashes, the longest common prefix ends just before these two nodes. A shared parent
        # confirms this in one step. After a hash collision, keep walking back to a common ancestor; the earliest
        # difference determines the order.
        is_less = self.length < other.length
        while left is not right:
            if left.symbol != right.symbol:
                is_less = left.symbol < right.symbol
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less
