"""Connected components: of whole tables, and of the links one task finds."""

from __future__ import annotations

from frostline.functions.graph import connected_components

__all__ = ["LocalUnion", "connected_components"]


class LocalUnion:
    """Union-find over positions, for the links one task finds."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        """Merge two sets; True if they were apart. The smaller root stays."""
        i, j = self.find(i), self.find(j)
        if i == j:
            return False
        self.parent[max(i, j)] = min(i, j)
        return True
