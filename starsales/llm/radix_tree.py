"""An adaptive radix tree: byte strings in order, with inner nodes that grow as they fill."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

#: Children that a node holds as a sorted list, and as a list with an index, before it takes all 256.
SORTED_CHILDREN, INDEXED_CHILDREN = 16, 48


def common_length(a: bytes, b: bytes) -> int:
    """The number of bytes that both strings begin with."""
    size = min(len(a), len(b))
    differing = (int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length()
    return size - (differing + 7) // 8


class Node:
    """The bytes that all keys below share (``path``), the values that end here, and the children.

    Up to 16 children stand in the order of their next byte (``index``).  Up to 48 stand in the order
    of their arrival, and ``index`` has the place of each of the 256 bytes.  With more, every byte has
    a place of its own and there is no index.
    """

    __slots__ = ("path", "values", "index", "children")

    def __init__(self, path: bytes):
        self.path, self.values, self.index, self.children = path, [], bytearray(), []

    def child(self, byte: int) -> Node | None:
        if self.index is None:
            return self.children[byte]
        if len(self.index) == 256:
            place = self.index[byte]
            return self.children[place - 1] if place else None
        place = self.index.find(byte)
        return self.children[place] if place >= 0 else None

    def add(self, byte: int, child: Node) -> None:
        """Take a child for a byte that has none, in a larger layout if this one is full."""
        if self.index is not None and len(self.index) < 256 and len(self.children) == SORTED_CHILDREN:
            places = bytearray(256)
            for place, held in enumerate(self.index, start=1):
                places[held] = place
            self.index = places
        elif self.index is not None and len(self.index) == 256 and len(self.children) == INDEXED_CHILDREN:
            self.children = [self.children[place - 1] if place else None for place in self.index]
            self.index = None
        if self.index is None:
            self.children[byte] = child
        elif len(self.index) == 256:
            self.children.append(child)
            self.index[byte] = len(self.children)
        else:
            place = bisect_left(self.index, byte)
            self.index.insert(place, byte)
            self.children.insert(place, child)

    def in_order(self) -> Iterator[tuple[int, Node]]:
        """The children by their next byte."""
        if self.index is not None and len(self.index) < 256:
            return zip(self.index, self.children)
        return ((byte, child) for byte in range(256) if (child := self.child(byte)))

    def split(self, at: int) -> None:
        """End the path after ``at`` bytes; the rest of it, and all that is here, moves to a child."""
        rest = Node(self.path[at + 1:])
        rest.values, rest.index, rest.children = self.values, self.index, self.children
        byte, self.path = self.path[at], self.path[:at]
        self.values, self.index, self.children = [], bytearray([byte]), [rest]


class RadixTree:
    """Values by byte string.  A key may be the beginning of another one, or be empty."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value: object) -> None:
        node, at = self.root, 0
        while True:
            if not key.startswith(node.path, at):
                node.split(common_length(node.path, key[at:at + len(node.path)]))
            at += len(node.path)
            if at == len(key):
                node.values.append(value)
                return
            below = node.child(key[at])
            if below is None:
                leaf = Node(key[at + 1:])
                leaf.values.append(value)
                node.add(key[at], leaf)
                return
            node, at = below, at + 1

    def walk(self) -> Iterator[tuple[int, bytes, list]]:
        """Every node before those below it, in the order of the keys.

        Gives the length of the part above the node, the bytes that the node adds to it, and the
        values of the key that ends there.
        """
        waiting = [(0, b"", self.root)]
        while waiting:
            above, byte, node = waiting.pop()
            added = byte + node.path
            yield above, added, node.values
            waiting.extend((above + len(added), bytes([b]), child) for b, child in reversed(list(node.in_order())))
