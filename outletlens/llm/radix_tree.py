"""An adaptive radix tree over byte strings: small nodes list their children, large ones index them."""

from __future__ import annotations

FEW, SOME = 16, 48


class Node:
    """``path`` holds all bytes between the parent and here, so chains of single children take one node.

    Up to 16 children are found by a scan of their first bytes, up to 48 through a table of
    256 slot numbers, more in a table of 256 children.
    """

    __slots__ = ("path", "value", "slots", "children")

    def __init__(self, path: bytes, value: object = None):
        self.path, self.value = path, value
        self.slots, self.children = bytearray(), []

    def child(self, byte: int) -> Node | None:
        if self.slots is None:
            return self.children[byte]
        if len(self.slots) <= FEW:
            place = self.slots.find(byte)
        else:
            place = self.slots[byte] - 1
        return self.children[place] if place >= 0 else None

    def put(self, node: Node) -> None:
        """Add ``node``, or let it take the place of the child with the same first byte."""
        byte = node.path[0]
        if self.slots is None:
            self.children[byte] = node
            return
        small = len(self.slots) <= FEW
        place = self.slots.find(byte) if small else self.slots[byte] - 1
        if place >= 0:
            self.children[place] = node
        elif len(self.children) == SOME:
            wide = [None] * 256
            for other in [*self.children, node]:
                wide[other.path[0]] = other
            self.slots, self.children = None, wide
        else:
            self.children.append(node)
            if small and len(self.children) <= FEW:
                self.slots.append(byte)
            elif small:
                self.slots = bytearray(256)
                for number, other in enumerate(self.children, 1):
                    self.slots[other.path[0]] = number
            else:
                self.slots[byte] = len(self.children)

    def below(self) -> list[Node]:
        return [c for c in self.children if c is not None]


def common_length(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    low = 0
    while size - low > 1:
        middle = (low + size) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            size = middle
    return low


def insert(root: Node, key: bytes, value: object) -> None:
    """Store ``value`` under ``key``; ``root`` has an empty path."""
    parent, node, at = None, root, 0
    while True:
        if not key.startswith(node.path, at):
            shared = common_length(node.path, key[at:at + len(node.path)])
            fork = Node(node.path[:shared])
            node.path = node.path[shared:]
            fork.put(node)
            parent.put(fork)
            node = fork
        at += len(node.path)
        if at == len(key):
            node.value = value
            return
        found = node.child(key[at])
        if found is None:
            node.put(Node(key[at:], value))
            return
        parent, node = node, found
