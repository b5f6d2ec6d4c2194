"""An adaptive radix tree over byte keys of whole turns.

Nodes hold their children in one of three layouts and grow into the next when it is
full.  A path without branches is one edge.  Turn ids have a fixed width and are
written most significant byte first, so bytes order like ids, and a depth that is a
multiple of the width is a sequence of whole turns.
"""

from __future__ import annotations


class Few:
    """Up to 16 children: their bytes, and the children in the same order."""

    __slots__ = ("bytes", "nodes")

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int):
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node):
        at = self.bytes.find(byte)
        if at >= 0:
            self.nodes[at] = node
        elif len(self.nodes) < 16:
            self.bytes.append(byte)
            self.nodes.append(node)
        else:
            return Some(self).put(byte, node)
        return self


class Some:
    """Up to 48 children: for every byte the place of its child."""

    __slots__ = ("places", "nodes")

    def __init__(self, few: Few):
        self.places, self.nodes = bytearray(256), [None, *few.nodes]
        for at, byte in enumerate(few.bytes, 1):
            self.places[byte] = at

    def get(self, byte: int):
        return self.nodes[self.places[byte]]

    def put(self, byte: int, node: Node):
        if self.places[byte]:
            self.nodes[self.places[byte]] = node
        elif len(self.nodes) <= 48:
            self.places[byte] = len(self.nodes)
            self.nodes.append(node)
        else:
            return All(self).put(byte, node)
        return self


class All:
    """A child for every byte."""

    __slots__ = ("nodes",)

    def __init__(self, some: Some):
        self.nodes = [some.nodes[at] for at in some.places]

    def get(self, byte: int):
        return self.nodes[byte]

    def put(self, byte: int, node: Node):
        self.nodes[byte] = node
        return self


class Node:
    """``edge``: the bytes from the branch to here; ``key``: the number of the key that ends here, or None."""

    __slots__ = ("edge", "key", "children")

    def __init__(self, edge: bytes, key: int | None = None):
        self.edge, self.key, self.children = edge, key, Few()


def insert(root: Node, key: bytes, number: int) -> None:
    """Add a key that the tree does not hold yet; the root has no edge."""
    node, at = root, 0
    while at < len(key):
        child = node.children.get(key[at])
        if child is None:
            node.children = node.children.put(key[at], Node(key[at:], number))
            return
        if not key.startswith(child.edge, at):
            same = next((i for i, (x, y) in enumerate(zip(child.edge, key[at:])) if x != y), len(key) - at)
            upper = Node(child.edge[:same])
            child.edge = child.edge[same:]
            upper.children.put(child.edge[0], child)
            node.children = node.children.put(key[at], upper)
            child = upper
        node, at = child, at + len(child.edge)
    node.key = number


def walk(root: Node) -> list[tuple[Node, int, int]]:
    """All nodes, each after its parent: the node, the number of bytes down to it, and the place of its parent in the list."""
    out = [(root, 0, -1)]
    for place, (node, depth, _) in enumerate(out):
        out.extend((child, depth + len(child.edge), place) for child in node.children.nodes if child is not None)
    return out
