"""Cheapest edits that turn a sequence of speakers into a regular conversation."""

from __future__ import annotations

from functools import lru_cache

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: What stood last in the repaired conversation: nothing, a system, a user or an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
#: A conversation may end here: empty, or after an assistant's message.
ENDS = (START, ASSISTANT)
#: The state after a message that a new or changed role fits: users and assistants take turns.
FOLLOWING = (USER, USER, ASSISTANT, USER)
#: The state after a message that keeps its role, where that is regular.
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Edits:
    """The edits up to one place, as a node behind the edits before it, which it shares with others.

    ``back[i]`` is the node 2**i edits earlier.  ``mark`` is a rolling hash of all edits so far.
    """

    __slots__ = ("back", "edit", "length", "mark")

    def __init__(self, before: Edits | None = None, edit: str = ""):
        self.edit = edit
        if before is None:
            self.back, self.length, self.mark = (), 0, 0
            return
        back = [before]
        while len(back[-1].back) >= len(back):
            back.append(back[-1].back[len(back) - 1])
        self.back, self.length = tuple(back), before.length + 1
        self.mark = (before.mark * _BASE + ord(edit)) % _PRIME

    def first(self, length: int) -> Edits:
        node = self
        while node.length > length:
            node = node.back[(node.length - length).bit_length() - 1]
        return node

    def __str__(self) -> str:
        edits, node = [], self
        while node.length:
            edits.append(node.edit)
            node = node.back[0]
        return "".join(reversed(edits))


def _equal(one: Edits, other: Edits) -> bool:
    """Whether two nodes of one length hold the same edits; ends where they share a node."""
    while one is not other and one.length:
        if one.edit != other.edit:
            return False
        one, other = one.back[0], other.back[0]
    return True


def comes_first(one: Edits, other: Edits) -> bool:
    """Whether the edits of ``one`` come before those of ``other`` in ASCII order.

    Ancestors with different hashes lead back to the first edit that differs.  Equal hashes before it are verified.
    """
    length = min(one.length, other.length)
    x, y = one.first(length), other.first(length)
    if x.mark == y.mark:
        return one.length < other.length if _equal(x, y) else str(one) < str(other)
    for i in reversed(range(length.bit_length())):
        if i < len(x.back) and x.back[i].mark != y.back[i].mark:
            x, y = x.back[i], y.back[i]
    return x.edit < y.edit if x.edit != y.edit and _equal(x.back[0], y.back[0]) else str(one) < str(other)


def _offer(best: list, state: int, cost: int, before: Edits, edit: str) -> None:
    known = best[state]
    if known is None or cost <= known[0]:
        edits = Edits(before, edit)
        if known is None or cost < known[0] or comes_first(edits, known[1]):
            best[state] = (cost, edits)


def _insert(best: list) -> list:
    """Offer new messages at this place: a user's, then an assistant's behind it."""
    for states in ((START, SYSTEM, ASSISTANT), (USER,)):
        for state in states:
            if best[state]:
                cost, edits = best[state]
                _offer(best, FOLLOWING[state], cost + INSERT_COST, edits, INSERT)
    return best


def _paths(messages: str, start: int) -> list[tuple[int, str] | None]:
    best: list = [None] * 4
    best[start] = (0, Edits())
    for message in messages:
        new: list = [None] * 4
        extra = TRUNCATED_COST if message.isupper() else 0
        for state, path in enumerate(best):
            if path is None:
                continue
            cost, edits = path
            _offer(new, state, cost + DELETE_COST, edits, DELETE)
            if message != "-":
                kept = _KEPT.get((state, message.lower()))
                if kept is not None:
                    _offer(new, kept, cost + extra, edits, KEEP)
                _offer(new, FOLLOWING[state], cost + extra + REROLE_COST, edits, REROLE)
        best = _insert(new)
    return [path and (path[0], str(path[1])) for path in best]


def paths(messages: str) -> list[list[tuple[int, str] | None]]:
    """For each state before ``messages`` and each one after them: cost and edits of the cheapest way, or null.

    A message is the first letter of its role (``s``, ``u``, ``a``, or ``x`` for others), as a capital if its text breaks off, or
    ``-`` if it has to go.  Of ways at the same cost the one that is first in ASCII order counts.  Such ways are never
    one the beginning of another, since equal edits lead to the same state at the same cost.  So later edits don't change
    which is first, and ways through neighbouring stretches of a conversation can be joined.
    """
    return _short_paths(messages) if len(messages) <= 16 else [_paths(messages, start) for start in range(4)]


@lru_cache(maxsize=50_000)
def _short_paths(messages: str) -> list[list[tuple[int, str] | None]]:
    return [_paths(messages, start) for start in range(4)]


def joined(before: list[tuple[int, str] | None], stretch: list[list[tuple[int, str] | None]]) -> list[tuple[int, str] | None]:
    """The best ways to each state behind ``stretch``, given those to each state before it."""
    found: list[tuple[int, str] | None] = [None] * 4
    for end in range(4):
        ways = [(path[0] + on[end][0], path[1] + on[end][1]) for path, on in zip(before, stretch, strict=True) if path and on[end]]
        found[end] = min(ways, default=None)
    return found


def beginnings() -> list[tuple[int, str] | None]:
    """The ways to each state before the first message: nothing, or new messages."""
    first: list = [(0, Edits()), None, None, None]
    return [path and (path[0], str(path[1])) for path in _insert(first)]
