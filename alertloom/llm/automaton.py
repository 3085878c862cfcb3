"""Deterministic automata over bytes, compiled from the regular expressions of scan rules.

The supported syntax is what such rules need: literals, ``\\xHH`` and escaped
characters, classes with ranges, groups, ``|``, ``?``, ``*``, ``+`` and
``{n,}``. All of it matches ASCII bytes.
"""

from __future__ import annotations

import re

_TOKEN = re.compile(r"\\x([0-9A-Fa-f]{2})|\\(.)|\[((?:\\.|[^\]])+)\]|\{(\d+),\}|([()|?*+])|(.)", re.S)


def _letters(low: int, high: int, any_case: bool) -> int:
    """The bytes of a range as bits."""
    text = bytes(range(low, high + 1))
    return sum(1 << b for b in ({*text, *text.lower(), *text.upper()} if any_case else {*text}))


def _class(body: str, any_case: bool) -> int:
    chars = re.findall(r"\\x[0-9A-Fa-f]{2}|\\.|.", body, re.S)
    codes = [int(c[2:], 16) if c[:2] == "\\x" else ord(c[-1]) for c in chars]
    mask, k = 0, 0
    while k < len(codes):
        wide = k + 2 < len(codes) and chars[k + 1] == "-"
        mask |= _letters(codes[k], codes[k + 2] if wide else codes[k], any_case)
        k += 3 if wide else 1
    return mask


class Nfa:
    """States with byte-set edges and empty edges; state 0 starts every expression added."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[int, int]]] = [[]]
        self.empty: list[list[int]] = [[]]
        self.accepts: dict[int, int] = {}

    def _new(self, *sources: int) -> int:
        self.edges.append([])
        self.empty.append([])
        for s in sources:
            self.empty[s].append(len(self.edges) - 1)
        return len(self.edges) - 1

    def add(self, regex: str, accept: int, any_case: bool = False) -> None:
        """Add an expression whose end state accepts with the given bits."""
        tokens = list(_TOKEN.finditer(regex))
        end, rest = self._choice(tokens, 0, self._new(0), any_case)
        if rest != len(tokens):
            raise ValueError(f"unbalanced ')' in {regex!r}")
        self.accepts[end] = self.accepts.get(end, 0) | accept

    def _choice(self, tokens, at: int, start: int, any_case: bool) -> tuple[int, int]:
        ends = []
        while True:
            end = self._new(start)
            while at < len(tokens) and tokens[at][5] not in ("|", ")"):
                end, at = self._repeated(tokens, at, end, any_case)
            ends.append(end)
            if at == len(tokens) or tokens[at][5] == ")":
                return self._new(*ends), at
            at += 1

    def _one(self, tokens, at: int, start: int, any_case: bool) -> tuple[int, int]:
        code, escaped, body, _, sign, plain = tokens[at].groups()
        if sign == "(":
            end, at = self._choice(tokens, at + 1, start, any_case)
            return end, at + 1
        if sign or tokens[at][4]:
            raise ValueError(f"nothing to repeat before {tokens[at][0]!r}")
        char = int(code, 16) if code else ord(escaped or plain or " ")
        end = self._new()
        self.edges[start].append((_class(body, any_case) if body else _letters(char, char, any_case), end))
        return end, at + 1

    def _repeated(self, tokens, at: int, start: int, any_case: bool) -> tuple[int, int]:
        begin = self._new(start)
        end, rest = self._one(tokens, at, begin, any_case)
        sign = tokens[rest][5] or tokens[rest][4] if rest < len(tokens) else None
        if sign not in ("?", "*", "+") and not (sign or "").isdigit():
            return end, rest
        for _ in range(int(sign) - 1 if sign.isdigit() else 0):
            begin = self._new(end)
            end, _ = self._one(tokens, at, begin, any_case)
        if sign != "?":
            self.empty[end].append(begin)
        return (self._new(end, begin) if sign in "?*" else self._new(end)), rest + 1

    def _closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for t in self.empty[todo.pop()]:
                if t not in seen:
                    seen.add(t)
                    todo.append(t)
        return frozenset(seen)

    def compile(self, anywhere: bool = False) -> tuple[list[bytes | list[int]], list[int]]:
        """Transition arrays (256 next states each) and accepted bits of the smallest automaton; state 0 starts.

        With ``anywhere`` a match may begin at any byte.
        """
        masks = sorted({m for edges in self.edges for m, _ in edges})
        kinds: dict[tuple, int] = {}
        kind_of = [kinds.setdefault(tuple(m >> b & 1 for m in masks), len(kinds)) for b in range(256)]
        samples = [kind_of.index(k) for k in range(len(kinds))]
        first = self._closure([0])
        number, order, table = {first: 0}, [first], []
        for subset in order:  # grows while it is read
            row = []
            for byte in samples:
                reached = {t for s in subset for m, t in self.edges[s] if m >> byte & 1} | ({0} if anywhere else set())
                target = self._closure(reached)
                if target not in number:
                    number[target] = len(order)
                    order.append(target)
                row.append(number[target])
            table.append(row)
        accepts = [0] * len(order)
        for k, subset in enumerate(order):
            for s in subset:
                accepts[k] |= self.accepts.get(s, 0)
        part = [[*dict.fromkeys(accepts)].index(a) for a in accepts]
        while True:  # split blocks of states whose successors lie in different blocks
            blocks: dict[tuple, int] = {}
            split = [blocks.setdefault((part[s], *(part[t] for t in table[s])), len(blocks)) for s in range(len(table))]
            if len(blocks) == len(set(part)):
                break
            part = split
        part, chosen = split, {}
        for s, block in enumerate(part):
            chosen.setdefault(block, s)
        rows = [[part[table[s][kind_of[b]]] for b in range(256)] for s in chosen.values()]
        return rows, [accepts[s] for s in chosen.values()]
