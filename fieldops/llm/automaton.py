"""Compile byte-level regular expressions into a single minimal deterministic finite automaton (DFA).

Patterns may use literals, character classes, ``.``, groups, alternation, greedy quantifiers and the ``(?i)`` flag.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

import numpy as np

from fieldops.errors import SetupError

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = 0xFF
MAX_STATES = 50_000
_BYTES = frozenset(range(SEPARATOR))
_LANE_BYTES = 500


class Automaton(NamedTuple):
    """A DFA with start state 0.

    ``transitions[state, classes[byte]]`` is the next state. ``accepts[state]`` is a bitmask of matching patterns.
    """

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run speculatively from state 0 in one vectorized pass. Each lane is
        then rescanned from its true start state until the states converge, which usually takes a few bytes.
        """
        num_classes = self.transitions.shape[1]
        table = self.transitions.ravel()
        padded = data.tobytes() + bytes([SEPARATOR]) * (-len(data) % _LANE_BYTES)
        symbols = padded.translate(self.classes.tobytes())
        symbols_by_step = np.ascontiguousarray(
            np.frombuffer(symbols, np.uint8).reshape(-1, _LANE_BYTES).T
        )
        states_by_step = np.empty(symbols_by_step.shape, table.dtype)
        lane_states = np.zeros(symbols_by_step.shape[1], table.dtype)
        for step_symbols, step_states in zip(
            symbols_by_step, states_by_step, strict=True
        ):
            lane_states = table.take(
                lane_states * np.intp(num_classes) + step_symbols,
                out=step_states,
                mode="clip",
            )

        result = np.ascontiguousarray(states_by_step.T).ravel()
        states, transitions = result.data, table.data
        for start in range(_LANE_BYTES, len(result), _LANE_BYTES):
            for position in range(start, start + _LANE_BYTES):
                state = transitions[
                    states[position - 1] * num_classes + symbols[position]
                ]
                if state == states[position]:
                    break
                states[position] = state
        return result[: len(data)]

    def longest_match(self, data: memoryview, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if none. Requires an anchored DFA."""
        classes = self.classes.data
        transitions = self.transitions.data
        accepts = self.accepts.data
        dead_state = transitions[0, classes[SEPARATOR]]
        state, end = 0, start
        for position in range(start, len(data)):
            state = transitions[state, classes[data[position]]]
            if state == dead_state:
                break
            if accepts[state]:
                end = position + 1
        return end


def _byte_set(opcode: object, value: object, ignore_case: bool) -> frozenset[int]:
    match opcode:
        case syntax.ANY:
            return _BYTES - {ord("\n")}
        case syntax.LITERAL:
            return _byte_set(syntax.RANGE, (value, value), ignore_case)
        case syntax.NOT_LITERAL:
            return _BYTES - _byte_set(syntax.LITERAL, value, ignore_case)
        case syntax.RANGE:
            members = bytes(range(value[0], value[1] + 1))
            return _BYTES.intersection(
                members + members.swapcase() if ignore_case else members
            )
        case syntax.IN if value[0][0] is syntax.NEGATE:
            return _BYTES - _byte_set(syntax.IN, value[1:], ignore_case)
        case syntax.IN:
            return frozenset().union(*(_byte_set(*item, ignore_case) for item in value))
    raise SetupError(f"patterns cannot use {opcode}")


class _NFA:
    """An NFA with epsilon transitions, built from parsed patterns. Node 0 is the start state."""

    def __init__(self, backwards: bool):
        self._backwards = backwards
        self.moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self.empty_moves: dict[int, list[int]] = defaultdict(list)

    def _node(self, *sources: int) -> int:
        self.moves.append([])
        for source in sources:
            self.empty_moves[source].append(len(self.moves) - 1)
        return len(self.moves) - 1

    def add(self, items: Sequence, node: int, ignore_case: bool) -> int:
        """Extend the NFA from ``node`` with a sequence of parsed regex items and return the end node."""
        for opcode, value in reversed(items) if self._backwards else items:
            match opcode:
                case syntax.SUBPATTERN if not any(value[1:3]):
                    node = self.add(value[3], node, ignore_case)
                case syntax.BRANCH:
                    node = self._node(
                        *[
                            self.add(branch, self._node(node), ignore_case)
                            for branch in value[1]
                        ]
                    )
                case syntax.MAX_REPEAT:
                    node = self._repeat(*value, node, ignore_case)
                case _:
                    self.moves[node].append(
                        (_byte_set(opcode, value, ignore_case), len(self.moves))
                    )
                    node = self._node()
        return node

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        items: Sequence,
        node: int,
        ignore_case: bool,
    ) -> int:
        for _ in range(min_count):
            node = self.add(items, node, ignore_case)
        if max_count is syntax.MAXREPEAT:
            loop = self._node(node)
            self.empty_moves[self.add(items, loop, ignore_case)].append(loop)
            return self._node(loop)
        for _ in range(max_count - min_count):
            node = self._node(node, self.add(items, self._node(node), ignore_case))
        return node

    def closure(self, nodes: set[int]) -> frozenset[int]:
        visited, stack = set(nodes), list(nodes)
        while stack:
            unvisited = set(self.empty_moves[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return frozenset(visited)


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode distinct rows as integers in order of appearance. Return each row's code and each code's first index."""
    code_by_row: dict[bytes, int] = {}
    codes = np.array(
        [code_by_row.setdefault(row.tobytes(), len(code_by_row)) for row in rows]
    )
    return codes, np.unique(codes, return_index=True)[1]


def _subset_construction(nfa: _NFA, accept_nodes: Sequence[int]) -> Automaton:
    byte_sets = list({members for edges in nfa.moves for members, _ in edges})
    classes, class_reps = _factorize_rows(
        np.array([[byte in members for members in byte_sets] for byte in range(256)])
    )
    symbols = {members: set(classes[list(members)].tolist()) for members in byte_sets}
    edges = [
        [(symbols[members], nfa.closure({target})) for members, target in node]
        for node in nfa.moves
    ]

    subsets = [nfa.closure({0})]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        targets = [frozenset()] * len(class_reps)
        for node in subset:
            for edge_symbols, target_closure in edges[node]:
                for symbol in edge_symbols:
                    targets[symbol] |= target_closure
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise SetupError(
                f"the patterns need more than {MAX_STATES} states; use fewer counted repeats"
            )
    accepts = [
        sum(1 << pattern for pattern, end in enumerate(accept_nodes) if end in subset)
        for subset in subsets
    ]
    return Automaton(
        classes.astype(np.uint8),
        np.array(transitions, np.uint16),
        np.array(accepts, np.uint64),
    )


def _minimize_dfa(dfa: Automaton) -> Automaton:
    """Merge equivalent states by partition refinement (Moore's algorithm)."""
    classes, transitions, accepts = dfa
    blocks, representatives = _factorize_rows(accepts[:, None])
    num_blocks = 0
    while num_blocks < len(representatives):
        num_blocks = len(representatives)
        blocks, representatives = _factorize_rows(
            np.column_stack([blocks, blocks[transitions]])
        )
    return Automaton(
        classes,
        blocks[transitions[representatives]].astype(np.uint16),
        accepts[representatives],
    )


def _compile(patterns: Sequence[str], nfa: _NFA) -> Automaton:
    parse_trees = [parser.parse(pattern.encode()) for pattern in patterns]
    if len(parse_trees) > 64 or not "".join(patterns).isascii():
        raise SetupError("an automaton takes up to 64 patterns, written in ASCII")
    if any(
        tree.getwidth()[0] == 0 or tree.state.flags not in (0, re.IGNORECASE)
        for tree in parse_trees
    ):
        raise SetupError(
            "a pattern must not match the empty text, and can set no flag but (?i)"
        )
    accept_nodes = [nfa.add(tree, 0, bool(tree.state.flags)) for tree in parse_trees]
    return _minimize_dfa(_subset_construction(nfa, accept_nodes))


def compile_anchored_automaton(pattern: str) -> Automaton:
    """Compile a DFA that accepts only inputs that fully match ``pattern``."""
    return _compile([pattern], _NFA(backwards=False))


def compile_reverse_automaton(patterns: Sequence[str]) -> Automaton:
    """Compile an unanchored DFA that scans text in reverse and accepts at the start of each pattern's matches."""
    nfa = _NFA(backwards=True)
    nfa.moves[0].append((_BYTES | {SEPARATOR}, 0))
    return _compile(patterns, nfa)
