"""Compile multiple byte-level regular expressions into one minimal deterministic finite automaton (DFA)."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit concatenated texts.
SEPARATOR = 0xFF
MAX_PATTERNS = 63

_ANY_BYTE = frozenset(range(SEPARATOR))
_CATEGORIES = {
    members[0][1]: frozenset(
        byte for byte in _ANY_BYTE if re.match(escape.encode(), bytes([byte]))
    )
    for escape, (opcode, members) in syntax.CATEGORIES.items()
    if opcode is syntax.IN
}
_LANE_BYTES = 250


@dataclass(frozen=True)
class Automaton:
    """A DFA where ``transitions[state, byte_class[byte]]`` is the next state. Bit i of ``accepts[state]``
    is set if the state accepts pattern i. ``idle`` is the state with no match in progress.
    """

    byte_class: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray
    start: int
    idle: int

    def states_along(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The data is split into short lanes that run speculatively from the start state in one vectorised
        pass. Each lane's prefix is then recomputed from the true preceding state until the two runs agree.
        """
        n_lanes = -(-len(data) // _LANE_BYTES)
        flat_transitions = self.transitions.ravel()
        n_classes = self.transitions.shape[1]
        classes = np.zeros(n_lanes * _LANE_BYTES, np.uint8)
        classes[: len(data)] = self.byte_class.take(data)
        states_by_step = np.empty((_LANE_BYTES, n_lanes), np.int32)
        current = np.full(n_lanes, self.start, np.int32)
        for step, column in enumerate(classes.reshape(n_lanes, _LANE_BYTES).T):
            states_by_step[step] = current = flat_transitions.take(
                current * n_classes + column
            )

        states = states_by_step.T.ravel()
        pending = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(pending):
            recomputed = self.transitions[states[pending - 1], classes[pending]]
            changed = pending[recomputed != states[pending]]
            states[pending] = recomputed
            pending = changed[changed < len(data) - 1] + 1
        return states[: len(data)]

    def longest_match(self, data: bytes, start: int, pattern_index: int) -> int:
        """Return the end offset of a pattern's longest match at ``start``. The data must end in a separator."""
        state, position, end = self.start, start, start
        while state != self.idle:
            state = self.transitions.item(state, self.byte_class.item(data[position]))
            position += 1
            if self.accepts.item(state) >> pattern_index & 1:
                end = position
        return end


def compile_patterns(
    patterns: Sequence[str], search_backwards: bool = False
) -> Automaton:
    """Compile the patterns into a DFA whose matches are anchored at a given start offset.

    With ``search_backwards``, the DFA instead scans text in reverse and accepts wherever a match begins.
    Patterns must be ASCII and may use literals, character classes, groups, alternation, greedy quantifiers
    and the i and s flags. Any other syntax, or a pattern that matches the empty string, raises ValueError.
    """
    if not 0 < len(patterns) <= MAX_PATTERNS:
        raise ValueError(f"One automaton takes 1 to {MAX_PATTERNS} patterns.")
    nfa = _NFA(search_backwards)
    start, final_states = nfa.new_state(), []
    if search_backwards:
        nfa.reads[start].append((frozenset(range(256)), start))
    for pattern in patterns:
        parsed = syntax.parse(pattern.encode("ascii"))
        if parsed.getwidth()[0] == 0:
            raise ValueError(f"Pattern {pattern!r} matches the empty text.")
        final_states.append(nfa.add_sequence(parsed, start, parsed.state.flags))

    byte_class, transitions, subsets = _subset_construction(nfa, start)
    accepts = np.array(
        [
            sum(1 << bit for bit, final in enumerate(final_states) if final in subset)
            for subset in subsets
        ]
    )
    state_map, representatives = _minimize_states(transitions, accepts)
    idle = state_map[transitions[0, byte_class[SEPARATOR]]]
    return Automaton(
        byte_class,
        state_map[transitions[representatives]].astype(np.int32),
        accepts[representatives],
        int(state_map[0]),
        int(idle),
    )


class _NFA:
    """Thompson NFA. ``reads`` holds each state's byte transitions and ``skips`` its epsilon transitions."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.reads: list[list[tuple[frozenset[int], int]]] = []
        self.skips: list[list[int]] = []

    def new_state(self, *epsilon_sources: int) -> int:
        state = len(self.reads)
        self.reads.append([])
        self.skips.append([])
        for source in epsilon_sources:
            self.skips[source].append(state)
        return state

    def add_sequence(self, nodes: Iterable[tuple], state: int, flags: int) -> int:
        """Append parsed regex nodes after ``state`` and return the resulting end state."""
        for opcode, value in reversed(list(nodes)) if self.backwards else nodes:
            if opcode is syntax.SUBPATTERN:
                _, add_flags, del_flags, subpattern = value
                state = self.add_sequence(
                    subpattern, state, (flags | add_flags) & ~del_flags
                )
            elif opcode is syntax.BRANCH:
                state = self.new_state(
                    *[self.add_sequence(branch, state, flags) for branch in value[1]]
                )
            elif opcode is syntax.MAX_REPEAT:
                state = self._add_repeat(*value, state, flags)
            else:
                prev_state, state = state, self.new_state()
                self.reads[prev_state].append(
                    (_matching_bytes(opcode, value, flags), state)
                )
        return state

    def _add_repeat(
        self,
        min_count: int,
        max_count: int,
        nodes: Iterable[tuple],
        state: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self.add_sequence(nodes, state, flags)
        if max_count == syntax.MAXREPEAT:
            loop = self.new_state(state)
            self.skips[self.add_sequence(nodes, loop, flags)].append(loop)
            return self.new_state(loop)
        for _ in range(max_count - min_count):
            state = self.new_state(state, self.add_sequence(nodes, state, flags))
        return state

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of the given states."""
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.skips[state]
        return frozenset(visited)


def _matching_bytes(opcode: object, value: object, flags: int) -> frozenset[int]:
    if opcode is syntax.ANY:
        return _ANY_BYTE if flags & re.DOTALL else _ANY_BYTE - {ord("\n")}
    byte_set = set()
    negated = opcode is syntax.NOT_LITERAL
    for item_opcode, item_value in value if opcode is syntax.IN else [(opcode, value)]:
        if item_opcode is syntax.NEGATE:
            negated = True
        elif item_opcode is syntax.LITERAL or item_opcode is syntax.NOT_LITERAL:
            byte_set.add(item_value)
        elif item_opcode is syntax.RANGE:
            byte_set.update(range(item_value[0], item_value[1] + 1))
        elif item_opcode is syntax.CATEGORY:
            byte_set.update(_CATEGORIES[item_value])
        else:
            raise ValueError(f"A finite automaton can't do {item_opcode}.")
    if flags & re.IGNORECASE:
        byte_set.update(bytes(byte_set).swapcase())
    return _ANY_BYTE - byte_set if negated else _ANY_BYTE & byte_set


def _subset_construction(
    nfa: _NFA, start: int
) -> tuple[np.ndarray, np.ndarray, list[frozenset[int]]]:
    """Return the byte equivalence classes, the DFA transition table and each DFA state's set of NFA states."""
    byte_sets = list(
        dict.fromkeys(
            [_ANY_BYTE, *(byte_set for edges in nfa.reads for byte_set, _ in edges)]
        )
    )
    membership = [[byte in byte_set for byte_set in byte_sets] for byte in range(256)]
    byte_class = np.unique(membership, axis=0, return_inverse=True)[1].astype(np.uint8)
    classes_by_set = {
        byte_set: set(byte_class[list(byte_set)].tolist()) for byte_set in byte_sets
    }

    subsets, transitions = [nfa.closure([start])], []
    state_ids = {subsets[0]: 0}
    while len(transitions) < len(subsets):
        moves = defaultdict(set)
        for state in subsets[len(transitions)]:
            for byte_set, target in nfa.reads[state]:
                for class_id in classes_by_set[byte_set]:
                    moves[class_id].add(target)
        targets = [
            nfa.closure(moves[class_id])
            for class_id in range(int(byte_class.max()) + 1)
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
    return byte_class, np.array(transitions), subsets


def _minimize_states(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Moore's algorithm and return each state's equivalence class and one representative per class."""
    groups = np.unique(accepts, return_inverse=True)[1]
    while True:
        signatures = np.column_stack([groups, groups[transitions]])
        _, representatives, refined_groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if refined_groups.max() == groups.max():
            return refined_groups, representatives
        groups = refined_groups
