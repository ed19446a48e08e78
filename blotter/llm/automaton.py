"""Byte-level deterministic finite automata (DFAs), compiled from regular expressions into transition tables.

Patterns may use literals, classes, groups, alternation, greedy repetition and `(?i:...)`. They are parsed by
Python's regex parser, combined into one Thompson NFA, converted to a DFA by subset construction and minimised.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_
from re import _compiler, _constants, _parser

import numpy as np

# Safe as a text delimiter: this byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = 0xFF
MAX_STATES = 50_000
LANE_BYTES = 256
SINGLE_BYTE = (
    _constants.LITERAL,
    _constants.NOT_LITERAL,
    _constants.IN,
    _constants.ANY,
)


@dataclass(frozen=True)
class Automaton:
    """A DFA in which state s transitions to `moves[s, classes[byte]]`.

    Bit i of `accepts[s]` is set if s accepts pattern i. `start` is the initial state, and no accepting state is
    reachable from `dead`.
    """

    classes: bytes
    moves: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int

    def longest_match(self, data: bytes, position: int) -> int:
        """Return the end offset of the longest match starting at `position`, or `position` if there is none."""
        state, end = self.start, position
        while state != self.dead and position < len(data):
            state = self.moves.item(state, self.classes[data[position]])
            position = position + 1
            if self.accepts.item(state):
                end = position
        return end

    def states(self, data: bytes) -> np.ndarray:
        """Return the state after each byte.

        The input is split into lanes that run speculatively in lockstep from the start state. A mispredicted lane
        is rerun from its actual entry state until it converges with its earlier trace, usually within a few bytes.
        """
        padded = (data + bytes([SEPARATOR]) * (-len(data) % LANE_BYTES)).translate(
            self.classes
        )
        steps = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.copy()
        transitions = self.moves.ravel()
        n_classes = np.int32(self.moves.shape[1])
        trace = np.empty(steps.shape, self.moves.dtype)
        state = entry_states = np.full(steps.shape[1], self.start, self.moves.dtype)
        for step, classes in enumerate(steps):
            trace[step] = state = transitions.take(state * n_classes + classes)
        while len(lanes := np.flatnonzero(trace[-1, :-1] != entry_states[1:]) + 1):
            entry_states[lanes] = state = trace[-1, lanes - 1]
            for step, classes in enumerate(steps):
                state = transitions.take(state * n_classes + classes[lanes])
                diverged = state != trace[step, lanes]
                lanes, state = lanes[diverged], state[diverged]
                if not len(lanes):
                    break
                trace[step, lanes] = state
        return trace.T.ravel()[: len(data)]


class _ThompsonNFA:
    """An NFA builder using Thompson's construction. Each state has at most one byte-consuming transition."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.skips: list[list[int]] = []
        self.reads: dict[int, tuple[np.ndarray, int]] = {}

    def after(self, *predecessors: int) -> int:
        """Add and return a state with an epsilon transition from each of `predecessors`."""
        self.skips.append([])
        for predecessor in predecessors:
            self.skips[predecessor].append(len(self.skips) - 1)
        return len(self.skips) - 1

    def add(self, pattern: _parser.SubPattern, state: int, flags: int) -> int:
        """Append a parsed pattern at `state` and return its end state."""
        for opcode, value in reversed(pattern) if self.backwards else pattern:
            if opcode in SINGLE_BYTE:
                matcher = _compiler.compile(
                    _parser.SubPattern(pattern.state, [(opcode, value)]), flags
                )
                byte_mask = np.array(
                    [
                        byte != SEPARATOR and bool(matcher.match(bytes([byte])))
                        for byte in range(256)
                    ]
                )
                source, state = self.after(state), self.after()
                self.reads[source] = byte_mask, state
            elif opcode is _constants.SUBPATTERN:
                _, add_flags, del_flags, group = value
                state = self.add(group, state, (flags | add_flags) & ~del_flags)
            elif opcode is _constants.BRANCH:
                state = self.after(
                    *(self.add(branch, state, flags) for branch in value[1])
                )
            elif opcode is _constants.MAX_REPEAT:
                state = self._repeat(*value, state, flags)
            else:
                raise ValueError(f"an automaton cannot express {opcode}")
        return state

    def _repeat(
        self,
        min_repeats: int,
        max_repeats: int,
        pattern: _parser.SubPattern,
        state: int,
        flags: int,
    ) -> int:
        for _ in range(min_repeats):
            state = self.add(pattern, state, flags)
        if max_repeats is _constants.MAXREPEAT:
            loop = self.after(state)
            self.skips[self.add(pattern, loop, flags)].append(loop)
            return self.after(loop)
        exits = [state]
        for _ in range(max_repeats - min_repeats):
            exits.append(self.add(pattern, exits[-1], flags))
        return self.after(*exits)

    def closure(self, state: int) -> int:
        """Return the epsilon closure of `state` as a bitset."""
        visited, stack = 0, [state]
        while stack:
            if not visited >> (state := stack.pop()) & 1:
                visited |= 1 << state
                stack += self.skips[state]
        return visited


def _determinise(
    nfa: _ThompsonNFA, final_states: list[int], anywhere: bool
) -> Automaton:
    """Convert an NFA to a DFA by subset construction over byte equivalence classes."""
    sources = list(nfa.reads)
    byte_masks = np.array([nfa.reads[source][0] for source in sources], bool).reshape(
        len(sources), 256
    )
    signatures, classes = np.unique(
        np.vstack([byte_masks, np.zeros(256, bool)]).T, axis=0, return_inverse=True
    )
    class_masks = [
        sum(1 << source for source, matches in zip(sources, signature) if matches)
        for signature in signatures
    ]
    targets = {source: nfa.closure(nfa.reads[source][1]) for source in sources}
    start = nfa.closure(0)

    @cache
    def get_successor(source_mask: int) -> int:
        return reduce(
            or_,
            (targets[source] for source in sources if source_mask >> source & 1),
            start if anywhere else 0,
        )

    subsets = [start, 0]
    state_ids = {start: 0, 0: 1}
    transitions = []
    for subset in subsets:
        successors = [
            get_successor(subset & class_mask) if subset else 0
            for class_mask in class_masks
        ]
        for successor in successors:
            if state_ids.setdefault(successor, len(state_ids)) == len(subsets):
                subsets.append(successor)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; replace long counted repeats by + or *"
            )
        transitions.append([state_ids[successor] for successor in successors])
    accepts = [
        sum((subset >> final & 1) << index for index, final in enumerate(final_states))
        for subset in subsets
    ]
    return Automaton(
        classes.astype(np.uint8).tobytes(),
        np.array(transitions),
        np.array(accepts, np.uint64),
        0,
        1,
    )


def _minimise(dfa: Automaton) -> Automaton:
    """Minimise a DFA with Moore's algorithm, partitioning states by accepted patterns and successor blocks."""
    _, representatives, block_ids = np.unique(
        dfa.accepts, return_index=True, return_inverse=True
    )
    while True:
        signatures = np.column_stack([block_ids, block_ids[dfa.moves]]).astype(
            np.uint16
        )
        keys = signatures.view(f"V{signatures[0].nbytes}").ravel()
        n_blocks = len(representatives)
        _, representatives, block_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        if len(representatives) == n_blocks:
            transitions = block_ids[dfa.moves[representatives]].astype(np.uint16)
            start = int(block_ids[dfa.start])
            dead = int(block_ids[dfa.dead])
            return Automaton(
                dfa.classes, transitions, dfa.accepts[representatives], start, dead
            )


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile up to 64 patterns into one minimal DFA over UTF-8 bytes.

    Matches are anchored at the start position unless `anywhere` is set. A `backwards` DFA reads reversed text.
    """
    if len(patterns) > 64:
        raise ValueError("an automaton holds at most 64 patterns")
    nfa = _ThompsonNFA(backwards)
    start, final_states = nfa.after(), []
    for pattern in patterns:
        try:
            parsed = _parser.parse(pattern.encode())
        except re.error as error:
            raise ValueError(f"bad pattern {pattern!r}: {error}") from error
        final_states.append(
            nfa.after(nfa.add(parsed, nfa.after(start), parsed.state.flags))
        )
    return _minimise(_determinise(nfa, final_states, anywhere))
