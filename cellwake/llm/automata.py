"""Acyclic finite-state machines over one task's words: minimisation, composition and traversal."""

from collections.abc import Callable, Hashable, Iterator, KeysView, Sequence
from os.path import commonprefix
from typing import NamedTuple

# End-of-word label. Its arc leads to the acceptor's only final state.
END = ""
FINAL_STATE = 0
UNEDITED, EDITED = 0, 1

# A transducer maps a state and the available input and output labels to its outgoing arcs:
# (input label, output label or None, next state). It starts in UNEDITED and accepts in EDITED.
Transducer = Callable[
    [Hashable, KeysView, KeysView], list[tuple[str, str | None, Hashable]]
]


class Acceptor(NamedTuple):
    """A word acceptor in which ``arcs[state]`` maps a label to ``(next state, rank offset)``.

    The offset counts the words that sort before that arc. Offsets along a path sum to the word's
    index in the sorted vocabulary, so words need not be reconstructed. Arcs always lead to
    lower-numbered states.
    """

    arcs: list[dict[str, tuple[int, int]]]
    initial: int


class Composition(NamedTuple):
    """A composed machine. ``arcs[state]`` lists left and right rank offsets and the next state."""

    arcs: dict[tuple, list[tuple[int, int, tuple]]]
    initial: tuple


def build_minimal_acceptor(words: Sequence[str]) -> Acceptor:
    """Build the minimal deterministic acceptor for sorted, distinct words (Daciuk et al., 2000).

    A state is finalised once the next word's path no longer passes through it. It is then merged
    with an existing state that has the same arcs, if there is one.
    """
    arcs, word_counts, register = [{}], [1], {}
    path, previous = [[]], ""

    def finalise_state() -> int:
        outgoing = tuple(path.pop())
        if outgoing not in register:
            register[outgoing], transitions, word_count = len(arcs), {}, 0
            for label, target in outgoing:
                transitions[label] = target, word_count
                word_count += word_counts[target]
            arcs.append(transitions)
            word_counts.append(word_count)
        return register[outgoing]

    def minimise_suffix(depth: int) -> None:
        for label in reversed(previous[depth:]):
            state = finalise_state()
            path[-1].append((label, state))

    for word in words:
        prefix_length = len(commonprefix([previous, word]))
        minimise_suffix(prefix_length)
        path.extend([] for _ in word[prefix_length:])
        path[-1].append((END, FINAL_STATE))
        previous = word
    minimise_suffix(0)
    return Acceptor(arcs, finalise_state())


def one_edit(state: Hashable, inputs: KeysView, outputs: KeysView) -> list[tuple]:
    """Return a state's arcs in the edit-distance-1 transducer, which has one path per word pair.

    An insertion is the inverse of a deletion, so it only deletes a character or substitutes one
    that sorts later. In a run of equal characters only the last can be deleted; to enforce this,
    the deleted character is used as the state for one step.
    """
    if state != UNEDITED:
        return [(label, label, EDITED) for label in inputs & outputs if label != state]
    arcs = [(label, label, UNEDITED) for label in inputs & outputs]
    for in_label in inputs - {END}:
        arcs.append((in_label, None, in_label))
        arcs += [
            (in_label, out_label, EDITED)
            for out_label in outputs
            if out_label > in_label
        ]
    return arcs


def compose(left: Acceptor, transducer: Transducer, right: Acceptor) -> Composition:
    """Compose two acceptors with a transducer to match word pairs, pruning dead states."""
    initial = (left.initial, UNEDITED, right.initial)
    reachable, stack = {initial: []}, [initial]
    while stack:
        left_state, edit_state, right_state = state = stack.pop()
        left_arcs = left.arcs[left_state]
        right_arcs = right.arcs[right_state]
        outgoing = reachable[state]
        for in_label, out_label, next_edit in transducer(
            edit_state, left_arcs.keys(), right_arcs.keys()
        ):
            next_left, left_offset = left_arcs[in_label]
            next_right, right_offset = (
                (right_state, 0) if out_label is None else right_arcs[out_label]
            )
            # Most edits lead to dead states, which a one-character lookahead prunes early.
            if next_edit != UNEDITED and in_label != END:
                if left.arcs[next_left].keys().isdisjoint(right.arcs[next_right]):
                    continue
            target = (next_left, next_edit, next_right)
            outgoing.append((left_offset, right_offset, target))
            if target not in reachable:
                reachable[target] = []
                stack.append(target)

    live_states = {(FINAL_STATE, EDITED, FINAL_STATE): []}
    for state in sorted(reachable, key=lambda state: state[0]):
        if outgoing := [arc for arc in reachable[state] if arc[2] in live_states]:
            live_states[state] = outgoing
    return Composition(live_states, initial)


def iter_accepted_pairs(machine: Composition) -> Iterator[tuple[int, int]]:
    """Yield the sorted-vocabulary indices of the two words on each accepting path."""
    stack = [(0, 0, machine.initial)] if machine.initial in machine.arcs else []
    while stack:
        left_index, right_index, state = stack.pop()
        if not machine.arcs[state]:
            yield left_index, right_index
        for left_offset, right_offset, target in machine.arcs[state]:
            stack.append((left_index + left_offset, right_index + right_offset, target))
