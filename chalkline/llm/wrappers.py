"""Wrapper induction: infer the template that a site's pages share, and where they differ.

Trees are aligned by Yang's simple tree matching (1991), and the wrapper grows page by page as in
the partial tree alignment of Zhai and Liu (2005). Adjacent siblings with the same label, such as
the paragraphs of an article, form one run and fill one slot. All tree traversals are iterative, so
trees of any depth are supported.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import groupby
from operator import attrgetter

import numpy as np

from chalkline.llm.dom import TEXT_TAG, Node


class SiblingRun:
    """Adjacent nodes of one page with the same label, and the runs of their children.

    A *unit* is a candidate for template content. A run of elements is one unit, identified by
    ``number``. In a run of text, each of the ``blocks`` is a unit, numbered from ``number`` up.
    """

    __slots__ = (
        "label",
        "tag",
        "mark",
        "number",
        "blocks",
        "children",
        "size",
        "linked",
    )

    def __init__(self, nodes: list[Node], number: int) -> None:
        first = nodes[0]
        self.label = first.label
        self.tag = first.tag
        self.mark = first.mark
        self.number = number
        self.blocks = nodes if first.tag == TEXT_TAG else []
        self.children: list[SiblingRun] = []
        self.size = sum(len(block.text) for block in self.blocks)
        self.linked = sum(block.linked for block in self.blocks)


def build_sibling_runs(page: Node) -> list[SiblingRun]:
    """Return the page's sibling runs in preorder."""
    runs, num_units, stack = [], 0, [([], [page])]
    while stack:
        siblings, nodes = stack.pop()
        runs.append(run := SiblingRun(nodes, num_units))
        siblings.append(run)
        num_units += len(run.blocks) or 1
        children = (child for node in nodes for child in node.children)
        child_groups = groupby(children, attrgetter("label", "mark"))
        stack += reversed([(run.children, list(group)) for _, group in child_groups])
    for run in reversed(runs):
        for child in run.children:
            run.size += child.size
            run.linked += child.linked
    return runs


class Slot:
    """A node in a wrapper tree. The wrapper of a single page is its tree with the text removed."""

    def __init__(self, label: str, children: Iterable[Slot] = ()) -> None:
        self.label, self.children = label, list(children)
        self._note_shape()

    @classmethod
    def of(cls, serialized_tree: str) -> Slot:
        stack = []
        for label, num_children in reversed(json.loads(serialized_tree)):
            stack.append(cls(label, [stack.pop() for _ in range(num_children)]))
        return stack[0]

    def slots(self) -> Iterator[Slot]:
        """Yield this slot and its descendants in preorder."""
        stack = [self]
        while stack:
            yield (slot := stack.pop())
            stack.extend(reversed(slot.children))

    def absorb(self, tree: Slot) -> list[Slot]:
        """Merge in ``tree``, adding slots for unmatched nodes. Return its slots in preorder."""
        matcher = _ForestMatcher()
        assigned_slots = []
        stack = [(self, tree)]
        while stack:
            slot, node = stack.pop()
            assigned_slots.append(slot)
            matches = dict(matcher.pairs(slot.children, node.children))
            aligned_pairs = []
            idx = 0
            for child in node.children:
                if child in matches:
                    idx = slot.children.index(matches[child], idx)
                else:
                    slot.children.insert(idx, Slot(child.label))
                aligned_pairs.append((slot.children[idx], child))
                idx += 1
            stack += reversed(aligned_pairs)
        for slot in reversed(assigned_slots):
            slot._note_shape()
        return assigned_slots

    def _note_shape(self) -> None:
        """Update ``shape``, a hash of the subtree's labels and structure."""
        self.shape = hash((self.label, *(child.shape for child in self.children)))


def stable_hash(*lines: str) -> int:
    """Return a 64-bit hash that is deterministic across processes."""
    digest = blake2b(
        "\n".join(lines).encode(errors="surrogatepass"), digest_size=8
    ).digest()
    return int.from_bytes(digest, "little", signed=True)


def iter_units(
    runs: list[SiblingRun], selected_runs: set[SiblingRun]
) -> Iterator[tuple]:
    """Yield (unit number, run index, path hash, content hash, is text block) per selected unit.

    The path hash covers the labels from the root to the run. Unlike a slot number, it is negative.
    """
    parent_hashes = {runs[0]: 0}
    path_hashes = {}
    content_hashes = {}
    for run in filter(selected_runs.__contains__, runs):
        path_hashes[run] = stable_hash(str(parent_hashes[run]), run.label) | -(2**63)
        parent_hashes |= dict.fromkeys(run.children, path_hashes[run])
    for run_idx, run in reversed(list(enumerate(runs))):
        if run in selected_runs:
            child_hashes = (
                f"\t{content_hashes[child]}"
                for child in run.children
                if child in selected_runs
            )
            block_hashes = [stable_hash(block.text) for block in run.blocks]
            content_hashes[run] = block_hashes or [stable_hash(*child_hashes)]
            for unit_number, content_hash in enumerate(content_hashes[run], run.number):
                yield unit_number, run_idx, path_hashes[run], content_hash, bool(
                    run.blocks
                )


def serialize_tree(nodes: Iterable[SiblingRun | Slot]) -> str:
    """Serialize nodes, given in preorder, as a JSON list of (label, child count) pairs."""
    return json.dumps(
        [(node.label, len(node.children)) for node in nodes], separators=",:"
    )


def induce_wrapper(serialized_trees: list[str]) -> tuple[str, list[list[int]]]:
    """Align pages or wrappers into one wrapper, largest first.

    Returns the serialized wrapper and the slot numbers of each input tree.
    """
    wrapper = Slot("body")
    sorted_trees = sorted(set(serialized_trees), key=lambda tree: (-len(tree), tree))
    slots_by_tree = {tree: wrapper.absorb(Slot.of(tree)) for tree in sorted_trees}
    slot_numbers = {slot: number for number, slot in enumerate(wrapper.slots())}
    return serialize_tree(slot_numbers), [
        [slot_numbers[slot] for slot in slots_by_tree[tree]]
        for tree in serialized_trees
    ]


class _ForestMatcher:
    """Matches forests, comparing only nodes with equal labels and memoizing by pair of shapes."""

    def __init__(self) -> None:
        self._sizes: dict[tuple[int, int], int] = {}

    def size(self, slot: Slot, run: Slot) -> int:
        """Return the maximum matching size for two trees whose roots have the same label."""
        stack = [] if self._is_known(slot, run) else [(slot, run)]
        while stack:
            left, right = stack[-1]
            if uncached_pairs := self._unknown_pairs(left.children, right.children):
                stack += uncached_pairs
            elif not self._is_known(*stack.pop()):
                child_match_size = self._prefix_sizes(left.children, right.children)[-1]
                self._sizes[left.shape, right.shape] = 1 + int(child_match_size)
        return self._sizes.get((slot.shape, run.shape), 1)

    def _is_known(self, slot: Slot, run: Slot) -> bool:
        return (
            not (slot.children and run.children)
            or (slot.shape, run.shape) in self._sizes
        )

    def _unknown_pairs(
        self, slots: list[Slot], runs: list[Slot]
    ) -> list[tuple[Slot, Slot]]:
        by_label = defaultdict(dict)
        for run in runs:
            by_label[run.label][run.shape] = run
        distinct_slots = {slot.shape: slot for slot in slots}.values()
        candidates = (
            (slot, run)
            for slot in distinct_slots
            for run in by_label[slot.label].values()
        )
        return [pair for pair in candidates if not self._is_known(*pair)]

    def pairs(self, slots: list[Slot], runs: list[Slot]) -> list[tuple[Slot, Slot]]:
        """Return the (run, slot) root pairs of a maximum order-preserving matching.

        Uses divide and conquer (Hirschberg, 1975).
        """
        if len(slots) >= len(runs) and all(
            a.shape == b.shape for a, b in zip(slots, runs)
        ):
            return list(zip(runs, slots))
        if len(slots) <= 1:
            candidates = [
                (run, slot) for slot in slots for run in runs if run.label == slot.label
            ]
            return sorted(candidates, key=lambda pair: -self.size(pair[1], pair[0]))[:1]
        left_slots = slots[: len(slots) // 2]
        right_slots = slots[len(slots) // 2 :]
        left_sizes = self._prefix_sizes(left_slots, runs)
        total_sizes = (
            left_sizes + self._prefix_sizes(right_slots[::-1], runs[::-1])[::-1]
        )
        # Break ties between equally large matchings by preferring earlier slots and runs.
        split_idx = np.where(total_sizes == total_sizes.max(), left_sizes, -1).argmax()
        return self.pairs(left_slots, runs[:split_idx]) + self.pairs(
            right_slots, runs[split_idx:]
        )

    def _prefix_sizes(self, slots: list[Slot], runs: list[Slot]) -> np.ndarray:
        """Return the maximum matching size of all slots against the first 0, 1, 2, ... runs."""
        by_label = defaultdict(dict)
        for idx, run in enumerate(runs):
            by_label[run.label].setdefault(run.shape, idx)
        representative_idx = np.array(
            [by_label[run.label][run.shape] for run in runs], np.intp
        )
        best_sizes = np.zeros(len(runs) + 1, np.int32)
        for slot in slots:
            if slot.label in by_label:
                sizes = np.zeros(len(runs), np.int32)
                for idx in by_label[slot.label].values():
                    sizes[idx] = self.size(slot, runs[idx])
                best_sizes[1:] = np.maximum(
                    best_sizes[1:], best_sizes[:-1] + sizes[representative_idx]
                )
                np.maximum.accumulate(best_sizes, out=best_sizes)
        return best_sizes
