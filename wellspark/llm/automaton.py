"""Words within one edit of a lexicon, found by one pass over their letters.

The lexicon is a trie.  A Levenshtein automaton follows it with at most one inserted, missing or wrong letter; its
intersection with the trie, made deterministic, is a table of states that many words walk through at once.
"""

from __future__ import annotations

from collections import deque

import numpy as np

DEAD = 0


class LexiconAutomaton:
    """``term`` and ``edits`` hold, for each state, the index of the term accepted there (or -1) and its edits."""

    def __init__(self, terms: list[str]):
        letters = sorted(set("".join(terms)))
        self.sizes = np.array([len(x) for x in terms], np.int64)
        self.symbols = np.zeros(0x10000, np.int32)  # 0: a letter that no term has
        for i, c in enumerate(letters, 1):
            if ord(c) < len(self.symbols):
                self.symbols[ord(c)] = i
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for number, term in enumerate(terms):
            node = 0
            for c in term:
                node = children[node].setdefault(letters.index(c) + 1, len(children))
                if node == len(children):
                    children.append({})
            ends[node] = number

        def closed(places: set[tuple[int, int]]) -> frozenset:
            """With the places reached by leaving out a letter; an exact place makes the one with an edit needless
            only for what follows it, so both stay."""
            return frozenset(places | {(x, 1) for node, edits in places if not edits for x in children[node].values()})

        def step(places: frozenset, symbol: int) -> frozenset:
            found = {(children[node][symbol], edits) for node, edits in places if symbol in children[node]}
            for node, edits in places:
                if not edits:
                    found.add((node, 1))
                    found.update((x, 1) for x in children[node].values())
            return closed(found)

        first = closed({(0, 0)})
        number = {frozenset(): DEAD, first: 1}
        rows, queue = {DEAD: np.zeros(len(letters) + 1, np.int32)}, deque([first])
        while queue:
            places = queue.popleft()
            targets = {s: step(places, s) for s in {0, *(s for node, _ in places for s in children[node])}}
            for target in targets.values():
                if target not in number:
                    number[target] = len(number)
                    queue.append(target)
            row = np.full(len(letters) + 1, number[targets[0]], np.int32)
            for symbol, target in targets.items():
                row[symbol] = number[target]
            rows[number[places]] = row
        self.table = np.stack([rows[i] for i in range(len(rows))])
        self.term = np.full(len(rows), -1, np.int32)
        self.edits = np.zeros(len(rows), np.int8)
        for places, state in number.items():
            accepted = min(((edits, ends[node]) for node, edits in places if node in ends), default=None)
            if accepted:
                self.edits[state], self.term[state] = accepted

    def states(self, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Last state of each word, given all characters in lower case and where the words are among them."""
        state = np.ones(len(starts), np.int32)
        active, place = np.arange(len(starts)), 0
        while len(active):
            codes = chars[starts[active] + place]
            symbol = np.where(codes < 0x10000, self.symbols[np.minimum(codes, 0xFFFF)], 0)
            state[active] = self.table[state[active], symbol]
            place += 1
            active = active[(lengths[active] > place) & (state[active] != DEAD)]
        return state
