"""Match misspelled words against a lexicon in one pass over many texts.

The lexicon is a trie, and a Levenshtein automaton walks it: together they make
one finite automaton that reads a word letter by letter and ends in a state
that names the closest term within the allowed number of edits.  The automaton
is a small table, so all words of a block are read at once, one letter of every
word per step.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from clustrum.llm.arrays import lower

_BASE_LETTER = np.arange(256, dtype=np.uint8)
for _b in range(0x80, 0xC0):
    _plain = unicodedata.normalize("NFD", chr(_b + 0x40))[0]
    _BASE_LETTER[_b] = ord(_plain) if _plain.isascii() and _plain.isalpha() else ord("s") if _b == 0x9F else _b


def plain_letters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case text whose accented Latin-1 letters are written without accents."""
    data = lower(data)
    lead = data == 0xC3
    after = np.zeros(len(data), bool)
    after[1:] = lead[:-1]
    data[after] = _BASE_LETTER[data[after]]
    return data[~lead], bounds - np.r_[0, np.cumsum(lead)][bounds]


_PLAIN = {chr(b + 0x40): chr(_BASE_LETTER[b]) for b in range(0x80, 0xC0) if _BASE_LETTER[b] < 128}


def plain_word(word: str) -> str:
    """What :func:`plain_letters` makes of one word."""
    return word.lower().translate(_LOWER_PLAIN)


_LOWER_PLAIN = str.maketrans(_PLAIN | {k.lower(): v for k, v in _PLAIN.items() if len(k.lower()) == 1})


@dataclass(frozen=True)
class Term:
    """A word, or with ``stem`` the beginning of words; ``exact`` ones match as they are written only."""

    text: str
    stem: bool = False
    exact: bool = False

    @property
    def edits(self) -> int:
        """Edits allowed: none in short terms, where they would hit other words."""
        return 0 if self.exact else (len(self.text) >= 5) + (len(self.text) >= 9)


@dataclass(frozen=True)
class FuzzyLexicon:
    """The automaton: ``step[state, letter]`` is the next state, 0 is a dead end."""

    terms: tuple[Term, ...]
    letters: np.ndarray
    step: np.ndarray
    term: np.ndarray
    edits: np.ndarray

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Numbers of the words that match, with their terms and numbers of edits."""
        codes = self.letters[data]
        alive, state, at = np.arange(len(starts)), np.ones(len(starts), np.int32), starts.copy()
        done = []
        while len(alive):
            state = self.step[state, codes[at]]
            at += 1
            over = at == ends[alive]
            done.append((alive[over], state[over]))
            go = ~over & (state > 0)
            alive, state, at = alive[go], state[go], at[go]
        if not done:
            return np.empty(0, int), np.empty(0, int), np.empty(0, int)
        word, state = (np.concatenate(x) for x in zip(*done))
        found = self.term[state] >= 0
        order = np.argsort(word[found])
        word, state = word[found][order], state[found][order]
        return word, self.term[state], self.edits[state]


def build_lexicon(terms: Sequence[Term]) -> FuzzyLexicon:
    """Intersect the trie of ``terms`` with the automaton of their misspellings.

    An edit is a letter that is wrong, missing or added, or two neighbours
    that are swapped; the first letter must be right.
    """
    terms = tuple(terms)
    alphabet = sorted({c for t in terms for c in t.text.encode()})
    letters = np.zeros(256, np.uint8)
    letters[alphabet] = np.arange(1, len(alphabet) + 1)
    children: list[dict[int, int]] = [{}]
    ends: list[list[int]] = [[]]
    most = [0]
    for i, t in enumerate(terms):
        node = 0
        for c in t.text.encode():
            most[node] = max(most[node], t.edits)
            if letters[c] not in children[node]:
                children[node][letters[c]] = len(children)
                children.append({})
                ends.append([])
                most.append(0)
            node = children[node][letters[c]]
        most[node] = max(most[node], t.edits)
        ends[node].append(i)

    # A place is (node, letter still to come of a swapped pair or 0, term whose stem is complete or -1).
    def closed(places: dict[tuple, int]) -> frozenset:
        todo = list(places.items())
        while todo:
            (node, swapped, stem), e = todo.pop()
            if swapped or stem >= 0 or places[node, swapped, stem] < e:
                continue
            reached = [((child, 0, -1), e + 1) for child in children[node].values()
                       if node and e < most[child]]
            reached += [((0, 0, i), e) for i in ends[node] if terms[i].stem and e <= terms[i].edits]
            for place, cost in reached:
                if cost < places.get(place, 99):
                    places[place] = cost
                    todo.append((place, cost))
        return frozenset(places.items())

    def after(places: frozenset, c: int) -> frozenset:
        out: dict[tuple, int] = {}

        def add(place: tuple, cost: int) -> None:
            out[place] = min(cost, out.get(place, 99))

        for (node, swapped, stem), e in places:
            if stem >= 0:
                add((0, 0, stem), e)
            elif swapped:
                if c == swapped:
                    add((node, 0, -1), e)
            else:
                for k, child in children[node].items():
                    if k == c:
                        add((child, 0, -1), e)
                    elif node and e < most[child]:
                        add((child, 0, -1), e + 1)
                        if c in children[child] and e < most[children[child][c]]:
                            add((children[child][c], k, -1), e + 1)
                if node and e < most[node]:
                    add((node, 0, -1), e + 1)
        return closed(out)

    start = frozenset({((0, 0, -1), 0)})
    number, todo, step = {frozenset(): 0, start: 1}, [start], [[0] * (len(alphabet) + 1)]
    best = [(-1, 0), (-1, 0)]
    while todo:
        here, row = todo.pop(0), []
        for c in range(len(alphabet) + 1):
            there = after(here, c)
            if there not in number:
                number[there] = len(number)
                todo.append(there)
                hits = [(e, i) for (node, swapped, stem), e in there if not swapped
                        for i in ([stem] if stem >= 0 else ends[node]) if e <= terms[i].edits]
                e, i = min(hits, default=(0, -1))
                best.append((i, e))
            row.append(number[there])
        step.append(row)
    return FuzzyLexicon(terms, letters, np.array(step, np.int32),
                        np.array([i for i, _ in best]), np.array([e for _, e in best]))
