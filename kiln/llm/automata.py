"""Probabilistic automata learned from example strings by merging compatible prefix-tree states."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable

# What an automaton gives a symbol that it has never seen in a state.
UNSEEN = 0.002


class Automaton:
    """States hold how many examples passed, ended and left by each symbol.

    Learning starts from the tree of all prefixes. A state is merged into an earlier one if their counts
    of endings and next symbols, and those of the states that follow, differ no more than chance
    allows (Hoeffding's bound with confidence ``alpha``). Loops and shared endings arise that way,
    so the automaton accepts strings that no example shows.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.05, least: int = 12):
        self.passed: list[int] = [0]
        self.ended: list[int] = [0]
        self.left: list[Counter] = [Counter()]
        self.next: list[dict[str, int]] = [{}]
        self.alpha, self.least = alpha, least
        for text, times in sorted(Counter(examples).items()):
            self._add(text, times)
        self._merge_all()
        self.logs = self._log_probabilities()

    def _add(self, text: str, times: int) -> None:
        state = 0
        for symbol in text:
            self.passed[state] += times
            self.left[state][symbol] += times
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.passed)
                self.passed.append(0)
                self.ended.append(0)
                self.left.append(Counter())
                self.next.append({})
            state = self.next[state][symbol]
        self.passed[state] += times
        self.ended[state] += times

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states, and those behind them, could be one. Rarely seen states agree with any."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.passed[a], self.passed[b]
            if a == b or min(n, m) < self.least:
                continue
            bound = math.sqrt(0.5 * math.log(2 / self.alpha)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ended[a] / n - self.ended[b] / m) > bound:
                return False
            for symbol in self.left[a].keys() | self.left[b].keys():
                if abs(self.left[a][symbol] / n - self.left[b][symbol] / m) > bound:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    todo.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the states it is merged with."""
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            self.left[a].update(self.left[b])
            for symbol, follower in self.next[b].items():
                if symbol in self.next[a]:
                    todo.append((self.next[a][symbol], follower))
                else:
                    self.next[a][symbol] = follower

    def _merge_all(self) -> None:
        """Settle states from the root on: each next state joins a settled one or becomes one."""
        settled = [0]
        while True:
            edges = [(self.passed[t], s, symbol, t) for s in settled for symbol, t in self.next[s].items() if t not in settled]
            if not edges:
                break
            _, state, symbol, tree = max(edges, key=lambda e: (e[0], -e[1], e[2]))
            home = next((s for s in settled if self._alike(s, tree)), None)
            if home is None:
                settled.append(tree)
            else:
                self.next[state][symbol] = home
                self._fold(home, tree)
        self.settled = settled

    def _log_probabilities(self) -> dict[int, tuple[defaultdict, float]]:
        logs = {}
        for s in self.settled:
            rate = lambda count, n=self.passed[s]: math.log(max(UNSEEN, count / n if n else 0))
            known = defaultdict(lambda: (math.log(UNSEEN), 0))
            known.update({c: (rate(k), self.next[s][c]) for c, k in self.left[s].items()})
            logs[s] = (dict(known), rate(self.ended[s]))
        return logs

    def log_likelihood(self, text: str) -> float:
        """Natural logarithm of the probability of a string; an unknown step leads back to the start."""
        total, state, unseen = 0.0, 0, (math.log(UNSEEN), 0)
        for symbol in text:
            step, state = self.logs[state][0].get(symbol, unseen)
            total += step
        return total + self.logs[state][1]
