"""Stretches of words that repeat with a fixed period, and texts without the repeats.

The words of a text go into a suffix automaton. Then the text is read once more. Every word recolours the path from
its state to the root with its own place, in a forest of link-cut paths, and each old colour on that path tells where
a suffix ended last. If that is no further back than the suffix is long, two equal neighbours end here. They are extended
to both sides as long as the period holds.

Most texts need none of this: a run of 24 words and three periods repeats 16 words in a row at a distance of at most a
third of its length. Only stretches made of such repeats are looked at.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.tables import map_batches

#: A run has at least so many words, and so many periods.
SHORTEST = 24
PERIODS = 3
#: Words in a row that every run repeats at its period: two thirds of the shortest run.
REPEAT = SHORTEST - SHORTEST // PERIODS
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Each state's suffix link and longest length, and the state of every prefix."""
    follow, link, longest, prefixes, last = [{}], [-1], [0], [], 0
    for word in words:
        state, new = last, len(link)
        follow.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        while state >= 0 and word not in follow[state]:
            follow[state][word] = new
            state = link[state]
        if state >= 0:
            target = follow[state][word]
            if longest[target] > longest[state] + 1:
                split = len(link)  # the shorter strings of the target get a state of their own
                follow.append(dict(follow[target]))
                link.append(link[target])
                longest.append(longest[state] + 1)
                link[target] = split
                while state >= 0 and follow[state].get(word) == target:
                    follow[state][word] = split
                    state = link[state]
                target = split
            link[new] = target
        prefixes.append(new)
        last = new
    return link, longest, prefixes


class LastSeen:
    """The suffix links as paths of states that ended last at the same place.

    Each path is a splay tree ordered by depth; ``up`` of a tree's root leads to the path above. A path's colour
    stands at the root of its tree.
    """

    def __init__(self, link: list[int], longest: list[int]) -> None:
        self.up, self.longest = list(link), longest
        self.less, self.more = [-1] * len(link), [-1] * len(link)
        self.colour = [-1] * len(link)

    def _is_root(self, node: int) -> bool:
        above = self.up[node]
        return above < 0 or self.less[above] != node and self.more[above] != node

    def _rotate(self, node: int) -> None:
        up, less, more = self.up, self.less, self.more
        parent = up[node]
        top = up[parent]
        if less[parent] == node:
            inner, less[parent], more[node] = more[node], more[node], parent
        else:
            inner, more[parent], less[node] = less[node], less[node], parent
        if inner >= 0:
            up[inner] = parent
        if top >= 0:
            if less[top] == parent:
                less[top] = node
            elif more[top] == parent:
                more[top] = node
        up[parent], up[node] = node, top

    def _splay(self, node: int) -> None:
        """Makes the node the root of its path's tree."""
        up, less, root = self.up, self.less, node
        while not self._is_root(root):
            root = up[root]
        self.colour[node] = self.colour[root]
        while not self._is_root(node):
            parent = up[node]
            if not self._is_root(parent):
                alike = (less[parent] == node) == (less[up[parent]] == parent)
                self._rotate(parent if alike else node)
            self._rotate(node)

    def visit(self, state: int, place: int) -> list[tuple[int, int]]:
        """Colours the path from a state to the root. Returns its old colours, each with its longest suffix."""
        seen, below, node = [], -1, state
        while node >= 0:
            self._splay(node)
            if self.colour[node] >= 0:
                seen.append((self.colour[node], self.longest[node]))
            cut = self.more[node]  # deeper states of that path keep their colour
            if cut >= 0:
                self.colour[cut] = self.colour[node]
            self.more[node] = below
            below, node = node, self.up[node]
        self.colour[below] = place
        return seen


def squares_to_runs(words: list[int]) -> dict[tuple[int, int], int]:
    """The smallest period of every run of at least two periods, by start and end."""
    link, longest, prefixes = suffix_automaton(words)
    paths, reached, runs = LastSeen(link, longest), {}, {}
    for place, state in enumerate(prefixes):
        for before, length in paths.visit(state, place):
            period = place - before
            if period > length or reached.get(period, 0) > place:  # no square ends here, or in a run already known
                continue
            start, end = place - 2 * period + 1, place + 1
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            reached[period] = end
            runs[start, end] = min(period, runs.get((start, end), period))
    return runs


def _repeated_stretches(words: np.ndarray):
    """Starts and ends of the stretches that can hold runs: all their words are in repeats of REPEAT words."""
    near = words.astype(np.uint64) * FACTOR
    step = 1
    while step < REPEAT:  # hashes of 2, 4, 8 and 16 words in a row
        near = (near[:-step] ^ (near[step:] >> np.uint64(31))) * FACTOR + near[step:]
        step *= 2
    order = np.argsort(near, kind="stable")
    apart = np.diff(order)
    again = np.flatnonzero((near[order[1:]] == near[order[:-1]]) & (apart * PERIODS <= len(words)))
    if not len(again):
        return
    marks = np.zeros(len(words) + 1, np.int64)
    for place in (order[again], order[again + 1]):
        np.add.at(marks, place, 1)
        np.add.at(marks, place + REPEAT, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(marks) > 0])))
    closest = np.full(len(words), len(words))
    np.minimum.at(closest, order[again + 1], apart[again])
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end - start >= max(SHORTEST, PERIODS * int(closest[start:end].min())):
            yield start, end


def word_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of at least SHORTEST words and PERIODS periods, in this order."""
    if len(words) < SHORTEST:
        return []
    numbers = pd.factorize(np.array(words, object))[0]
    runs = []
    for first, last in _repeated_stretches(numbers):
        for (start, end), period in squares_to_runs(numbers[first:last].tolist()).items():
            if end - start >= max(SHORTEST, PERIODS * period):
                runs.append((first + start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, its runs (start, length, period, in words), and the text without repeats.

    ``collapsed`` keeps each run's first period, words joined by one space. Words are what stands between ASCII white
    space. Null and empty texts have no runs and collapse to the empty text. Rows stand alone.
    """

    def find(batches):
        for batch in batches:
            found, collapsed = [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                runs = word_runs(words)
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                collapsed.append(b" ".join(words).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, run_list), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    run_list = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return map_batches(rows, find, "doc_id bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with the most periods, and digests of all runs and of the collapsed text."""

    def more_periods(one, other):
        by_periods = other["length"] * one["period"] - one["length"] * other["period"]
        return F.coalesce(*(F.nullif(F.signum(x).cast("int"), F.lit(0)) for x in (by_periods, one["start"] - other["start"], one["period"] - other["period"])), F.lit(0))

    most = F.get(F.array_sort("runs", more_periods), F.lit(0))
    listed = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    return periodic_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.col("most.length") * 1000 / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
