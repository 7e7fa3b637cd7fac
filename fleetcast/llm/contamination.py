"""Benchmark items in training documents, found with a suffix automaton.

The automaton accepts every run of words of every item. A document's words are streamed through
it, and the state tells the longest run ending at each word that some item contains. Where that run
reaches the window length (or a whole shorter item), its words are hit.

Documents are first cut at words that occur in no item: no match can cross them, and the remaining
stretches advance through the automaton side by side.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetcast.llm.words import NOT_ALPHANUMERIC, hash_words, slices

#: Words of items in one automaton (about 200 bytes each). A larger benchmark is matched in several parts.
AUTOMATON_WORDS = 1_000_000


class ItemAutomaton:
    """Generalised suffix automaton of items, each a sequence of word numbers, as arrays."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int):
        self.window = window
        items = [(name, words) for name, words in items if len(words)]
        self.words = np.unique(np.concatenate([w for _, w in items])) if items else np.zeros(0, np.uint64)
        numbered = [(name, np.searchsorted(self.words, words).tolist()) for name, words in items]
        length, link, step = [0], [-1], [{}]
        for _, words in numbered:
            self._insert(words, length, link, step)
        self.length, self.link = np.array(length), np.array(link)
        edges = sorted((state * len(self.words) + word, to) for state, out in enumerate(step) for word, to in out.items())
        self.edges, self.to = (np.array([e[k] for e in edges], np.int64) for k in (0, 1))
        self.shortest = min([window, *(len(w) for _, w in numbered)])
        self._name(numbered, step)

    @staticmethod
    def _insert(words: list[int], length: list[int], link: list[int], step: list[dict]) -> None:
        """Extend the automaton by one sequence, starting again from the root."""

        def split(state: int, word: int) -> int:
            """The state reached by ``word`` whose longest run is one word longer than ``state``'s."""
            old = step[state][word]
            if length[old] == length[state] + 1:
                return old
            new = len(length)
            length.append(length[state] + 1)
            link.append(link[old])
            step.append(dict(step[old]))
            link[old] = new
            while state >= 0 and step[state].get(word) == old:
                step[state][word] = new
                state = link[state]
            return new

        last = 0
        for word in words:
            if word in step[last]:
                last = split(last, word)
                continue
            new, state = len(length), last
            length.append(length[last] + 1)
            link.append(0)
            step.append({})
            while state >= 0 and word not in step[state]:
                step[state][word] = new
                state = link[state]
            if state >= 0:
                link[new] = split(state, word)
            last = new

    def _name(self, items: list, step: list[dict]) -> None:
        """For each state: the ancestor that stands for its last ``window`` words, the nearest whole short item, and item names."""
        order = np.argsort(self.length, kind="stable")
        self.windowed = np.full(len(self.length), -1)
        self.whole = np.full(len(self.length), -1)
        self.names: dict[int, set] = defaultdict(set)
        self.short: dict[int, set] = defaultdict(set)
        ends = []
        for name, words in items:
            state, path = 0, []
            for word in words:
                state = step[state][word]
                path.append(state)
            ends.append((name, len(words), path))
            if len(words) < self.window:
                self.short[state].add(name)
        for state in order[1:].tolist():
            up = self.link[state]
            if self.length[state] >= self.window:
                self.windowed[state] = state if self.length[up] < self.window else self.windowed[up]
            self.whole[state] = state if state in self.short else self.whole[up]
        for name, size, path in ends:
            for at in range(self.window, size + 1):
                self.names[int(self.windowed[path[at - 1]])].add(name)

    def _advance(self, states: np.ndarray, matched: np.ndarray, words: np.ndarray) -> None:
        """Read one word in each stretch: follow its edge, or shorten the match until there is one."""
        open_ = np.arange(len(states))
        while len(open_):
            key = states[open_] * len(self.words) + words[open_]
            at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            hit = self.edges[at] == key
            states[open_[hit]] = self.to[at[hit]]
            matched[open_[hit]] += 1
            open_ = open_[~hit]
            states[open_] = self.link[states[open_]]  # every word of an item leaves the root, so this ends
            matched[open_] = self.length[states[open_]]

    def match(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, dict[int, set]]:
        """For a slice of documents: which words are hit, and the names of the items found in each document."""
        hit, found = np.zeros(len(hashes), bool), defaultdict(set)
        if not len(self.words) or not len(hashes):
            return hit, found
        number = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[number] == hashes
        begins, stops = known.copy(), known.copy()
        begins[1:] &= ~known[:-1]
        stops[:-1] &= ~known[1:]
        borders = firsts[1:-1][(firsts[1:-1] > 0) & (firsts[1:-1] < len(hashes))]
        begins[borders], stops[borders - 1] = known[borders], known[borders - 1]
        starts, sizes = np.flatnonzero(begins), np.flatnonzero(stops) + 1 - np.flatnonzero(begins)
        enough = sizes >= self.shortest
        order = np.argsort(-sizes[enough], kind="stable")
        starts, sizes = starts[enough][order], sizes[enough][order]
        states, matched, places = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), []
        for t in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -t, side="left"))  # stretches longer than t
            self._advance(states[:n], matched[:n], number[starts[:n] + t])
            full = np.flatnonzero(matched[:n] >= self.shortest)
            if len(full):
                places.append((starts[full] + t, states[full], matched[full]))
        if not places:
            return hit, found
        at, states, matched = (np.concatenate(x) for x in zip(*places))
        change = np.zeros(len(hashes) + 1, np.int64)
        owner = np.searchsorted(firsts, at, side="right") - 1
        long = matched >= self.window
        np.add.at(change, at[long] + 1 - self.window, 1)
        np.add.at(change, at[long] + 1, -1)
        # A state's own longest run may be longer than what was matched; its ancestors' runs never are.
        windows = self.windowed[states[long]]
        for doc, state in np.unique(np.stack([owner[long], windows]), axis=1).T.tolist():
            found[doc] |= self.names[state]
        whole = np.where(matched == self.length[states], self.whole[states], self.whole[np.maximum(self.link[states], 0)])
        at, owner, whole = at[whole >= 0], owner[whole >= 0], whole[whole >= 0]
        np.add.at(change, at + 1 - self.length[whole], 1)
        np.add.at(change, at + 1, -1)
        for doc, state in np.unique(np.stack([owner, whole]), axis=1).T.tolist():
            while state >= 0:
                found[doc] |= self.short[state]
                state = int(self.whole[self.link[state]])
        return np.cumsum(change[:-1]) > 0, found


def _automata(benchmark: DataFrame, window: int):
    """Automata of the benchmark, read part by part so that no part exceeds ``AUTOMATON_WORDS``."""
    held, size = [], 0
    for row in benchmark.selectExpr("cast(item_id as string) as name", "text").where("text is not null").toLocalIterator():
        for _, _, data, offsets in slices(pa.array([row["text"]])):
            words = hash_words(data, offsets, NOT_ALPHANUMERIC)[0]
        if held and size + len(words) > AUTOMATON_WORDS:
            yield ItemAutomaton(held, window)
            held, size = [], 0
        held.append((row["name"], words))
        size += len(words)
    yield ItemAutomaton(held, window)


def _matches(automata: list, column):
    """(first row, end row, bytes, offsets, word starts, word ends, first words, hit words, item names) for each slice."""
    for first, end, data, offsets in slices(column):
        hashes, starts, ends, firsts = hash_words(data, offsets, NOT_ALPHANUMERIC)
        hit, names = np.zeros(len(hashes), bool), defaultdict(set)
        for shared in automata:
            more, found = shared.value.match(hashes, firsts)
            hit |= more
            for doc, items in found.items():
                names[doc] |= items
        yield first, end, data, offsets, starts, ends, firsts, hit, names


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """What each document shares with benchmark items (item_id, text), one row for each row of ``docs``.

    A window is ``window`` words of an item in a row, or all words of a shorter one; a word inside any occurrence of a
    window is hit. Words are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.
    Columns: doc_id, n_words, n_hit, n_items (distinct item_ids; items without an id hit but are not listed),
    items_sha256 (of the ids in string order, joined by commas), contaminated. Null texts have no words.
    """
    automata = [docs.sparkSession.sparkContext.broadcast(a) for a in _automata(benchmark, window)]
    schema = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"

    def scan(batches):
        for batch in batches:
            for first, end, _, _, _, _, firsts, hit, names in _matches(automata, batch.column("text")):
                n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[firsts])
                items = [sorted(names[i] - {None}) if i in names else [] for i in range(end - first)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, end - first), pa.array(np.diff(firsts)), pa.array(n_hit),
                    pa.array([len(x) for x in items], pa.int64()),
                    pa.array([sha256(",".join(x).encode()).hexdigest() for x in items], pa.string()), pa.array(n_hit > 0)],
                    [c.split()[0] for c in schema.split(", ")])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(scan, schema)


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` without the passages that occur in benchmark items.

    A hit span is cut from the text, from its first word to its last. A document with more than the share ``most`` of its
    words hit is dropped. All other texts, null ones too, stay as they are.
    """
    automata = [docs.sparkSession.sparkContext.broadcast(a) for a in _automata(benchmark, window)]

    def clean(batches):
        for batch in batches:
            column, texts, keep = batch.column("text"), {}, np.ones(batch.num_rows, bool)
            for first, _, data, offsets, starts, ends, firsts, hit, _ in _matches(automata, column):
                for doc in np.unique(np.searchsorted(firsts, np.flatnonzero(hit), side="right") - 1).tolist():
                    own = hit[firsts[doc]:firsts[doc + 1]]
                    keep[first + doc] = own.mean() <= most
                    edge = np.diff(np.concatenate([[0], own.astype(np.int8), [0]]))
                    cuts = zip(starts[firsts[doc] + np.flatnonzero(edge == 1)], ends[firsts[doc] + np.flatnonzero(edge == -1) - 1])
                    parts, at = [], offsets[doc]
                    for a, b in cuts:
                        parts.append(data[at:a].tobytes())
                        at = b
                    texts[first + doc] = b"".join([*parts, data[at:offsets[doc + 1]].tobytes()]).decode()
            if texts:
                values = column.to_pylist()
                for i, text in texts.items():
                    values[i] = text
                at = batch.schema.get_field_index("text")
                batch = batch.set_column(at, batch.schema.field(at), pa.array(values, column.type)).filter(pa.array(keep))
            yield batch

    return docs.mapInArrow(clean, docs.schema)
