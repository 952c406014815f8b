"""Find and cut benchmark passages in training documents with an FM-index per shard.

Benchmark items are cut into windows of ten consecutive words (a shorter item
is one window). Each task indexes the documents of its shard and searches the
windows in that index: backward search over the ranks of a wavelet matrix
gives the matching rows, sampled suffix positions give their places, and
overlapping places merge into spans to remove.

Only words of the benchmark can take part in a match, so the index holds just
the stretches of a document in which a whole window's worth of benchmark words
follow each other. This leaves the matches as they are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from quotelake.llm.batches import map_texts, stored

WINDOW = 10
#: Words of one shard's index, and of the benchmark items searched in one pass.
SHARD_WORDS, BLOCK_WORDS = 1 << 19, 1 << 20
SAMPLE_EVERY = 8

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split()


class Phrases:
    """Windows of equal length, as rows of word numbers from 1, and the items that hold each."""

    def __init__(self, length: int, items: dict[tuple[bytes, ...], set[str | None]]):
        self.length = length
        self.numbers = {w: i + 1 for i, w in enumerate(sorted({w for window in items for w in window}))}
        self.rows = np.array([[self.numbers[w] for w in window] for window in items], np.int64)
        self.items = [sorted(i for i in names if i is not None) for names in items.values()]


def phrase_groups(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> list[Phrases]:
    """The windows of (item id, text) pairs, grouped by their length."""
    found: dict[int, dict[tuple[bytes, ...], set[str | None]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        said = words(text or "")
        size = min(window, len(said))
        for i in range(len(said) - size + 1 if said else 0):
            found[size][tuple(said[i:i + size])].add(item)
    return [Phrases(size, windows) for size, windows in sorted(found.items())]


class WaveletMatrix:
    """Counts how often a symbol occurs before a place of a sequence."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Occurrences of each ``symbol`` before each ``place``."""
        start, end = np.zeros_like(place), place
        for bit, ones, zeros in self.levels:
            is_one = (symbol >> bit) & 1 == 1
            start = np.where(is_one, zeros + ones[start], start - ones[start])
            end = np.where(is_one, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """An index of word runs; 0 ends each run and 1.. are word numbers."""

    def __init__(self, symbols: np.ndarray, largest: int):
        n = len(symbols)
        ends = symbols == 0
        # Every end differs from the others, so equal runs are told apart at their ends.
        rank = np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum())
        width = 1
        while True:
            after = np.full(n, -1, np.int64)
            after[:n - width] = rank[width:]
            key = rank * (max(n, largest) + n + 2) + after + 1
            order = np.argsort(key, kind="stable")
            new = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
            rank = np.empty(n, np.int64)
            rank[order] = new
            width *= 2
            if new[-1] == n - 1 or width >= n:
                break
        self.last = symbols[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        self.ranks = WaveletMatrix(self.last, largest)
        starts = np.concatenate([[0], np.flatnonzero(ends)[:-1] + 1]) if n else np.zeros(0, np.int64)
        offset = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
        self.sampled = (offset % SAMPLE_EVERY == 0)[order]
        self.samples = order[self.sampled]
        self.sample_no = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase, the first matching row and the row after the last."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for symbol in phrases.T[::-1]:
            low = self.first[symbol] + self.ranks.rank(symbol, low)
            high = self.first[symbol] + self.ranks.rank(symbol, high)
        return low, high

    def places(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of ``rows`` start: walk back to the nearest sampled place."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(todo := np.flatnonzero(~self.sampled[rows])):
            symbol = self.last[rows[todo]]
            rows[todo] = self.first[symbol] + self.ranks.rank(symbol, rows[todo])
            steps[todo] += 1
        return self.samples[self.sample_no[rows]] + steps


def _runs(said: list[bytes], phrases: Phrases) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches of benchmark words long enough for a window: first word and word numbers."""
    get = phrases.numbers.get
    known = np.fromiter((get(w, 0) for w in said), np.int64, len(said))
    edges = np.flatnonzero(np.diff(np.concatenate([[0], known > 0, [0]])))
    for start, end in edges.reshape(-1, 2):
        if end - start >= phrases.length:
            yield int(start), known[start:end]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_phrases(texts: list[str], groups: list[Phrases]) -> tuple[list[int], list[list], list[list]]:
    """Per text: its number of words, the merged spans of hit words and the sorted item ids."""
    counts = [0] * len(texts)
    spans: list[list] = [[] for _ in texts]
    items: list[set] = [set() for _ in texts]

    def search(phrases: Phrases, runs: list[tuple[int, int, np.ndarray]]) -> None:
        if not runs:
            return
        symbols = np.concatenate([np.append(run, 0) for _, _, run in runs])
        starts = np.cumsum([0, *(len(run) + 1 for _, _, run in runs[:-1])])
        index = FMIndex(symbols, int(phrases.rows.max()))
        low, high = index.search(phrases.rows)
        found = high - low
        which = np.repeat(np.arange(len(found)), found)
        rows = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + low[which]
        places = index.places(rows)
        run_no = np.searchsorted(starts, places, "right") - 1
        for phrase, run, offset in zip(which.tolist(), run_no.tolist(), (places - starts[run_no]).tolist()):
            text, first, _ = runs[run]
            spans[text].append((first + offset, first + offset + phrases.length))
            items[text].update(phrases.items[phrase])

    waiting: list[list] = [[] for _ in groups]
    sizes = [0] * len(groups)
    for i, text in enumerate(texts):
        said = words(text)
        counts[i] = len(said)
        for k, phrases in enumerate(groups):
            for first, run in _runs(said, phrases):
                waiting[k].append((i, first, run))
                sizes[k] += len(run)
            if sizes[k] >= SHARD_WORDS:
                search(phrases, waiting[k])
                waiting[k], sizes[k] = [], 0
    for phrases, runs in zip(groups, waiting):
        search(phrases, runs)
    return counts, [_merged(s) for s in spans], [sorted(i) for i in items]


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items in blocks of bounded size, fetched one partition at a time."""
    block, size = [], 0
    for item, text in benchmark.select(benchmark[item_column].cast("string"), benchmark[text_column]).toLocalIterator():
        block.append((item, text))
        size += (text or "").count(" ") + 1
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep: list[str], text_column: str = "text",
                   item_column: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Benchmark passages in each document.

    Returns the ``keep`` columns with ``n_words``, ``hit_spans`` (merged, in
    words, end exclusive) and ``hit_items`` (ids as sorted text). A document
    without text has no words and no hits; an item without text has no
    windows; an item without an id marks hits but is not listed. Repeated
    documents each get their own row. The benchmark is searched in blocks of
    ``BLOCK_WORDS`` words, so no task holds more of it than that.
    """
    made = "n_words bigint, hit_spans array<struct<start:int,end:int>>, hit_items array<string>"
    spark, rows, found = docs.sparkSession, docs, ()
    blocks = _blocks(benchmark, item_column, item_text)
    block, later = next(blocks, []), next(blocks, None)
    while later is not None:
        rows = stored(_search(rows, [*dict.fromkeys([*keep, text_column])], text_column, made, found,
                              spark.sparkContext.broadcast(phrase_groups(block, window))), "benchmark-hits")
        found, block, later = ("hit_spans", "hit_items"), later, next(blocks, None)
    return _search(rows, keep, text_column, made, found, spark.sparkContext.broadcast(phrase_groups(block, window)))


def _search(rows: DataFrame, keep: list[str], text_column: str, made: str, found: tuple[str, ...], groups) -> DataFrame:
    """Search one block of the benchmark and add to what earlier blocks have found."""

    def search(texts: list[str], *before: list) -> list[list]:
        counts, spans, items = find_phrases(texts, groups.value)
        if before:
            spans = [_merged(s + [(x["start"], x["end"]) for x in old]) for s, old in zip(spans, before[0])]
            items = [sorted({*i, *old}) for i, old in zip(items, before[1])]
        return [counts, [[{"start": a, "end": b} for a, b in s] for s in spans], items]

    return map_texts(rows, keep, text_column, made, search, found)


def without_hits(hits: DataFrame, columns: list[str], text_column: str = "text") -> DataFrame:
    """``columns`` of ``hits``, with the words of ``hit_spans`` cut out of the text.

    Everything outside the spans stays as it was, so a document without hits
    keeps its text to the letter (a missing text becomes an empty one).
    """

    def cut(texts: list[str], found: list[list[dict]]) -> list[list]:
        out = []
        for text, spans in zip(texts, found):
            if spans:
                places = [m.span() for m in _WORD.finditer(text)]
                ends = [0, *(places[s["end"] - 1][1] for s in spans)]
                starts = [*(places[s["start"]][0] for s in spans), len(text)]
                text = "".join(text[a:b] for a, b in zip(ends, starts))
            out.append(text)
        return [out]

    return map_texts(hits, columns, text_column, f"`{text_column}` string", cut, ("hit_spans",)).select(*columns)
