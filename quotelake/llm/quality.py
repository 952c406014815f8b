"""Document quality: statistics of the text, fixed rules and boosted trees with monotonic constraints."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import map_texts

SYMBOLS, WHITE_SPACE = "#*$%&|<>", " \t\n\v\f\r"
REPEAT_WINDOW = 8
#: Labelled documents that the trees learn from, at most; which ones depends on their ids alone.
TRAINING_ROWS = 20_000

#: What the trees see, with the direction in which the chance of good quality may move (0: either).
FEATURES = {
    "log_words": 0, "mean_word_length": 0, "symbols_per_word": -1, "repeated_line_share": -1, "repeated_word_share": -1,
    "capital_share": 0, "digit_share": 0, "mark_share": 0, "distinct_word_share": 0, "words_per_line": 0,
}
STATISTICS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
              "features array<float>")
_CAPITALS, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_NO_WORD = re.compile(r"[\x20\x09-\x0D]*")


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``window`` words that occur at least twice, first occurrences included."""
    if len(words) <= window:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    last = len(words) - window + 1
    windows = np.zeros(last, np.uint64)
    for i in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + last]
    in_order = np.sort(windows)
    again = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(windows, again))
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return int((np.cumsum(change) > 0).sum())


def text_statistics(text: str) -> tuple[int, int, int, int, int, list[float]]:
    """The columns of ``STATISTICS`` for one text."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    chars = len(text) - sum(map(text.count, WHITE_SPACE))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if not _NO_WORD.fullmatch(line)]
    repeated_lines, repeated = len(lines) - len(set(lines)), repeated_words(words)
    share = [1 - len(raw.translate(None, some)) / max(len(raw), 1) for some in (_CAPITALS, _DIGITS, _MARKS)]
    features = [np.log1p(n), chars / max(n, 1), symbols / max(n, 1), repeated_lines / max(len(lines), 1),
                repeated / max(n, 1), *share, len(set(words)) / max(n, 1), n / max(len(lines), 1)]
    return n, chars, symbols, repeated_lines, repeated, features


@dataclass
class Trees:
    """Boosted trees as flat node arrays; a leaf leads to itself."""

    feature: np.ndarray
    limit: np.ndarray
    children: np.ndarray
    value: np.ndarray
    roots: list[int]
    depth: int
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the positive class for each row of features."""
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                node = self.children[node, (rows[each, self.feature[node]] > self.limit[node]).astype(int)]
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, directions: list[int], n_trees: int = 80, depth: int = 3,
              rate: float = 0.15, bins: int = 32, ridge: float = 2.0) -> Trees:
    """Boost trees on the logistic loss; the score never moves against a feature's direction."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = [np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)]
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(rows), base)
    feature, limit, children, value, roots = [], [], [], [], []

    def add() -> int:
        feature.append(0), limit.append(np.inf), value.append(0.0), children.append([len(children)] * 2)
        return len(feature) - 1

    def leaf(slope, weight, low, high):
        return np.clip(-slope / (weight + ridge), low, high)

    def grow(node: int, mine: np.ndarray, left_depth: int, low: float, high: float) -> None:
        g, h = slopes[mine], weights[mine]
        value[node] = float(leaf(g.sum(), h.sum(), low, high)) * rate
        total[mine] = before[mine] + value[node]
        best = (1e-3, None)
        for f, direction in enumerate(directions if left_depth else ()):
            if not len(cuts[f]):
                continue
            gl, hl, nl = (np.cumsum(np.bincount(binned[f][mine], w, len(cuts[f]) + 1))[:-1] for w in (g, h, None))
            gr, hr = g.sum() - gl, h.sum() - hl
            left, right = leaf(gl, hl, low, high), leaf(gr, hr, low, high)
            gain = -(gl * left + (hl + ridge) * left**2 / 2 + gr * right + (hr + ridge) * right**2 / 2)
            gain += g.sum() * value[node] / rate + (h.sum() + ridge) * (value[node] / rate)**2 / 2
            gain[(nl < 10) | (len(mine) - nl < 10) | (direction * (right - left) < 0)] = -1
            if gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, left[k], right[k], direction))
        if best[1]:
            f, k, left, right, direction = best[1]
            middle = (left + right) / 2
            feature[node], limit[node], children[node] = f, cuts[f][k], [add(), add()]
            goes_right = binned[f][mine] > k
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            for child, part, (a, b) in zip(children[node], (mine[~goes_right], mine[goes_right]), bounds[direction]):
                grow(child, part, left_depth - 1, a, b)

    for _ in range(n_trees):
        before, chance = total.copy(), 1 / (1 + np.exp(-total))
        slopes, weights = chance - labels, chance * (1 - chance)
        roots.append(add())
        grow(roots[-1], np.arange(len(rows)), depth, -np.inf, np.inf)
    return Trees(np.array(feature, int), np.array(limit), np.array(children).reshape(-1, 2), np.array(value), roots, depth, base)


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", most: int = TRAINING_ROWS) -> Trees:
    """Fit the trees on at most ``most`` labelled documents, chosen by a hash of their ids."""
    chosen = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(id_column).agg(F.max(label_column).cast("int").alias("_label"))
              .orderBy(F.xxhash64(id_column), id_column).limit(most))
    rows = docs.select(id_column, text_column).join(F.broadcast(chosen), id_column)
    known = map_texts(rows, ["_label"], text_column, "features array<float>",
                      lambda texts: [[text_statistics(t)[-1] for t in texts]]).collect()
    if not known:
        return fit_trees(np.zeros((1, len(FEATURES))), np.ones(1), [*FEATURES.values()], 0)
    return fit_trees(np.array([r.features for r in known]), np.array([r._label for r in known], float), [*FEATURES.values()])


def judge_quality(docs: DataFrame, trees: Trees, keep: list[str], text_column: str = "text") -> DataFrame:
    """The ``keep`` columns, the counts of ``STATISTICS``, ``base_failed``, ``score`` and ``kept``.

    A document fails the fixed rules with under 20 words or with over 30 % of
    its words in repeated windows; a missing text has no words and fails. Of
    the others, those stay to which the trees give at least an even chance.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def judge(texts: list[str]) -> list[list]:
        columns = [[*c] for c in zip(*map(text_statistics, texts))] or [[] for _ in range(6)]
        rows = np.array(columns[-1], np.float32).reshape(len(texts), len(FEATURES))
        return [*columns[:-1], shared.value.score(rows).tolist()]

    made = STATISTICS.replace("features array<float>", "score double")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (map_texts(docs, keep, text_column, made, judge).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= 0.5)))
