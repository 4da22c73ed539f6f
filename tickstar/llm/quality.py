"""Quality rules: which documents read as content, and which as boilerplate.

A linear-chain conditional random field labels a document's lines as content
or boilerplate from what each line looks like and what its neighbours are.
Viterbi decoding finds the best labelling, and the share of words on content
lines decides whether the document stays.  Two plain rules come first: very
short documents and documents that mostly repeat themselves fail.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.llm.texts import BLANKS, ready, struct_udf

SYMBOLS = "#*$%&|<>"
WINDOW = 8
N_FEATURES = 9
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_MULTIPLIERS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(WINDOW)], np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows += hashes[i:i + n] * _MULTIPLIERS[i]
    _, where, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if len(counts) == n:
        return 0
    repeated = np.flatnonzero(counts[where] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def text_counts(text: str | None) -> dict[str, int]:
    """Counts the plain rules use; all 0 for a null text."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, BLANKS)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
    }


def fails_plain_rules(counts: dict[str, int], min_words: int = 20, max_repeated_percent: int = 30) -> bool:
    n = counts["n_words"]
    return n < min_words or 100 * counts["n_repeat_words"] > max_repeated_percent * n


def line_features(text: str | None) -> tuple[list[list[float]], list[int]]:
    """Features and word count of every line that has a word."""
    features, sizes, seen = [], [], set()
    for line in (text or "").encode().split(b"\n"):
        n = len(line.split())
        if not n:
            continue
        size = len(line)
        share = lambda chars: (size - len(line.translate(None, chars))) / size
        features.append([
            1.0,
            math.log1p(n) / 5,
            min(2.0, size * share(SYMBOLS.encode()) / n),
            min(1.0, size * share(b"|") / n),
            share(_DIGITS),
            share(_UPPER),
            min(1.0, size * share(b".,;:!?") / n),
            min(2.0, size / n / 10),
            float(line in seen),
        ])
        sizes.append(n)
        seen.add(line)
    return features, sizes


@dataclass(frozen=True)
class LineModel:
    """Weights of the field: ``states`` per feature and label, ``moves`` from label to label.

    Label 1 is content, label 0 boilerplate.
    """

    states: np.ndarray
    moves: np.ndarray

    def content_share(self, text: str | None) -> float:
        """Share of a text's words on lines that the best labelling calls content; 0 without words."""
        features, sizes = line_features(text)
        if not sizes:
            return 0.0
        scores = (np.array(features) @ self.states).tolist()
        (m00, m01), (m10, m11) = self.moves.tolist()
        boilerplate, content = scores[0]
        came_from = []
        for s0, s1 in scores[1:]:
            stay0, stay1 = boilerplate + m00 >= content + m10, content + m11 >= boilerplate + m01
            came_from.append((0 if stay0 else 1, 1 if stay1 else 0))
            boilerplate, content = (
                s0 + (boilerplate + m00 if stay0 else content + m10),
                s1 + (content + m11 if stay1 else boilerplate + m01),
            )
        label = int(content >= boilerplate)
        kept = label * sizes[-1]
        for n, previous in zip(reversed(sizes[:-1]), reversed(came_from)):
            label = previous[label]
            kept += label * n
        return kept / sum(sizes)


#: Without labelled documents every line counts as content.
ALL_CONTENT = LineModel(np.outer(np.eye(N_FEATURES)[0], [0.0, 1.0]), np.zeros((2, 2)))


def mixed_documents(documents: list[tuple[list[list[float]], int]]) -> list[tuple[list[list[float]], list[int]]]:
    """(line features, label of each line) from documents (line features, label).

    Besides every document by itself there is one for each pair of a good and
    a bad one, with the bad one's lines before, inside or after the good one's
    in turn.  They show where labels change, as on a page between menus.
    """
    alone = [(lines, [label] * len(lines)) for lines, label in documents]
    good, bad = ([lines for lines, label in documents if label == wanted] for wanted in (1, 0))
    pairs = range(max(len(good), len(bad)) if good and bad else 0)
    for i in pairs:
        content, other = good[i % len(good)], bad[i % len(bad)]
        cut = (0, len(content) // 2, len(content))[i % 3]
        alone.append((content[:cut] + other + content[cut:], [1] * cut + [0] * len(other) + [1] * (len(content) - cut)))
    return alone


def train_line_model(documents: list[tuple[list[list[float]], list[int]]], steps: int = 150, rate: float = 0.1) -> LineModel:
    """Fit the field to documents, each the features and the labels of its lines.

    Maximises the regularised conditional likelihood, both labels weighing the
    same.  Long documents are cut into runs of 32 lines.
    """
    runs = [(f[i:i + 32], y[i:i + 32]) for f, y in documents for i in range(0, len(f), 32)]
    counts = np.bincount([label for _, y in runs for label in y], minlength=2)
    if not counts.all():
        return ALL_CONTENT
    longest = max(len(f) for f, _ in runs)
    x = np.zeros((len(runs), longest, N_FEATURES))
    present = np.zeros((len(runs), longest, 1))
    truth = np.zeros((len(runs), longest, 2))
    for i, (features, labels) in enumerate(runs):
        x[i, :len(features)] = features
        present[i, :len(features)] = 1
        truth[i, range(len(labels)), labels] = 1
    weight = (truth / counts / 2).sum(axis=(1, 2)) / present.sum(axis=(1, 2))
    pairs = present[:, 1:, 0]
    true_moves = np.einsum("n,nta,ntb->ab", weight, truth[:, :-1], truth[:, 1:])

    params = np.zeros(2 * N_FEATURES + 4)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        states, moves = params[:-4].reshape(N_FEATURES, 2), params[-4:].reshape(2, 2)
        scores = (x @ states) * present
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            on = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + scores[:, t]
            ahead[:, t] = np.where(present[:, t] > 0, on, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            on = np.logaddexp.reduce(moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(present[:, t + 1] > 0, on, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        labels = np.exp(ahead + back - total) * present
        both = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None, :] - total[..., None])
        missed = (truth - labels) * weight[:, None, None]
        moved = np.tensordot(weight[:, None] * pairs, both, 2)
        slope = np.concatenate([np.tensordot(x, missed, ((0, 1), (0, 1))).ravel(), (true_moves - moved).ravel()])
        slope -= 1e-4 * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params = params + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(params[:-4].reshape(N_FEATURES, 2), params[-4:].reshape(2, 2))


def fit_line_model(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", max_documents: int = 2000
) -> LineModel:
    """Fit the line model on at most ``max_documents`` labelled documents, chosen by a hash of their id.

    ``labels`` has the document ids and ``quality``, 1 for good documents and
    0 for bad ones.  Bad documents that the plain rules reject teach nothing
    about lines and are left out.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull()).select(F.col(doc_id).alias("_id"), "quality")
        .orderBy(F.xxhash64("_id"), "_id").limit(max_documents)
    )

    def features(value):
        return (line_features(value)[0], fails_plain_rules(text_counts(value)))

    udf = struct_udf(features, "features array<array<double>>, failed boolean")
    rows = (
        ready(docs).join(F.broadcast(chosen), F.col(doc_id) == F.col("_id"))
        .select("quality", udf(F.col(text)).alias("f")).where(~F.col("f.failed"))
        .select("quality", "f.features").collect()
    )
    return train_line_model(mixed_documents(sorted((r["features"], int(r["quality"])) for r in rows if r["features"])))


def judge_quality(docs: DataFrame, model: LineModel, text: str = "text", min_content: float = 0.5) -> DataFrame:
    """``docs`` with a struct ``quality_verdict`` that says whether each document should stay, and why.

    Its fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (a plain rule rejects it), content_share and kept.  A null or
    blank text has no words and fails.
    """
    def verdict(value):
        counts = text_counts(value)
        failed = fails_plain_rules(counts)
        share = model.content_share(value)
        return (*counts.values(), failed, share, not failed and share >= min_content)

    udf = struct_udf(
        verdict,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, content_share double, kept boolean",
    )
    return ready(docs).withColumn("quality_verdict", udf(F.col(text)))
