"""A Katz back-off bigram model, learned from and applied to whole collections.

Every word has its own counts, bigrams and back-off weight.  The most frequent
words have short numbers and every task knows them, which bounds what tasks
hold by ``VOCABULARY``.  All others, the rare words, go by their hashes, and what
is known of them lives in tables that are joined where it is needed.

* A bigram seen r times gets its count discounted by Good-Turing.
* What the discounts free in a context goes to the classes not seen there, in
  proportion to their single counts, so every context sums to one.

Bigram counts live in partitions by the bigram's hash.  Every partition counts
its bigrams in the training texts and looks up those of all texts there and
then; only sums per document leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.llm.texts import lower_words, ready, stored

CLASS_BITS = 17
VOCABULARY = (1 << CLASS_BITS) - 2
VOCABULARY_END = (1 << CLASS_BITS) - 1  # the largest number of a frequent word
#: Number in place of a rare word's, and number of a text's end, which also stands before its start.
RARE, END = 0, 1
#: Counts above this are not discounted.
LARGEST_DISCOUNTED = 5
_KEYS = 1 << 2 * CLASS_BITS
_SPREAD = 0x1E3779B97 | 1  # odd, so multiplying by it modulo _KEYS permutes the bigrams
_UNSPREAD = pow(_SPREAD, -1, _KEYS)
# Sums kept for each document: tokens by bigram count 0 to 5, then those below.
_SUMS = LARGEST_DISCOUNTED + 1
LOG_COUNT, KNOWN_RARE, LOG_RARE_PLUS_1 = range(_SUMS, _SUMS + 3)
N_SUMS = _SUMS + 3
_PAIR = 0x9E3779B97F4A7C15  # makes one number of a pair of words


def _word_hashes(text: str | None) -> np.ndarray:
    words = lower_words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Batches of about ``most_bytes`` of text (the first column), or of one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        found = [_word_hashes(text) for text in batch.column(0).to_pylist()]
        words, counts = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


class Vocabulary:
    """The frequent words, how often each occurs in the training texts, and the totals of all words.

    ``counts`` and ``single`` have a word never seen at RARE.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, n_words: int, n_texts: int, n_distinct: int | None = None):
        order = np.argsort(words)
        self.words = words[order]
        self.counts = np.concatenate([[0, n_texts], counts[order]]).astype(np.int64)
        self.n_tokens = n_words + n_texts
        self.n_types = (len(words) if n_distinct is None else n_distinct) + int(n_texts > 0)
        self.single = (self.counts + 1) / (self.n_tokens + self.n_types + 1)

    def classes(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(hashes), RARE)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 2, RARE)


def learn_vocabulary(texts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary of ``texts``, a column of training texts, and the counts (word, n) of all words."""
    counted = stored(
        texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counted.orderBy(F.desc("n"), "word").limit(VOCABULARY).toPandas()
    words, counts = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    return Vocabulary(words, counts, total, texts.count(), distinct), counted


def _packed(numbers: np.ndarray) -> bytes:
    """Mostly small numbers in few bytes: the first bytes of all, then their second ones and so on, compressed."""
    planes = np.ascontiguousarray(numbers).reshape(-1, 1).view(np.uint8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type = np.uint32) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).reshape(-1)


def _runs(docs: np.ndarray) -> tuple[bytes, bytes]:
    """Ascending document positions as (position, length) of their runs."""
    places, lengths = np.unique(docs, return_counts=True)
    return _packed(places.astype(np.uint32)), _packed(lengths.astype(np.uint32))


_ROUTED = (
    "part int, batch long, docs binary, n_bigrams binary, bigrams binary, rare_docs binary, n_rare binary, "
    "rare binary, pair_docs binary, n_pairs binary, before binary, after binary, training binary, "
    "ids array<bigint>, about binary"
)
_SUMMED = (
    "batch long, docs binary, sums binary, unseen_docs binary, unseen binary, training binary, "
    "ids array<bigint>, about binary, context int, seen array<double>, "
    "before long, after long, n long, single double, doc long, word long, is_context boolean"
)


_ARROW = {
    "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_(),
    "array<bigint>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()),
}


def _rows(ddl: str, rows: list[dict]) -> pa.RecordBatch:
    """Rows of the columns that ``ddl`` names; a row's missing columns are null."""
    fields = (column.split() for column in ddl.split(", "))
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, _ARROW[kind]) for name, kind in fields]))


def _columns(ddl: str, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows from whole columns; those of ``ddl`` that are not given are null."""
    size = len(next(iter(columns.values())))
    fields = [column.split() for column in ddl.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[name], _ARROW[kind], from_pandas=True) if name in columns else pa.nulls(size, _ARROW[kind])
         for name, kind in fields], [name for name, _ in fields])


def _route_tokens(vocabulary, parts: int):
    """Send the bigrams and rare words of each batch of documents to their partitions.

    Bigrams of two frequent words are packed into one short number, those with
    a rare word are pairs of a number or hash each.
    The batch's first row also carries what is known of its documents without
    looking up a bigram.
    """
    def run(batches):
        for number, batch in enumerate(_slices(batches)):
            model = vocabulary.value
            hashes = [_word_hashes(text) for text in batch.column(0).to_pylist()]
            classes = [model.classes(h) for h in hashes]
            sizes = np.array([len(h) for h in hashes])
            owners, word_owners = np.repeat(np.arange(len(sizes)), sizes + 1), np.repeat(np.arange(len(sizes)), sizes)
            after = np.concatenate([np.append(c, END) for c in classes])
            before = np.concatenate([np.append(END, c) for c in classes])
            names = [np.where(c == RARE, h, c.astype(np.uint64)) for c, h in zip(classes, hashes)]
            end = np.array([END], np.uint64)
            is_pair = (before == RARE) | (after == RARE)
            pair_before = np.concatenate([part for n in names for part in (end, n)])[is_pair]
            pair_after = np.concatenate([part for n in names for part in (n, end)])[is_pair]
            pair_owners, owners = owners[is_pair], owners[~is_pair]
            keys = before[~is_pair].astype(np.uint64) << np.uint64(CLASS_BITS) | after[~is_pair].astype(np.uint64)
            keys = keys * np.uint64(_SPREAD) % np.uint64(_KEYS)
            is_rare = np.concatenate(classes) == RARE
            words, word_owners = np.concatenate(hashes)[is_rare], word_owners[is_rare]

            log_plus_1 = np.log10(model.counts + 1.0)
            about = np.array([
                (len(c) + 1, np.count_nonzero(c == RARE), log_plus_1[c].sum() + log_plus_1[END]) for c in classes])
            shared = {"batch": TaskContext.get().partitionId() << 32 | number,
                      "training": np.array(batch.column(1).to_pylist(), bool).tobytes()}
            first = {"ids": batch.column(2).to_pylist(), "about": about.tobytes()}

            place, word_place = keys % np.uint64(parts), words % np.uint64(parts)
            pair_place = (pair_before * np.uint64(_PAIR) + pair_after >> np.uint64(20)) % np.uint64(parts)
            order, word_order = np.argsort(place, kind="stable"), np.argsort(word_place, kind="stable")
            pair_order = np.argsort(pair_place, kind="stable")
            cuts = np.searchsorted(place[order], np.arange(parts + 1, dtype=np.uint64))
            word_cuts = np.searchsorted(word_place[word_order], np.arange(parts + 1, dtype=np.uint64))
            pair_cuts = np.searchsorted(pair_place[pair_order], np.arange(parts + 1, dtype=np.uint64))
            rest = (keys // np.uint64(parts)).astype(np.uint32)
            rows = []
            for part in range(parts):
                own, own_words = order[cuts[part]:cuts[part + 1]], word_order[word_cuts[part]:word_cuts[part + 1]]
                own_pairs = pair_order[pair_cuts[part]:pair_cuts[part + 1]]
                if len(own) or len(own_words) or len(own_pairs):
                    docs, n_bigrams = _runs(owners[own])
                    rare_docs, n_rare = _runs(word_owners[own_words])
                    pair_docs, n_pairs = _runs(pair_owners[own_pairs])
                    rows.append({
                        "part": part, "docs": docs, "n_bigrams": n_bigrams, "bigrams": rest[own].tobytes(),
                        "rare_docs": rare_docs, "n_rare": n_rare, "rare": words[own_words].tobytes(),
                        "pair_docs": pair_docs, "n_pairs": n_pairs, "before": pair_before[own_pairs].tobytes(),
                        "after": pair_after[own_pairs].tobytes(), **shared, **first})
                    first = {}
            yield _rows(_ROUTED, rows)

    return run


def _lookup(values: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct training values, their counts, and the count of each of ``values``."""
    distinct, counts = np.unique(values[training], return_counts=True)
    if not len(distinct):
        return distinct, counts, np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(distinct, values), len(distinct) - 1)
    return distinct, counts, np.where(distinct[at] == values, counts[at], 0)


def _count_and_look_up(vocabulary, parts: int):
    """Count a partition's bigrams and rare words, and sum up what each document finds.

    Yields document sums (with the unseen bigrams), and what each context has
    seen: types by count 1 to 5, tokens of larger counts, and the single
    probability of all types.  Bigrams with a rare word are yielded one by one
    instead (before, after, n), and so are the rare words of unseen bigrams
    (batch, doc, word, is_context).
    """
    def run(batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        part = rows[0]["part"]
        ints = lambda name, kind=np.uint32: [np.frombuffer(r[name], kind) for r in rows]
        owned = lambda docs, counts: [np.repeat(_unpacked(r[docs]), _unpacked(r[counts])) for r in rows]
        trains = ints("training", bool)
        owners, rare_owners = owned("docs", "n_bigrams"), owned("rare_docs", "n_rare")
        spread = np.concatenate(ints("bigrams")).astype(np.uint64) * np.uint64(parts) + np.uint64(part)
        bigrams = (spread * np.uint64(_UNSPREAD)) % np.uint64(_KEYS)
        words = np.concatenate(ints("rare", np.uint64))
        pair_owners = owned("pair_docs", "n_pairs")
        before, after = np.concatenate(ints("before", np.uint64)), np.concatenate(ints("after", np.uint64))
        pairs, in_training = before * np.uint64(_PAIR) + after, np.concatenate([t[o] for t, o in zip(trains, pair_owners)])
        pair_types, pair_counts, pair_seen = _lookup(pairs, in_training)
        types, counts, seen = _lookup(bigrams, np.concatenate([t[o] for t, o in zip(trains, owners)]))
        _, _, rare_seen = _lookup(words, np.concatenate([t[o] for t, o in zip(trains, rare_owners)]))

        start = rare_start = pair_start = 0
        for row, own_short, own_rare, own_pairs in zip(rows, owners, rare_owners, pair_owners):
            of_pairs = slice(pair_start, pair_start + len(own_pairs))
            own = np.concatenate([own_short, own_pairs])
            found = np.concatenate([seen[start:start + len(own_short)], pair_seen[of_pairs]])
            rare = rare_seen[rare_start:rare_start + len(own_rare)]
            docs = np.union1d(own, own_rare)
            sums = np.zeros((N_SUMS, len(docs)))
            at, rare_at = np.searchsorted(docs, own), np.searchsorted(docs, own_rare)
            total = lambda where, values=None: np.bincount(where, values, len(docs))
            for r in range(_SUMS):
                sums[r] = total(at[found == r])
            large = found > LARGEST_DISCOUNTED
            sums[LOG_COUNT] = total(at[large], np.log10(found[large]))
            sums[KNOWN_RARE] = total(rare_at, rare > 0)
            sums[LOG_RARE_PLUS_1] = total(rare_at, np.log10(rare + 1))
            unseen = found == 0
            # A rare word of an unseen bigram is looked up in a table later; RARE stands in its place here.
            short = [np.where(names[of_pairs] <= VOCABULARY_END, names[of_pairs], np.uint64(RARE)) for names in (before, after)]
            keys = np.concatenate([bigrams[start:start + len(own_short)], short[0] << np.uint64(CLASS_BITS) | short[1]])
            for names, known, is_context in ((before, short[0], True), (after, short[1], False)):
                late = (pair_seen[of_pairs] == 0) & (known == RARE)
                if late.any():
                    yield _columns(
                        _SUMMED, batch=np.full(late.sum(), row["batch"]), doc=own_pairs[late].astype(np.int64),
                        word=names[of_pairs][late].view(np.int64), is_context=np.full(late.sum(), is_context))
            yield _rows(_SUMMED, [{
                "batch": row["batch"], "docs": _packed(docs.astype(np.uint32)), "sums": _packed(sums.astype(np.float32)),
                "unseen_docs": _packed(own[unseen].astype(np.uint32)), "unseen": _packed(keys[unseen]),
                "training": row["training"], "ids": row["ids"], "about": row["about"]}])
            start += len(own_short)
            rare_start += len(own_rare)
            pair_start += len(own_pairs)

        single = vocabulary.value.single
        if len(pair_types):
            _, first = np.unique(pairs[in_training], return_index=True)
            before, after = before[in_training][first], after[in_training][first]
            is_short = after <= VOCABULARY_END
            yield _columns(
                _SUMMED, before=before.view(np.int64), after=after.view(np.int64), n=pair_counts,
                single=np.where(is_short, single[np.where(is_short, after, 0).astype(np.int64)], np.nan))
        before, after = (types >> np.uint64(CLASS_BITS)).astype(np.int64), (types & np.uint64((1 << CLASS_BITS) - 1)).astype(np.int64)
        contexts, at = np.unique(before, return_inverse=True)
        total = lambda mask, values=None: np.bincount(at[mask], values, len(contexts))
        stats = [total(counts == r) for r in range(1, _SUMS)]
        large = counts > LARGEST_DISCOUNTED
        stats += [total(large, counts[large]), np.bincount(at, single[after], len(contexts)), total(counts == _SUMS)]
        yield _rows(_SUMMED, [{"context": c, "seen": v} for c, v in zip(contexts.tolist(), np.array(stats, float).T.tolist())])

    return run


def discounts(types_by_count: np.ndarray) -> np.ndarray:
    """Good-Turing discount of counts 1 to 5, from the numbers of types seen 1 to 6 times.

    Where these numbers are too few or uneven to give a discount between 0 and
    1, half a count is taken off instead.
    """
    r = np.arange(1, _SUMS)
    plain = (r - 0.5) / r
    if not types_by_count.all():
        return plain
    beyond = _SUMS * types_by_count[-1] / types_by_count[0]
    adjusted = (r + 1) * types_by_count[1:] / types_by_count[:-1] / r
    if beyond >= 1:
        return plain
    found = (adjusted - beyond) / (1 - beyond)
    return np.where((found > 0) & (found < 1), found, plain)


class BackoffModel:
    """What scoring needs besides the bigram counts: a few numbers per frequent word and totals.

    ``seen`` has a row for each of ``contexts``, as _count_and_look_up gives
    them.  ``types_by_count`` has the numbers of bigrams seen 1 to 6 times, those
    with rare words included; without it, they are those in ``seen``.
    """

    def __init__(self, vocabulary: Vocabulary, contexts: np.ndarray, seen: np.ndarray, types_by_count: np.ndarray | None = None):
        low = seen[:, :LARGEST_DISCOUNTED]
        if types_by_count is None:
            types_by_count = np.append(low.sum(axis=0), seen[:, -1].sum())
        self.has_end = bool(vocabulary.counts[END])
        self.log_total = np.log10(vocabulary.n_tokens + vocabulary.n_types + 1)
        self.log_discounted = np.log10(discounts(types_by_count) * np.arange(1, _SUMS))
        # One count is added to each context, so that some of it is always left for what it has not seen.
        taken = (low @ 10**self.log_discounted + seen[:, _SUMS - 1]) / (vocabulary.counts[contexts] + 1)
        backoff = np.ones(len(vocabulary.counts))
        backoff[contexts] = (1 - taken) / np.maximum(1 - seen[:, _SUMS], 1e-12)
        self.log_backoff, self.log_single = np.log10(backoff), np.log10(vocabulary.single)
        self.log_context = np.log10(vocabulary.counts + 1.0)

    def scores(self, about: np.ndarray, sums: np.ndarray, docs: np.ndarray, unseen: np.ndarray) -> tuple[np.ndarray, ...]:
        """Known tokens, base score and score of documents from their sums and their unseen bigrams.

        The score lacks what rare words add to unseen bigrams.
        """
        n_tokens, n_rare, log_frequent = about.T
        before, after = (unseen >> np.uint64(CLASS_BITS)).astype(np.int64), (unseen & np.uint64((1 << CLASS_BITS) - 1)).astype(np.int64)
        of_context = np.where(before == RARE, 0, self.log_backoff[before] + self.log_context[before])
        backed_off = np.bincount(docs, of_context + np.where(after == RARE, 0, self.log_single[after]), len(about))
        # Every token is a context once, so the counts of both have the same sum.
        log_counts = log_frequent + sums[LOG_RARE_PLUS_1]
        score = self.log_discounted @ sums[1:_SUMS] + sums[LOG_COUNT] - log_counts + backed_off
        return n_tokens - n_rare + sums[KNOWN_RARE] - (not self.has_end), log_counts - n_tokens * self.log_total, score


def _context_counts(summed: DataFrame, counted: DataFrame, total: int) -> DataFrame:
    """What each context has seen, (context, s0 to s7) in the order of _count_and_look_up."""
    pairs = summed.where(F.col("n").isNotNull()).select("before", "after", "n", "single")
    # Only rare words are joined: a frequent one would bring all its bigrams to one task.
    rare = pairs.where(F.col("single").isNull()).drop("single").join(
        counted.select(F.col("word").alias("after"), ((F.col("n") + 1) / F.lit(float(total))).alias("single")), "after")
    n = F.col("n")
    kinds = [*[(n == r).cast("double") for r in range(1, _SUMS)],
             F.when(n > LARGEST_DISCOUNTED, n).otherwise(0).cast("double"), F.col("single"), (n == _SUMS).cast("double")]
    columns = [f"s{i}" for i in range(_SUMS + 2)]
    each = pairs.where(F.col("single").isNotNull()).unionByName(rare).select(
        F.col("before").alias("context"), *[kind.alias(c) for kind, c in zip(kinds, columns)])
    short = summed.where(F.col("context").isNotNull()).select(
        F.col("context").cast("long"), *[F.col("seen")[i].alias(c) for i, c in enumerate(columns)])
    return short.union(each).groupBy("context").agg(*[F.sum(c).alias(c) for c in columns])


def _late_scores(summed: DataFrame, counted: DataFrame, contexts: DataFrame, model: BackoffModel) -> DataFrame:
    """What rare words add to the scores of unseen bigrams, (batch, doc, late) for each document."""
    words = summed.where(F.col("word").isNotNull()).select("batch", "doc", "word", "is_context")
    count = sum((r * F.col(f"s{r - 1}") for r in range(1, _SUMS)), F.col(f"s{_SUMS - 1}"))
    taken = sum((F.lit(float(d)) * F.col(f"s{i}") for i, d in enumerate(10**model.log_discounted)), F.col(f"s{_SUMS - 1}"))
    weights = contexts.select(F.col("context").alias("word"), F.log10(
        (count + 1 - taken) / F.greatest(1 - F.col(f"s{_SUMS}"), F.lit(1e-12))).alias("late"))
    before = words.where("is_context").join(weights, "word", "left").select("batch", "doc", F.coalesce("late", F.lit(0.0)).alias("late"))
    after = words.where("not is_context").join(counted, "word", "left").select(
        "batch", "doc", (F.log10(F.coalesce("n", F.lit(0)) + 1.0) - float(model.log_total)).alias("late"))
    return before.union(after).groupBy("batch", "doc").agg(F.sum("late").alias("late"))


_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _add_up(model, n_tokens: int):
    """Scores of the documents of each batch, whose rows follow one another."""
    def run(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, members in groupby(rows, key=lambda r: r["batch"]):
            about = ids = None
            found, late = [], []
            for row in members:
                if row["late"] is not None:
                    late.append((row["doc"], row["late"]))
                    continue
                found.append((_unpacked(row["docs"]), _unpacked(row["sums"], np.float32).reshape(N_SUMS, -1), row))
                if row["about"] is not None:
                    about, ids, training = np.frombuffer(row["about"]).reshape(-1, 3), row["ids"], row["training"]
            sums = np.zeros((N_SUMS, len(about)))
            for docs, part, _ in found:
                sums[:, docs] += part
            docs = np.concatenate([_unpacked(r["unseen_docs"]) for *_, r in found])
            unseen = np.concatenate([_unpacked(r["unseen"], np.uint64) for *_, r in found])
            known, base, score = model.value.scores(about, sums, docs, unseen)
            for doc, more in late:
                score[doc] += more
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(~np.frombuffer(training, bool)), pa.array(about[:, 0].astype(np.int64)),
                pa.array(np.rint(known).astype(np.int64)), pa.array(np.full(len(ids), n_tokens)),
                pa.array(base), pa.array(score)], [c.split()[0] for c in _SCORED.split(", ")])

    return run


def score_documents(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log-probability (to base 10) of every text under a model of those that are not held out.

    Rows (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score), one for each row of ``docs``.  Tokens are lower-cased words and
    one end.  ``base_score`` is that of single words with one added to each
    count.  A null text is empty: an end alone.  A null ``held_out`` counts as
    false.
    """
    spark = docs.sparkSession
    docs = ready(docs).select(
        F.coalesce(text, F.lit("")).alias("text"), F.coalesce(~held_out, F.lit(True)).alias("training"),
        F.col(doc_id).cast("long").alias("doc_id"))
    learned, counted = learn_vocabulary(docs.where("training").select("text"))
    vocabulary = spark.sparkContext.broadcast(learned)
    parts = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    summed = stored(
        docs.mapInArrow(_route_tokens(vocabulary, parts), _ROUTED).repartitionById(parts, "part")
        .mapInArrow(_count_and_look_up(vocabulary, parts), _SUMMED),
        "bigram-sums",
    )
    contexts = stored(_context_counts(summed, counted, learned.n_tokens + learned.n_types + 1), "context-counts")
    by_count = contexts.agg(*[F.coalesce(F.sum(f"s{i}"), F.lit(0.0)) for i in (*range(LARGEST_DISCOUNTED), _SUMS + 1)]).first()
    frequent = F.col("context").between(0, VOCABULARY_END)
    seen = contexts.where(frequent).toPandas().to_numpy(float).reshape(-1, _SUMS + 3)
    model = BackoffModel(learned, seen[:, 0].astype(np.int64), seen[:, 1:], np.array(by_count, float))
    late = _late_scores(summed, counted, contexts.where(~frequent), model)
    return (
        summed.where(F.col("docs").isNotNull())
        .select("batch", "docs", "sums", "unseen_docs", "unseen", "training", "ids", "about")
        .unionByName(late, allowMissingColumns=True)
        .repartition("batch").sortWithinPartitions("batch")
        .mapInArrow(_add_up(spark.sparkContext.broadcast(model), learned.n_tokens), _SCORED)
    )
