"""Subword encoding with seeded merge dropout, and lossless decoding.

Texts are segmented by the merges of a byte-pair piece model.  In every word
the best candidate merge comes next, and is skipped with a given probability
that a hash of the seed, the document, the place in it and the candidate's turn
decides.  So every occurrence of a word is segmented anew, and a document gets
the same segmentation again under the same seed.  Any of them decodes to the
text it came from.

All words of a stretch of text take their next candidate together, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.llm.texts import ready

SPACE = "▁"
#: Characters worked on at a time, and the longest run of them that takes part; longer ones have an agenda of their own.
STRETCH, LONGEST = 1 << 20, 64
_NEVER = np.iinfo(np.int64).max
#: Instead of a merge's turn: characters that stand side by side in some piece, and those that never do.
_BESIDE, _APART = 1 << 30, -1
_TABLE_BITS = 22


class PairTable:
    """Values of pairs of whole numbers, looked up many at a time."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = np.array([a << 32 | b for a, b in pairs], np.uint64)
        values = np.fromiter(pairs.values(), np.int64, len(pairs))
        place = self._place(keys)
        _, first = np.unique(place, return_index=True)
        self._keys = np.concatenate([np.full(1, 2**64 - 1, np.uint64), keys[first]])
        self._values = np.concatenate([[_APART], values[first]])
        self._at = np.zeros(1 << _TABLE_BITS, np.int32)
        self._at[place[first]] = np.arange(1, len(first) + 1)
        # The few pairs whose place is taken are searched for.
        rest = np.setdiff1d(np.arange(len(keys)), first)
        rest = rest[np.argsort(keys[rest])]
        self._other_keys, self._other_values = keys[rest], values[rest]

    @staticmethod
    def _place(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        at = self._at[self._place(keys)]
        found = self._keys[at] == keys
        values = np.where(found, self._values[at], _APART)
        taken = np.flatnonzero(~found & (at > 0))
        if len(taken) and len(self._other_keys):
            other = np.minimum(np.searchsorted(self._other_keys, keys[taken]), len(self._other_keys) - 1)
            values[taken] = np.where(self._other_keys[other] == keys[taken], self._other_values[other], _APART)
        return values


class PieceModel:
    """Pieces of a model file, with the merges they allow."""

    def __init__(self, path: str, dropout: float, seed: int):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(count)]
        pieces = [model.id_to_piece(i) for i in range(count)]
        spelled = {int(pieces[i][3:5], 16): i for i in range(count) if model.is_byte(i)}
        plain = [i for i in range(count) if not special[i] and not model.is_byte(i)]
        self._text = [b""] * count
        for value, i in spelled.items():
            self._text[i] = bytes([value])
        for i in plain:
            self._text[i] = pieces[i].replace(SPACE, " ").encode()
        self._byte_ids = np.array([spelled.get(b, 0) for b in range(256)], np.int32)

        # Symbols are the pieces and all characters in them; 0 stands for any other character.
        symbols = {piece: n for n, piece in enumerate(dict.fromkeys(chain(
            (pieces[i] for i in plain), chain.from_iterable(pieces[i] for i in plain))), 1)}
        self._ids = np.full(len(symbols) + 1, -1, np.int32)
        self._ids[[symbols[pieces[i]] for i in plain]] = plain
        self._of_character = np.zeros(0x110000, np.int32)
        for text, n in symbols.items():
            if len(text) == 1:
                self._of_character[ord(text)] = n
        self._of_character[ord(" ")], self._of_character[ord(SPACE)] = self._of_character[ord(SPACE)], 0
        # The higher a piece's score, the earlier its merge.
        merges = [pieces[i] for i in sorted(plain, key=lambda i: (-model.get_score(i), i)) if len(pieces[i]) > 1]
        self._merged = np.array([symbols[piece] for piece in merges], np.int32)
        pairs = {(symbols[a], symbols[b]): _BESIDE for piece in merges for a, b in zip(piece, piece[1:])}
        for turn, piece in enumerate(merges):
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left and right:
                    pairs[left, right] = turn
        self._pairs = PairTable(pairs)
        self._share, self._seed = np.uint64(round(dropout * (1 << 63))), seed

    def _skipped(self, keys: np.ndarray, turn: np.ndarray | int) -> np.ndarray:
        """Whether runs with these keys skip the candidate that they meet in this turn."""
        x = keys + np.uint64(0x9E3779B97F4A7C15) * np.asarray(turn, np.uint64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
        return (x ^ x >> np.uint64(31)) >> np.uint64(1) < self._share

    def _merge_long(self, symbols: np.ndarray, key: np.ndarray) -> np.ndarray:
        """The symbols that one long run ends with, -1 where a character has gone into an earlier one."""
        parts, end = [*symbols.tolist(), 0], len(symbols)
        after, before = list(range(1, end + 2)), list(range(-1, end))
        skips = iter(self._skipped(key, np.arange(3 * end)).tolist())
        turns = lambda a, b: int(self._pairs.get(np.array([parts[a]]), np.array([parts[b]]))[0])
        agenda = [(t, i) for i, t in enumerate(self._pairs.get(symbols[:-1], symbols[1:]).tolist()) if 0 <= t < _BESIDE]
        heapify(agenda)
        while agenda:
            turn, i = heappop(agenda)
            j = after[i]
            if parts[i] < 0 or j >= end or turns(i, j) != turn:
                continue  # one of the two has been merged meanwhile
            if next(skips):
                continue
            parts[i], parts[j], after[i] = int(self._merged[turn]), -1, after[j]
            before[after[j]] = i
            for a, b in ((i, after[i]), (before[i], i)):
                if a >= 0 and b < end and 0 <= (t := turns(a, b)) < _BESIDE:
                    heappush(agenda, (t, a))
        return np.array(parts[:end], np.int32)

    def _merge(self, symbols: np.ndarray, fresh: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The symbols that a stretch of characters ends with, -1 where one has gone into an earlier one.

        No merge reaches across the places in ``fresh``; ``keys`` has a key for every place.
        """
        end = len(symbols)
        symbols = np.append(symbols, np.int32(0))
        turns = self._pairs.get(symbols[:-1], symbols[1:])
        is_start = np.append(True, turns[:-1] == _APART)
        is_start[fresh] = True
        starts = np.flatnonzero(is_start)
        sizes = np.diff(np.append(starts, end))
        # Place ``end`` stands before and after every run.
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        last = starts + sizes - 1
        after[last], before[starts] = end, end
        # A candidate is its merge's turn and its place in one number, so the smallest is the best and leftmost.
        agenda = np.full(end + 1, _NEVER)
        agenda[:end] = np.where((turns >= 0) & (turns < _BESIDE), turns << 32 | np.arange(end), _NEVER)
        agenda[last] = _NEVER
        for start, size in zip(starts[sizes > LONGEST], sizes[sizes > LONGEST]):
            run = slice(start, start + size)
            symbols[run] = self._merge_long(symbols[run], keys[start])
        of_runs = (sizes > 1) & (sizes <= LONGEST)
        starts, sizes = starts[of_runs], sizes[of_runs]
        turn, places = 0, None
        while len(starts):
            if places is None:
                first = np.cumsum(sizes) - sizes
                places = np.arange(sizes.sum()) + np.repeat(starts - first, sizes)
            best = np.minimum.reduceat(agenda[places], first)
            going = best != _NEVER
            best = best[going]
            at, merge = best & 0xFFFFFFFF, best >> 32
            skipped = self._skipped(keys[starts[going]], turn)
            agenda[at[skipped]] = _NEVER
            at, merge = at[~skipped], merge[~skipped]
            gone = after[at]
            following, previous = after[gone], before[at]
            merged = self._merged[merge]
            symbols[at], symbols[gone], agenda[gone] = merged, -1, _NEVER
            after[at], before[following] = following, at
            near = np.concatenate([at, previous])
            turns = self._pairs.get(np.concatenate([merged, symbols[previous]]), np.concatenate([symbols[following], merged]))
            agenda[near] = np.where((turns >= 0) & (turns < _BESIDE), turns << 32 | near, _NEVER)
            agenda[end] = _NEVER
            turn += 1
            if going.sum() < 0.7 * len(going):  # leave the runs that are done
                starts, sizes, places = starts[going], sizes[going], None
        return symbols[:end]

    def _encode_stretch(self, text: str, fresh: list[int], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of a stretch, and how many each character begins."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        symbols = self._merge(self._of_character[codes], np.array(fresh, np.int64), keys)
        ids = np.where(symbols < 0, -1, self._ids[symbols])
        sizes = (symbols >= 0).astype(np.int64)
        spelled = np.flatnonzero((symbols >= 0) & (ids < 0))
        if not len(spelled):
            return ids[symbols >= 0], sizes
        # A character that is no piece is spelled in bytes.
        sizes[spelled] += (codes[spelled] > 0x7F).astype(int) + (codes[spelled] > 0x7FF) + (codes[spelled] > 0xFFFF)
        own = np.frombuffer(codes[spelled].tobytes().decode("utf-32-le").encode(), np.uint8)
        found = np.repeat(ids, sizes)
        found[found < 0] = self._byte_ids[own]
        return found, sizes

    def _stretches(self, texts: list[str | None], documents: list) -> Iterator[tuple[str, list[int], np.ndarray, list[int]]]:
        """Stretches of text that begin with a document or before a space, where each document begins, keys and owners."""
        parts, fresh, keys, owners, size = [], [], [], [], 0
        for n, (text, document) in enumerate(zip(texts, documents)):
            if not text:
                continue
            key, start, text = xxhash.xxh3_64_intdigest(f"{document} {text}", self._seed), 0, " " + text
            while start < len(text):
                end = start + STRETCH
                while 0 < (end := text.find(" ", end)) and text[end - 1] == " ":
                    end += 1
                end = end if end > 0 else len(text)
                parts.append(text[start:end])
                fresh.append(size)
                keys.append(np.uint64(key) + np.arange(start, end, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
                owners.append(n)
                size, start = size + end - start, end
                if size >= STRETCH:
                    yield "".join(parts), fresh, np.concatenate(keys), owners
                    parts, fresh, keys, owners, size = [], [], [], [], 0
        if parts:
            yield "".join(parts), fresh, np.concatenate(keys), owners

    def encode_column(self, texts: list[str | None], documents: list) -> pa.ListArray:
        """Piece ids of many texts, none for a null or empty one.  Equal texts of other documents differ in their skips."""
        counts, found = np.zeros(len(texts), np.int64), [np.empty(0, np.int32)]
        for text, fresh, keys, owners in self._stretches(texts, documents):
            ids, sizes = self._encode_stretch(text, fresh, keys)
            found.append(ids)
            np.add.at(counts, owners, np.add.reduceat(sizes, fresh))
        offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found), pa.int32()))

    def encode(self, text: str | None, document: object = None) -> np.ndarray:
        """Piece ids of one text."""
        return self.encode_column([text], [document]).values.to_numpy()

    def decode(self, ids: list[int] | None) -> str:
        """The text that the ids came from."""
        return b"".join(map(self._text.__getitem__, ids or ()))[1:].decode()

    def decode_column(self, ids: pa.ListArray) -> pa.StringArray:
        """The texts that a column of ids came from; a null list gives an empty text."""
        pieces = pa.array(self._text, pa.binary()).take(ids.values)
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pieces), b"")
        return pc.utf8_slice_codeunits(joined.cast(pa.string()), 1)


@lru_cache(maxsize=2)
def piece_model(path: str, dropout: float, seed: int) -> PieceModel:
    return PieceModel(path, dropout, seed)


def encode_documents(
    docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of each text; an empty array for a null or empty one."""
    def encoded(texts, documents):
        return piece_model(model, dropout, seed).encode_column(texts.to_pylist(), documents.to_pylist())

    return ready(docs).withColumn("ids", F.arrow_udf(encoded, "array<int>")(F.col(text), F.col(doc_id)))


def decode_documents(docs: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """``docs`` with ``decoded``, the text of each row's piece ids; empty for none."""
    def decoded(column):
        return piece_model(model, 0.0, 0).decode_column(column)

    return ready(docs).withColumn("decoded", F.arrow_udf(decoded, "string")(F.col(ids)))
