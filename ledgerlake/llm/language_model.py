"""Score texts with a smoothed n-gram model held in an Elias-Fano trie.

Every n-gram of the corpus counts, however rare. The trie therefore grows with the corpus and is
never whole in one place: a context and all words that follow it lie in the part that the context's
hash belongs to. Texts are taken in slices. A slice sends each part its different n-grams once, with
their occurrences among the texts learned from. The part adds them up to its levels of the trie and
looks every slice's n-grams up there. One shuffle so both builds the trie and asks it, and a phrase
that stands in every text costs one entry a slice.

A level holds its contexts as rising hashes and, for each, a pointer to the words that follow it.
Both are Elias-Fano coded. An n-gram is found by the successor of its context's hash, then by the
successor of its last word among the words of that context.

Probabilities use absolute discounting: an n-gram's count gives up a fixed amount, and what the
children of a context give up goes to the shorter context. At the bottom stand the words themselves.
The trie keeps logarithms of probabilities, rounded to whole steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import flat_text, fold, read, slices, written
from ledgerlake.llm.words import hash_words, mix

# The end of a text, counted like a word.
END = np.uint64(0)
# Bytes of text in a slice, and tokens for each part of the trie.
SLICE, PART_TOKENS = 8 << 20, 2_000_000
# Steps of a probability's logarithm between one value and its double.
STEPS = 16
# Bits of a context's hash beyond those that number all tokens: one unseen context in 65,536 at
# most is taken for another, whatever the corpus's size. A word's hash has to tell it only from
# the other words after the same context.
_SPARE_BITS, _CHILD_BITS = 16, 32


def _successor(values: np.ndarray, wanted: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The first place in each range [at, end) whose value isn't below the wanted one, else ``end``."""
    at, end = at.copy(), end.copy()
    open_ = np.flatnonzero(at < end)
    while len(open_):
        low, high = at[open_], end[open_]
        middle = (low + high) // 2
        less = values[middle] < wanted[open_]
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        at[open_], end[open_] = low, high
        open_ = open_[low < high]
    return at


class EliasFano:
    """Rising numbers from 0 on: their low bits as they are, their high bits as a row of bits in
    which each number is a one behind as many zeros as its high part says."""

    def __init__(self, values: np.ndarray) -> None:
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        # Whole bytes, so that they can be stored without gaps.
        self.width = min(56, -(-max(0, (top // max(self.n, 1)).bit_length() - 1) // 8) * 8)
        low = values & ((1 << self.width) - 1)
        self.low = low.astype(np.min_scalar_type((1 << self.width) - 1))
        bits = np.zeros((self.n + (top >> self.width) + 2 + 63) // 64 * 64, np.uint8)
        bits[(values >> self.width) + np.arange(self.n)] = 1
        self.high = np.packbits(bits, bitorder="little").view(np.uint64)
        self.ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64).astype(np.uint32)
        self.zeros = np.cumsum(64 - np.bitwise_count(self.high).astype(np.int64)).astype(np.uint32)

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Position of the k-th zero, counted from 0."""
        word = np.minimum(np.searchsorted(self.zeros, k, side="right"), len(self.zeros) - 1)
        k = k - np.where(word > 0, self.zeros[word - 1], 0)
        bits, at = ~self.high[word], np.zeros(len(k), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits >> at.astype(np.uint64) & np.uint64((1 << half) - 1))
            skip = below <= k
            k, at = k - np.where(skip, below, 0), at + half * skip
        return word * 64 + at

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of the first number that isn't below each value."""
        if not self.n:
            return np.zeros(len(values), np.int64)
        high, low = values >> self.width, (values & ((1 << self.width) - 1)).astype(self.low.dtype)
        last = int(self.zeros[-1]) - 1
        at = np.where(high > 0, self._zero(np.clip(high - 1, 0, last)) - high + 1, 0)
        end = np.clip(self._zero(np.clip(high, 0, last)) - high, at, self.n)
        return _successor(self.low, low, at, end)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """The numbers at the places ``i``."""
        word = np.searchsorted(self.ones, i, side="right")
        k = i - np.where(word > 0, self.ones[word - 1], 0)
        bits, at = self.high[word], np.zeros(len(i), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits >> at.astype(np.uint64) & np.uint64((1 << half) - 1))
            skip = below <= k
            k, at = k - np.where(skip, below, 0), at + half * skip
        return (word * 64 + at - i) << self.width | self.low[i].astype(np.int64)

    def packed(self) -> bytes:
        low = self.low.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.width // 8]
        return np.array([self.n, self.width], "<i8").tobytes() + low.tobytes() + self.high.tobytes()

    @staticmethod
    def unpacked(data: bytes) -> np.ndarray:
        """All numbers of a packed sequence."""
        n, width = (int(x) for x in np.frombuffer(data, "<i8", 2))
        low, end = np.zeros((n, 8), np.uint8), 16 + n * width // 8
        low[:, : width // 8] = np.frombuffer(data, np.uint8, end - 16, 16).reshape(n, width // 8)
        high = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, offset=end), bitorder="little")) - np.arange(n)
        return high << width | low.view("<i8").ravel()


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, text numbers): every text's words in order and its end."""
    words, bounds = hash_words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds) + 1)
    out = np.full(len(text), END)
    ends = np.zeros(len(text), bool)
    ends[bounds[1:] + np.arange(len(offsets) - 1)] = True
    out[~ends] = words
    return out, text


def _packer() -> pa.Codec:
    return pa.Codec("zstd", compression_level=5)


def _small(values: np.ndarray) -> bytes:
    """Whole numbers, most of them small, as compressed planes of bytes behind the number of planes."""
    planes = values.astype(np.min_scalar_type(int(values.max(initial=0)))).view(np.uint8).reshape(len(values), -1)
    return bytes([planes.shape[1]]) + _packer().compress(planes.T.tobytes(), asbytes=True) if len(values) else b""


def _numbers(data: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.int64)
    planes = np.frombuffer(_packer().decompress(memoryview(data)[1:], data[0] * n, asbytes=True), np.uint8).reshape(-1, n)
    return np.ascontiguousarray(planes.T).view(f"<u{len(planes)}").ravel().astype(np.int64)


def _joined(rows: list[dict], column: str, size: str, n: int) -> np.ndarray:
    """The ``n`` numbers that all parts of the trie sent back, in the order of the slice's n-grams."""
    out = np.concatenate([np.zeros(0, np.int64), *(_numbers(r[column], r[size]) for r in rows)])
    if len(out) != n:
        raise ValueError("the texts were not read in the same order twice")
    return out


@dataclass
class Grams:
    """The different n-grams of one length in a slice, in the order of their contexts' hashes.

    ``contexts`` are those hashes, ``sizes`` the number of words after each and ``words`` these
    words' hashes. ``gram`` is each token's n-gram and ``context`` each n-gram's context; tokens too
    near the start of their text have the n-gram -1."""

    contexts: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    gram: np.ndarray
    context: np.ndarray


def grams(words: np.ndarray, number: np.ndarray, text: np.ndarray, order: int) -> Iterator[Grams]:
    """The n-grams of two to ``order`` words; ``number`` is each token's place in the rising ``words``."""
    before, hashes = number, (words >> np.uint64(1)).astype(np.int64)
    for length in range(2, order + 1):
        at = np.flatnonzero((text[1:] == text[:-1]) & (before[:-1] >= 0)) + 1
        codes, back = np.unique(before[at - 1] * len(words) + number[at], return_inverse=True)
        parent, word = codes // len(words), codes % len(words)
        new = np.diff(parent, prepend=-1) > 0
        first = np.flatnonzero(new)
        gram = np.full(len(number), -1)
        gram[at] = back
        yield Grams(hashes[parent[first]], np.diff(np.append(first, len(codes))), words[word], gram, np.cumsum(new) - 1)
        if length == order:
            return
        longer = (mix(mix(hashes[parent].astype(np.uint64)) + words[word]) >> np.uint64(1)).astype(np.int64)
        by = np.argsort(longer)
        place = np.empty(len(by), np.int64)
        place[by] = np.arange(len(by))
        hashes, before = longer[by], np.full(len(number), -1)
        before[at] = place[back]


_SENT = "part int, slice long, length int, n long, contexts binary, sizes binary, words binary, counts binary"
_ANSWER = "slice long, length int, part int, contexts long, words long, seen binary, rest binary, chances binary"
_TEXTS = "slice long, ids array<long>, asked array<boolean>, sizes array<long>, texts binary"
_TYPES = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}


def _row(schema: str, *values) -> pa.RecordBatch:
    names, types = zip(*(column.split(" ") for column in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array([v], _TYPES[t]) for v, t in zip(values, types)], names=names)


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(number, rows, bytes, offsets) of each slice. The numbers are the same whenever the same table
    is read from its files."""
    key = TaskContext.get().partitionId() << 32
    for batch in batches:
        data, offsets = flat_text(batch.column(1))
        for first, last in slices(offsets, SLICE):
            yield key, batch.slice(first, last - first), data, offsets[first : last + 1]
            key += 1


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slices that have texts to score, compressed."""
    for key, rows, data, offsets in _sliced(batches):
        if pc.any(rows.column(3)).as_py():
            text = _packer().compress(data[offsets[0] : offsets[-1]].tobytes(), asbytes=True)
            yield _row(_TEXTS, key, rows.column(0).to_pylist(), rows.column(3).to_pylist(), np.diff(offsets).tolist(), text)


def _sent(order: int, parts: int, bits: int):
    """For each slice, length and part of the trie a row of n-grams."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(i << bits) // parts for i in range(parts + 1)])
        for key, rows, data, offsets in _sliced(batches):
            token, text = tokens(data, offsets)
            words, number = np.unique(token, return_inverse=True)
            learned = rows.column(2).to_numpy(zero_copy_only=False).astype(bool)[text]
            for length, g in enumerate(grams(words, number, text, order), 2):
                counts = np.bincount(g.gram[(g.gram >= 0) & learned], minlength=len(g.words))
                child = (g.words >> np.uint64(64 - _CHILD_BITS)).astype("<u4")
                contexts, begin = g.contexts >> (63 - bits), np.append(0, np.cumsum(g.sizes))
                cut = np.searchsorted(contexts, edges)
                for part in np.flatnonzero(np.diff(cut)).tolist():
                    a, b = cut[part], cut[part + 1]
                    yield _row(_SENT, part, key, length, int(b - a), EliasFano(contexts[a:b] - edges[part]).packed(), _small(g.sizes[a:b]), child[begin[a] : begin[b]].tobytes(), _small(counts[begin[a] : begin[b]]))

    return sent


def _rounded(chance: np.ndarray, steps: int) -> np.ndarray:
    """Probabilities as steps below 1, counted from 1; 0 stands for none."""
    return np.where(chance > 0, np.rint(-np.log2(np.where(chance > 0, chance, 1)) * steps) + 1, 0).astype(np.int64)


def _chances(rounded: np.ndarray, steps: int) -> np.ndarray:
    return np.where(rounded > 0, np.exp2((1 - rounded.astype(np.int64)) / steps), 0)


class Level:
    """The n-grams of one length in one part of the trie: rising ``contexts``, the rising ``begin`` of
    each context's words, and these ``words``, rising within their context. ``chances`` are the
    n-grams' discounted probabilities and ``rest`` what each context leaves to the shorter one."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, discount: float, steps: int) -> None:
        """From learned n-grams, given once or more with their occurrences."""
        different = np.sort(contexts)
        different = different[np.diff(different, prepend=-1) > 0]
        self.contexts = EliasFano(different)
        code = np.searchsorted(different, contexts).astype(np.uint64) << np.uint64(_CHILD_BITS) | words
        code, back = np.unique(code, return_inverse=True)
        seen, parent = np.bincount(back, counts, len(code)), (code >> np.uint64(_CHILD_BITS)).astype(np.int64)
        self.words, sizes = code.astype("<u4"), np.bincount(parent, minlength=len(different))
        self.begin = EliasFano(np.append(0, np.cumsum(sizes)))
        self.seen = np.bincount(parent, seen, len(different)).astype(np.int64)
        self.chances = _rounded(np.maximum(seen - discount, 0) / self.seen[parent], steps).astype(np.uint32)
        self.rest = _rounded(discount * sizes / np.maximum(self.seen, 1), steps).astype(np.uint32)

    def find(self, contexts: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(occurrences and rest of each context, chance of each n-gram), 0 for unseen ones;
        ``sizes`` is the number of ``words`` asked for after each context."""
        if not self.contexts.n:
            return np.zeros(len(contexts), np.int64), np.zeros(len(contexts), np.int64), np.zeros(len(words), np.int64)
        place = np.minimum(self.contexts.find(contexts), self.contexts.n - 1)
        known = self.contexts[place] == contexts
        begin, end = self.begin[place], np.where(known, self.begin[place + 1], 0)
        end = end.repeat(sizes)
        at = _successor(self.words, words, begin.repeat(sizes), end)
        hit = at < end
        hit[hit] = self.words[at[hit]] == words[hit]
        chances = np.zeros(len(words), np.int64)
        chances[hit] = self.chances[at[hit]]
        return np.where(known, self.seen[place], 0), np.where(known, self.rest[place], 0), chances


def _answers(discount: float, steps: int):
    """One part of the trie: builds each level from all slices' n-grams and looks these up in it."""

    def answers(table: pa.Table) -> pa.Table:
        out, length = [], table["length"].to_numpy()
        for level in np.unique(length):
            rows = table.filter(pa.array(length == level)).to_pylist()
            asked, learned = [], []
            for r in rows:
                contexts, sizes, words = EliasFano.unpacked(r["contexts"]), _numbers(r["sizes"], r["n"]), np.frombuffer(r["words"], "<u4")
                counts = _numbers(r["counts"], len(words))
                asked.append((contexts, sizes, words))
                learned.append((contexts.repeat(sizes)[counts > 0], words[counts > 0], counts[counts > 0]))
            trie = Level(*(np.concatenate(x) for x in zip(*learned)), discount, steps)
            del learned
            for r, grams_ in zip(rows, asked):
                seen, rest, chances = trie.find(*grams_)
                # How often words occur is asked for too: they are the contexts of pairs.
                out.append(_row(_ANSWER, r["slice"], r["length"], r["part"], len(seen), len(chances), _small(seen) if level == 2 else b"", _small(rest), _small(chances)))
        return pa.Table.from_batches(out)

    return answers


_COUNTED = "part int, n long, keys binary, counts binary"


def _word_counts(docs: DataFrame) -> DataFrame:
    """(``key``, ``n``) of every token. Keys are 56 bits of the word's hash. There are as many groups
    of words as parts of the input, so a group gets about as much as one of these sends."""
    parts = docs.rdd.getNumPartitions()
    edges = np.array([(i << 56) // max(parts, 1) for i in range(parts + 1)])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_text(batch.column(0))
            for first, last in slices(offsets, 16 << 20):
                keys, n = np.unique(tokens(data, offsets[first : last + 1])[0] >> np.uint64(8), return_counts=True)
                keys = keys.astype(np.int64)
                cut = np.searchsorted(keys, edges)
                for part in np.flatnonzero(np.diff(cut)).tolist():
                    a, b = cut[part], cut[part + 1]
                    yield _row(_COUNTED, part, int(b - a), EliasFano(keys[a:b] - edges[part]).packed(), _small(n[a:b]))

    def summed(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys, back = np.unique(np.concatenate([EliasFano.unpacked(r["keys"]) for r in rows]), return_inverse=True)
        n = np.zeros(len(keys), np.int64)
        np.add.at(n, back, np.concatenate([_numbers(r["counts"], r["n"]) for r in rows]))
        return pa.table({"key": keys + edges[rows[0]["part"]], "n": n})

    return docs.select("text").mapInArrow(partial, _COUNTED).groupBy("part").applyInArrow(summed, "key long, n long")


def learn(docs: DataFrame, order: int = 3) -> tuple[tuple[DataFrame, int], DataFrame]:
    """A model of ``text`` in all rows of ``docs``, with n-grams of up to ``order`` words, and the table
    of word counts (``key``, ``n``). The n-grams are counted when texts are scored."""
    return (docs, order), _word_counts(docs)


def score(docs: DataFrame, model: tuple[DataFrame, int], counts: DataFrame, steps: int = STEPS) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that were learned from),
    ``train_tokens``, ``base_score`` (add-one smoothed word counts) and ``score`` (this model), both
    as log10 of the text's probability. NULL and empty texts consist of their end alone. The trie's
    probabilities are rounded to ``steps`` values between one and its double."""
    learned, order = model
    asked = docs.select("doc_id", "text", F.lit(False).alias("learned"), F.lit(True).alias("scored"))
    texts = asked.union(learned.select(F.lit(None).cast("long"), "text", F.lit(True), F.lit(False)))
    return _scored(written(texts, "language_model"), order, counts, steps)


def _scored(texts: DataFrame, order: int, counts: DataFrame, steps: int = STEPS) -> DataFrame:
    """Scores of the texts marked ``scored`` under a model of those marked ``learned``. ``texts`` is
    read twice, so it has to be a table in files, whose rows keep their places."""
    n = F.col("n")
    total, distinct, once, twice, ends = (x or 0 for x in counts.agg(F.sum(n), F.count("*"), F.count_if(n == 1), F.count_if(n == 2), F.sum(F.when(F.col("key") == int(END), n))).first())
    discount = min(0.9, max(0.1, once / max(once + 2 * twice, 1)))
    unknown = max(discount * distinct, 1.0) / max(total, 1)
    parts, bits = total // PART_TOKENS + 1, min(62, total.bit_length() + _SPARE_BITS)

    def finished(of: pa.Table, answers: pa.Table) -> pa.Table:
        names, out = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"], []
        answers = sorted(answers.to_pylist(), key=lambda r: (r["length"], r["part"]))
        for own in of.to_pylist():
            offsets = np.append(0, np.cumsum(np.array(own["sizes"], np.int64)))
            data = np.frombuffer(_packer().decompress(own["texts"], int(offsets[-1]), asbytes=True), np.uint8)
            token, text = tokens(data, offsets)
            words, number = np.unique(token, return_inverse=True)
            # Something follows every word but the end, so a word occurs as often as it is a context.
            seen = np.where(words == END, ends, 0)
            chance = None
            for length, g in enumerate(grams(words, number, text, order), 2):
                rows = [r for r in answers if r["length"] == length]
                if chance is None:
                    seen[words != END] = _joined(rows, "seen", "contexts", len(g.contexts))
                    chance = np.where(seen > 0, np.maximum(seen - discount, 1e-9) / max(total, 1), unknown)[number]
                rest, first = (_chances(_joined(rows, *x), steps) for x in (("rest", "contexts", len(g.contexts)), ("chances", "words", len(g.words))))
                at = np.flatnonzero(g.gram >= 0)
                left = rest[g.context[g.gram[at]]]
                at, left = at[left > 0], left[left > 0]
                chance[at] = first[g.gram[at]] + left * chance[at]
            base, size = np.log10((seen + 1) / (total + distinct + 1)), len(offsets) - 1
            asked = np.array(own["asked"], bool)
            sums = [np.bincount(text, minlength=size), np.bincount(text, seen[number] > 0, size).astype(np.int64), np.full(size, total), np.bincount(text, base[number], size), np.bincount(text, np.log10(chance), size)]
            out.append(pa.table([pa.array(own["ids"], pa.int64()).filter(pa.array(asked)), *(pa.array(x[asked]) for x in sums)], names=names))
        return pa.concat_tables(out) if out else pa.table([pa.array([], t) for t in [pa.int64()] * 4 + [pa.float64()] * 2], names=names)

    texts = texts.select("doc_id", "text", "learned", "scored")
    answers = texts.mapInArrow(_sent(order, parts, bits), _SENT).groupBy("part").applyInArrow(_answers(discount, steps), _ANSWER)
    own = texts.mapInArrow(_texts, _TEXTS)
    return own.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(finished, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def run_score_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability under a three-word model of six sevenths of the documents;
    ``held_out`` marks the others."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    held_out: Column = fold(F.col("doc_id"), 7) == 2
    (_, order), counts = learn(docs.where(~held_out))
    texts = docs.select("doc_id", "text", F.coalesce(~held_out, F.lit(False)).alias("learned"), F.lit(True).alias("scored"))
    return _scored(texts, order, counts).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
