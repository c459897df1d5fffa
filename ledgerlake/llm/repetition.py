"""Find passages that repeat a piece of text over and over, and keep one copy of the piece.

A run is a stretch of words with a period: every word equals the one a period further on. Runs of at
least four periods are found, for periods of one word up to a quarter of the text.

A text is cut into tiles that overlap by half. The shortest tiles look for all short periods, and each
octave of longer periods has tiles of twice the length, so that four periods always fit into what two
tiles share. Tiles are solved on their own. What they find are pieces of runs; these are brought
together by document and period, and pieces that share at least a period are one run. Texts of
a single tile, nearly all, are solved where they are read, and only the pieces travel. The tiles of a
longer text are spread over tasks, so neither time nor memory of a task grows with its length, but for
the periods that need the whole text.

Within a tile, an octave of periods from ``b`` on is searched through blocks of ``b`` words. The hash
of each window of ``b`` words is compared with that of the block before it, which covers all periods of
the octave at once. Where blocks in a row repeat at one distance, the Z-function at both borders (how
many words go on being equal) gives the exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import flat_text, slices, written
from ledgerlake.llm.words import BETWEEN_SPACES, hash_words, mix

# Words of the shortest tile, and how many periods a run has at least.
TILE, REPEATS = 1 << 16, 4

_KEY = ["doc_id", "text_hash"]
_PIECES = "doc_id long, text_hash long, start long, end long, period long"
_READ = f"{_PIECES}, first long, least long, most long, words binary, repeats boolean, text string"
_SCHEMA = pa.schema([*((c.split()[0], pa.int64()) for c in _READ.split(", ")[:-3]), ("words", pa.binary()), ("repeats", pa.bool_()), ("text", pa.string())])


def _equal_words(words: np.ndarray, at: np.ndarray, period: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """The Z-function at the places ``at``: how many words in a row, at most ``room``, equal the one
    ``period`` further on. ``step`` is 1 to go right, -1 to go left."""
    out, most = np.zeros(len(at), np.int64), int(room.max(initial=0))
    rows = max(1, (1 << 20) // max(most, 1))
    for i in range(0, len(at), rows) if most else ():
        part, ahead = slice(i, i + rows), np.arange(most)
        inside = ahead < room[part, None]
        here = np.where(inside, at[part, None] + step * ahead, 0)
        other = np.where(inside, here + period[part, None], 0)
        differs = ~inside | (words[here] != words[other])
        out[part] = np.where(differs.any(1), differs.argmax(1), most)
    return out


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs in texts of hashed words; text i is
    ``words[bounds[i]:bounds[i + 1]]``. ``period`` is the smallest one, and ``end`` is exclusive."""
    sizes = np.diff(bounds)
    first, last = np.repeat(bounds[:-1], sizes), np.repeat(bounds[1:], sizes)
    here = np.arange(len(words))
    # For each word, the furthest end of the runs of smaller periods that begin before it.
    reach, window, found, b = np.zeros(len(words), np.int64), words, [], 1
    while REPEATS * b <= sizes.max(initial=0):
        at = np.flatnonzero((last - first >= REPEATS * b) & (here - first >= b) & (last - here >= b))
        block = at - (at - first[at]) % b - b
        same = window[at] == window[block]
        block, period = block[same], (at - block)[same]
        order = np.lexsort((block, period))
        block, period = block[order], period[order]
        # A run holds at least two whole blocks that repeat, one after the other.
        new = np.ones(len(block), bool)
        new[1:] = (np.diff(block) != b) | (np.diff(period) != 0) | (first[block[1:]] != first[block[:-1]])
        head = np.flatnonzero(new)
        blocks = np.diff(np.append(head, len(block)))
        start, period = block[head], period[head]
        end = start + blocks * b
        # What lies in a run of a smaller period only repeats that period.
        keep = (blocks >= REPEATS - 2) & (reach[start] < end + period)
        start, end, period = start[keep], end[keep], period[keep]
        before = _equal_words(words, start - 1, period, np.minimum(start - first[start], b), -1)
        after = _equal_words(words, end, period, np.minimum(last[start] - end - period, b), 1)
        start, end = start - before, end + after + period
        keep = end - start >= REPEATS * period
        start, end, period = start[keep], end[keep], period[keep]
        found.append((start, end, period))
        np.maximum.at(reach, start, end)
        np.maximum.accumulate(reach, out=reach)
        longer = np.zeros_like(window)
        longer[:-b] = mix(window[:-b]) + window[b:]
        window, b = longer, 2 * b
    empty = np.zeros(0, np.int64)
    start, end, period = (np.concatenate([empty, *x]) for x in zip(*found)) if found else (empty,) * 3
    return start, end, period


def tiles(n: int, tile: int = TILE) -> Iterator[tuple[int, int, int, int]]:
    """(first word, end, least and greatest period to look for) of each tile of a text of ``n`` words."""
    least = 1
    while True:
        whole = n <= tile
        most = n if whole else tile // (2 * REPEATS)
        for first in [0] if whole else range(0, n - tile // 2, tile // 2):
            yield first, min(first + tile, n), least, most
        if whole:
            return
        least, tile = most + 1, 2 * tile


def _batch(**columns) -> pa.RecordBatch:
    n = max(len(c) for c in columns.values())
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _SCHEMA], schema=_SCHEMA)


def _read_tiles(tile: int, with_texts: bool):
    """Solves texts of one tile, and returns the tiles of longer ones. ``with_texts`` adds a row for each
    text, which ``repeats`` unless no run can be in it."""

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_text(batch.column(2))
            for low, high in slices(offsets):
                ids, hashes = (batch.column(i).slice(low, high - low) for i in (0, 1))
                words, bounds = hash_words(data, offsets[low : high + 1], exact=True)
                sizes = np.diff(bounds)
                for i in np.flatnonzero(sizes > tile).tolist():
                    for first, end, least, most in tiles(int(sizes[i]), tile):
                        part = words[bounds[i] + first : bounds[i] + end].tobytes()
                        yield _batch(doc_id=ids.slice(i, 1), text_hash=hashes.slice(i, 1), first=[first], least=[least], most=[most], words=[part])
                short = sizes <= tile
                words = words[np.repeat(short, sizes)]
                bounds = np.append(0, np.cumsum(sizes * short))
                start, end, period = find_runs(words, bounds)
                text = np.searchsorted(bounds, start, side="right") - 1
                yield _batch(doc_id=ids.take(pa.array(text)), text_hash=hashes.take(pa.array(text)), start=start - bounds[text], end=end - bounds[text], period=period)
                if with_texts:
                    repeats = ~short
                    repeats[text] = True
                    yield _batch(doc_id=ids, text_hash=hashes, repeats=repeats, text=batch.column(2).slice(low, high - low))

    return solved


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text_hash, first, least, most, words in zip(*batch.columns):
            words = np.frombuffer(words.as_buffer(), np.uint64)
            start, end, period = find_runs(words, np.array([0, len(words)]))
            wanted = (period >= least.as_py()) & (period <= most.as_py())
            start, end, period = start[wanted] + first.as_py(), end[wanted] + first.as_py(), period[wanted]
            yield _batch(doc_id=[doc_id.as_py()] * len(start), text_hash=[text_hash.as_py()] * len(start), start=start, end=end, period=period).select(range(5))


def _read(docs: DataFrame, tile: int, with_texts: bool) -> DataFrame:
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return written(texts.mapInArrow(_read_tiles(tile, with_texts), _READ), "tiles")


def _stitched(read: DataFrame, min_length: int) -> DataFrame:
    """The runs that the pieces and tiles in ``read`` make up."""
    long = read.where("words is not null").select(*_KEY, "first", "least", "most", "words")
    solved = long.repartition("doc_id", "first", "most").mapInArrow(_solve_tiles, _PIECES)
    pieces = read.where("period is not null").select(*solved.columns).union(solved)
    in_order = Window.partitionBy(*_KEY, "period").orderBy("start", "end")
    so_far = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") + F.col("period") > so_far, F.lit(True)).cast("int")
    numbered = pieces.withColumn("apart", apart).withColumn("run", F.sum("apart").over(in_order))
    runs = numbered.groupBy(*_KEY, "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.select(*_KEY, "start", (F.col("end") - F.col("start")).alias("length"), "period").where(F.col("length") >= min_length)


def periodic_runs(docs: DataFrame, min_length: int = 6, tile: int = TILE) -> DataFrame:
    """All runs of at least ``min_length`` words and four periods in the ``text`` of ``docs``.

    Words are what white space (ASCII) divides, compared exactly. Each row has the text's ``doc_id`` and
    ``text_hash`` (Spark's ``xxhash64``), the run's first word as ``start``, counted from 0, its ``length``
    and its smallest ``period``, in words. NULL and empty texts have no runs. Rows that repeat both
    ``doc_id`` and text count once; other columns are ignored.
    """
    return _stitched(_read(docs, tile, with_texts=False), min_length)


def keep_words(data: np.ndarray, offsets: np.ndarray, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of texts without the words marked in ``dropped``, joined by single spaces."""
    begin = int(offsets[0])
    data, offsets = data[begin : int(offsets[-1])], offsets - begin
    inside = BETWEEN_SPACES[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] = inside[edges]
    first = np.flatnonzero(starts)[~dropped]
    if dropped.any():
        inside &= np.append(True, ~dropped)[np.cumsum(starts, dtype=np.int32)]
    text = np.searchsorted(offsets, first, side="right") - 1
    spaces = first[1:][text[1:] == text[:-1]] - 1
    out = data.copy()
    out[spaces], inside[spaces] = 32, True
    # Places of the texts' borders among the bytes that stay.
    stays = np.append(0, np.cumsum(inside, dtype=np.int64))
    return out[inside], stays[offsets]


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flat_text(batch.column(1))
        for low, high in slices(offsets):
            runs = batch.column(2).slice(low, high - low)
            _, bounds = hash_words(data, offsets[low : high + 1])
            own = runs.flatten()
            text = np.repeat(np.arange(high - low), runs.value_lengths().fill_null(0).to_numpy())
            start, length, period = (own.field(i).to_numpy() for i in range(3))
            change = np.zeros(bounds[-1] + 1, np.int64)
            np.add.at(change, bounds[text] + start + period, 1)
            np.add.at(change, bounds[text] + start + length, -1)
            kept, at = keep_words(data, offsets[low : high + 1], np.cumsum(change)[:-1] > 0)
            texts = pa.LargeStringArray.from_buffers(high - low, pa.py_buffer(at), pa.py_buffer(kept)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), texts, runs], names=["doc_id", "text", "runs"])


def collapse_runs(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, its ``runs`` (start, length, period) in order, as ``periodic_runs``
    finds them, and its ``text`` without the words that a run repeats: of each run, only the first period
    stays. The words left are joined by single spaces. NULL texts become empty.

    Only texts in which something repeats travel to their runs.
    """
    read = _read(docs, TILE, with_texts=True)
    found = _stitched(read, min_length).groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    found = found.withColumnsRenamed({"doc_id": "of", "text_hash": "hash"})
    own = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash"))
    none = F.array().cast("array<struct<start: long, length: long, period: long>>")
    repeating = read.where("repeats").join(found, own, "left").select("doc_id", "text", F.coalesce("runs", none).alias("runs"))
    plain = read.where("not repeats").select("doc_id", "text", none.alias("runs"))
    columns = "doc_id long, text string, runs array<struct<start: long, length: long, period: long>>"
    return plain.mapInArrow(_collapsed, columns).union(repeating.mapInArrow(_collapsed, columns))


def digest_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``n_runs``, the longest run (``start``, ``length``, ``period``, and how often it
    repeats in thousandths as ``exponent_milli``; NULL without a run), and the SHA-256 of the list of runs
    and of the collapsed text. Of equally long runs, the first with the smallest period counts."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    collapsed = collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return collapsed.select(
        "doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
