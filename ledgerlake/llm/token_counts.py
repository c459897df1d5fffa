"""Count subword tokens with a tokenizer compiled to a finite-state transducer.

A byte-pair tokenizer merges pieces by priority, which looks like a job for a whole text at once.
It can be read letter by letter instead: for every prefix of a text, the last token of the
prefix's tokenization is the only vocabulary piece that ends there and may follow the last token
before it. What the rest of the text can depend on is therefore small: for each unfinished piece
at the end of the prefix, the token in front of it. That is a state; a letter leads to the next
state and changes the number of tokens by a fixed amount, which the transition carries. States
are compiled when a text first reaches them.

No piece has a space after another letter, so such a space always leads to the same state, and a
whole word from there on is one longer transition whose count is kept. A chunk of text is summed up by what precedes its first such place, the count after it and
the state at its end (a ``ChunkMap``). Maps of neighbouring chunks compose associatively, so the
chunks of a long text are mapped on their own and then composed in pairs.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.tables import read

SPACE = "▁"
CHUNK = 1 << 16


class _State(dict):
    """letter -> (next state, change of the token count)."""

    __slots__ = ("compiler", "letter", "pending")

    def __init__(self, compiler: TokenTransducer, pending: tuple, letter: str) -> None:
        self.compiler, self.pending, self.letter = compiler, pending, letter

    def __missing__(self, letter: str) -> tuple[_State, int]:
        found = self[letter] = self.compiler.step(self, letter)
        return found


class _Words(dict):
    """word, with the spaces before it -> its tokens, read from the start state."""

    def __init__(self, compiler: TokenTransducer) -> None:
        self.compiler = compiler

    def __missing__(self, word: str) -> int:
        found = self[word] = self.compiler._run(self.compiler.start, word)[1]
        return found


class ChunkMap(NamedTuple):
    """How a chunk acts on the state before it: ``head`` is still read from that state; from the
    first reset on, ``count`` tokens follow and ``end`` is reached. Without a reset, ``end`` is
    None and ``head`` the whole chunk."""

    head: str
    count: int
    end: _State | None


class TokenTransducer:
    """Counts tokens as the sentencepiece BPE model in ``path`` does, without begin, end or other
    added tokens. Letters outside the vocabulary count one token for each UTF-8 byte."""

    def __init__(self, path: str, max_states: int = 200_000, max_words: int = 1_000_000) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.priority = {model.id_to_piece(i): model.get_score(i) for i in ids}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.priority):
            raise ValueError("a piece has a space after another letter; texts can't be cut at spaces")
        # How each piece comes about: its last two parts. Pieces that no merges lead to don't count.
        self.parts = {piece: self._merged(piece, whole=False) for piece in self.priority}
        self.tokens = {piece for piece, parts in self.parts.items() if "".join(parts) in self.priority and len(parts) <= 2}
        rank = lambda piece: -self.priority[piece] if len(piece) > 1 else -math.inf
        self.rank = {piece: rank(piece) for piece in self.priority}
        self.unordered = {piece for piece in self.tokens if any(self.rank.get(part, -math.inf) >= self.rank[piece] for part in self.parts[piece] if part != piece)}
        self.unordered_prefixes = {piece[:n] for piece in self.unordered for n in range(len(piece))}
        self._ends: tuple[dict, dict] = ({}, {})
        self.prefixes = {piece[:n] for piece in self.priority for n in range(1, len(piece))}
        # A mark that follows no letter or digit in any piece begins a word of its own there: no
        # token spans the border.
        after = {b for piece in self.priority for a, b in zip(piece, piece[1:]) if re.match(r"\w", a)}
        marks = re.escape("".join(c for c in map(chr, range(128)) if c not in after and not re.match(r"\w", c)))
        self.word = re.compile(rf"{SPACE}*[^\w{SPACE}]*\w*(?:[^\w{SPACE}{marks}][^\w{SPACE}]*\w*)*")
        self.max_states, self.max_words = max_states, max_words
        # The pieces as a tree: (node, letter) -> node. ending: the token that ends at a node.
        self.pieces = ["", *sorted(self.prefixes | self.tokens, key=len)]
        node = {piece: i for i, piece in enumerate(self.pieces)}
        self.tree = {(node[piece[:-1]], piece[-1]): i for i, piece in enumerate(self.pieces) if piece}
        self.ending = [piece if piece in self.tokens else None for piece in self.pieces]
        self.inner = [piece in self.prefixes for piece in self.pieces]
        self._forget()
        self.words = _Words(self)

    def _forget(self) -> None:
        self.numbers: dict[tuple | str, int] = {(): 0}
        self.numbered: list[tuple | str] = [()]
        self._kept: dict[tuple[int, int], int] = {}
        self._apart: dict[tuple[int, str], bool] = {}
        self.states: dict[tuple, _State] = {}
        self.start = self._state(((0, 0, 0),), "")

    def _state(self, pending: tuple, letter: str) -> _State:
        if pending not in self.states:
            self.states[pending] = _State(self, pending, letter)
        return self.states[pending]

    def _merged(self, text: str, whole: bool = True) -> list[str]:
        """The tokenizer's own rule for a short text: join the best pair, leftmost first. Without
        ``whole``, stop before a join that gives all of ``text``."""
        parts = list(text)
        while pairs := [(-self.priority[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.priority]:
            i = min(pairs)[1]
            if len(parts) == 2 and not whole:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _end(self, token: str, side: int) -> tuple | str:
        """The pieces that stand at the left (0) or right (1) end of ``token`` while it is merged,
        each with the rank of the merge that takes it up. The few tokens whose merges don't come
        in the order of their ranks are given as they are."""
        if token not in self._ends[side]:
            piece, taken, found = token, math.inf, []
            while piece not in self.unordered:
                found.append((piece, taken))
                if len(piece) < 2:
                    break
                taken, piece = self.rank[piece], self.parts[piece][-side]
            self._ends[side][token] = token if piece in self.unordered else tuple(found)
        return self._ends[side][token]

    def _number(self, end: tuple | str) -> int:
        """``end`` as a number, under which ``self.numbered`` has it; 0 if nothing is in it."""
        if end not in self.numbers:
            self.numbers[end] = len(self.numbered)
            self.numbered.append(end)
        return self.numbers[end]

    def _relevant(self, before: int, node: int) -> int:
        """What of the token before an unfinished piece can still merge with the piece's start."""
        if (before, node) not in self._kept:
            end, piece = self.numbered[before], self.pieces[node]
            if not isinstance(end, str) and piece not in self.unordered_prefixes:
                end = tuple((a, taken) for a, taken in end if a + piece in self.prefixes or any(a + piece[:n] in self.rank for n in range(1, len(piece) + 1)))
            self._kept[before, node] = self._number(end)
        return self._kept[before, node]

    def _may_follow(self, before: int, token: str) -> bool:
        if (before, token) not in self._apart:
            self._apart[before, token] = self._stay_apart(self.numbered[before], token)
        return self._apart[before, token]

    def _stay_apart(self, before: tuple | str, token: str) -> bool:
        """Whether a token may follow another: when both are tokenized together, no merge across
        their border comes before the merges that complete them."""
        right = self._end(token, 0)
        if isinstance(before, str) or isinstance(right, str):
            before = before if isinstance(before, str) else before[0][0]
            return self._merged(before + token) == [before, token]
        for a, taken_a in before:
            for b, taken_b in right:
                rank = self.rank.get(a + b)
                if rank is not None and rank < taken_a and rank <= taken_b:
                    return False
        return True

    def step(self, state: _State, letter: str) -> tuple[_State, int]:
        """Compile one transition. ``pending`` holds, for each unfinished piece, its node in the
        tree of pieces, what matters of the token before it, and the count up to that token
        relative to the count of the whole prefix. Many prefixes share such a state."""
        if letter == SPACE and state.letter not in ("", SPACE):
            return self.start[letter]
        grown = [(node, before, count) for piece, before, count in state.pending if (node := self.tree.get((piece, letter)))]
        for node, before, count in reversed(grown):
            token = self.ending[node]
            if token and (not before or self._may_follow(before, token)):
                change = count + 1
                break
        else:
            return self.start, len(letter.encode())
        rest = [(node, before and self._relevant(before, node), count - change) for node, before, count in grown if self.inner[node]]
        return self._state(((0, self._number(self._end(token, 1)), 0), *rest), letter), change

    def _run(self, state: _State, text: str) -> tuple[_State, int]:
        total = 0
        for letter in text:
            state, change = state[letter]
            total += change
        return state, total

    def _from_start(self, text: str) -> int:
        return sum(map(self.words.__getitem__, self.word.findall(text)))

    def chunk_map(self, chunk: str) -> ChunkMap:
        at = chunk.find(SPACE, 1)
        while at > 0 and chunk[at - 1] == SPACE:
            at = chunk.find(SPACE, at + 1)
        if at < 0:
            return ChunkMap(chunk, 0, None)
        last = len(chunk.rstrip(SPACE))
        last = max(at, len(chunk[: chunk.rfind(SPACE, 0, last) + 1].rstrip(SPACE)))
        end, count = self._run(self.start, chunk[last:])
        return ChunkMap(chunk[:at], self._from_start(chunk[at:last]) + count, end)

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks together."""
        if left.end is None:
            if right.head[:1] == SPACE and left.head[-1:] not in ("", SPACE):
                end, count = self._run(self.start, right.head)
                return ChunkMap(left.head, count + right.count, end if right.end is None else right.end)
            return ChunkMap(left.head + right.head, right.count, right.end)
        end, count = self._run(left.end, right.head)
        return ChunkMap(left.head, left.count + count + right.count, end if right.end is None else right.end)

    def count(self, text: str, chunk: int = CHUNK) -> int:
        """Tokens of ``text``."""
        if len(self.states) > self.max_states:
            self._forget()
        if len(self.words) > self.max_words:
            self.words.clear()
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if len(text) <= chunk:
            return self._from_start(text)
        maps = [self.chunk_map(text[i : i + chunk]) for i in range(0, len(text), chunk)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self._from_start(maps[0].head) + maps[0].count


@lru_cache(maxsize=1)
def _transducer(path: str) -> TokenTransducer:
    return TokenTransducer(path)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens). NULL and empty texts have no bytes and no tokens; repeated rows are counted
    each. The model file must be readable under ``model_path`` on every executor."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model_path)
        for batch in batches:
            sizes, tokens = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                sizes.append(len(text.encode()))
                tokens.append(transducer.count(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def run_count_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, by the 32,000-piece model in the folder TOKENIZER_DIR."""
    return count_tokens(read(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
