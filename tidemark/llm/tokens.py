"""Token ids of whole texts by a public tokenizer, with each distinct word encoded once.

Words repeat, so a text is cut before spaces where no token can span the cut,
and each piece goes through the tokenizer only when a Python worker first meets
it. Punctuation that ends a word is a piece of its own, as it takes tokens of its
own and would multiply the pieces. Texts with runs of white space in which a cut could matter are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words

_WHITE = r"[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_UNSAFE = f"{_WHITE} (?:{_WHITE}|$)"
_ENDS = ".,!?;:#$%&*"  # none of them ends the special tokens of a tokenizer
_ENDED = f"(?s)^(?P<word>.*[A-Za-z])(?P<end>[{_ENDS}]+)$"
CACHE_BYTES = 100 << 20  # of pieces and their ids in each worker, beyond which it keeps those that came again
TEXT_BYTES = 4 << 20  # of text encoded at a time; the more, the fewer words are looked up again
_ENTRY = 130  # bytes that a piece takes besides its characters


def _parts(piece: str) -> list[str]:
    """A piece cut around single line breaks and before the punctuation that ends a word."""
    lines = piece.split("\n")
    if len(lines) > 1 and len(piece.split()) != len(lines):
        return [piece]  # more white space, which must stay together
    out = []
    for line in lines:
        out.append("\n")
        word = line.rstrip(_ENDS)
        if 1 < len(word) < len(line) and word[-1].isascii() and word[-1].isalpha():
            out += [word, line[len(word) :]]
        else:
            out.append(line)
    return out[1:]


class PieceCache:
    """Ids of the pieces of text met before, each piece with a slot in flat arrays."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.held = 0
        self.starts, self.lengths = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.ids, self.used = np.zeros(1 << 18, np.int32), 0
        self.again = np.zeros(1 << 16, bool)

    def shrink(self) -> None:
        """Forget the pieces that did not come again since they were stored; all, if the others take half the room."""
        kept = np.flatnonzero(self.again[: len(self.slots)])
        pieces = list(compress(self.slots, self.again.tolist()))
        ids, ends = self._gather(kept)
        self.clear()
        if sum(map(len, pieces)) + _ENTRY * len(pieces) + 4 * len(ids) < CACHE_BYTES // 2:
            self._store(pieces, ids, np.diff(ends))

    def _store(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        first = len(self.slots)
        while first + len(pieces) > len(self.starts):
            self.starts, self.lengths = np.append(self.starts, self.starts * 0), np.append(self.lengths, self.lengths * 0)
            self.again = np.append(self.again, self.again & False)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.append(self.ids, self.ids * 0)
        self.ids[self.used : self.used + len(ids)] = ids
        self.lengths[first : first + len(pieces)] = lengths
        self.starts[first : first + len(pieces)] = self.used + np.cumsum(lengths) - lengths
        self.used += len(ids)
        self.held += sum(map(len, pieces)) + _ENTRY * len(pieces) + 4 * len(ids)
        self.slots.update(zip(pieces, range(first, first + len(pieces)), strict=True))

    def _gather(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces in a row, and where each begins."""
        lengths = self.lengths[slots]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.repeat(self.starts[slots] - ends[:-1], lengths) + np.arange(ends[-1])], ends


class Encoder(PieceCache):
    """A tokenizer, given as the text of its JSON file, with the ids of pieces met before."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)

    def _find(self, pieces: list[str]) -> np.ndarray:
        slots, before = self.slots, len(self.slots)
        found = list(map(slots.get, pieces))
        missing = [i for i, slot in enumerate(found) if slot is None]
        if missing:
            new = dict.fromkeys(pieces[i] for i in missing)
            joined = {p: own for p in new if "\n" in p and len(own := _parts(p)) > 1}
            plain = [p for p in new if p not in joined] if joined else list(new)
            if joined:
                plain += [q for q in dict.fromkeys(chain.from_iterable(joined.values())) if q not in slots and q not in new]
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(plain, add_special_tokens=False)]
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            self._store(plain, np.fromiter(chain.from_iterable(encoded), np.int32, lengths.sum()), lengths)
            if joined:
                own = np.fromiter(map(slots.__getitem__, chain.from_iterable(joined.values())), np.int64)
                self.again[own[own < before]] = True
                ids, ends = self._gather(own)
                self._store(list(joined), ids, np.diff(ends[np.cumsum([0, *map(len, joined.values())])]))
            for i in missing:
                found[i] = slots[pieces[i]]
        places = np.array(found, np.int64)
        self.again[places[places < before]] = True
        return places

    def _find_words(self, column: pa.Array) -> np.ndarray:
        """Two slots for each word: the word's and that of the punctuation after it, which may be empty."""
        cut = pc.extract_regex(column, _ENDED)
        halves = pc.coalesce(pc.struct_field(cut, "word"), column), pc.coalesce(pc.struct_field(cut, "end"), "")
        coded = [half.dictionary_encode() for half in halves]
        return np.stack([self._find(c.dictionary.to_numpy(zero_copy_only=False).tolist())[np.asarray(c.indices)] for c in coded], 1)

    def encode(self, column: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and each text's first one; null is empty, end closes every text."""
        column = column.fill_null("")
        if self.held > CACHE_BYTES:
            self.shrink()
        whole = pc.match_substring_regex(column, _UNSAFE)
        cut = pc.split_pattern(pc.if_else(whole, "", column), " ")
        offsets, flat = np.asarray(cut.offsets).astype(np.int64), cut.flatten()
        offsets -= offsets[0]
        coded = flat.dictionary_encode()
        spaced = pc.binary_join_element_wise("", coded.dictionary, " ")
        slots = self._find_words(spaced)[np.asarray(coded.indices)]
        first = offsets[:-1]
        slots[first] = self._find_words(flat.take(pa.array(first)))  # nothing stands before a text's first word
        for i in np.flatnonzero(np.asarray(whole)):
            slots[first[i]] = self._find([column[int(i)].as_py(), ""])
        ids, ends = self._gather(slots.ravel())
        bounds = ends[2 * offsets]
        if end is not None:
            ids = np.insert(ids, bounds[1:], end)
            bounds = bounds + np.arange(len(bounds))
        return ids, bounds


_ENCODERS: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """This process's encoder for a tokenizer; it lives on from task to task."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(definition)
    return _ENCODERS[key]


def definition(path: str | Path) -> str:
    """A tokenizer's JSON file, read where the job starts, so that executors need no copy."""
    return Path(path).read_text(encoding="utf-8")


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """All columns but ``text``, and ``n_tokens`` of every whole text (0 for null)."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for a, b in words.slices(batch["text"], TEXT_BYTES):
                _, bounds = own.encode(batch["text"].slice(a, b - a))
                columns = [batch[c].slice(a, b - a) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(bounds))], [*kept, "n_tokens"])

    schema = docs.select(*kept, F.lit(0).cast("long").alias("n_tokens")).schema
    return docs.select(*kept, "text").mapInArrow(run, schema)
