"""SentencePiece ids of whole texts, with the bytes of the source that each piece stands for.

A model normalises a text before it cuts it into pieces. The normaliser here
follows the model's compiled character map, always by the longest prefix that the
map knows, and records for every byte it writes where in the source it came from.
The pieces, which the library finds, lie end to end in the normalised text, so
their lengths turn into spans of source bytes through that record.

Words repeat. Where no piece of the vocabulary can span the start of a word, a text
is cut there and each distinct word goes through the library once for as long as
the worker remembers it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import words
from tidemark.llm.tokens import CACHE_BYTES, PieceCache

BLANK = "▁"  # stands for a space in pieces
# Blanks and what follows them, up to the next blank; a single one at the very end stays with its word.
_WORD = re.compile(rf"[ {BLANK}]+(?:[^ {BLANK}]+(?:[ {BLANK}]\Z)?)?")
SLICE_BYTES = 1 << 20  # of text cut into words at a time, which take 15 times as much
_UNKNOWN, _USER_DEFINED, _BYTE = 2, 4, 6  # kinds of pieces in a model file


class CharacterMap:
    """A model's replacements: a double-array trie over source bytes, then the replacing strings."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.strings = compiled[4 + size :]

    def longest(self, source: bytes, at: int) -> tuple[bytes, int] | None:
        """The replacement of the longest known prefix of ``source[at:]`` and that prefix's length."""
        units, found = self.units, None
        unit, node = units[0], 0
        node ^= (unit >> 10) << ((unit & 0x200) >> 6)
        for length in range(1, len(source) - at + 1):
            byte = source[at + length - 1]
            node ^= byte
            if node >= len(units) or units[node] & 0x800000FF != byte:
                break
            unit = units[node]
            node ^= (unit >> 10) << ((unit & 0x200) >> 6)
            if unit >> 8 & 1:
                found = units[node] & 0x7FFFFFFF, length
        if found is None:
            return None
        start, length = found
        return self.strings[start : self.strings.index(b"\0", start)], length


class PieceEncoder(PieceCache):
    """A SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = SentencePieceProcessor(model_proto=model)
        parsed = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = parsed.normalizer_spec
        self.suffix = parsed.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap) if self.rules.precompiled_charsmap else None
        self.sizes = np.array([1 if p.type == _BYTE else len(p.piece.encode()) for p in parsed.pieces])
        self.unknown = [i for i, p in enumerate(parsed.pieces) if p.type == _UNKNOWN][0]
        self.plain = self.map is None and not self.rules.remove_extra_whitespaces and self.rules.escape_whitespaces
        self.plain = self.plain and self.rules.add_dummy_prefix and not self.suffix
        spans_words = re.compile(f"[^{BLANK}]{BLANK}")
        self.by_word = self.plain and not any(p.type == _USER_DEFINED or spans_words.search(p.piece) for p in parsed.pieces)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin."""
        if not self.by_word:
            ids = self.library.encode(texts, num_threads=1)
            return np.fromiter(chain.from_iterable(ids), np.int32), np.cumsum([0, *map(len, ids)])
        if self.held > CACHE_BYTES:
            self.clear()
        cut = [_WORD.findall(f" {t}") if t else [] for t in texts]
        pieces = list(chain.from_iterable(cut))
        if new := list(dict.fromkeys(p for p in pieces if p not in self.slots)):
            ids = self.library.encode([p[1:] for p in new], num_threads=1)  # which puts a blank of its own before each
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            self._store(new, np.fromiter(chain.from_iterable(ids), np.int32, lengths.sum()), lengths)
        ids, ends = self._gather(np.fromiter(map(self.slots.__getitem__, pieces), np.int64, len(pieces)))
        return ids, ends[np.cumsum([0, *map(len, cut)])]

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text as the model sees it, and for each byte of it, and its end, the place in the source."""
        source = text.encode()
        if not source:
            return b"", np.zeros(1, np.int64)
        if self.plain:
            blanks = np.frombuffer(source, np.uint8) == 0x20
            origin = np.repeat(np.arange(len(source)), np.where(blanks, 3, 1))
            return f" {text}".replace(" ", BLANK).encode(), np.concatenate([[0, 0, 0], origin, [len(source)]])
        return self._mapped(source)

    def _mapped(self, source: bytes) -> tuple[bytes, np.ndarray]:
        squeeze, out, origin = self.rules.remove_extra_whitespaces, bytearray(), []
        at, after_blank = 0, squeeze
        while at < len(source):
            found = self.map.longest(source, at) if self.map else None
            width = found[1] if found else 1 + sum(source[at] >= lead for lead in (0xC0, 0xE0, 0xF0))
            text = found[0] if found else source[at : at + width]
            for k, byte in enumerate(text):
                if byte == 0x20 and squeeze and after_blank:
                    continue
                after_blank = byte == 0x20
                out.append(byte)
                origin.append(at if found else at + k)
            at += width
        end = len(source)
        escaped = BLANK.encode() if self.rules.escape_whitespaces else b" "
        while squeeze and out.endswith((b" ", escaped)):  # a blank's own sign at the end counts as one
            width = 1 if out.endswith(b" ") else len(escaped)
            end = origin[-width]
            del out[-width:], origin[-width:]
        if not out:
            return b"", np.zeros(1, np.int64)
        if self.rules.add_dummy_prefix:
            out[len(out) if self.suffix else 0 : 0] = b" "
            origin.insert(len(origin) if self.suffix else 0, end if self.suffix else origin[0])
        if not self.rules.escape_whitespaces:
            return bytes(out), np.array([*origin, end])
        widths = np.where(np.frombuffer(bytes(out), np.uint8) == 0x20, 3, 1)
        return bytes(out).replace(b" ", BLANK.encode()), np.append(np.repeat(np.array(origin, np.int64), widths), end)

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte of the source that each piece stands for, and the byte after its last."""
        _, origin = self.normalise(text)
        sizes = self.sizes[ids]
        if (ids == self.unknown).any():  # such a piece is as long as what the library could not name
            sizes = np.array([len(p.encode()) for p in self.library.encode_as_pieces(text)])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return origin[ends[:-1]], origin[ends[1:]]


_ENCODERS: dict[int, PieceEncoder] = {}


def piece_encoder(model: bytes) -> PieceEncoder:
    """This process's encoder for a model; it lives on from task to task."""
    key = hash(model)
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(model)
    return _ENCODERS[key]


def encode_pieces(docs: DataFrame, model: str | Path) -> DataFrame:
    """``doc_id``, ``ids``, ``begins`` and ``ends`` of every document's pieces by a SentencePiece model file.

    Begins and ends are byte places in the UTF-8 text; a space that the model adds
    in front has an empty span. A null text is empty and has no pieces. Rows keep
    their ids, repeated or null ones too; other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_encoder(shared.value)
        for batch in batches:
            column = batch["text"].fill_null("")
            for a, b in words.slices(column, SLICE_BYTES):
                texts = column.slice(a, b - a).to_pylist()
                ids, bounds = own.encode(texts)
                found = [own.spans(t, ids[i:j]) for t, i, j in zip(texts, bounds[:-1], bounds[1:], strict=True)]
                lists = [ids, *(np.concatenate([f[k] for f in found]).astype(np.int32) for k in (0, 1))]
                offsets = pa.array(bounds, pa.int32())
                columns = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in lists]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a), *columns], ["doc_id", "ids", "begins", "ends"])

    schema = docs.select("doc_id", *[F.array(F.lit(0)).alias(c) for c in ("ids", "begins", "ends")]).schema
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model: str | Path) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, as the library reads the ids back."""
    shared = encoded.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_encoder(shared.value).library
        for batch in batches:
            texts = [library.decode(ids.as_py() or []) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, encoded.select("doc_id", "ids", F.lit("").alias("text")).schema)
