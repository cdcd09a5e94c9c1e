"""SentencePiece ids and spans against the library itself."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest

from tidemark.llm.pieces import PieceEncoder, decode_pieces, encode_pieces

MODEL = Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
# made-up texts
TEXTS = [
    "", " ", "   ", "plain words here", " a  b   c ", "▁x ▁ y▁", "tab\tand\nlines \n\n end", "été 你好世界",
    "\U0001f600 smile \U0001f600\U0001f600", "<s> </s> <unk> <0x0A>", "x" * 5000, "0 1 2 \0 3", "é ﬁne ＡＢ　C", "a b​c", "น้ำ ﻿",
]


def random_texts(n: int) -> list[str]:
    draw = random.Random(7)
    alphabet = "ab ▁ \n\t.,é你Ａ́ﬁ\U0001f600  "
    return ["".join(draw.choices(alphabet, k=draw.randrange(40))) for _ in range(n)]


def test_ids_and_spans_equal_the_library():
    own = PieceEncoder(MODEL.read_bytes())
    texts = TEXTS + random_texts(500)
    ids, bounds = own.encode(texts)
    assert own.by_word
    for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == own.library.encode(text)
        begins, ends = own.spans(text, ids[a:b])
        source = text.encode()
        assert b"".join(source[i:j] for i, j in zip(begins, ends, strict=True)) == source
        for piece, i, j in zip(own.library.encode(text, return_type="proto").pieces, begins, ends, strict=True):
            if not own.library.is_byte(piece.id):
                assert source[i:j].decode() == piece.surface


@pytest.mark.parametrize("rule", ["nfkc", "nmt_nfkc_cf", "identity"])
@pytest.mark.parametrize("squeeze", [False, True])
def test_compiled_character_maps(rule, squeeze):
    import sentencepiece as sp
    from sentencepiece import sentencepiece_model_pb2 as pb

    library = sp.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=squeeze)
    model = pb.ModelProto.FromString(MODEL.read_bytes())
    spec = pb.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    model.normalizer_spec.CopyFrom(spec)
    own = PieceEncoder(model.SerializeToString())
    for text in TEXTS + random_texts(500):
        expected, places = library.normalize(text, with_offsets=True)
        got, origin = own.normalise(text)
        assert got.decode() == expected
        # the library counts characters, and the start of a character for all of its bytes
        starts = np.cumsum([0, *(len(c.encode()) for c in text)])
        firsts = np.cumsum([0, *(len(c.encode()) for c in got.decode())])
        assert [int(np.searchsorted(starts, origin[i], "right")) - 1 for i in firsts] == places


def test_whole_tables_encode_and_decode(spark):
    rows = [(n, t, "clash") for n, t in enumerate(TEXTS)] + [(None, None, None), (3, TEXTS[3], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    library = PieceEncoder(MODEL.read_bytes()).library
    found = decode_pieces(encode_pieces(docs, MODEL), MODEL).collect()
    assert len(found) == len(rows)
    for r in found:
        text = TEXTS[r.doc_id] if r.doc_id is not None else ""
        assert (r.ids, r.text) == (library.encode(text), library.decode(library.encode(text)))
    assert encode_pieces(docs.limit(0), MODEL).count() == 0


def test_document_digests(spark, workdir):
    from hashlib import sha256

    from tidemark.llm.queries import document_pieces

    spark.createDataFrame(list(enumerate([*TEXTS, None])), "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    library = PieceEncoder(MODEL.read_bytes()).library
    found = document_pieces(spark, workdir).collect()
    assert len(found) == len(TEXTS) + 1
    for r in found:
        ids = library.encode([*TEXTS, ""][r.doc_id])
        digests = [sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids))]
        assert list(r)[1:] == [len(ids), *digests]
