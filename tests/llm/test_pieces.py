"""Encoding against the sentencepiece library, exact round trips, and a hand-made unigram model."""

from __future__ import annotations

import os
import struct

import pyarrow as pa
import pytest
import sentencepiece

from retail_marts.llm import pieces

TEXTS = [
    "", " ", "  a  b ", "Hello, world!\n\n\tx", "日本語 テキスト 😀", "ﬁ ½ ①", "aaaaaaaaaaaa", "\x00\x01 z", "naïve  déjà vu   ",
    "    def f(x):\n        return x\n", "http://www.example.com/?a=b&c=d", "word " * 30_000, "x" * 3000,
]


@pytest.fixture(scope="module")
def data():
    return pieces.model_bytes()


def test_ids_equal_the_library_and_decode_to_the_text(spark, make_docs, data):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    docs = make_docs([*enumerate(TEXTS), (99, None), (0, TEXTS[0])])
    encoded = pieces.encode_documents(docs, data)
    assert encoded.columns == [*docs.columns, "piece_ids"]
    rows = encoded.withColumn("back", pieces.decoder(data)("piece_ids")).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert row.back == row.text
        assert row.piece_ids == (None if row.text is None else library.encode(row.text))
    assert pieces.encode_documents(make_docs({}), data).count() == 0


def test_large_batches_are_worked_on_in_slices(spark, data):
    texts = pa.array([None if i % 7 == 0 else f"row {i} of many" for i in range(pieces.ROWS * 2 + 3)]).slice(1)
    encoded = list(pieces.encoder(data).func(iter([texts])))
    decoded = list(pieces.decoder(data).func(iter([pa.chunked_array(encoded).combine_chunks()])))
    for found in (encoded, decoded):
        assert sum(map(len, found)) == len(texts) and max(map(len, found)) <= pieces.ROWS
    assert pa.chunked_array(decoded).to_pylist() == texts.to_pylist()


def _message(*fields):
    """A protocol-buffer message with short fields, as model files hold them."""
    out = b""
    for number, value in fields:
        if isinstance(value, float):
            out += bytes([number << 3 | 5]) + struct.pack("<f", value)
        elif isinstance(value, int):
            out += bytes([number << 3, value])
        else:
            out += bytes([number << 3 | 2, len(value)]) + value
    return out


def test_unigram_model_takes_the_most_probable_pieces():
    scores = {"<unk>": 0.0, "a": -2.0, "b": -2.0, "ab": -5.0, "▁": -1.0, "aba": -5.5}
    body = b"".join(
        _message((1, _message((1, p.encode()), (2, s), (3, 2 if p == "<unk>" else 1)))) for p, s in scores.items()
    )
    model = pieces.Model(body + _message((2, _message((3, pieces.UNIGRAM)))) + _message((3, _message((3, 1), (4, 1)))))
    found = pieces.Transducer(model)
    names = lambda text: [model.pieces[i][0] for i in found.encode(text)]
    assert names("ab") == ["▁", "a", "b"]
    assert names("  aba ") == ["▁", "aba"]
    assert names("a?") == ["▁", "a", "<unk>"]
