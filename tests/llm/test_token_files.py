"""Token files against the tokenizer itself. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kvitto.llm import token_files
from kvitto.session import new_folder


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_join_to_the_whole(tokenizer):
    """Texts of all kinds of gaps and marks are encoded as the library does."""
    rng = random.Random(1)
    parts = ["word", "Word", "it's", "12", "3.5", ",", ".", "...", " ", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "é", "Œuvre", "ñandú***", "x²", "ª", "'s", "'", "_", "日本", "\x1c", "\0", " ", "<|endoftext|>", "<|"]
    library, encoder = Tokenizer.from_file(tokenizer), token_files.ByteEncoder(tokenizer)
    assert encoder.split and encoder.spelling
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(9)))
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_stream_is_read_back(spark, tokenizer):
    rows = [(i * 7 % 50, f"text {i} " * (i % 9), "x") for i in range(50)] + [(None, "no id", "x"), (2 ** 60 + 1, None, "x"), (7, "again", "x"), (7, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(5)
    folder = new_folder(spark, "tokens")
    token_files.write_tokens(docs, tokenizer, folder, end_id=2)
    got = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r["start"])
    library = Tokenizer.from_file(tokenizer)
    stream = [t for r in got for t in r["tokens"]]
    assert [r["start"] for r in got] == np.cumsum([0, *(r["n_tokens"] for r in got)])[:-1].tolist()
    ids = [r["doc_id"] for r in got]
    assert ids[0] is None and ids[1:] == sorted(i for i, *_ in rows if i is not None)
    texts = {i: t for i, t, _ in rows if i != 7}
    assert all(r["tokens"] == library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [2] for r in got if r["doc_id"] != 7)
    assert token_files.read_index(spark, folder).columns == ["doc_id", "start", "n_tokens"]
    for start, end in ((0, len(stream)), (13, 14), (100, 260), (len(stream), len(stream) + 5)):
        span = sorted(token_files.read_span(spark, folder, start, end).collect(), key=lambda r: r["start"])
        assert [t for r in span for t in r["tokens"]] == stream[start:end] and (not span or span[0]["start"] == start)
    sums = {r["start"]: r["ids_crc32"] for r in token_files.token_checksums(token_files.read_tokens(spark, folder)).collect()}
    assert sums == {r["start"]: zlib.crc32(np.array(r["tokens"], "<u4").tobytes()) for r in got}


def test_no_documents(spark, tokenizer):
    folder = new_folder(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id string, text string"), tokenizer, folder)
    assert token_files.read_tokens(spark, folder).count() == 0
    assert token_files.read_span(spark, folder, 0, 10).count() == 0
