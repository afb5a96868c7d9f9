"""BPE encoding and decoding that encodes shared chunks once.

A rolling hash of the text's own characters cuts it into chunks, so a passage
that many documents share is cut alike in all of them. A chunk's inner part,
from its first to its last blank, is encoded once per worker and then reused.
What remains at a join, the end of one chunk and the start of the next, is
re-encoded together; the join grows over further chunks until it has a blank at
both ends, where both encodings agree exactly. Texts never leave their task.

This holds for tokenizers that drop white space and never merge across it,
which is probed when a file is loaded. Caches are bounded.

Defined cases: null texts are empty and have no tokens; strings of special
tokens count as those tokens; repeated rows give equal results; other columns
are ignored; lone surrogates are not text and raise in the tokenizer.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from kvitto.llm.corpus import sha256, with_texts_mapped

WORDS, CHUNKS = 150_000, 10_000
CUT_MASK = np.uint32((1 << 9) - 1)  # a cut every 512 characters on average
PLAIN_MARKS = ".,;:?!*$%&#|"
PLAIN = re.compile(f"([A-Za-z]+)([{re.escape(PLAIN_MARKS)}]*)")

# (number of tokens, decimal ids joined by blanks, decoded text)
Piece = tuple[int, str, str]


class Cache:
    """Keeps what was used lately: up to ``size`` entries in each of two halves."""

    def __init__(self, size: int):
        self.size, self.new, self.old = size, {}, {}

    def get(self, key: str):
        found = self.new.get(key)
        if found is None and (found := self.old.get(key)) is not None:
            self.put(key, found)
        return found

    def put(self, key: str, value) -> None:
        if len(self.new) >= self.size:
            self.old, self.new = self.new, {}
        self.new[key] = value


def cuts(text: str) -> list[int]:
    """Chunk limits, from a hash of the eight characters before each."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    for shift in (1, 2, 4):  # sums over 2, 4 and then 8 characters
        codes = codes[shift:] * np.uint32(0x9E3779B1) + (codes[:-shift] ^ codes[:-shift] >> np.uint32(13))
    return [0, *(np.flatnonzero(codes >> np.uint32(16) & CUT_MASK == 0) + 8).tolist(), len(text)]


class ChunkEncoder:
    def __init__(self, path: str):
        self.tokenizer = t = Tokenizer.from_file(path)
        t.no_truncation()
        t.no_padding()
        ids = lambda text: t.encode(text, add_special_tokens=False).ids
        if ids(" ab  cd\nef ") != ids("ab") + ids("cd") + ids("ef"):
            raise ValueError("this tokenizer keeps white space; its chunks can't be joined at blanks")
        self.names = {i: name for name, i in t.get_vocab(with_added_tokens=True).items()}
        # Letters and marks may go to the model directly if the tokenizer only lower-cases and parts them.
        sample = f"{string.ascii_letters}{PLAIN_MARKS}"
        self.plain = (t.normalizer is not None and t.normalizer.normalize_str(sample) == sample.lower()
                      and [p for p, _ in t.pre_tokenizer.pre_tokenize_str(sample.lower())] == [string.ascii_lowercase * 2, PLAIN_MARKS]
                      and not any(PLAIN.fullmatch(a.content) or not set(a.content) - set(PLAIN_MARKS)
                                  for a in t.get_added_tokens_decoder().values()))
        self.words, self.chunks = Cache(WORDS), Cache(CHUNKS)

    def _piece(self, ids: list[int]) -> Piece:
        return len(ids), " ".join(map(str, ids)), " ".join([self.names[i] for i in ids])

    def _model(self, part: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(part)] if part else []

    def word(self, word: str) -> Piece:
        found = self.words.get(word)
        if found is None:
            if self.plain and (m := PLAIN.fullmatch(word)):
                found = self._piece(self._model(m[1].lower()) + self._model(m[2]))
            else:
                found = self._piece(self.tokenizer.encode(word, add_special_tokens=False).ids)
            self.words.put(word, found)
        return found

    def inner(self, text: str) -> Piece:
        """A stretch with blanks or text limits at both ends."""
        known, word = self.words.new.get, self.word
        pieces = [p for w in text.split(" ") if w and (p := known(w) or word(w))[0]]
        return sum([p[0] for p in pieces]), " ".join([p[1] for p in pieces]), " ".join([p[2] for p in pieces])

    def chunk(self, chunk: str) -> tuple[str, Piece, str]:
        found = self.chunks.get(chunk)
        if found is None:
            first, last = chunk.index(" "), chunk.rindex(" ")
            found = chunk[:first], self.inner(chunk[first:last]), chunk[last + 1:]
            self.chunks.put(chunk, found)
        return found

    def encode(self, text: str) -> Piece:
        text = text.replace("\n", " ")
        if len(text) < 64:
            return self.inner(text)
        limits, pieces, join = cuts(text), [], ""
        for start, end in zip(limits, limits[1:]):
            part = text[start:end]
            if " " not in part:
                join += part
                continue
            head, body, tail = self.chunk(part)
            pieces += [self.inner(join + head), body]
            join = tail
        pieces = [p for p in [*pieces, self.inner(join)] if p[0]]
        return sum(p[0] for p in pieces), " ".join([p[1] for p in pieces]), " ".join([p[2] for p in pieces])

    def decode(self, piece: Piece) -> str:
        """What the library decodes: token strings joined by blanks, unless the file has a decoder."""
        return piece[2] if self.tokenizer.decoder is None else self.tokenizer.decode(
            list(map(int, piece[1].split())), skip_special_tokens=False)


_encoders: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """The worker's encoder of a file, with its caches kept between tasks."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, ids (array) and decoded text of every document."""
    def run(texts: list[str]) -> tuple[list, list]:
        e = encoder(tokenizer_file)
        pieces = [e.encode(t) for t in texts]
        return [np.array(p[1].split(), np.int32) for p in pieces], [e.decode(p) for p in pieces]
    return with_texts_mapped(docs, run, "ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids (decimal, joined by blanks) and
    of the decoded text, without moving either out of the task."""
    def run(texts: list[str]) -> Iterator[tuple]:
        e = encoder(tokenizer_file)
        return zip(*((p[0], sha256(p[1]), sha256(e.decode(p))) for p in map(e.encode, texts)))
    return with_texts_mapped(docs, run, "n_tokens long, ids_sha256 string, decoded_sha256 string")
