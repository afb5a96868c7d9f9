"""Token ids of a corpus as Parquet files that training jobs read in parts.

``write_tokens`` encodes every text and stores the ids in ascending order of the
document ids, as if all documents stood in one long stream. A folder holds two
tables:

* ``tokens``: one row per document with its ids as a list column, their number
  and how many ids stand before them in the same file. The list is dictionary
  encoded, the numbers beside it are delta encoded. Row groups and pages are kept
  small, so that their statistics and page indexes lead to a few rows.
* ``files``: for each file of ``tokens``, how many ids stand before it.

So places in the stream need no second pass over the ids, ``read_index`` reads
no ids at all, and ``read_span`` opens only the files and pages of its span.

Texts are encoded with the tokenizers library. Pieces between blanks recur all the
time; a task encodes each once. That is exact for byte-level BPE files
that split texts at white space, which is probed when a file is loaded; texts
with runs of white space or special tokens are encoded whole.

Defined cases: null and empty texts have only the end id; missing document ids
come first; repeated rows are stored one after the other; strings of special
tokens count as those tokens; other columns are ignored.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kvitto.llm.corpus import in_batches
from kvitto.sources.tables import materialize

# Pieces that a task remembers in each of two halves; the older half goes when the newer is full.
CACHED = 500_000
ROW_GROUP_BYTES, PAGE_ROWS = 16 << 20, 500
LIST = "tokens.list.element"
LAYOUT = {"parquet.block.size": str(ROW_GROUP_BYTES), "parquet.page.row.count.limit": str(PAGE_ROWS),
          "parquet.writer.version": "v2", "parquet.enable.dictionary": "false", f"parquet.enable.dictionary#{LIST}": "true"}

# Pairs of white space, and other white space than blanks and line ends.
GAPS, OTHER_GAP = ("  ", " \n", "\n ", "\n\n", "\0"), re.compile(r"[^\S \n]")
# White space whose parts may belong together: more than two characters, or two at the end.
WIDE_GAP = re.compile(r"\s\s(?:\s|$)|\0")
LETTERS = "".join(chr(c) for c in range(65, 256) if chr(c).isalpha() and c not in (0xAA, 0xB5, 0xBA))
PLAIN = re.compile(f"( ?[{LETTERS}]+)([{re.escape(string.punctuation)}]*)")


class ByteEncoder:
    """Ids of whole texts as packed 32-bit numbers."""

    def __init__(self, path: str):
        self.tokenizer = t = Tokenizer.from_file(path)
        t.no_truncation()
        t.no_padding()
        self.special = re.compile("|".join(re.escape(a.content) for a in t.get_added_tokens_decoder().values()) or r"(?!)")
        pieces = ["ab,", " cd", "\n", "\n", "Ef", " g", "\t", " h.", "\n", " i"]
        self.split = t.normalizer is None and self.whole("".join(pieces)) == b"".join(map(self.whole, pieces))
        # How the model spells the bytes of plain letters.
        self.spelling = str.maketrans({c: t.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in f" {LETTERS}"}) if self.split else {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<i4").tobytes()

    def piece(self, piece: str) -> bytes:
        """A piece not used lately; plain words are known apart from the marks after them."""
        if (found := self.older.get(piece)) is not None:
            self.known[piece] = found
            return found
        plain = PLAIN.fullmatch(piece) if self.spelling else None
        if plain is None:
            found = self.whole(piece)
        elif plain[2]:
            found = b"".join([self.known.get(p) or self.piece(p) for p in plain.groups()])
        else:
            found = np.array([t.id for t in self.tokenizer.model.tokenize(piece.translate(self.spelling))], "<i4").tobytes()
        self.known[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        gaps = any(g in text for g in GAPS) or OTHER_GAP.search(text)
        if not self.split or gaps and WIDE_GAP.search(text) or self.special.search(text):
            return self.whole(text)
        if len(self.known) > CACHED:
            self.known, self.older = {}, self.known
        known, piece = self.known.get, self.piece
        return b"".join([known(p) or piece(p) for p in text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0") if p])


_encoders: dict[str, ByteEncoder] = {}


def encoder(path: str) -> ByteEncoder:
    """The worker's encoder of a file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = ByteEncoder(path)
    return _encoders[path]


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int | None = None) -> None:
    """Store the ids of ``docs`` (doc_id, text) under ``folder``, each text followed by ``end_id``."""
    end = b"" if end_id is None else np.array([end_id], "<i4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file, before = encoder(tokenizer_file).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            if batch.num_rows:
                ids = [encode(t or "") + end for t in batch.column("text").to_pylist()]
                limits = np.r_[0, np.cumsum([len(i) // 4 for i in ids])]
                tokens = pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.full(len(ids), file, np.int32)), pa.array(before + limits[:-1]),
                     pa.array(np.diff(limits)), tokens], ["doc_id", "file", "before", "n_tokens", "tokens"])
                before += int(limits[-1])

    # The last two keys only spread and order rows that share an id.
    order = ["doc_id", F.xxhash64("text"), F.monotonically_increasing_id()]
    ordered = in_batches(docs).select("doc_id", "text", *(k.alias(f"key{i}") for i, k in enumerate(order[1:])))
    ordered = ordered.repartitionByRange("doc_id", "key0", "key1").sortWithinPartitions("doc_id", "key0", "key1")
    kind = docs.schema["doc_id"].dataType.simpleString()
    (ordered.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, file int, before long, n_tokens long, tokens array<int>")
     .write.options(**LAYOUT).parquet(f"{folder}/tokens"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    sizes = docs.sparkSession.read.parquet(f"{folder}/tokens").groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    materialize(sizes.select("file", "ids", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("first")), f"{folder}/files")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and tokens."""
    files = spark.read.parquet(f"{folder}/files")
    return (spark.read.parquet(f"{folder}/tokens").join(F.broadcast(files), "file")
            .select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "tokens"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start and n_tokens, without reading ids."""
    return read_tokens(spark, folder).drop("tokens")


def read_span(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """The ids at places ``start`` to ``end`` of the stream, as doc_id, start and tokens of
    each document's part. Files and row groups outside the span are skipped."""
    files = spark.read.parquet(f"{folder}/files")
    near = files.where((F.col("first") < end) & (F.col("first") + F.col("ids") > start)).agg(F.min("file"), F.max("file")).first()
    rows = spark.read.parquet(f"{folder}/tokens").where(F.col("file").between(*map(F.lit, near))).join(F.broadcast(files), "file")
    place = F.col("first") + F.col("before")
    begin, stop = F.greatest(place, F.lit(start)), F.least(place + F.col("n_tokens"), F.lit(end))
    return rows.where(begin < stop).select("doc_id", begin.alias("start"), F.slice(
        "tokens", (begin - place + 1).cast("int"), (stop - begin).cast("int")).alias("tokens"))


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` (doc_id, start, n_tokens, tokens) with ids_crc32, the checksum of the
    ids as little-endian unsigned 32-bit numbers, in place of the ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            limits, ids = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(limits[:-1], limits[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return (in_batches(tokens).select("doc_id", "start", "n_tokens", "tokens")
            .mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long"))
