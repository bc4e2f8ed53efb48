"""Fixed-length training sequences cut from the concatenated tokens of a corpus."""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprep.llm.tables import read_table, written

#: After so many words, those that haven't been met again are forgotten; this bounds a worker's memory.
KEPT_WORDS = 300_000


#: Characters that the normalizer only lower-cases: printable ASCII and the accented letters of Latin-1.
PLAIN = "".join(map(chr, [*range(0x21, 0x7F), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, encoded when first met.

    For vocabularies that drop white space and case, so that a text's ids are
    those of its words, one after another.  Words of plain characters are cut
    by the tokenizer's own pattern and go straight to its model; all others
    take the whole way.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(file)
        self.model = self.tokenizer.model
        with open(file, encoding="utf-8") as f:
            steps = json.load(f)["pre_tokenizer"]["pretokenizers"]
        self.pieces = regex.compile(steps[0]["pattern"]["Regex"]).findall
        spelled = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in PLAIN.lower()}
        self.spelling = str.maketrans(spelled)
        self.plain = regex.compile(f"[{regex.escape(PLAIN)}]+").fullmatch
        self.known: dict[str, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def piece(self, piece: str) -> bytes:
        found = self.known.get(piece)
        if found is None:
            ids = [t.id for t in self.model.tokenize(piece.translate(self.spelling))]
            self.known[piece] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.older = dict(self)
            self.clear()
            self.known.clear()
        if word in self.older:
            self[word] = found = self.older[word]
            return found
        text = word.decode("utf-8", "replace")
        if self.plain(text) and "<|" not in text:  # that may begin a special token
            found = b"".join(map(self.piece, self.pieces(text.lower())))
        else:
            found = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self[word] = found
        return found

    def of(self, text: bytes) -> bytes:
        # bytes.split() parts at ASCII white space only; the tokenizer sees to the rest.
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(file: str) -> WordIds:
    """The words known so far; a worker keeps them from one task to the next."""
    return WordIds(file)


def tokenize(df: DataFrame, key: str, text: str, file: str, end_id: int) -> DataFrame:
    """``key``, ``ids`` (little-endian 32-bit), ``n_ids``, ``part`` and ``at``.

    A text's ids end with ``end_id``; a null or empty text has that id alone.
    ``part`` numbers the task and ``at`` counts the ids before the text in it.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, at = word_ids(file), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            for first in range(0, len(batch), 256):
                ids = [words.of(x.as_py() or b"") + end for x in texts[first : first + 256]]
                n = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                before = at + np.cumsum(n) - n
                at += int(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first : first + 256], pa.array(ids, pa.binary()), pa.array(n), pa.array(np.full(len(n), part, dtype=np.int32)), pa.array(before)],
                    ["key", "ids", "n_ids", "part", "at"],
                )

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, f"key {kind}, ids binary, n_ids long, part int, at long")


def pack(df: DataFrame, key: str, text: str, file: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Cut the corpus, one long run of tokens, into sequences of ``length`` tokens.

    Two passes: the first writes each text's token ids and counts them by
    task; sums over the tasks' totals give every text its place in the run.
    The second cuts texts at sequence borders.  Only the last sequence can be
    short.  One row per piece: the key column, ``start`` (the text's tokens
    before the piece), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Repeated rows are packed
    as often as they occur; an empty table gives no pieces.
    """
    tokens = written(tokenize(df, key, text, file, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    first = F.col("base") + F.col("at")
    pieces = tokens.join(F.broadcast(totals), "part").select(
        "key", "ids", "n_ids", first.alias("first"), F.explode(F.expr(f"sequence((base + at) div {length}, (base + at + n_ids - 1) div {length})")).alias("sequence_id")
    )
    begin = F.greatest("first", F.col("sequence_id") * length)
    end = F.least(F.col("first") + F.col("n_ids"), (F.col("sequence_id") + 1) * length)
    return pieces.select("*", (begin - F.col("first")).alias("start"), (end - begin).alias("length")).select(
        F.col("key").alias(key),
        "start",
        "length",
        F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
        F.col("n_ids").alias("doc_tokens"),
        "sequence_id",
        (F.col("first") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
    )


def vocabulary(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, folder: str, length: int = 4096, tokenizers: str | None = None) -> DataFrame:
    """The pieces of all documents' tokens in sequences, each with a checksum of its ids."""
    pieces = pack(read_table(spark, folder, "documents"), "doc_id", "text", vocabulary(tokenizers), length)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
