"""Finding test questions and answers inside training documents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.llm.tables import read_table

#: Words of an item that must follow one another in a document to count.
WINDOW = 13
#: Characters of benchmark text that one automaton holds; more items make more automata, one scan each.
BLOCK_CHARS = 4_000_000

#: Letters, digits and everything beyond ASCII are kept, A-Z in lower case; the rest parts words.
KEPT = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(KEPT).split()


@lru_cache(maxsize=1)
def automata(items: tuple[tuple[str, str], ...], window: int) -> list:
    """Automata over all windows of the items; a match gives its word count and items."""
    import ahocorasick

    blocks, found, chars = [], {}, 0
    for item, text in items:
        words = words_of(text.encode())
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            # One character a byte, so that the automaton and the offsets work on bytes.
            found.setdefault((b" " + b" ".join(part) + b" ").decode("latin-1"), (len(part), set()))[1].add(item)
        chars += len(text)
        if chars >= BLOCK_CHARS:
            blocks, found, chars = [*blocks, found], {}, 0
    out = []
    for block in [*blocks, found]:
        a = ahocorasick.Automaton()
        for text, value in block.items():
            a.add_word(text, value)
        if block:
            a.make_automaton()
            out.append(a)
    return out


def scan(text: bytes, blocks: list) -> tuple[int, np.ndarray, list[str]]:
    """Number of words, which words lie in a window (or none), and the items found."""
    words = words_of(text)
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    spans, items = [], set()
    for a in blocks:
        for end, (n, own) in a.iter(line):
            spans.append((end, n))
            items |= own
    hit = np.zeros(len(words) if spans else 0, dtype=bool)
    if spans:
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 32)
        for k, (_, n) in zip(np.searchsorted(spaces, [end for end, _ in spans]), spans):
            hit[k - n : k] = True
    return len(words), hit, sorted(items)


def hit_spans(text: bytes, hit: np.ndarray) -> list[dict]:
    """Runs of hit words as character spans of the original text, end exclusive."""
    if not len(hit):
        return []
    kept = np.frombuffer(text.translate(KEPT), dtype=np.uint8) != 32
    edge = np.flatnonzero(np.diff(np.concatenate(([False], kept, [False])).astype(np.int8)))
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)))
    runs = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    return [{"start": int(chars[edge[2 * a]]), "end": int(chars[edge[2 * b - 1]])} for a, b in runs.reshape(-1, 2)]


def find_benchmark_text(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``df`` with ``n_words``, ``n_hit``, ``items`` and ``hits``.

    An item's windows are its runs of ``window`` words, or all its words if it
    has fewer; an item without words has none.  ``n_hit`` counts the words of
    the document inside any occurrence of a window, ``items`` lists the items
    that occur, as sorted text, and ``hits`` gives the character spans.  Null
    and empty texts have no words.  Columns of those names are replaced.

    The benchmark is the fixed query set that every task holds, in blocks of
    ``BLOCK_CHARS`` characters; documents may be any number.
    """
    items = tuple(sorted((str(r[0]), r[1]) for r in benchmark.where(F.col(item_text).isNotNull()).select(item, item_text).distinct().toLocalIterator()))
    shared = df.sparkSession.sparkContext.broadcast(items)
    df = df.drop("n_words", "n_hit", "items", "hits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = automata(shared.value, window)
        for batch in batches:
            n_words, n_hit, items, hits = [], [], [], []
            for x in batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary()):
                x = x.as_py() or b""
                n, hit, own = scan(x, blocks)
                n_words.append(n)
                n_hit.append(int(hit.sum()))
                items.append(own)
                hits.append(hit_spans(x, hit))
            new = [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "n_words", "n_hit", "items", "hits"])

    return df.mapInArrow(run, f"{columns_of(df)}, n_words long, n_hit long, items array<string>, hits array<struct<start: long, end: long>>")


def columns_of(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def is_contaminated():
    """At least a twentieth of the words lie in benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = find_benchmark_text(docs, read_table(spark, folder, "benchmark")).drop("text", "hits")
    return out.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), is_contaminated().alias("contaminated")
    )
