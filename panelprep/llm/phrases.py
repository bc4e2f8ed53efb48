"""Phrases of two and three words that occur together more often than chance has it.

A phrase's score compares its count with those of its two parts, for the cut
that looks worst.  Phrases grow from their prefixes, best first: a phrase of
three words can't score more than its first pair's count over that of the
first word, so only pairs whose bound reaches the scores that still matter are
grown.  Each round lowers that floor for groups that lack phrases above it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprep.llm.shingles import mixed
from panelprep.llm.tables import joined, read_table, text_of, written

#: Phrases don't reach across these characters.
BREAKS = r"[.,;:!?\x0A-\x0D]"
#: Bytes of text whose phrases are counted together; also keeps three word numbers within 63 bits.
COUNTED_BYTES = 8 << 20
#: Bits of the filters that tell which phrases may grow.  A full filter lets all through; exact joins follow.
FILTER_BITS = 1 << 26
#: Scores are parts of a million.
SCALE = 1_000_000
#: By how much each round goes further down the ranks than the one before.
STEP = 8


def word_hashes(words: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(words.astype(object), categorize=False)


def phrase_hashes(words: list[np.ndarray]) -> np.ndarray:
    """A hash of each phrase from those of its words."""
    total = words[0]
    for h in words[1:]:
        total = mixed(total * np.uint64(3) ^ h)
    return total


def filter_of(hashes: DataFrame) -> np.ndarray:
    """Bits of the phrases whose hashes are in column ``h``, as a table of fixed size for all tasks."""
    place = F.col("h").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    bits = hashes.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for r in bits.toLocalIterator():  # buckets are numbered from 1 and hold 4096 bytes each
        out[(r.bucket - 1) * 4096 :][:4096] = np.frombuffer(r.bits, dtype=np.uint8)
    return out


def held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """The filter of the phrases in the only column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                words = pd.Series(batch.column(0).to_pylist()).str.split(" ", expand=True)
                yield pa.RecordBatch.from_arrays([pa.array(phrase_hashes([word_hashes(words[i].to_numpy()) for i in words]).view(np.int64))], ["h"])

    return filter_of(phrases.mapInArrow(run, "h long"))


def word_numbers(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts in a row as numbers, and the words; number 0 stands between pieces."""
    end, nothing = pa.scalar(".", pa.large_string()), pa.scalar("", pa.large_string())
    lower = pc.binary_join_element_wise(pc.ascii_lower(texts), end, nothing)
    pieces = pc.replace_substring(pc.replace_substring_regex(lower, BREAKS, " . "), "\t", " ")
    words = pc.list_flatten(pc.split_pattern(pieces, " "))
    words = pa.concat_arrays([pa.array(["."], pa.large_string()), words.filter(pc.not_equal(words, nothing))]).dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), words.dictionary


class Filters(NamedTuple):
    """Which phrases are counted: by both parts that lack one word at an end, by either of them, and by the whole."""

    both: np.ndarray | None = None
    either: np.ndarray | None = None
    whole: np.ndarray | None = None

    def passing(self, runs: list[np.ndarray]) -> np.ndarray:
        """Whether each phrase may be counted, by the hashes of its words."""
        keep = np.ones(len(runs[0]), dtype=bool)
        if self.both is not None or self.either is not None:
            first, last = phrase_hashes(runs[:-1]), phrase_hashes(runs[1:])
            if self.both is not None:
                keep &= held(self.both, first) & held(self.both, last)
            if self.either is not None:
                keep &= held(self.either, first) | held(self.either, last)
        if self.whole is not None:
            keep &= held(self.whole, phrase_hashes(runs))
        return keep


def counted(docs: DataFrame, size: int, filters: Filters, hashed: bool) -> DataFrame:
    """``lang``, ``phrase`` or its hash ``h``, and ``f`` for phrases of ``size`` words, counted for some texts at a time."""
    shared, name = docs.sparkSession.sparkContext.broadcast(filters), "h" if hashed else "phrase"

    def count(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        codes, words = word_numbers(texts)
        own = word_hashes(words.to_numpy(zero_copy_only=False))
        runs = [codes[i : len(codes) - size + 1 + i] for i in range(size)]
        runs = [r[np.logical_and.reduce([r > 0 for r in runs])] for r in runs]
        keep = shared.value.passing([own[r] for r in runs])
        runs = [r[keep] for r in runs]
        key = runs[0]
        for r in runs[1:]:
            key = key * len(words) + r
        key, n = np.unique(key, return_counts=True)
        parts = [key // len(words) ** (size - 1 - i) % len(words) for i in range(size)]
        if hashed:
            return pa.array(phrase_hashes([own[p] for p in parts]).view(np.int64)), n
        return pc.binary_join_element_wise(*[words.take(pa.array(p)) for p in parts], pa.scalar(" ", pa.large_string())).cast(pa.string()), n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held_bytes = {}, 0

        def found() -> Iterator[pa.RecordBatch]:
            for lang, texts in waiting.items():
                column, n = count(pa.chunked_array(texts).combine_chunks())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), column, pa.array(n)], ["lang", name, "f"])

        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                for lang in pc.unique(part.column(0)):
                    own = part.column(1).filter(pc.equal(part.column(0), lang)).cast(pa.large_string())
                    waiting.setdefault(lang.as_py(), []).append(own)
                held_bytes += part.column(1).nbytes
                if held_bytes >= COUNTED_BYTES:
                    yield from found()
                    waiting, held_bytes = {}, 0
        yield from found()

    return docs.select("lang", "text").mapInArrow(run, f"lang string, {name} {'long' if hashed else 'string'}, f long")


def count_phrases(docs: DataFrame, size: int, least: int = 1, filters: Filters = Filters()) -> DataFrame:
    """``lang``, ``phrase`` and ``f``, its count, for phrases that occur ``least`` times in ``docs`` (``lang``, ``text``)."""
    found = counted(docs, size, filters, hashed=False)
    return found.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def frequent_phrases(docs: DataFrame, size: int, least: int, filters: Filters) -> np.ndarray:
    """The filter of phrases that occur ``least`` times in all languages together.

    Most phrases are rare; their hashes are much cheaper to move and count than their texts.
    """
    found = counted(docs, size, filters, hashed=True)
    return filter_of(found.groupBy("h").agg(F.sum("f").alias("f")).where(F.col("f") >= least))


def score(a: str, left: str, right: str) -> Column:
    """How often the whole occurs against its parts, squared, in whole parts of a million.

    Decimals keep it exact for counts below 10**13.
    """
    a, left, right = (F.col(c).cast("decimal(13,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * a * a, left * right)


def scored_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r``, ``score``, and ``bound``, which longer phrases that start so can't pass."""
    left = words.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = words.select("lang", F.col("phrase").alias("last"), F.col("f").alias("r"))
    pairs = pairs.select("lang", "phrase", F.col("f").alias("a"), F.substring_index("phrase", " ", 1).alias("first"), F.substring_index("phrase", " ", -1).alias("last"))
    pairs = joined(joined(pairs, left, ["lang", "first"], "inner"), right, ["lang", "last"], "inner")
    return pairs.select("lang", "phrase", "a", "l", "r", score("a", "l", "r").alias("score"), F.expr(f"{SCALE} * a div l").alias("bound"))


def scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score`` for the cut that scores lowest, the first on ties."""
    left = pairs.select("lang", F.col("phrase").alias("first"), F.col("l").alias("l1"), F.col("a").alias("l2"))
    right = pairs.select("lang", F.col("phrase").alias("last"), F.col("a").alias("r1"), F.col("r").alias("r2"))
    triples = triples.select("lang", "phrase", F.col("f").alias("a"), F.substring_index("phrase", " ", 2).alias("first"), F.substring_index("phrase", " ", -2).alias("last"))
    cuts = triples.join(left, ["lang", "first"]).join(right, ["lang", "last"])
    cuts = cuts.withColumns({"s1": score("a", "l1", "r1"), "s2": score("a", "l2", "r2")})
    lower = F.col("s1") <= F.col("s2")
    pick = lambda c: F.when(lower, F.col(f"{c}1")).otherwise(F.col(f"{c}2")).alias("score" if c == "s" else c)
    return cuts.select("lang", "phrase", "a", pick("l"), pick("r"), pick("s"))


def floors(pairs: DataFrame, rank: int) -> DataFrame:
    """``lang`` and ``floor``, the score of its pair at this ``rank``; 0 if it has fewer."""
    down = Window.partitionBy("lang").orderBy(F.desc("score"))
    counts = pairs.groupBy("lang", "score").agg(F.count("*").alias("n")).withColumn("n", F.sum("n").over(down))
    return counts.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("n") >= rank, F.col("score"))), F.lit(0)).alias("floor"))


def uncovered(pairs: DataFrame, triples: DataFrame, percent: int) -> DataFrame:
    """Pairs without a longer phrase around them that makes up ``percent`` or more of their count."""
    parts = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
    longer = triples.select("lang", parts.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    pairs = pairs.join(longer, ["lang", "phrase"], "left")
    return pairs.where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).drop("longer")


def mine_phrases(df: DataFrame, lang: str, text: str, top: int = 2000, least: int = 10, percent: int = 50) -> DataFrame:
    """The ``top`` best phrases of each language by score, then count, then phrase.

    Texts are lower-cased (A-Z only), cut at punctuation and line ends, and
    then into words at blanks and tabs.  A phrase has two or three words and
    occurs ``least`` times.  Its score is ``a * a / (l * r)`` in whole parts of
    a million, from its count and those of its two parts, for the cut that
    scores lowest.  A pair inside a longer phrase with ``percent`` or more of
    its count is left out.

    One row per phrase: ``lang`` (null is ``und``), ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``.  Null and
    empty texts have no words; repeated rows count as often as they occur.
    """
    docs = df.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), text_of(text).alias("text"))
    words = written(count_phrases(docs, 1), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = words.where(F.col("f") >= least)
    often = frequent_phrases(docs, 2, least, Filters(both=phrase_filter(words.select("phrase"))))
    pairs = written(count_phrases(docs, 2, least, Filters(whole=often)), "pairs")
    pairs = written(scored_pairs(pairs, words), "scored")
    grown = phrase_filter(pairs.select("phrase"))

    found, missing, rank = [], None, top
    while missing is None or not missing.isEmpty():
        if missing is not None:
            docs, pairs = (joined(x, missing, "lang", "left_semi") for x in (docs, pairs))
        rank *= STEP
        floor = written(floors(pairs, rank), "floors")
        near = joined(pairs, floor, "lang", "inner")
        wanted = phrase_filter(near.where("bound >= floor").select("phrase"))
        triples = written(count_phrases(docs, 3, least, Filters(both=grown, either=wanted)), "triples")
        best = uncovered(near.where("score >= floor").drop("bound", "floor"), triples, percent)
        longer = joined(scored_triples(triples, pairs), floor, "lang", "inner").where("score >= floor").drop("floor")
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = written(best.unionByName(longer).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), "best")
        # A language is settled with enough phrases above its floor, or if all was grown.
        done = best.groupBy("lang").agg(F.count("*").alias("best"))
        missing = written(floor.join(done, "lang", "left").where((F.col("floor") > 0) & (F.coalesce("best", F.lit(0)) < top)).select("lang"), "missing")
        found.append(best.join(missing, "lang", "left_anti"))
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    return joined(best, totals, "lang", "inner").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrases_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language in ``documents``."""
    return mine_phrases(read_table(spark, folder, "documents"), "lang", "text")
