"""Prepare a document corpus for training, stage by stage.

Every stage takes (spark, docs, folder) and works on all documents that the
stage before it kept; ``folder`` holds the other tables.  All but the last
return the columns of ``docs``, which may have any names beside ``doc_id`` and
``text``.  Rows may repeat, and ``doc_id`` may be null; null and empty texts are
kept and packed as an end mark alone.  Texts are read whole, however long.  Of
similar documents with the same id, one stays.  An empty table stays empty.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.llm.benchmarks import find_benchmark_text, is_contaminated
from panelprep.llm.packing import pack, vocabulary
from panelprep.llm.secrets import find_secrets, redacted
from panelprep.llm.similar import group_similar
from panelprep.llm.tables import joined, new_folder, numbered, read_table
from panelprep.llm.toxicity import THRESHOLD, learn_toxicity, score_toxicity


def folded(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, so that their names can't clash with those of findings."""
    others = [F.col("`" + c.replace("`", "``") + "`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("none"), *others).alias("_others"))


def unfolded(rows: DataFrame, docs: DataFrame, changed: dict[str, Column] = {}) -> DataFrame:
    """The columns of ``docs`` from what ``folded`` made, except for ``changed`` ones."""
    own = {c: F.col(c) if c in ("doc_id", "text") else F.col("_others")[f"c{i}"] for i, c in enumerate(docs.columns)}
    return rows.select(*[(own | changed)[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the labelled ones show to be toxic."""
    model = learn_toxicity(docs, read_table(spark, folder, "labels"))
    return unfolded(score_toxicity(folded(docs), model).where(F.col("toxicity") < THRESHOLD), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, or one without an id if none has any."""
    rows = numbered(folded(docs), "_row")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = group_similar(rows.select(key.alias("key"), "text"), "key", "text")
    return joined(rows, groups.where("key <> component_id").select("key._row"), "_row", "left_anti").transform(unfolded, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark text."""
    return unfolded(find_benchmark_text(folded(docs), read_table(spark, folder, "benchmark")).where(~is_contaminated()), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars`` follows."""
    rows = numbered(folded(docs), "_row")
    found = find_secrets(rows.select("_row", "text")).where(F.size("secrets") > 0).drop("text")
    rows = joined(rows, found, "_row", "left")
    text = F.when(F.col("secrets").isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col("secrets")))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        kept = F.col("_others")[f"c{docs.columns.index('n_chars')}"]
        changed["n_chars"] = F.when(F.col("secrets").isNull(), kept).otherwise(F.length(text).cast("long"))
    return unfolded(rows, docs, changed)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents as pieces of sequences of 4096 tokens."""
    return pack(docs, "doc_id", "text", vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
