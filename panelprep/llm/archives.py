"""WARC archives: written from pages, and read back by chains of record borders."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprep.llm.tables import joined, new_folder, read_table, written

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
#: Payloads from this size on are stored once; later copies refer to the first.
REVISIT_BYTES = 1000
#: What a revisit record means: the payload has the digest of the one it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null; line ends in values become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), "[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_archives(df: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", least: int = REVISIT_BYTES) -> None:
    """One WARC record per row, in as many files as ``df`` has partitions.

    Of rows with equal payloads of ``least`` bytes or more, the one with the
    largest key holds the payload and the others are revisit records that
    refer to it.  Null payloads are empty.  Keys must be unique.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    df = df.select(F.col(key).alias("id"), F.col(url).alias("url"), body.alias("body")).withColumn("digest", F.sha1(F.col("body").cast("binary")))
    # Only payloads that occur more than once are joined, so that the pages themselves need not move.
    copies = df.where(F.octet_length("body") >= least).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    df = joined(df, copies, "digest", "left")
    size = F.octet_length("body")
    revisit = (size >= least) & (F.col("first") != F.col("id"))
    stored = F.when(revisit, "").otherwise(F.col("body"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit(MAGIC),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id"), F.lit(">"))),
        header("WARC-Date", now),
        header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">")))),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Payload-Length", size),
        header("Content-Length", F.octet_length(stored)),
        F.lit("\r\n"),
        stored,
    )
    # The writer puts the break that ends a record behind each.
    df.select(record.alias("value")).write.option("lineSep", BREAK).text(path)


def field(head: Column, name: str, value: str = "[^\r]*") -> Column:
    found = F.regexp_extract(head, f"(?:^|\n){name}: ({value})\r\n", 1)
    return F.when(found != "", found)


def read_archives(spark: SparkSession, path: str, of: Callable[[Column], Column] = lambda payload: payload) -> DataFrame:
    """The records of all archives under ``path``: ``file``, ``start``, headers and ``payload``.

    Tasks read stretches of the files and take every magic string for the
    start of a record, whose length header points to its successor.  Magic
    strings inside payloads are told apart by following these pointers from
    the start of each file: only what is reached is a record.  ``of`` says what
    to keep of a payload, which is binary.  A record that is cut short or has
    no length ends its file's chain; empty files have no records.
    """
    where = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"), F.col("_metadata.file_block_start").alias("block"))
    chunks = spark.read.option("lineSep", MAGIC).text(path).select(where.alias("p"), F.monotonically_increasing_id().alias("line"), F.col("value"))
    chunks = chunks.select("p.*", "line", "value", F.octet_length("value").cast("long").alias("size"))
    head = F.left("value", F.locate(BREAK, F.col("value")) + 1)
    parsed = chunks.withColumn("head", head).select("*", field(F.col("head"), "Content-Length", "[0-9]{1,18}").cast("long").alias("length"))
    body = F.octet_length("head") + 2
    span = len(MAGIC) + body + F.col("length") + len(BREAK)
    parsed = parsed.withColumn("span", span).withColumn("whole", F.coalesce(F.col("span") == len(MAGIC) + F.col("size"), F.lit(False)))
    payload = F.when(F.col("whole"), of(F.substring(F.col("value").cast("binary"), body + 1, F.col("length").cast("int"))))
    marks = placed(written(parsed.withColumn("payload", payload).drop("value"), "records"))
    records = follow(marks)

    parts = records.where(~F.col("whole"))
    if parts.isEmpty():
        found = records
    else:
        # Payloads with magic strings inside are put together from the stretches between these.
        asked = parts.drop("payload", "line", "block", "bytes", "size")
        pieces = placed(chunks.join(parts.select("file").distinct(), "file", "left_semi")).select("file", F.col("start").alias("at"), "value")
        joined = asked.join(pieces, "file").where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("next")))
        names = asked.columns
        texts = joined.groupBy(*names).agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("texts"))
        value = F.array_join(F.transform("texts", lambda t: t["value"]), MAGIC)
        texts = texts.withColumn("payload", of(F.substring(value.cast("binary"), body + 1, F.col("length").cast("int"))))
        found = records.where("whole").select(*names, "payload").unionByName(texts.select(*names, "payload"))
    names = {"type": "WARC-Type", "record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To", "url": "WARC-Target-URI", "digest": "WARC-Payload-Digest", "payload_length": "WARC-Payload-Length"}
    return found.select("file", "start", *[field(F.col("head"), name).alias(column) for column, name in names.items()], "payload")


def placed(chunks: DataFrame) -> DataFrame:
    """``start`` of each chunk's magic string in its file, from the sizes of the chunks before it."""
    size = F.col("size") + len(MAGIC)
    before = Window.orderBy("block").partitionBy("file").rowsBetween(Window.unboundedPreceding, -1)
    blocks = chunks.groupBy("file", "block").agg(F.sum(size).alias("all")).select("file", "block", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file", "block").orderBy("line")
    return chunks.withColumn("inside", F.sum(size).over(inside) - size).join(blocks, ["file", "block"]).withColumn("start", F.col("base") + F.col("inside") - len(MAGIC)).drop("base", "inside")


def follow(marks: DataFrame) -> DataFrame:
    """The marks that the chain of pointers from each file's start reaches.

    Neighbours that point to each other are first joined into runs, which end
    with their stretch or where a pointer leads elsewhere.  Pointer jumping
    over the runs, doubling the distance each time, then takes few rounds.
    """
    marks = marks.withColumn("next", F.col("start") + F.col("span")).where((F.col("start") >= 0) & (F.col("next") <= F.col("bytes")))
    order = Window.partitionBy("file", "block").orderBy("start")
    marks = marks.withColumn("on", F.coalesce(F.lag("next").over(order) == F.col("start"), F.lit(False)))
    jumps = marks.withColumn("after", F.lead("start").over(order)).where("after is null or after <> next").select("file", F.col("next").alias("start")).distinct()
    marks = marks.join(jumps.withColumn("landed", F.lit(True)), ["file", "start"], "left")
    heads = F.when(~F.col("on") | F.col("landed").isNotNull(), F.col("start"))
    marks = written(marks.withColumn("run", F.last(heads, ignorenulls=True).over(order)).drop("on", "landed"), "runs")
    hops = written(marks.groupBy("file", F.col("run").alias("at")).agg(F.max("next").alias("to")), "hops")
    seen, count = hops.where("at = 0").select("file", "at"), -1
    while (now := seen.count()) > count:
        count = now
        to = seen.join(hops, ["file", "at"]).select("file", F.col("to").alias("at"))
        seen = written(seen.union(to).distinct(), "seen")
        far = hops.select("file", F.col("at").alias("to"), F.col("to").alias("far"))
        hops = written(hops.join(far, ["file", "to"]).select("file", "at", F.col("far").alias("to")), "hops")
    return marks.join(seen.withColumnRenamed("at", "run"), ["file", "run"], "left_semi").drop("run")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read these back and report each page's record."""
    path = new_folder(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    records = read_archives(spark, path, lambda payload: F.struct(F.octet_length(payload).alias("bytes"), F.sha1(payload).alias("digest")))
    page = lambda column: F.regexp_extract(column, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    revisit = F.col("type") == "revisit"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("payload_length").cast("long")).otherwise(F.col("payload.bytes").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("digest", ":", -1)).otherwise(F.col("payload.digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )
