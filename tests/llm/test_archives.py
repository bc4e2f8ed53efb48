import hashlib
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from panelprep.llm.archives import MAGIC, read_archives, write_archives

FAKE = f"\r\n\r\n{MAGIC}WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up: a whole record inside a page
BIG = "é" * 700


def pages():
    texts = ["<p>a</p>", None, "", BIG, BIG, "x" + FAKE, FAKE + "y" * 3000 + FAKE, MAGIC, MAGIC * 3 + "z", "short", "short", "\r\n\r\n", "w" * 200000, BIG]
    return [(i, f"http://example.org/é {i}\n" if i % 5 else None, t) for i, t in enumerate(texts * 6)]


def expected(rows):
    best = {}
    for i, _, t in rows:
        if len((t or "").encode()) >= 1000:
            best[t] = max(i, best.get(t, i))
    return {i: ("revisit", best[t]) if best.get(t, i) != i else ("response", None) for i, _, t in rows}


def test_every_page_comes_back(spark, scratch):
    rows = pages()
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    write_archives(df, f"{scratch}/warc")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("997", "20011", old):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = {int(r.record_id[10:-1]): r for r in read_archives(spark, f"{scratch}/warc").collect()}
            assert len(got) == len(rows)
            for i, _, text in rows:
                kind, first = expected(rows)[i]
                payload = (text or "").encode()
                assert got[i].type == kind
                assert got[i].refers_to == (None if first is None else f"<urn:page:{first}>")
                assert got[i].digest == "sha1:" + hashlib.sha1(payload).hexdigest()
                assert bytes(got[i].payload) == (b"" if first is not None else payload)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_records_have_the_mandatory_headers(spark, scratch):
    df = spark.createDataFrame([(1, "u", BIG), (2, "u", BIG)], "page_id long, url string, html string").coalesce(1)
    write_archives(df, f"{scratch}/warc")
    heads = [r.value.split("\r\n\r\n")[0] for r in spark.read.option("lineSep", MAGIC).text(f"{scratch}/warc").collect() if r.value]
    now = datetime.now(timezone.utc)
    assert len(heads) == 2
    for head in heads:
        fields = dict(line.split(": ", 1) for line in head.splitlines())
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(fields)
        assert abs((datetime.fromisoformat(fields["WARC-Date"]) - now).total_seconds()) < 600
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")


def test_cut_file_and_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([(1, "u", "abc"), (2, "u", "defghi")], "page_id long, url string, html string").coalesce(1), f"{scratch}/whole")
    part = next(f for f in os.listdir(f"{scratch}/whole") if f.startswith("part-"))
    os.mkdir(f"{scratch}/cut")
    with open(f"{scratch}/whole/{part}", "rb") as f, open(f"{scratch}/cut/a.warc", "wb") as to:
        to.write(f.read()[:-8])
    assert [bytes(r.payload) for r in read_archives(spark, f"{scratch}/cut").select(F.col("payload")).collect()] == [b"abc"]
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0
