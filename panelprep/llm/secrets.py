"""Secrets in texts, and weak candidates that stand together with their other parts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.llm.tables import bound, read_table, written

#: A value said to be a secret; the value must have 6 characters.
ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: An access key id of 20 characters at least, and a hexadecimal key of 24 at least.
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"

#: What is a secret only beside its other parts: who signs in, with what, and where.
USER = r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}"""
KEY = r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}"
HOST = r"(?:https?|ftp|ssh|jdbc:[a-z]+|postgres|mysql|mongodb|redis)://[^\s\"'<>]{4,}"

#: Kinds in their order, with pattern and role.  The first three are secrets by themselves.
KINDS = {"assign": (ASSIGN, "secret"), "access": (ACCESS, "id"), "hex": (HEX, "secret"), "user": (USER, "id"), "key": (KEY, "secret"), "host": (HOST, "endpoint")}
BASE = ("assign", "access", "hex")
#: Characters between two parts of one credential at most.
SCOPE = 200


SPANS = "array<struct<k:int,role:string,start:int,end:int>>"


def in_blocks(items: Column) -> Column:
    """An array cut into about as many blocks as each holds items.

    Adding to an array or string copies it, which takes quadratic time for
    texts with very many matches.  So blocks are built on their own first.
    """

    def cut(x: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(x))), F.lit(1)).cast("int")
        last = F.greatest(F.ceil(F.size(x) / size) - 1, F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(x, i * size + 1, size))

    return bound(items, cut)


def spans_of(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of a kind: kind number, role, start and end in characters.

    The texts between the matches and the matches themselves, one after
    another, give the offsets.
    """
    pattern, role = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(gaps, found, lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("size"), m.alias("match")))
    none = F.array().cast(SPANS)

    def add(acc: Column, s: Column) -> Column:
        begin = acc["at"] + s["gap"]
        end = begin + s["size"]
        span = F.struct(F.lit(list(KINDS).index(kind)).alias("k"), F.lit(role).alias("role"), begin.alias("start"), end.alias("end"))
        keep = s["match"].isNotNull()
        if kind == "assign":
            keep &= F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= 6
        return F.struct(F.coalesce(end, acc["at"]).alias("at"), F.when(keep, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    def add_block(acc: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(acc["at"].alias("at"), none.alias("spans")), add)
        return bound(own, lambda o: F.struct(o["at"].alias("at"), F.array_append(acc["blocks"], o["spans"]).alias("blocks")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    spans = F.aggregate(in_blocks(steps), start, add_block, lambda acc: F.flatten(acc["blocks"]))
    # Most texts have none, and one look is cheaper than taking them apart.
    return F.when(F.rlike(text, F.lit(pattern)), spans).otherwise(none)


def find_secrets(df: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """``df`` with ``secrets``: spans with ``kind``, ``start`` and ``end``, in characters, end exclusive.

    Assigned values, access key ids and long hexadecimal keys always count.
    User names, mixed keys and addresses are weak: each is reported only if
    parts of both, or for an address all, other roles needed for a credential
    lie within ``scope`` characters: a user name beside a secret, a key beside
    a user name or access id, an address beside both.  Spans are ordered by
    start, then in the order of ``KINDS``.  Null and empty texts have none; an
    existing column ``secrets`` is replaced; repeated rows each get their own.

    The columns of ``df`` pass through the shared folder, so give it few: the
    text itself is read once and left out of the result.
    """
    df = df.drop("secrets")
    others = [c for c in df.columns if c != text]
    own = [F.col("`" + c.replace("`", "``") + "`").alias(f"c{i}") for i, c in enumerate(others)]
    parts = F.flatten(F.array(*[spans_of(F.coalesce(F.col(text), F.lit("")), kind) for kind in KINDS]))
    rows = written(df.select(F.struct(F.lit(0).alias("none"), *own).alias("row"), F.monotonically_increasing_id().alias("_id"), parts.alias("parts")), "secrets")
    weak = linked(rows.where(F.size("parts") > 1).select("_id", F.explode("parts").alias("p")).select("_id", "p.*"), scope)
    weak = weak.groupBy("_id").agg(F.collect_list(F.struct("k", "role", "start", "end")).alias("weak"))
    strong = F.filter("parts", lambda p: p["k"] < len(BASE))
    key = F.sort_array(F.transform(F.concat(strong, F.coalesce("weak", F.array().cast(SPANS))), lambda p: F.struct(p["start"], p["k"], p["end"])))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(key, lambda p: F.struct(names[p["k"]].alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    return rows.join(weak, "_id", "left").select(*[F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(others)], spans.alias("secrets"))


def linked(parts: DataFrame, scope: int) -> DataFrame:
    """The weak parts that have their other parts within ``scope`` characters.

    An interval join: every part is filed under all stretches of ``scope``
    characters that it covers, however long it is, and meets those in the same
    stretches and the ones next to them.  What a weak part finds in its
    stretches is put together, so its other parts may lie on different sides.
    """
    covered = F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))
    own = parts.select("*", F.explode(covered).alias("cell"))
    near = own.groupBy("_id", "cell", "role").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    near = near.select("_id", F.explode(F.array(*[F.col("cell") + i for i in (-1, 0, 1)])).alias("cell"), "role", "spans")
    near = near.groupBy("_id", "cell").agg(F.collect_list(F.struct("role", "spans")).alias("near"))

    def has(role: str) -> Column:
        inside = lambda s: (s["start"] <= F.col("end") + scope) & (s["end"] + scope >= F.col("start"))
        return F.exists("near", lambda n: (n["role"] == role) & F.exists(n["spans"], inside))

    met = own.where(F.col("k") >= len(BASE)).join(near, ["_id", "cell"]).select("_id", "k", "role", "start", "end", has("id").alias("id"), has("secret").alias("secret"))
    met = met.groupBy("_id", "k", "role", "start", "end").agg(F.bool_or("id").alias("id"), F.bool_or("secret").alias("secret"))
    # A part has its own role beside it at any rate, so an id needs a secret and the other way round.
    return met.where("id and secret").select("_id", "k", "role", "start", "end")


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each stretch that ``secrets`` cover replaced by ``mark``; spans may overlap."""

    def add(acc: Column, s: Column) -> Column:
        # ``part`` is the text from ``base`` on that the block covers.
        before = F.concat(acc["out"], F.substring(acc["part"], acc["at"] - acc["base"] + 1, s["start"] - acc["at"]), F.lit(mark))
        out = F.when(s["start"] >= acc["at"], before).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), out.alias("out"), acc["base"].alias("base"), acc["part"].alias("part"))

    def add_block(acc: Column, block: Column) -> Column:
        end = F.coalesce(F.array_max(F.transform(block, lambda s: s["end"])), F.lit(0))
        part = F.substring(text, acc["at"] + 1, F.greatest(end - acc["at"], F.lit(0)))
        start = F.struct(acc["at"].alias("at"), F.lit("").alias("out"), acc["at"].alias("base"), part.alias("part"))
        return bound(F.aggregate(block, start, add), lambda o: F.struct(o["at"].alias("at"), F.array_append(acc["parts"], o["out"]).alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(in_blocks(secrets), start, add_block, lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))


def written_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *map(count, BASE), F.sha2(written_spans(base), 256).alias("base_sha256"), written_spans(F.col("secrets")).alias("spans"))
