"""Conversations as training text that can be parsed back exactly."""

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What opens and closes a turn of each role; other roles are named between [TURN] and [SAYS].
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OPENERS = {a: (role, b) for role, (a, b) in MARKS.items()}
MARK = re.compile(r"(\[/?(?:SYS|INST|TURN)\]|\[SAYS\]|</?s>)")
#: A mark, or one that backslashes behind its bracket have made plain text.
LIKE_MARK = re.compile(r"(?:\[|<(?=\\*/?s>))(?=\\*(?:/?(?:SYS|INST|TURN)\]|SAYS\]|/?s>))")
ESCAPED = re.compile(r"(\[|<(?=\\+/?s>))\\(?=\\*(?:/?(?:SYS|INST|TURN)\]|SAYS\]|/?s>))")


def escape(text: str) -> str:
    return LIKE_MARK.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> str:
    if role in MARKS:
        return MARKS[role][0] + text + MARKS[role][1]
    return f"[TURN]{role}[SAYS]{text}[/TURN]"


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of each turn, the span being that of the text as written.

    Raises ValueError where the marks do not follow the grammar.
    """
    parts, turns, k, at = MARK.split(formatted), [], 0, 0

    def take(*marks: str) -> str:
        """The next mark, after plain text if it has been read, or an error."""
        nonlocal k, at
        if k >= len(parts) or parts[k] not in marks:
            raise ValueError("unexpected " + repr(parts[k] if k < len(parts) else "end"))
        k, at = k + 1, at + len(parts[k])
        return parts[k - 1]

    def plain() -> str:
        nonlocal k, at
        k, at = k + 1, at + len(parts[k])
        return parts[k - 1]

    while k < len(parts):
        if plain():
            raise ValueError("text between turns")
        if k == len(parts):
            break
        opener = take("[TURN]", *OPENERS)
        role, closer = OPENERS.get(opener, ("", "[/TURN]"))
        if opener == "[TURN]":
            role = unescape(plain())
            take("[SAYS]")
        start = at
        text = plain()
        turns.append((role, unescape(text), start, at))
        take(closer)
    return turns


def survives(role: str, text: str, written: str) -> bool:
    try:
        return [t[:2] for t in parse(written)] == [(role, text)]
    except ValueError:
        return False


def format_turns(turns: list[tuple[str, str]]) -> str:
    """The turns as text.  What does not come back from the parser as it was gets escaped."""
    out = []
    for role, text in turns:
        written = render(role, text)
        if not survives(role, text, written):
            written = render(role if role in MARKS else escape(role), escape(text))
            if not survives(role, text, written):
                raise ValueError(f"turn cannot be written: {role!r}")
        out.append(written)
    return "".join(out)


def format_conversations(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``key``, ``formatted`` and ``loss``.

    ``loss`` lists the character spans of the texts of the role ``learn``,
    without marks, end exclusive.  Rows are ordered by turn, null first, then
    by role and text; null roles and texts are read as empty and repeated rows
    stay.  A conversation is one value, so it must fit a task's memory.
    """

    @F.pandas_udf("formatted string, loss array<struct<start: long, end: long>>")
    def formatted(turns: pd.Series) -> pd.DataFrame:
        texts = [format_turns([(t["role"], t["text"]) for t in own]) for own in turns]
        loss = [[{"start": a, "end": b} for r, _, a, b in parse(x) if r == learn] for x in texts]
        return pd.DataFrame({"formatted": texts, "loss": loss})

    said = F.struct(F.col(turn).alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    turns = df.groupBy(F.col(key)).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return turns.select(key, formatted("turns").alias("out")).select(key, "out.*")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def digests(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
    rows = []
    for text, spans in zip(formatted, loss):
        turns = parse(text)
        learnt = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
        rows.append((len(turns), sha256("".join(f"{r}\n{t}\n" for r, t, _, _ in turns)), len(learnt), sha256(learnt), len(text)))
    return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def read_back(formatted: Column | str = "formatted", loss: Column | str = "loss") -> Column:
    """Counts and digests of the turns and of the learnt text, parsed from formatted conversations."""
    return F.pandas_udf(digests, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")(formatted, loss)
