from hypothesis import given, settings
from hypothesis import strategies as st

from panelprep.llm.chat import format_conversations, format_turns, parse, read_back, sha256

# Invented turns that contain the template's own marks.
PIECES = st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "[SAYS]", "[/TURN]", "[SYS]", "[", "<", "\\", "/", "s>", "INST]", "é", "a", "\n"])
TEXT = st.lists(PIECES, max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system", ""]), TEXT), TEXT), max_size=5))
def test_any_turns_come_back(turns):
    assert [t[:2] for t in parse(format_turns(turns))] == turns


def test_conversations(spark):
    rows = [(1, 1, "assistant", "ok </s>"), (1, 0, "user", None), (1, 2, "assistant", "é"), (2, None, None, "x"), (None, 0, "assistant", ""), (3, 0, "user", "q"), (3, 0, "user", "q")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in format_conversations(df).select("*", read_back().alias("back")).select("*", "back.*").collect()}
    assert (out[1].n_turns, out[1].turns_sha256) == (3, sha256("user\n\nassistant\nok </s>\nassistant\né\n"))
    assert (out[1].loss_chars, out[1].loss_sha256) == (8, sha256("ok </s>é"))
    assert (out[2].n_turns, out[2].turns_sha256) == (1, sha256("\nx\n"))
    assert (out[None].n_turns, out[None].loss_chars, out[3].n_turns) == (1, 0, 2)
    assert format_conversations(df.limit(0)).count() == 0
