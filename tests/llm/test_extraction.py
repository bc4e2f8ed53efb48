import pytest

from panelprep.llm.extraction import extract_text, main_text

# Made-up pages: the same story in differently built surroundings.
STORY = [
    "The ferry left the harbour at noon, with forty people on board.",
    "Nobody expected the storm; it came from the west, and it came quickly.",
    "By evening, all of them were safe & dry in the old mill.",
]
PARAGRAPHS = "".join(f"<p>{s.replace('&', '&amp;')}</p>" for s in STORY)
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport, and more.</a></li></ul>'
LONG = "I was there, and it was worse than that! Really, nobody slept; we sat in the mill, and we sang until morning came."


@pytest.mark.parametrize(
    "page",
    [
        f"<html><body><nav>{MENU}</nav><article>{PARAGRAPHS}</article><footer>&copy; 2020 The Paper.</footer></body></html>",
        f"<body><div class='top'>{MENU}</div><div class='c1'>{PARAGRAPHS}</div><div class='x2'>Subscribe now.</div></body>",
        f"<body><header><h1>The Paper</h1></header><main>{PARAGRAPHS}<aside>{LONG}</aside></main></body>",
        f"<body><div id='content'>{PARAGRAPHS}</div><div id='comments'><p>{LONG}</p><p>{LONG}</p></div></body>",
        f"<body class='has-sidebar'><div class='story'>{PARAGRAPHS}</div><div class='sidebar right'><p>{LONG}</p></div></body>",
        f"<article>{PARAGRAPHS}<form>Your name, please: <input><button>Send it!</button></form><article class='comment'>{LONG}</article></article>",
        f"<div class='cookieNotice'><p>{LONG}</p></div><div role='dialog' class='login'>{LONG}</div><div>{PARAGRAPHS}</div>",
        f"<script>if (a < b) document.write('<p>{LONG}</p>')</script><style>p {{ margin: 0 }}</style><!-- <p>{LONG}</p> --><div>{PARAGRAPHS}",
        f"<table><tr><td>{MENU}<td>{PARAGRAPHS}</table>",
    ],
)
def test_only_the_story_is_found(page):
    assert main_text(page) == " ".join(STORY)


def test_blocks_white_space_and_open_elements():
    page = "<article><h1>A  <i>new</i>\n day</h1><p>One<b>two</b><br>three<p> &eacute;&#33;&nbsp;x <ul><li>a, b<li>c, d</ul>tail, end.</article>"
    assert main_text(page) == "A new day Onetwo three é! x a, b c, d tail, end."


@pytest.mark.parametrize("page", [None, "", " ", "<p></p>", "<nav>Home, sweet home.</nav>", "</div></p>", "<!-- Hello, world."])
def test_pages_without_text(page):
    assert main_text(page) == ""


def test_plain_text_short_and_deep_pages():
    assert main_text("just words") == "just words"
    assert main_text("<html><body><div class='ad'>Buy this, now, today!</div><article><p>Ok.</p></article>") == "Ok."
    assert main_text("<div>" * 3000 + "deep, text." + "</div>" * 3000) == "deep, text."


def test_rows_are_kept(spark):
    rows = [(1, f"<article>{PARAGRAPHS}</article>", "old"), (1, f"<article>{PARAGRAPHS}</article>", "old"), (None, None, None)]
    got = extract_text(spark.createDataFrame(rows, "id long, page string, text string"), "page").collect()
    assert sorted((r.id or 0, r.text) for r in got) == [(0, ""), (1, " ".join(STORY)), (1, " ".join(STORY))]
