"""Test text block and main-text extraction. All test pages are synthetic."""

import html
import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlens.llm.block_features import FEATURES, extract_block_features
from marketlens.llm.main_text import fit_block_model, label_by_markup, with_main_text
from marketlens.llm.page_blocks import extract_text_blocks
from marketlens.llm.tables import read_corpus_table
from tests.comparing import to_sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <h1> <td> <tr> <li> <nav> <article> <br> <!-- --> <script> </script>"
    ' < > " = & &#x110000; word <div/class=comments> <a/href>'
).split()


def create_pages_df(spark, html_pages):
    return documents(spark, html_pages, "page_id").withColumnRenamed("text", "html")


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f<br> <br>g", ["a bc d", "e f", "g"]),
        ("<P>&lt;p&gt; &amp;amp; &#233;&nbsp;&copy</P>", ["<p> &amp; é ©"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>no --><style>p{}</style>a',
            ["a"],
        ),
        (
            '<div title="a>b">1 < 2<div>in</div>out</div></span></div>',
            ["1 < 2", "in", "out"],
        ),
        (
            "<svg/>a<svg><text>no</text></svg><ul><li>b<li>c</ul><script>cut off",
            ["a", "b", "c"],
        ),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
        ("&#" + "9" * 5_000 + ";", ["�"]),
    ],
    ids=["inline", "references", "unshown", "nested", "unclosed", "deep", "overlong"],
)
def test_extracts_text_blocks(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


@pytest.mark.parametrize(
    "page, texts",
    [
        ('<p>a <span style="display: none">x<span>y</span><br><br>z</span> b', ["a b"]),
        (
            '<p>a <a class="inline-ad" href="/">Buy <b>now</b></a> b<p><i hidden>x</i>',
            ["a b"],
        ),
        ('<p>a <span class="sponsored">never closed<p>b', ["a", "b"]),
        ('<p>a <img class="ad"> b <span class="ad"/> c', ["a b c"]),
        ('<p><span class="lead no-ads">a</span> <a title="a hidden ad">b</a>', ["a b"]),
    ],
    ids=["hidden", "advert", "unclosed", "empty", "innocent"],
)
def test_removes_hidden_and_ad_inline_elements_without_splitting_paragraphs(
    page, texts
):
    assert [block.text for block in extract_text_blocks(page)] == texts


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30))
def test_malformed_html_yields_features_for_every_block(fragments):
    blocks = extract_text_blocks("".join(fragments))
    assert extract_block_features([blocks, []]).shape == (len(blocks), len(FEATURES))


def test_features_include_ancestor_tags_and_markup_hints():
    page = '<div class="has-sidebar"><article><p>a<ul id="userComments"><li><a href="/">b</a>'
    paragraph_features, comment_features = (
        {name for name, value in zip(FEATURES, row) if value}
        for row in extract_block_features([extract_text_blocks(page)])
    )
    assert {
        "tag_p",
        "under_article",
        "under_div",
        "marked_content",
    } <= paragraph_features
    assert {
        "tag_li",
        "under_ul",
        "marked_comments",
        "link_share_above_0.9",
    } <= comment_features
    assert "under_p" not in comment_features


def test_model_learns_layout_from_labelled_pages_without_semantic_markup(spark):
    rng = Random(0)

    def generate_labelled_page():
        lines = generate_text(rng, rng.randint(80, 300)).split("\n")
        menu = "".join(f'<li><a href="/">{generate_text(rng, 1)}</a>' for _ in range(4))
        replies = "".join(
            f"<div><h5>ann</h5><p>{generate_text(rng, 40)}</div>" for _ in range(3)
        )
        body = "".join(f"<p>{line}" for line in lines)
        return f"<ul>{menu}</ul><div><h1>T</h1>{body}</div>{replies}", "\n".join(
            ["T", *lines]
        )

    pages = [generate_labelled_page() for _ in range(80)]
    model = fit_block_model(
        spark.createDataFrame(pages[:50], "html string, text string")
    )
    extracted_df = with_main_text(
        create_pages_df(spark, [source for source, _ in pages[50:]]), model
    )
    assert to_sorted_rows(extracted_df, "html", "text") == sorted(pages[50:])


def test_model_trained_on_markup_labels_generalises_to_other_pages(spark, small_data):
    pages = read_corpus_table(spark, small_data, "pages")
    model = fit_block_model(label_by_markup(pages, max_pages=40))
    long_page = (
        "<nav>menu</nav><article>" + "<p>One more paragraph." * 30_000 + "</article>"
    )
    html_pages = [source for (source,) in to_sorted_rows(pages, "html")] + [long_page]
    for source, text in to_sorted_rows(
        with_main_text(create_pages_df(spark, html_pages), model), "html", "text"
    ):
        article = re.search(r"(?s)<article>(.*)</article>", source).group(1)
        lines = [
            " ".join(html.unescape(part).split())
            for part in re.split(r"<[^>]*>", article)
        ]
        assert text == "\n".join(filter(None, lines))


def test_handles_edge_case_rows_and_empty_training_set(spark):
    model = fit_block_model(
        label_by_markup(create_pages_df(spark, [None, "", "<p>no article"]))
    )
    pages = with_conflicting_columns(
        create_pages_df(spark, [None, "", "bare", (2, "bare")]), "text", "n_blocks"
    )
    actual = to_sorted_rows(with_main_text(pages, model), "page_id", "text", "n_blocks")
    assert actual == [(0, "", 0), (1, "", 0), (2, "bare", 1), (2, "bare", 1)]
    assert with_main_text(create_pages_df(spark, []), model).collect() == []
