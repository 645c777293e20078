"""Tests for main text extraction on synthetic HTML pages outside the classifier's training set."""

import html
import re
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from patronlake.llm import queries
from patronlake.llm.decision_tree import DecisionTree
from patronlake.llm.extraction import label_blocks, main_text, train_block_classifier
from patronlake.llm.html_blocks import FEATURES, extract_block_features
from patronlake.llm.html_layouts import BOXED_STYLES, generate_layout_examples
from patronlake.operators.frames import create_literal_df
from tests.llm.corpora import prose, read_table

FIRST = prose(1, 60)
SECOND = prose(2, 45)
CHATTER = prose(3, 30)
ARTICLE = f"Harbour reopens\n\n{FIRST}\n\nIt did.\n\n{SECOND}"
BODY = f"<h1>Harbour reopens</h1><p>{FIRST}<p>It did.</p><p><a href=/x>{SECOND[:11]}</a>{SECOND[11:]}</p>"
LINKS = "".join(
    f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "World", "Sport")
)
MARKUP = "<p> </p> <li> <a> </a> <svg> </svg> <div> </div> <h1> <br> <td> <!-- <![ < & x".split()

PAGES = {
    "semantic": (
        f"<header><h1>Daily Site</h1><p>{CHATTER}</p></header><nav><ul>{LINKS}</ul></nav><main><article>{BODY}"
        f"<footer>{CHATTER}</footer></article><section id=comments><article><p>{CHATTER}</p></article></section>"
        f"</main><aside><p>{CHATTER}</p></aside><form><p>{CHATTER}</p></form><footer>{CHATTER}</footer>"
    ),
    "named": (
        f"<body class=has-sidebar><div id=cookieBanner>{CHATTER}</div><div class=top-menu><ul>{LINKS}</ul></div>"
        f"<div class='entry-content has-comments'>{BODY}<div class=sponsored>{CHATTER}</div></div>"
        f"<div class=reader_comments><p>{CHATTER}</p><p>{CHATTER}</p></div></body>"
    ),
    "bare": (
        f"<div><ul>{LINKS}</ul></div><div>{CHATTER}</div><div>{BODY}</div>"
        f"<div><h3>Two replies</h3><div><b>Ana</b><p>{CHATTER}</p></div><div><b>Bo</b><p>{CHATTER}</p></div></div>"
        "<div>All rights reserved by the owner</div>"
    ),
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>All rights reserved by the owner</table>",
    "wrapped in a form": (
        f"<form><div class=sidebar-left><nav><ul>{LINKS}</ul></nav><article>{BODY}</article></div></form>"
    ),
    "header in the article": f"<article><header>{BODY.replace('</h1>', '</h1></header>')}</article>",
    "comments as articles": (
        f"<article>{BODY}<section><article><p>{CHATTER}</p></article></section></article><article>{CHATTER}</article>"
    ),
    "advert in a span": f"<article>{BODY}<span class=ad><b>Buy</b> {CHATTER}</span></article>",
    "only the title named": f"<nav>{LINKS}</nav><main>{BODY.replace('<h1>', '<h1 class=entry-title>')}</main>",
    "only a teaser named": f"<nav>{LINKS}</nav><main>{BODY}</main><div class=recent-post>{CHATTER[:60]}</div>",
    "linked title": (
        f"<nav>{LINKS}</nav><article>{BODY.replace('<h1>', '<h1><a href=/>').replace('</h1>', '</a></h1>')}</article>"
    ),
}


@pytest.fixture(scope="module")
def classifier(spark):
    return train_block_classifier(generate_layout_examples(spark))


@pytest.fixture(scope="module")
def extract(session, classifier):
    def extract_texts(*pages: str | None) -> list[str]:
        pages_df = create_literal_df(
            session, enumerate(pages), "place int, html string"
        ).coalesce(2)
        return [
            text
            for _, text in sorted(
                pages_df.select("place", main_text(col("html"), classifier)).collect()
            )
        ]

    return extract_texts


def test_block_text_is_decoded_and_normalized():
    page = (
        "<title>t</title><style>p{}</style><script>a = '</p><p>b'</script><!-- <p>c --><p> one\n\t&amp;amp; "
        "t<b>w</b>o&nbsp;&#233;<br>three<br> <br>four<span hidden>x</span> <svg><g>y</g></svg>five<li>1 < 2<![if x]>"
    )
    assert extract_block_features(page)[0] == [
        "one &amp; two é three",
        "four five",
        "1 < 2",
    ]


def test_block_features_include_adjacent_blocks():
    _, features = extract_block_features(
        "<p>aa bb cc</p><p><a href=/>dd</a> ee</p><p><a href=/>ff</a></p>"
    )
    assert [row[:6] for row in features] == [
        (3, 0, 0, 0, 2, 0.5),
        (2, 0.5, 3, 0, 1, 1),
        (1, 1, 2, 0.5, 0, 0),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP)))
def test_parses_arbitrary_markup(fragments):
    texts, features = extract_block_features(" ".join(fragments))
    assert (
        all(texts)
        and np.isfinite(
            np.array(features, float).reshape(len(texts), len(FEATURES))
        ).all()
    )


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(1).integers(0, 10, (500, 3)).astype(float)
    labels = (features[:, 0] > 4) & (features[:, 2] <= 6)
    tree = DecisionTree.fit(features, labels, depth=4, smallest_leaf=1)
    assert (tree.predict(features) == labels).all()
    assert (
        tree.describe("abc")
        == "if a <= 4.5\n  False\nelse\n  if c <= 6.5\n    True\n  else\n    False\n"
    )


def test_extracts_article_from_every_layout(extract):
    assert dict(zip(PAGES, extract(*PAGES.values()))) == dict.fromkeys(PAGES, ARTICLE)


@pytest.mark.parametrize("tag", ["section", "div"])
@pytest.mark.parametrize("opening", ["h2", "p"])
def test_preserves_all_article_sections(extract, tag, opening):
    sections = [
        (prose(size, 4), prose(size + 1, size), prose(size + 2, size))
        for size in (10, 90, 20, 15, 40)
    ]
    body = "".join(
        f"<{tag}><{opening}>{a}</{opening}><p>{b}</p><p>{c}</p></{tag}>"
        for a, b, c in sections
    )
    boilerplate = f"<section class=comments><h2>Replies</h2><p>{CHATTER}</p></section><footer>{CHATTER}</footer>"
    wrappers = ("article", "main", "div")
    pages = [
        f"<nav>{LINKS}</nav><{wrapper}><h1>Harbour reopens</h1>{body}</{wrapper}>{boilerplate}"
        for wrapper in wrappers
    ]
    assert extract(*pages) == [
        "\n\n".join(["Harbour reopens", *chain(*sections)])
    ] * len(wrappers)


@pytest.mark.parametrize("styles, accuracy", [(BOXED_STYLES, 0.98), (["flat"], 0.88)])
def test_classifier_accuracy_on_held_out_blocks(spark, classifier, styles, accuracy):
    features, labels = map(
        np.array,
        zip(*label_blocks(generate_layout_examples(spark, 300, 1, styles)).collect()),
    )
    assert (classifier.predict(features) == labels).mean() > accuracy


def test_handles_edge_case_pages(spark, extract):
    paragraphs = [prose(i, 50) for i in range(4000)]
    long_page = "<article><p>" + "<p>".join(paragraphs)
    nested_page = "<article>" + "<div>" * 20_000 + FIRST
    texts = extract(
        None, "", "<", f"<nav>{LINKS}</nav>", long_page, long_page, nested_page
    )
    assert texts[3:] == ["", *["\n\n".join(paragraphs)] * 2, FIRST]
    assert extract(None, "", " \n", FIRST) == ["", "", "", FIRST] and extract() == []
    assert train_block_classifier(generate_layout_examples(spark, 0)) == DecisionTree(
        True
    )


def test_query_extracts_article_from_each_sample_page(spark, medium_dir):
    def extract_article(page: str) -> str:
        parts = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages = read_table(medium_dir, "pages")
    expected = {
        row["page_id"]: (row["url"], text := extract_article(row["html"]), len(text))
        for row in pages
    }
    assert {
        row.page_id: row[1:]
        for row in queries.html_extraction(spark, medium_dir).collect()
    } == expected
