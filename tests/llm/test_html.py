import html
import re

import numpy as np
import pytest

from corate.llm import extract_main_text, fit_block_labeller
from corate.llm.html_blocks import extract_text_blocks
from corate.llm.html_layouts import SyntheticPage
from corate.llm.html_text import extract_block_features
from corate.llm.lstm import BiLstm
from corate.llm.queries import page_texts
from tests.llm.corpus import prose, load_sample_rows, add_conflicting_columns
from tests.support import assert_same_rows, to_tuples

PAGE_SCHEMA = "page_id long, html string"

# Synthetic pages, written by hand so that they differ from the training layouts.
TITLE, *BODY = prose(6, 1), prose(70, 2) + ".", prose(4, 3) + ".", prose(120, 4) + "."
ARTICLE_HTML = f"<h1>{TITLE}</h1>" + "".join(f"<p>{text}</p>" for text in BODY)
MENU_HTML = "".join(f'<li><a href="/{n}">{prose(1, n)}</a>' for n in range(5))
BOILERPLATE_TEXT = prose(45, 5) + "."
PAGE_LAYOUTS = {
    "elements": f"""<header><h1><a>Site</a></h1><nav><ul>{MENU_HTML}</ul></nav></header>
        <div id="cookie-notice"><p>{BOILERPLATE_TEXT}</p><button>OK</button></div>
        <main><article>{ARTICLE_HTML}</article><section id="comments"><h2>3 comments</h2>
        <article><p>{BOILERPLATE_TEXT}</p></article><article><p>{BOILERPLATE_TEXT}</p></article></section></main>
        <aside><p>{BOILERPLATE_TEXT}</p></aside><footer><p>{BOILERPLATE_TEXT}</p></footer>""",
    "class names": f"""<div class="topBar"><ul>{MENU_HTML}</ul></div><div class="page with-sidebar">
        <div class="post"><h1>{TITLE}</h1><div class="post__body"><p>{BODY[0]}
        <div class="ad-slot">{BOILERPLATE_TEXT}</div><p>{BODY[1]}<p>{BODY[2]}</div></div>
        <div class="comment-list"><div class="comment"><p>{BOILERPLATE_TEXT}</p></div></div>
        <form><p>{BOILERPLATE_TEXT}</p><input></form></div><div id="footer">{BOILERPLATE_TEXT}</div>""",
    "no hints": f"""<div class="x1"><ul>{MENU_HTML}</ul></div><div class="x2"><div class="x3">{ARTICLE_HTML}
        </div><div class="x4"><div><b>{prose(2, 8)}</b><p>{BOILERPLATE_TEXT}</p></div>
        <div><b>{prose(2, 9)}</b><p>{BOILERPLATE_TEXT}</p></div></div></div>
        <div class="x5">&copy; {prose(9, 6)}</div>""",
    "table": f"""<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<tr><td>&copy; {prose(9, 6)}</table>""",
    "article only": ARTICLE_HTML,
}

# Article sections whose IDs or links resemble boilerplate, with their expected block texts.
HEADING = "Further thoughts"
ASIDE = prose(50, 7) + "."
MISLEADING_MARKUP_CASES = {
    **{
        name: (
            f'<section id="{name}"><h2>{HEADING}</h2><p>{ASIDE}</p></section>',
            [HEADING, ASIDE],
        )
        for name in (
            "methods",
            "discussion",
            "related-work",
            "binary-search",
            "cookie-dough",
        )
    },
    "social-history": (
        f'<h2 id="social-history">{HEADING}</h2><p>{ASIDE}</p>',
        [HEADING, ASIDE],
    ),
    "long link": (f'<p>See <a href="/paper">{ASIDE[:-1]}</a>.</p>', [f"See {ASIDE}"]),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_block_labeller(spark.createDataFrame([], PAGE_SCHEMA))


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in load_sample_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, medium_dir), expected)


@pytest.mark.parametrize("site", PAGE_LAYOUTS)
def test_generalizes_to_unseen_layouts(spark, model, site):
    result_df = extract_main_text(
        spark.createDataFrame([(1, PAGE_LAYOUTS[site])], PAGE_SCHEMA), model
    )
    assert result_df.first().text.split("\n\n") == [TITLE, *BODY]


@pytest.mark.parametrize("part", MISLEADING_MARKUP_CASES)
def test_keeps_boilerplate_like_content_and_drops_comments_and_sidebars(
    spark, model, part
):
    markup, texts = MISLEADING_MARKUP_CASES[part]
    page = (
        PAGE_LAYOUTS["elements"]
        .replace("<aside>", '<div id="sidebar">')
        .replace("</aside>", "</div>")
    )
    pages = [(1, page.replace(f"<p>{BODY[1]}", f"{markup}<p>{BODY[1]}"))]
    pages += [
        (2, PAGE_LAYOUTS["elements"].replace("</article>", f"{markup}</article>", 1))
    ]
    results = extract_main_text(
        spark.createDataFrame(pages, PAGE_SCHEMA), model
    ).collect()
    assert [row.text.split("\n\n") for row in results] == [
        [TITLE, BODY[0], *texts, *BODY[1:]],
        [TITLE, *BODY, *texts],
    ]


def test_labeller_trains_on_single_large_page(spark):
    paragraphs = [prose(60, n) + "." for n in range(1000)]
    body = "".join(
        f"<p>{text}</p><aside><p>{BOILERPLATE_TEXT}</p></aside>" for text in paragraphs
    )
    pages_df = spark.createDataFrame(
        [(1, f"<article><h1>{TITLE}</h1>{body}</article>")], PAGE_SCHEMA
    )
    assert len(body) > 2**19
    labeller = fit_block_labeller(pages_df, n_layouts=0, max_blocks=20)
    assert (
        extract_main_text(pages_df, labeller)
        .first()
        .text.endswith("\n\n".join(paragraphs))
    )


def test_accuracy_on_held_out_layouts(model):
    layouts = [SyntheticPage(prose(500, 1).split(), seed=-n) for n in range(1, 200)]
    pages = [extract_text_blocks(layout.html) for layout in layouts]
    labels = [
        block.text in layout.article
        for layout, page in zip(layouts, pages)
        for block in page
    ]
    logits = model.logits(
        extract_block_features(pages), np.array([len(page) for page in pages])
    )
    assert np.mean((logits > 0) == labels) > 0.98


def test_handles_edge_case_pages(spark, model):
    paragraphs = [prose(30, n) + "." for n in range(4000)]
    long_page = f"<article>{''.join(f'<p>{text}' for text in paragraphs)}</article>"
    article_text = "\n\n".join([TITLE, *BODY])
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        (long_page, "\n\n".join(paragraphs)),
    ]
    cases += [
        ("<div>" * 20_000 + ARTICLE_HTML, article_text),
        (ARTICLE_HTML, article_text),
        (ARTICLE_HTML, article_text),
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame([(None, page) for page, _ in cases], PAGE_SCHEMA), "text"
    )
    assert to_tuples(extract_main_text(pages_df, model).select("html", "text")) == cases
    assert to_tuples(
        extract_main_text(pages_df.filter("html IS NULL"), model).select("text")
    ) == [("",)]
    assert extract_main_text(pages_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a &amp;lt; b&#233; &#x41;\n\t c<br>d<b>e</b>", ["a &lt; bé A c de"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->x",
            ["x"],
        ),
        ("<div hidden>a<p>b</div><i style='display: none'>c</i><p title='>'>d", ["d"]),
        ("<div>a<p><b>b<p>c</b>d</span></div>e</p>f", ["a", "b", "cd", "e", "f"]),
        ("\ufeff1 < 2 <![odd]> <svg/>3", ["1 < 2 3"]),
    ],
)
def test_extracts_leaf_text_blocks(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(
        *(5 * param.astype(np.float64) for param in BiLstm.random(3, 2, 0).parameters)
    )
    features = rng.normal(size=(8, 3))
    lengths = np.array([2, 0, 5, 1])
    labels = np.array([1, 0, 0, np.nan, 1, 1, 0, 1])

    def compute_loss():
        return np.nanmean(
            np.log1p(np.exp((1 - 2 * labels) * network.logits(features, lengths)))
        )

    for weights, gradient in zip(
        network.parameters, network.gradients(features, lengths, labels)
    ):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_logits_use_bidirectional_context_from_same_page_only():
    network = BiLstm.random(2, 4, 0)
    lengths = np.array([3, 2])
    features = np.zeros((5, 2), np.float32)
    baseline_logits = network.logits(features, lengths)
    features[1] = 1
    assert (network.logits(features, lengths) != baseline_logits).tolist() == [
        True
    ] * 3 + [False] * 2
