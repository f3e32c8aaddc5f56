"""The pages here are made up for the tests."""

import random

import numpy as np
import pytest

from stormcell.llm.decision_tree import DecisionTree
from stormcell.llm.html_blocks import ParsedPage
from stormcell.llm.html_extraction import extract_main_text, fit_block_classifier
from stormcell.llm.labelled_pages import generate_labelled_pages
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import assert_rows

FIRST = random_text(1, 45)
SECOND = random_text(2, 30)
NOISE = random_text(3, 35)
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>All the news</a></ul>"
STORY = f"<h1>A title</h1><p>{FIRST}<p>Short.</p><h2>More</h2><p>{SECOND} <a href=/x>a link</a></p>"
STORY_WITH_ADVERT = STORY.replace("<h2>", f"<div class=ad>{NOISE}</div><h2>")
STORY_TEXT = f"A title\n{FIRST}\nShort.\nMore\n{SECOND} a link"
LAYOUTS = [
    f"<header><h1>Site</h1><p>A motto</p></header><nav>{MENU}</nav><article>{STORY}</article><footer>{NOISE}</footer>",
    f"<div id=cookieNotice>{NOISE}</div><div class=post>{STORY}</div><div class=comments><p>{NOISE * 4}</div>",
    f"<div>{MENU}</div><div>{STORY}</div><div><div><p>{NOISE}</p></div></div><div>&copy; 2015 {MENU}</div>",
    f"<form><div class=has-sidebar><main>{STORY}</main><aside><article><p>{NOISE}</article></aside></div></form>",
    f"<article class='tag-ads'>{STORY_WITH_ADVERT}<form>{NOISE}</form></article>",
    f"<header><h1>Site</h1></header><div class=left-sidebar><aside>{MENU}</aside><article>{STORY}</article></div>",
    f"<article>{STORY}</article><ol class=comment-list><li><article>{NOISE * 9}</article></ol>",
    f"<table><tr><td>{MENU}<td>{STORY}<td>Buy now</table>",
    f"<body><nav>{MENU}</nav>{STORY}<footer><p>{NOISE}</p></footer>",
    f"<main><article>{STORY}</article><section><h2>3 replies</h2><p>{NOISE}</p></section></main>",
    f"<article><header>{STORY.replace('</h1>', '</h1><p>By someone</p></header><div>')}</div></article>",
]


@pytest.fixture(scope="module")
def classifier():
    return fit_block_classifier(generate_labelled_pages())


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;lt; &#233;&eacute;\n\t b&nbsp;c</p>", ["a &lt; éé b c"]),
        (
            "<P>un<B>bro</B>ken<BR>line<br> <br>next<p>open",
            ["unbroken line", "next", "open"],
        ),
        (
            "<title>t</title><script>if (a<b) x='</p>'</script><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            "<a title='a > b'>1 < 2</a><svg/> and<select><option>no</select>",
            ["1 < 2 and"],
        ),
        (
            "<div hidden><p>no</p></div><p style='display: none'>no</p><p title='not hidden'>yes</b></i>",
            ["yes"],
        ),
        (f"&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}"]),
        ("text<script>never closed <p>", ["text"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<a b='" * 20_000, ["deep"]),
    ],
    ids=range(8),
)
def test_parses_html_into_text_blocks(html, blocks):
    page = ParsedPage(html)
    assert page.texts == blocks and len(page.features()) == len(blocks)


def test_fuzzed_markup_produces_finite_features():
    tags = "p div a b h1 article main nav li td svg script br header span".split()
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} hidden>", "<{} class=ad/>", "word ")
    ]
    rng = random.Random(0)
    for _ in range(3000):
        page = ParsedPage(
            "".join(rng.choices([*fragments, "<", "<!--", "-->", "'", "&"], k=40))
        )
        assert (
            len(page.features()) == len(page.texts)
            and np.isfinite(page.features()).all()
        )


def test_block_features_include_adjacent_blocks():
    assert ParsedPage("<p>a <a>b</a><p>c d e<p><a>f</a>").features()[1][:6] == (
        3,
        0,
        2,
        0.5,
        1,
        1,
    )


def test_decision_tree_fits_rectangular_region():
    features = np.array([(x, y) for x in range(10) for y in range(10)], float)
    labels = (features[:, 0] > 2) & (features[:, 0] < 7) & (features[:, 1] > 4)
    assert (
        DecisionTree.fit(features, labels, max_depth=4, min_leaf_rows=1).predict(
            features
        )
        == labels
    ).all()


def test_classifier_accuracy_on_held_out_blocks(classifier):
    is_correct = []
    for html, main_text in generate_labelled_pages(200, seed=1):
        page = ParsedPage(html)
        is_content = [text in main_text.split("\n") for text in page.texts]
        is_correct += list(classifier.predict(np.array(page.features())) == is_content)
    assert np.mean(is_correct) > 0.97


@pytest.mark.parametrize("html", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_main_text_from_hand_written_layouts(classifier, html):
    page = ParsedPage(html)
    assert (
        "\n".join(np.array(page.texts)[classifier.predict(np.array(page.features()))])
        == STORY_TEXT
    )


@pytest.mark.parametrize("n_copies", [0, 2])
def test_extract_main_text_handles_edge_cases(spark, classifier, n_copies):
    long_text = "\n".join(f"😀 {random_text(n, 50)}" for n in range(3000))
    cases = [
        (1, LAYOUTS[0], STORY_TEXT),
        (None, None, ""),
        (2, "", ""),
        (2, f"<nav>{MENU}</nav>", ""),
    ]
    cases = (
        cases + [(3, "<article><p>" + long_text.replace("\n", "<p>"), long_text)]
    ) * n_copies
    rows = [(*case[:2], "old") for case in cases]
    pages_df = with_clashing_columns(
        spark, rows, "page_id bigint, html string, Text string"
    )
    extracted_df = extract_main_text(pages_df, classifier).select(
        "page_id", "text", "n_chars", "row"
    )
    assert_rows(
        extracted_df,
        [(page_id, text, len(text), "extra") for page_id, _, text in cases],
    )
