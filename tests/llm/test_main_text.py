"""Test main text extraction on unseen pages, and Viterbi decoding against exhaustive search."""

import re
from html import unescape
from itertools import product
from random import Random

import pytest

from tallyweave.llm import queries
from tallyweave.llm.chain_crf import ChainCrf, fit_chain_crf
from tallyweave.llm.html_blocks import extract_page_blocks
from tallyweave.llm.main_text import (
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from tallyweave.llm.page_layouts import labelled_page, generate_labelled_pages
from tests.compare import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.tables import create_df

# These pages and their contents are synthetic.
A, B, C = (prose(Random(seed), 45).replace("\n", " ") for seed in range(3))
NAV_MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/us">About</a></ul>'
HANDWRITTEN_PAGES = [
    f"""<title>Big news - Daily</title><body class="single has-sidebar"><header><h1><a href="/">
    Daily</a></h1><nav>{NAV_MENU_HTML}</nav></header><div id="cookieConsent">{C}<button>OK</button></div>
    <main><article><h1>Big news</h1><p>{A}</p><div class="ad-container">{C}</div><p>{B}</p>
    <section class="comments"><h3>2 comments</h3><div class="comment"><p>{C} {C} {C}</p></div>
    </section></article><aside><p>{C}</p></aside></main><footer>{C}</footer>""",
    f"""<TITLE>Big news</TITLE><DIV ID=top>{NAV_MENU_HTML}</DIV><DIV CLASS="post"><H2>Big news</H2><P>{A}
    <P>{B}</DIV><DIV ID="comments"><P>{C}</DIV><DIV CLASS="sidebar">{C}</DIV><DIV ID=footer>{C}""",
    f"""<div class="x1">{NAV_MENU_HTML}</div><div class="x2"><h1>Big news</h1><p>{A}</p><p>{B}</p>
    <form><p>Sign up for more of this.</p><input></form></div><div>&copy; 2024 Daily</div>""",
]


@pytest.fixture(scope="module")
def model(spark) -> ChainCrf:
    return train_extractor(generate_labelled_pages(spark))


def test_splits_html_into_normalised_text_blocks():
    html = """<!DOCTYPE html><head><title>T</title><style>p{}</style><script>x="</p><p>no"</script>
    <p title="a>b">one <b>bo</b>ld<br>line &amp;lt; &#233;&nbsp;&eacute 1 < 2<!-- <p>no --><p> two
    \t<svg><text>no</text></svg><svg/>words<ul><li>a<li>b</ul></i></div>tail<select><option>no"""
    expected = ["one bold line &lt; é é 1 < 2", "two words", "a", "b", "tail"]
    assert extract_page_blocks(html).texts == expected


@pytest.mark.parametrize(
    "unit", ["<div>a", "<", "<a b='", "<!--", "</p>", "<script>", "&#1", "1"]
)
def test_parses_pathological_html_in_linear_time(unit):
    assert len(extract_page_blocks("&#" + unit * 50_000).texts) <= 50_001


@pytest.mark.parametrize(
    "broken",
    [
        "<noscript><iframe src=x></noscript>",
        "<div><svg></div>",
        "<form><SELECT><option>no</form>",
        "<span><video><source src=x>no</span>",
        "<iframe src=x>",
        "<svg><text>no</text>",
    ],
)
def test_extracts_article_after_unclosed_hidden_element(model, broken):
    # The malformed HTML is synthetic test data.
    article = f"<article><h1>Big news</h1><p>{A}</p><svg></svg><p>{B}</p></article>"
    page = (
        f"<body><nav>{NAV_MENU_HTML}</nav>{broken}{article}<footer>{C}</footer></body>"
    )
    assert extract_page_blocks(page) == extract_page_blocks(page.replace(broken, ""))
    assert predict_main_texts(model, [page]) == [f"Big news\n\n{A}\n\n{B}"]


def test_skips_only_content_inside_hidden_elements():
    # The malformed HTML is synthetic test data.
    expected = {
        "<p>one <a href=x><svg><text>no</a> two": ["one two"],
        "<div>one <noscript><div>no</div><iframe><p>no</noscript> two</div>": [
            "one two"
        ],
        "<p>one<br><svg><svg></svg></br></b>no</svg>two": ["one two"],
        "<article><p>one<video><object><p>no</object>no<p>two</article>": [
            "one",
            "two",
        ],
    }
    assert {html: extract_page_blocks(html).texts for html in expected} == expected
    assert extract_page_blocks("<svg></b>" * 50_000 + "<p>one").texts == ["one"]


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = Random(1)
    for _ in range(200):
        crf = ChainCrf(
            *({name: rng.gauss(0, 2) for name in names} for names in ("abcdef", "xy"))
        )
        features, transitions = [
            rng.sample("abcdef", 2) for _ in range(6)
        ], rng.choices("xy", k=6)

        def score_labels(labels: tuple) -> float:
            emission_score = sum(
                crf.features[n]
                for names, label in zip(features, labels)
                if label
                for n in names
            )
            edges = zip(transitions[1:], labels, labels[1:])
            return emission_score + sum(
                crf.joints[transition] for transition, a, b in edges if a == b
            )

        best_score = max(map(score_labels, product([False, True], repeat=6)))
        assert score_labels(tuple(crf.decode(features, transitions))) == pytest.approx(
            best_score
        )


def test_crf_learns_to_label_uninformative_position_from_neighbours():
    sequences = [
        ([[end], ["mute"], [end]], ["x"] * 3, [end == "yes"] * 3)
        for end in ("yes", "no")
    ]
    crf = fit_chain_crf(sequences * 20)
    assert [crf.decode(*sequence[:2]) for sequence in sequences] == [
        [True] * 3,
        [False] * 3,
    ]


def test_extractor_generalises_to_held_out_and_handwritten_pages(model):
    assert predict_main_texts(model, HANDWRITTEN_PAGES) == [
        f"Big news\n\n{A}\n\n{B}"
    ] * len(HANDWRITTEN_PAGES)
    pages, ground_truth = zip(*map(labelled_page, range(10**6, 10**6 + 400)))
    actual, expected = (
        {(n, block) for n, text in enumerate(texts) for block in text.split("\n\n")}
        for texts in (predict_main_texts(model, pages), ground_truth)
    )
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


@pytest.mark.parametrize("headline", [[], ["Big news"]])
@pytest.mark.parametrize("holder", ["article", "main", 'div class="post"'])
def test_long_article_is_not_truncated(model, holder, headline):
    blocks = [f"{A} {n}" for n in range(400)]
    content = "".join(
        [*map("<h1>{}</h1>".format, headline), *map("<p>{}</p>".format, blocks)]
    )
    page = f"<nav>{NAV_MENU_HTML}</nav><{holder}>{content}</{holder.split()[0]}><footer>{C}</footer>"
    assert predict_main_texts(model, [page])[0].split("\n\n") == [*headline, *blocks]


def test_extraction_handles_edge_cases_and_long_pages(spark, model):
    blocks = [f"{A} {n}" for n in range(5000)]
    long_page = f"<nav>{NAV_MENU_HTML}</nav><article><p>{'<p>'.join(blocks)}</article>"
    pages = [*enumerate(EDGE_CASE_TEXTS), (None, long_page), (None, long_page)]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id bigint, html string", pages), "text"
    )
    actual = extract_main_text(pages_df, model).collect()
    assert [row.text for row in actual if row.page_id is None] == [
        "\n\n".join(blocks)
    ] * 2
    assert [row.text for row in actual if not (row.html or "").strip()] == [""] * 4
    assert extract_main_text(pages_df.limit(0), model).collect() == []
    assert predict_main_texts(
        train_extractor(generate_labelled_pages(spark, 1).limit(0)), [long_page]
    ) == [""]


def test_query_extracts_sample_articles_without_shuffle(spark, odd_dir):
    result_df = queries.html_main_text(spark, odd_dir)
    assert "Exchange" not in get_query_plan(result_df)
    actual = collect_by_id(result_df, "page_id")
    for page in read_sample_rows(odd_dir, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected = [page["page_id"], page["url"], text, len(text)]
        assert list(actual[page["page_id"]].values()) == expected
