"""Test HTML parsing on handwritten cases, decoding against brute force, and extraction on held-out pages.

The pages in this module, including their reader comments and malformed markup, are synthetic.
"""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from amberline.llm import queries
from amberline.llm.main_text.dom import DomForest
from amberline.llm.main_text.extraction import (
    decode,
    default_extractor,
    extract_main_text,
    fit_extractor,
    iter_main_texts,
)
from amberline.llm.main_text.features import build_node_features
from amberline.llm.main_text.layouts import composed_page
from tests.building import collect_rows
from tests.llm.corpus import (
    collect_and_check_passthrough,
    prose,
    collect_records,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

TITLE = prose("title", 6)
FIRST = prose("first", 60)
SECOND = prose("second", 45)
SHORT = "Yes."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SHORT}</p><p>{SECOND}</p>"
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">{prose(n, 2)}</a></li>' for n in range(5))
BOILERPLATE_TEXTS = [prose(f"chatter {n}", 50) for n in range(3)]

LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Site</a></h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}
        </article><section id=comments><h2>Comments</h2><article><p>{BOILERPLATE_TEXTS[0]}</p></article></section></main>
        <aside><p>{BOILERPLATE_TEXTS[1]}</p></aside><footer><p>{prose("legal", 15)}</p></footer>""",
    "named": f"""<div class=cookieNotice><p>{prose("cookies", 25)}</p><button>OK</button></div><ul id=menu>{NAV_LINKS_HTML}</ul>
        <div class="page has-sidebar"><div class=entry-content>{ARTICLE_HTML}<div class="ad-slot">{prose("buy", 20)}</div>
        </div><div class=sidebar><p>{BOILERPLATE_TEXTS[0]}</p></div></div><div id=footer>{prose("legal", 9)}</div>""",
    "nameless": f"""<div class=a1><ul>{NAV_LINKS_HTML}</ul></div><div class=b2>{ARTICLE_HTML}</div><div class=c3><h3>3 replies</h3>
        {"".join(f"<div><div><a href=#>reader</a></div><p>{text}</p></div>" for text in BOILERPLATE_TEXTS)}</div>
        <div class=d4>{prose("legal", 8)}</div>""",
    "compound names": f"""<div class=cookiebar><p>{BOILERPLATE_TEXTS[0]}</div><div id=maincontent>{ARTICLE_HTML}
        <div class=adbox>{BOILERPLATE_TEXTS[1]}</div></div><div class=sitefooter><p>{BOILERPLATE_TEXTS[2]}</div>""",
    "split": f"""<nav>{NAV_LINKS_HTML}</nav><main><div><h1>{TITLE}</h1><p>{FIRST}</div><div class=ad>{BOILERPLATE_TEXTS[0]}</div>
        <div><p>{SHORT}<p>{SECOND}</div></main>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td class=footer>{prose('legal', 8)}</table>",
    "interrupted": f"""<article><h1>{TITLE}</h1><p>{FIRST}<aside><p>{BOILERPLATE_TEXTS[0]}</aside><p>{SHORT}
        <form><p>{prose("join", 20)}</p><input name=mail></form><p>{SECOND}</article>""",
    "bare": ARTICLE_HTML,
    "styling classes": f"""<nav>{NAV_LINKS_HTML}</nav><div><h1 class="pb-4 border-bottom">{TITLE}</h1>
        <p class=text-secondary>{FIRST}<p class=align-top>{SHORT}<p class=margin-bottom-2>{SECOND}</div>""",
    "linked headings": f"""<nav>{NAV_LINKS_HTML}</nav><main><h1 id=top>{TITLE}</h1><p>{FIRST}
        <h2 id=cookie-notice><a href=#cookie-notice>{SHORT}</a></h2><p>{SECOND}</main>""",
    "sections": f"""<nav>{NAV_LINKS_HTML}</nav><div role=main><section><h2>{TITLE}</h2><p>{FIRST}</section>
        <section><h2>{SHORT}</h2><p>{SECOND}</section></div><div role=complementary><p>{BOILERPLATE_TEXTS[0]}</div>""",
    "named paragraphs": f"""<div id=content><h1>{TITLE}</h1><p class=notice>{BOILERPLATE_TEXTS[0]}<p class=lead>{FIRST}
        <p>{SHORT}<p class=sponsored>{BOILERPLATE_TEXTS[1]}<p>{SECOND}<p class=copyright>{prose("legal", 9)}</div>""",
    "widgets": f"""<div class=hd>{NAV_LINKS_HTML}</div><div><div class=widget><h1>{TITLE}</h1></div>
        <div class=widget><p>{FIRST}<p>{SHORT}<p>{SECOND}</div></div><div class=ft>{prose("legal", 9)}</div>""",
}


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a<b>b</b> \n c<br>d<p>e</p>f<hr>g", ["ab c d", "e", "f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#x1F600;&nbsp;&eacute; &bogus; 1 < 2",
            ["<p> &amp; \U0001f600 é &bogus; 1 < 2"],
        ),
        (
            '<SCRIPT>x = "</p><p>no"</SCRIPT>a<!-- <p>no -->b<style>p{}</style><title>no</title>',
            ["ab"],
        ),
        ('<a title="a > b" href=x>link</a><img alt=it\'s>text', ["linktext"]),
        (
            '<div hidden><p>no</div><p style="display: none">no<p>a<svg><text>no</text></svg><svg/>b',
            ["ab"],
        ),
        (
            "<select><option>no<option>no</select><button>no</button><textarea><p>no</textarea>a",
            ["a"],
        ),
        ("</div></p>a</span>b<div", ["ab"]),
        ("\ufeff<!DOCTYPE html>a<script>never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
)
def test_parses_text_blocks(markup, blocks):
    assert [text for text in DomForest([markup]).texts if text] == blocks


def test_unclosed_list_items_are_siblings():
    assert DomForest(["<ul><li><p><b>a<li>b</ul>", "c"]).parents == [
        0,
        0,
        1,
        2,
        3,
        1,
        5,
        7,
        7,
    ]


def test_decode_finds_optimal_consistent_selection():
    rng = random.Random(1)
    for _ in range(300):
        parents = [0, *(rng.randrange(node) for node in range(1, 7))]
        texts = [
            "" if node in parents or rng.random() < 0.2 else "text" for node in range(7)
        ]
        log_odds = [rng.gauss(0, 2) for _ in parents]

        def score_selection(selected) -> float:
            parents_of_selected = {
                parents[node] for node in range(1, 7) if selected[node]
            }
            is_consistent = parents_of_selected == {
                node for node in range(7) if selected[node] and not texts[node]
            }
            return (
                sum(
                    score
                    for score, is_selected in zip(log_odds, selected)
                    if is_selected
                )
                if is_consistent
                else -1
            )

        assert score_selection(decode(parents, texts, log_odds)) == max(
            map(score_selection, product((False, True), repeat=7))
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<html><head><title>{TITLE}</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert list(iter_main_texts([page], default_extractor())) == [
        f"{TITLE} {FIRST} {SHORT} {SECOND}"
    ]


def test_page_features_are_independent_of_batching():
    pages = [
        "",
        *LAYOUTS.values(),
        "<div></div>",
        "text",
        *(composed_page(seed)[0] for seed in range(40)),
        "",
    ]
    unbatched_features = np.hstack(
        [build_node_features(DomForest([page])) for page in pages]
    )
    assert np.array_equal(build_node_features(DomForest(pages)), unbatched_features)


def test_accuracy_on_held_out_layouts():
    pages, blocks = zip(*map(composed_page, range(10**6, 10**6 + 300)))
    exact_matches = [
        text == " ".join(expected)
        for text, expected in zip(iter_main_texts(pages, default_extractor()), blocks)
    ]
    assert sum(exact_matches) > 0.85 * len(exact_matches)


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(collect_rows(queries.page_texts(spark, sample_dir))) == sorted(
        expected
    )


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<script>x</script>", ""),
        ("<" * 50_000 + "a " * 50_000, "<" * 49_999),
    ]
    cases += [
        ("just text", "just text"),
        (f"<nav><ul>{NAV_LINKS_HTML}</ul></nav><footer>{prose(1, 9)}</footer>", ""),
    ]
    cases += [
        ("<div>" * 20_000 + f"<p>{FIRST}", FIRST),
        (f"<article>{f'<p>{FIRST}' * 9000}", " ".join([FIRST] * 9000)),
    ]
    pages = with_conflicting_columns(
        table(spark, "pages", [(None, None, page) for page, _ in cases * 2])
    )
    rows = collect_and_check_passthrough(extract_main_text(pages))
    assert len(rows) == 2 * len(cases) and {
        row["html"]: row["text"] for row in rows
    } == dict(cases)
    assert collect_records(extract_main_text(table(spark, "pages", []))) == []


def test_extractor_learns_custom_labels(spark):
    def make_page(seed: int) -> str:
        return (
            f"<article><p>{prose(seed, 40)}</article><aside>{prose(-seed, 9)}</aside>"
        )

    rows = [(make_page(seed), [prose(-seed, 9)]) for seed in range(1, 60)] + [
        (None, None)
    ]
    model = fit_extractor(
        spark.createDataFrame(rows, "html string, main_blocks array<string>"),
        max_pages=40,
    )
    assert list(iter_main_texts([make_page(99)], model)) == [prose(-99, 9)]
