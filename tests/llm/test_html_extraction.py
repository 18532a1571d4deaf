"""Test article extraction on synthetic HTML pages with known article text."""

import html
import random
import re

import pytest

from epimart.llm import queries
from epimart.llm.dom import Node, parse
from epimart.llm.html_extraction import extract_main_text
from epimart.llm.wrappers import extract_articles, match_trees
from tests.llm.corpus import generate_text, read_sample_rows, table
from tests.support import assert_same_rows

COLUMNS = "page_id long, url string, html string"

# Layouts with a {title}, two paragraphs {one} and {two}, and varying {noise} outside the article.
SEMANTIC_LAYOUTS = [
    """<header><h1>Site</h1></header><nav>{noise}</nav><div id=cookie-notice>{noise}</div><main>
    <article><header><h1>{title}</h1></header><p>{one}<div class="inlineAd">{noise}</div><p>{two}
    <form><label>{noise}</label><input></form><footer>{noise}</footer></article>
    <section id=comments><article><p>{noise} {noise} {noise}</article></section></main>
    <aside>{noise}</aside><script>let end = "</p>{noise}"</script>""",
    """<form id=page><div><a href=/>{noise}</a> | <a href=/a>A</a> | <a href=/b>B</a></div>
    <div class="layout has-sidebar"><div><h1 class=big>{title}</h1><div class=text>{one}<br>{two}
    </div></div><div class=sidebar><p>{noise}</div></div><p hidden>{noise}</p></form>""",
    """<table><tr><td><ul><li><a>{noise}</a><li><a>b</a><li><a>c</a></ul>
    <td><h2>{title}</h2><P>{one}<blockquote>{two}</blockquote><tr><td>{noise}</table>""",
    """<div><h1>{title}</h1><section><p>{one}</section><div class=promo>{noise}</div>
    <section><p>{two}</section></div><div><div><b>reader</b><p>{noise}</div></div>""",
    """<div class=c1>{noise}</div><div class=c2><h1>{title}</h1><div>{one}</div><div>{two}</div>
    </div><div class=c3><p>{noise} {noise} {noise}<p>{noise} {noise} {noise} {noise}</div>""",
    """<div class=x7ad9><h1>{title}</h1><p>{one}</p><div class=q1b>{two}</div></div>
    <div class=k2z>{noise}</div>""",
]
# The long passage and the last line can only be detected as boilerplate by comparing pages.
NON_SEMANTIC_LAYOUT = f"""<div><p>{generate_text(0, 400)}</div><div><h1>{{title}}</h1><p>{{one}}</p>
    <div>Tell a friend</div><p>{{two}}</p><div>Thanks for reading</div></div><div>{{noise}}</div>"""


def render_page(layout, seed):
    parts = {
        "title": generate_text(seed, 4),
        "one": generate_text(-seed, 60, "bb"),
        "two": generate_text(seed, 40, "cc"),
    }
    return layout.format(**parts, noise=generate_text(seed + 999, 15)), " ".join(
        parts.values()
    )


def extract_single_article(markup):
    return extract_articles([parse(markup)])[0]


def test_sample_matches_article_element_text(spark, sample_dir):
    expected = []
    for row in read_sample_rows("pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(queries.page_articles(spark, sample_dir).collect(), expected)


def test_induces_wrapper_per_host_and_handles_edge_case_pages(spark):
    cases = [
        (f"https://user@Host{host_idx}.example:80/{seed}", *render_page(layout, seed))
        for host_idx, layout in enumerate([*SEMANTIC_LAYOUTS, NON_SEMANTIC_LAYOUT])
        for seed in range(1, 120 if layout is NON_SEMANTIC_LAYOUT else 5)
    ]
    cases += [
        (None, *render_page(SEMANTIC_LAYOUTS[0], 1)),
        ("no url", "just text", "just text"),
    ]
    cases += [(cases[0][0], markup, "") for markup in (None, "", "<nav>menu</nav>")]
    cases += [("//long.example", "<p>word " * 30_000, " ".join(["word"] * 30_000))]
    rows = [*enumerate(cases), *[(None, cases[0])] * 100]
    pages = table(
        spark, COLUMNS, [(id_, url, markup) for id_, (url, markup, _) in rows]
    )
    expected = [(id_, url, text, len(text)) for id_, (url, _, text) in rows]
    assert_same_rows(extract_main_text(pages, cohort_pages=20).collect(), expected)


def test_unsalted_host_has_no_cohort_too_small_for_template_detection(spark):
    cases = {seed: render_page(NON_SEMANTIC_LAYOUT, seed) for seed in range(1, 42)}
    pages = table(
        spark, COLUMNS, [(id_, "//a.example", case[0]) for id_, case in cases.items()]
    )
    actual = extract_main_text(pages, cohort_pages=5, spread_hosts=1).collect()
    assert {row.page_id: row.text for row in actual} == {
        id_: case[1] for id_, case in cases.items()
    }


@pytest.mark.parametrize("spread_hosts", [1, 1_000_000])
def test_removes_boilerplate_from_rare_layout_on_large_host(spark, spread_hosts):
    cases = {
        seed: render_page(
            SEMANTIC_LAYOUTS[3] if seed % 200 else NON_SEMANTIC_LAYOUT, seed
        )
        for seed in range(1, 1601)
    }
    pages = table(
        spark, COLUMNS, [(id_, "//a.example", case[0]) for id_, case in cases.items()]
    )
    actual = extract_main_text(pages, spread_hosts=spread_hosts).collect()
    assert sorted(row.page_id for row in actual) == list(cases)
    assert [row.page_id for row in actual if row.text != cases[row.page_id][1]] == []


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, COLUMNS, [])).count() == 0


@pytest.mark.parametrize("layout", SEMANTIC_LAYOUTS)
def test_single_page_is_extracted_using_markup_heuristics(layout):
    markup, article = render_page(layout, 1)
    assert extract_single_article(markup) == article


def test_duplicate_articles_are_not_treated_as_boilerplate():
    shared = f"<h1>Title</h1><p>{generate_text(1, 50)}"
    for endings in (["same"] * 4, ["a", "b", "c", "d"]):
        pages = [
            f"<div>{n}</div><article>{shared}<p>{end}" for n, end in enumerate(endings)
        ]
        expected = [f"Title {generate_text(1, 50)} {end}" for end in endings]
        assert extract_articles(list(map(parse, pages))) == expected


def test_near_duplicates_with_distinct_layout_keep_article_text():
    cases = [render_page(SEMANTIC_LAYOUTS[3], seed) for seed in range(1, 9)]
    markup, article = render_page(SEMANTIC_LAYOUTS[3], 9)
    cases += [(f"{markup}<div class=visits>{n}</div>", article) for n in range(3)]
    assert extract_articles([parse(markup) for markup, _ in cases]) == [
        text for _, text in cases
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x1F600;&eacute;\n\tc &unknown;",
            "a &lt; b 😀é c &unknown;",
        ),
        (
            "<p>un<b>bro</i>ken</b> <a href='>'>link</a><!-- <p>x --></div>.",
            "unbroken link .",
        ),
        (
            "<p>one<br>two<p>three <![odd]> <svg/>4 < 5<img src='cut",
            "one two three 4 < 5",
        ),
        ("<p>a<span style='display: none'>b</span>c<script>if (a<b) {", "ac"),
        ("<p>a&#" + "9" * 5000 + ";b", "a\N{REPLACEMENT CHARACTER}b"),
        ("<div>x" * 3000, " ".join("x" * 3000)),
    ],
    ids=["references", "inline", "broken", "hidden", "endless reference", "deep"],
)
def test_html_parsing_matches_browser_behavior(markup, text):
    assert extract_single_article(f"<article>{markup}") == text


def test_match_trees_finds_maximum_ordered_matching():
    rng = random.Random(0)

    def random_tree(depth):
        children = [
            random_tree(depth - 1) for _ in range(rng.randint(0, 4) if depth else 0)
        ]
        return Node("", rng.choice("aab"), children=children)

    def reference_score(left, right):
        if not left or not right:
            return 0
        same_label = left[0].label == right[0].label
        match_score = same_label and 1 + reference_score(
            left[0].children, right[0].children
        )
        skip_scores = reference_score(left[1:], right), reference_score(left, right[1:])
        return max(match_score + reference_score(left[1:], right[1:]), *skip_scores)

    for left, right in ((random_tree(2), random_tree(2)) for _ in range(60)):
        assert match_trees(left, right)[0] == reference_score([left], [right])


def test_match_trees_finds_maximum_ordered_matching_for_wide_nodes():
    rng = random.Random(1)

    def random_tree(label, widths):
        labels = rng.choices("abc", k=rng.randint(0, widths[0])) if widths else []
        labels.sort(key=rng.sample("abc", 3).index)
        return Node(
            "", label, children=[random_tree(child, widths[1:]) for child in labels]
        )

    def reference_score(left, right):
        if left.label != right.label:
            return 0
        row = [0] * (len(right.children) + 1)
        for left_child in left.children:
            prev_row, row = row, [0]
            for j, right_child in enumerate(right.children):
                row.append(
                    max(
                        row[j],
                        prev_row[j + 1],
                        prev_row[j] + reference_score(left_child, right_child),
                    )
                )
        return row[-1] + 1

    for widths in [(150,), (120, 3), (3, 90)] * 20:
        left, right = random_tree("a", widths), random_tree("a", widths)
        assert match_trees(left, right)[0] == reference_score(left, right)


@pytest.mark.parametrize("lengths", [(3, 4, 5, 90), (90, 3, 4, 5)])
def test_detects_boilerplate_after_much_longer_article(lengths):
    articles = [
        [generate_text(100 * length + n, 12) for n in range(length)]
        for length in lengths
    ]
    bodies = [
        "".join(f"<p class=text>{line}</p>" for line in lines) for lines in articles
    ]
    pages = [
        parse(f"<article>{body}<div>Thanks for reading</div></article>")
        for body in bodies
    ]
    assert extract_articles(pages) == [" ".join(lines) for lines in articles]
