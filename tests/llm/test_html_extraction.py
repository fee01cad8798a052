"""Tests that article text is extracted exactly from templated HTML pages."""

import json
import re
from html import escape, unescape

from hypothesis import given
from hypothesis import strategies as st

from chalkline.llm.articles import ArticleExtractor
from chalkline.llm.dom import parse_html
from chalkline.llm.html_extraction import extract_main_text
from chalkline.llm.queries import page_texts, read_table
from chalkline.llm.wrappers import induce_wrapper, build_sibling_runs
from tests.llm.brute_force import simple_tree_matching
from tests.llm.corpora import TextGenerator, rows_equal_unordered

HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <a> <article> <h1> <form> <header> x < <a=' &".split()
)
SUBSCRIBE_NOTICE = "<p>Subscribe to our paper today</p>"
TEMPLATES = {
    "semantic.test": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad">{noise}</div><footer>{noise}</footer>
        </article><section id="comments"><article><p>{noise}</article></section></main>""",
    # This site's boilerplate can only be distinguished from its articles by comparing pages.
    "unmarked.test": """<div class="x"><div class="a">Welcome, dear reader, to our pages.</div>
        <h2>{title}</h2>{body}<div class="b">Tell all your friends about this story.</div>
        <div class="c">{menu}</div></div><div class="d">We have written since long ago.</div>""",
    "tables.test": """<table><tr><td class="l">{menu}<td class="m"><h1>{title}</h1>{body}
        <td class="r">{noise}</table><center>Best viewed with any browser</center>""",
    "wrapped.test": """<form><div class="page has-sidebar"><div id="story-7"><h1>{title}</h1>
        <div class="text">{body}</div></div><div class="sidebar">{noise}</div></div></form>""",
}


def generate_site_pages(host, num_pages, generator):
    for page_number in range(num_pages):
        title, *paragraphs = [
            f"{generator.text(25)} <&>" for _ in range(generator.randint(3, 6))
        ]
        html = TEMPLATES[host].format(
            title=escape(title),
            body="".join(f"<p>{escape(paragraph)}" for paragraph in paragraphs)
            + SUBSCRIBE_NOTICE,
            menu=" | ".join(
                f'<a href="/{word}">{word} page</a>' for word in generator.words(6)
            ),
            noise=generator.text(8),
        )
        yield f"https://{host}/{page_number}", html, "\n".join([title, *paragraphs])


def run_extraction(spark, rows, **options):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df = pages_df.selectExpr("*", "1 AS text", "2 AS host", "3 AS cohort")
    return extract_main_text(pages_df, **options).collect()


def test_extracts_articles_from_sites_with_skewed_page_counts(spark, no_broadcast):
    generator = TextGenerator(1)
    sites = zip(TEMPLATES, [5, 300, 5, 5])
    pages = [
        page
        for host, num_pages in sites
        for page in generate_site_pages(host, num_pages, generator)
    ]

    actual = run_extraction(
        spark, [(i, url, html) for i, (url, html, _) in enumerate(pages)]
    )

    assert rows_equal_unordered(
        actual, [(i, url, text) for i, (url, _, text) in enumerate(pages)]
    )


def assert_extracted_texts(spark, pages_by_host):
    """Assert that extraction returns the expected text for each host's (HTML, text) pairs."""
    pages = [
        (f"http://{host}.test", *page)
        for host, host_pages in pages_by_host.items()
        for page in host_pages
    ]
    actual = run_extraction(
        spark, [(i, url, html) for i, (url, html, _) in enumerate(pages)]
    )
    assert sorted(actual) == [(i, url, text) for i, (url, _, text) in enumerate(pages)]


def test_learns_boilerplate_from_distinct_pages_but_not_duplicates(spark):
    _, pages, texts = zip(*generate_site_pages("unmarked.test", 3, TextGenerator(2)))
    rows = [(i, "http://a.test", page) for i, page in enumerate(pages)]

    actual = [
        row.text
        for row in sorted(run_extraction(spark, rows + [(9, "", pages[0])] * 5))
    ]

    (duplicate_text,) = set(actual[3:])
    assert texts[0] in duplicate_text and "Tell all your friends" in duplicate_text
    assert actual[:3] == list(texts)


def test_keeps_text_shared_only_by_near_duplicates(spark):
    generator = TextGenerator(6)
    title, *paragraphs = (generator.text(size) for size in (5, 40, 40, 40))
    boilerplate = "<div>Tell all your friends about this story.</div>"

    def make_page(blocks, template="{}"):
        body = "".join(f"<p>{block}</p>" for block in blocks[1:-1])
        html = f"<h1>{blocks[0]}</h1><div class=body>{body}</div><p>{blocks[-1]}</p>"
        return template.format(html), "\n".join(blocks)

    dated_copies = [[title, *paragraphs, f"Printed on day {day}"] for day in range(200)]
    edited_copies = [
        [title, generator.edited(paragraphs[0], 1), *paragraphs[1:], "The end"]
        for _ in range(5)
    ]
    other_articles = [[generator.text(size) for size in (5, 40, 3)] for _ in range(20)]
    assert_extracted_texts(
        spark,
        {
            "bare": [make_page(blocks) for blocks in dated_copies[:3]],
            "article": [
                make_page(blocks, "<article>{}</article>")
                for blocks in dated_copies[:3]
            ],
            "many": [make_page(blocks) for blocks in dated_copies],
            "edited": [make_page(blocks) for blocks in edited_copies],
            "mixed": [
                make_page(blocks, "{}" + boilerplate)
                for blocks in dated_copies[:30] + other_articles
            ],
        },
    )


LAYOUTS = [
    '<div class="layout sidebar-right"><article>{story}</article><aside>{noise}</aside></div>',
    '<div class="content-sidebar">{story}<div class="col sidebar">{noise}</div></div>',
    '<div class="sidebar-left">{story}</div><div id="comments"><p>{noise}</div>',
    '<article class="post comments-open">{story}</article><footer>{noise}</footer>',
    '<h1>{title}</h1><div class="nav-open">{body}</div><div class="disqus-comments">{noise}</div>',
    '<article><h2 id="related-work">{title}</h2><section id="social-history">{body}</section>',
    '<article>{story}<section class="comments"><h1>{word}</h1><p>{noise}</section></article>',
    '<article>{story}<section id="reader-comments"><header><h1>{word}</h1></header>{noise}',
    "<article>{story}<form><h1>{word}</h1><p>{noise}</form></article>",
    "<header><h1>{word}</h1><nav>{noise}</nav><main>{story}</main>",
    '<article>{story}<p><span class="ad">{noise}</span> |<div class="share-this">{word}</div>',
    *(
        "<div>" * depth
        + '<nav>{noise}</nav><article>{story}</article><p class="comment">{noise}'
        for depth in (127, 5000)
    ),
]


def test_class_and_id_heuristics_remove_boilerplate_but_keep_article(spark):
    generator = TextGenerator(7)

    def make_page(layout):
        title, first, link_text, last = (
            generator.text(size) for size in (5, 30, 3, 30)
        )
        body = f'<p>{first} <a class="related">{link_text}</a> ends.</p><p>{last}</p>'
        noise = {"noise": generator.text(300), "word": generator.text(2)}
        html = layout.format(
            title=title, body=body, story=f"<h1>{title}</h1>{body}", **noise
        )
        return (
            "<div>" * generator.randrange(3) + html,
            f"{title}\n{first} {link_text} ends.\n{last}",
        )

    assert_extracted_texts(
        spark,
        {
            f"layout-{i}-of-{num_pages}": [make_page(layout) for _ in range(num_pages)]
            for i, layout in enumerate(LAYOUTS)
            for num_pages in (1, 20)
        },
    )


def make_sectioned_page(generator, sections_before, sections_after, boilerplate):
    """Return the HTML and expected text of an article with boilerplate between its sections."""
    blocks = [generator.text(8) for _ in range(2 * (sections_before + sections_after))]
    sections = [
        f"<h2>{title}</h2><p>{text}</p>"
        for title, text in zip(blocks[::2], blocks[1::2])
    ]
    sections.insert(sections_before, boilerplate)
    return f"<article>{''.join(sections)}</article>", "\n".join(blocks)


def test_removes_mid_article_boilerplate_regardless_of_page_length(spark):
    generator = TextGenerator(3)
    boilerplate = "<div>Tell all your friends about this story.</div>"
    assert_extracted_texts(
        spark,
        {
            size: [
                make_sectioned_page(generator, size + extra, size + extra, boilerplate)
                for extra in (1, 0, 3, 2)
            ]
            for size in (5, 15, 400)
        },
    )


def test_learns_rare_layout_from_all_matching_pages_on_host(spark):
    generator = TextGenerator(4)
    banners = ['<div class="a">Tell all your friends.</div>'] * 19 + [
        "<div>From our archive.</div>"
    ]
    pages = [
        make_sectioned_page(generator, *generator.choices(range(1, 13), k=2), banner)
        for banner in banners * 30
    ]

    actual = run_extraction(
        spark, [(i, "http://a.test", html) for i, (html, _) in enumerate(pages)]
    )

    assert rows_equal_unordered(
        actual, [(i, "http://a.test", text) for i, (_, text) in enumerate(pages)]
    )


def test_slot_counts_span_cohorts_and_count_duplicates_once(spark):
    generator = TextGenerator(5)
    rows = []
    expected = []
    for i, class_name in enumerate("abcdefghijkl"):
        # Each page has a unique DOM tree. A third have a second div with the same path as the first.
        lead = generator.text(20)
        text = generator.text(20)
        boilerplate = "<div>From our archive.</div>" * (i % 3 == 0)
        marker = f'<aside class="{class_name}"></aside>'
        html = f"<article><div>{lead}</div><p>{text}{boilerplate}</article>{marker}"
        rows.append((i, "http://a.test", html))
        rows.append(
            (i, "http://b.test", f"<article><p>One<div>page</div></article>{marker}")
        )
        expected += [
            (i, "http://a.test", f"{lead}\n{text}"),
            (i, "http://b.test", "One\npage"),
        ]

    assert rows_equal_unordered(run_extraction(spark, rows, cohort_pages=3), expected)


forests = st.recursive(
    st.just([]),
    lambda children: st.lists(st.tuples(st.sampled_from("abc"), children), max_size=4),
)


@given(forests, forests)
def test_wrapper_shared_slot_count_equals_simple_tree_matching(
    left_forest, right_forest
):
    def flatten(label, children):
        return [
            (label, len(children)),
            *(node for child in children for node in flatten(*child)),
        ]

    trees = ("body", left_forest), ("body", right_forest)

    _, slots = induce_wrapper([json.dumps(flatten(*tree)) for tree in trees])

    assert len(set(slots[0]) & set(slots[1])) == simple_tree_matching(*trees)


def test_extracts_text_from_single_page_hosts(spark):
    pages = [
        ("plain &amp;lt; text < 3", "plain &lt; text < 3"),
        ("<P title='>'>a\n <b>b</i>c&nbsp;&#233;<br>d<p>e", "a bc é\nd\ne"),
        ("<script>'</p><p>x'</script><style>p{}</style><!-- <p>y -->z<!-- open", "z"),
        ("<p>a <button>Buy</button>b<span hidden>c</span></p><form>d</form>", "a b"),
        (
            "<main><div class=entry-header><h1>a</h1></div><div>bbbbb</div></main>",
            "a\nbbbbb",
        ),
        (
            "<div><article class='tag-ads'>a</article></div><section><p>bbbbb</section>",
            "a",
        ),
        (f"&#{'0' * 5000}65; &#{'1' * 5000};", "A \ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article>" + "<h2>a</h2><p>b</p>" * 5000, "\n".join("ab" * 5000)),
    ]
    assert_extracted_texts(spark, {i: [page] for i, page in enumerate(pages)})


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)), st.sets(st.integers(0, 20)))
def test_blocks_are_trimmed_for_any_markup_and_template(fragments, boilerplate_indices):
    text = ArticleExtractor(
        build_sibling_runs(parse_html(" ".join(fragments))), boilerplate_indices
    ).main_text()
    assert not text or all(
        block and block == block.strip() for block in text.split("\n")
    )


def test_edge_case_rows_and_empty_input(spark):
    rows = [(1, None, None), (2, "", ""), (None, "x", "<p>a")]
    rows += [(3, "http://a.test", "<p>b")] * 300

    actual = run_extraction(spark, rows)

    assert rows_equal_unordered(
        actual, [(page_id, url, (html or "")[3:]) for page_id, url, html in rows]
    )
    assert run_extraction(spark, []) == []


def test_matches_reference_on_sample_pages(spark, sample):
    expected = []
    for page_id, url, html in read_table(spark, sample, "pages").collect():
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        texts = [
            " ".join(unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
        ]
        text = "\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert rows_equal_unordered(page_texts(spark, sample).collect(), expected)
