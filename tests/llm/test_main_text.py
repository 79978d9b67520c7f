import html
import random
import re
from statistics import fmean

from halocline.llm import jobs
from halocline.llm.html_blocks import ASIDE_WORDS
from halocline.llm.main_text import extract_main_text
from tests.llm import samples
from tests.llm.plain_passes import reference_main_text
from tests.support.compare import assert_same_rows, read_rows, collect_rows

PAGE_SCHEMA = "page_id long, html string"

ENGLISH_PARAGRAPH = " ".join(
    ["The tide comes in and the boats that lie in the harbour rise with it."] * 4
)
GERMAN_PARAGRAPH = " ".join(
    ["Die Flut kommt, und die Boote in dem Hafen steigen mit ihr auf."] * 4
)
NAV_LINKS_HTML = '<p><a href="/a">Home</a> | <a href="/b">All the other stories</a></p>'
KEYWORDS = (
    "boats harbour tide sailing anchor rope mast keel rudder compass chart lighthouse"
)

# HTML pages mapped to their manually derived main text.
CASES = {
    None: "",
    "": "",
    "<p>Lost &amp; found</p>": "",
    f"""<html><head><title>T</title><style>p {{}}</style><script>x = "</p><p>{ENGLISH_PARAGRAPH}"</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><div id="cookie-bar">{GERMAN_PARAGRAPH}</div>
    <article class="post tag-cookies"><header><h1><a href="/me">Tides &amp; boats</a></h1></header><p>{ENGLISH_PARAGRAPH}
    <div class="inline-ad">{GERMAN_PARAGRAPH}</div><p>Sh<b>or</b>t&#33;<br>Next\n\t line<!-- no --><span hidden>no</span></p>
    <form><label>Your name</label><input></form><p>{KEYWORDS}</p>
    <section id="comments"><article><p>{GERMAN_PARAGRAPH}</p></article></section></article><aside>{GERMAN_PARAGRAPH}</aside>
    <p>{GERMAN_PARAGRAPH}</p><footer>&copy; us</footer>""": f"Tides & boats {ENGLISH_PARAGRAPH} Short! Next line {KEYWORDS}",
    f"""<div>{NAV_LINKS_HTML}<p>Welcome</p></div><div><h2>Title</h2></div>
    <div><p>{ENGLISH_PARAGRAPH}</p><p>Between.</p><p>{GERMAN_PARAGRAPH}</p><p>The end.</p></div>
    <div><p>Elsewhere</p>{NAV_LINKS_HTML}<p>Lonely</p><p>{KEYWORDS}</p></div>""": f"Title {ENGLISH_PARAGRAPH} Between. {GERMAN_PARAGRAPH} The end.",
    f"<main><p>{ENGLISH_PARAGRAPH}</p>{NAV_LINKS_HTML}<p>See also</p>{NAV_LINKS_HTML}</main>": ENGLISH_PARAGRAPH,
    f"<div><p>{ENGLISH_PARAGRAPH}</p><div>{KEYWORDS}</div><p>{ENGLISH_PARAGRAPH}</p><p>{KEYWORDS}</p>&copy; us": f"{ENGLISH_PARAGRAPH} {ENGLISH_PARAGRAPH} {KEYWORDS}",
    f"<form><main><p>{ENGLISH_PARAGRAPH}</main></form>": ENGLISH_PARAGRAPH,
    f"<div><p>{samples.generate_text(1, 90)}</p></div>": samples.generate_text(1, 90),
    "<article><p>Tiny</article>": "Tiny",
    "<article></i><![odd]>a &lt;b&gt; < c &amp;amp; AT&T": "a <b> < c &amp; AT&T",
    '<article>cut off <a href="/somewh': "cut off",
    "<article>" + "<p><b>Again." * 20_000: " ".join(["Again."] * 20_000),
}

STORY = f"<h1>Tides</h1><p>{ENGLISH_PARAGRAPH}</p><p>{ENGLISH_PARAGRAPH}</p>"
STORY_TEXT = f"Tides {ENGLISH_PARAGRAPH} {ENGLISH_PARAGRAPH}"

# Pages whose container names are uninformative or misleading about where the main content is.
LAYOUT_CASES = {
    f'<div id="a"><p>{GERMAN_PARAGRAPH}</div><div id="b">{STORY}</div><div id="c"><h3>Readers</h3><p>{GERMAN_PARAGRAPH}</div>': STORY_TEXT,
    f"<table><tr><td><p>{GERMAN_PARAGRAPH}<td>{STORY}<td><p>{GERMAN_PARAGRAPH}</table>": STORY_TEXT,
    f"<main><article>{STORY}</article><div><h3>Readers</h3><p>{GERMAN_PARAGRAPH}</div></main>": STORY_TEXT,
    f'<article class="long">{STORY}</article><article class="brief"><h2>Next</h2><p>{GERMAN_PARAGRAPH}</article>': STORY_TEXT,
    f"<form><nav>{NAV_LINKS_HTML}</nav><div>{STORY}</div><footer>{GERMAN_PARAGRAPH}</footer></form>": STORY_TEXT,
    f'<div class="sidebar-left"><article class="comments-open">{STORY}<p class="ad">{GERMAN_PARAGRAPH}</article>': STORY_TEXT,
    f'<div id="header"><h1>Site</h1></div>{STORY}<div class="commentList"><p>{GERMAN_PARAGRAPH}</div>': STORY_TEXT,
    f'<div class="part">{STORY}</div><div class="x">{GERMAN_PARAGRAPH}</div><div class="part"><p>{ENGLISH_PARAGRAPH}': f"{STORY_TEXT} {ENGLISH_PARAGRAPH}",
    f'<div><section id="a">{STORY}</section><section id="b"><p>{GERMAN_PARAGRAPH}</section></div>': f"{STORY_TEXT} {GERMAN_PARAGRAPH}",
    f'<article><div id="a">{STORY}</div><div id="b"><p>{GERMAN_PARAGRAPH}</div></article>': f"{STORY_TEXT} {GERMAN_PARAGRAPH}",
    f'<div id="lead"><h1>Tides</h1><p>{ENGLISH_PARAGRAPH}</div><div id="rest"><p>{GERMAN_PARAGRAPH}</div>': f"Tides {ENGLISH_PARAGRAPH} {GERMAN_PARAGRAPH}",
    f'<div class="cookie-wall">{STORY}</div><div><h1>Flut</h1><p>{GERMAN_PARAGRAPH}</div>': f"Flut {GERMAN_PARAGRAPH}",
    f"<aside>{STORY}</aside>": "",
    "<div>" * 20_000 + STORY: STORY_TEXT,
}

# Pages where only a heading separates reader comments from the main content.
COMMENT_SECTION_CASES = {
    f"<article>{STORY}<h2>3 Comments</h2><h4>Ann</h4><p>{GERMAN_PARAGRAPH}<div><p>{GERMAN_PARAGRAPH}</div></article>": STORY_TEXT,
    f"<div>{STORY}</div><div><h3>Kommentare (5)</h3>{f'<p>{GERMAN_PARAGRAPH}' * 5}</div>": STORY_TEXT,
    f"{STORY}<h2>2 thoughts on “Tides”</h2><ol><li>{GERMAN_PARAGRAPH}</ol><h2>Leave a Reply</h2><p>{GERMAN_PARAGRAPH}": STORY_TEXT,
    f"<article>{STORY}<div><h3>Related stories</h3><p>{GERMAN_PARAGRAPH}</div><p>{ENGLISH_PARAGRAPH}</article>": f"{STORY_TEXT} {ENGLISH_PARAGRAPH}",
    f"<article>{STORY}<h2>Related posts</h2><p>{GERMAN_PARAGRAPH}<h2>Ebb</h2><p>{ENGLISH_PARAGRAPH}</article>": f"{STORY_TEXT} Ebb {ENGLISH_PARAGRAPH}",
    f"<article>{STORY}<h2>Comments on ebb</h2><p>{GERMAN_PARAGRAPH}</article>": f"{STORY_TEXT} Comments on ebb {GERMAN_PARAGRAPH}",
    f"<article><h1>Tides</h1><h5>3 comments</h5><p>{ENGLISH_PARAGRAPH}</article>": f"Tides 3 comments {ENGLISH_PARAGRAPH}",
    f"<article><h1>Comments</h1><p>{ENGLISH_PARAGRAPH}</article>": f"Comments {ENGLISH_PARAGRAPH}",
}

EXTRA_PARAGRAPH = " ".join(
    ["When the wind turns in the night, it is the ropes that tell the crew."] * 4
)
SHORT_PARAGRAPH = (
    "The harbour master said that it was the highest tide in all of her years."
)


def section(name: str, text: str) -> str:
    return f'<section id="{name}"><h2>Part</h2><p>{text}</p><p>So it is.</p></section>'


# Pages where a class, ID, tag or link makes main content look like boilerplate, or vice versa.
MISLEADING_MARKUP_CASES = {
    **{
        f"<article>{STORY}{section(name, text)}</article>": f"{STORY_TEXT} Part {text} So it is."
        for name in ("related-work", "social-impact", "market-share")
        for text in (EXTRA_PARAGRAPH, SHORT_PARAGRAPH)
    },
    f'<article class="post share-enabled"><h2>Tides</h2><p>{ENGLISH_PARAGRAPH}<p>{ENGLISH_PARAGRAPH}</article>': STORY_TEXT,
    f'<article class="post comments-open"><h1>Tides</h1><p>{SHORT_PARAGRAPH}</article>': f"Tides {SHORT_PARAGRAPH}",
    f'<div class="post share-enabled"><h2>Tides</h2><p>{ENGLISH_PARAGRAPH}<p>{ENGLISH_PARAGRAPH}</div>': STORY_TEXT,
    f"<div>{STORY}</div><article><h2>Next</h2><p>{EXTRA_PARAGRAPH}</article>": STORY_TEXT,
    f"<div><h2>Tides</h2><p>{ENGLISH_PARAGRAPH}</div><article><h2>Next</h2><p>{SHORT_PARAGRAPH}</article>": f"Tides {ENGLISH_PARAGRAPH}",
    f'<article>{STORY}<pre>x = 1 <span class="hljs-comment"># one</span></pre></article>': f"{STORY_TEXT} x = 1 # one",
    f'<article>{STORY}<p><a href="/report">{SHORT_PARAGRAPH}</a></p>{NAV_LINKS_HTML}</article>': f"{STORY_TEXT} {SHORT_PARAGRAPH}",
    f"<main>{STORY}<h2>Discussion</h2><div><b>Ann</b><p>{EXTRA_PARAGRAPH}</div></main>": STORY_TEXT,
    f"<main>{STORY}<h2>Data</h2><p>{ENGLISH_PARAGRAPH}<h2>Discussion</h2><p>{EXTRA_PARAGRAPH}": f"{STORY_TEXT} Data {ENGLISH_PARAGRAPH} Discussion {EXTRA_PARAGRAPH}",
    f"<article>{STORY}<h2>Discussion</h2><p>{EXTRA_PARAGRAPH}</article>": f"{STORY_TEXT} Discussion {EXTRA_PARAGRAPH}",
    f'<article>{STORY}<div class="ad">{SHORT_PARAGRAPH}</div><p>{EXTRA_PARAGRAPH}<div id="comments"><p>{EXTRA_PARAGRAPH}': f"{STORY_TEXT} {EXTRA_PARAGRAPH}",
    f'<div>{STORY}</div><ol class="comment-list"><li><article>{f"<p>{EXTRA_PARAGRAPH}" * 9}': STORY_TEXT,
}


def generate_random_html(rng: random.Random, depth: int = 0) -> str:
    texts = [
        ENGLISH_PARAGRAPH,
        EXTRA_PARAGRAPH,
        GERMAN_PARAGRAPH,
        SHORT_PARAGRAPH,
        KEYWORDS,
        "So it is.",
        "© us",
        "3 comments",
        f'<a href="/">{SHORT_PARAGRAPH}</a>',
        NAV_LINKS_HTML,
    ]
    if depth and rng.random() < 0.25 * depth + 0.25:
        tag = rng.choice(["p", "p", "p", "p", "li", "h1", "h2"])
        return f"<{tag}>{rng.choice(texts)}</{tag}>"
    tag = (
        rng.choice("div div div div div section article main aside form".split())
        if depth
        else "body"
    )
    class_name = rng.choice(
        ["", "", "", "part", "part", "ad", "related-work", "comments"]
    )
    inner_html = "".join(
        generate_random_html(rng, depth + 1) for _ in range(rng.randint(1, 6))
    )
    return f'<{tag} class="{class_name}">{inner_html}</{tag}>'


def run_extraction(spark, pages) -> dict[str, str]:
    return dict(
        extract_main_text(samples.create_df(spark, enumerate(pages), PAGE_SCHEMA))
        .select("html", "text")
        .collect()
    )


def test_extracts_main_text_despite_misleading_markup(spark):
    assert run_extraction(spark, MISLEADING_MARKUP_CASES) == MISLEADING_MARKUP_CASES


def test_class_name_alone_does_not_drop_long_prose_in_main_content(spark):
    pages = [
        f'<{outer}>{STORY}<{inner} class="{word}"><h2>Part</h2><p>{EXTRA_PARAGRAPH}</{inner}><p>{ENGLISH_PARAGRAPH}</{outer}>'
        for word in ASIDE_WORDS
        for outer in ("article", "div", "body")
        for inner in ("div", "section")
    ]
    assert set(run_extraction(spark, pages).values()) == {
        f"{STORY_TEXT} Part {EXTRA_PARAGRAPH} {ENGLISH_PARAGRAPH}"
    }


def test_both_passes_match_reference_on_random_pages(spark):
    rng = random.Random(4)
    expected = {
        page: reference_main_text(page)
        for page in (generate_random_html(rng) for _ in range(1500))
    }
    assert len(set(expected.values())) > 500
    assert run_extraction(spark, expected) == expected


def test_extracts_expected_text_from_handwritten_pages(spark):
    pages = samples.with_conflicting_columns(
        samples.create_df(spark, [(None, page) for page in CASES] * 2, PAGE_SCHEMA),
        "text",
    )
    rows = collect_rows(extract_main_text(pages))
    samples.assert_conflicting_columns_preserved(rows)
    assert len(rows) == 2 * len(CASES)
    for row in rows:
        assert row["text"] == CASES[row["html"]]


def test_finds_main_content_regardless_of_container_names(spark):
    pages = samples.create_df(spark, enumerate(LAYOUT_CASES), PAGE_SCHEMA)
    assert dict(extract_main_text(pages).select("page_id", "text").collect()) == dict(
        enumerate(LAYOUT_CASES.values())
    )


def test_detects_comment_sections_from_heading_alone(spark):
    pages = samples.create_df(spark, enumerate(COMMENT_SECTION_CASES), PAGE_SCHEMA)
    assert dict(extract_main_text(pages).select("page_id", "text").collect()) == dict(
        enumerate(COMMENT_SECTION_CASES.values())
    )


def test_custom_stop_words_change_extracted_text(spark):
    pages = samples.create_df(
        spark, [(1, f"<p>{ENGLISH_PARAGRAPH}</p><p>{KEYWORDS}</p>")], PAGE_SCHEMA
    )
    assert extract_main_text(pages).first().text == ENGLISH_PARAGRAPH
    assert (
        extract_main_text(pages, ["the", "rope", "mast"]).first().text
        == f"{ENGLISH_PARAGRAPH} {KEYWORDS}"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(extract_main_text(samples.create_df(spark, [], PAGE_SCHEMA))) == []
    )


def article(page: dict) -> dict:
    inner_html = re.search("(?s)<article>(.*)</article>", page["html"])[1]
    text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
    return {**page, "text": text, "n_chars": len(text)}


def test_extracts_full_articles_from_sample_data(spark, small_dir):
    assert_same_rows(
        jobs.page_texts(spark, small_dir), map(article, read_rows(small_dir, "pages"))
    )


def test_extracts_most_articles_without_markup_hints(spark, data_root):
    pages = read_rows(str(data_root / "sf0.01"), "pages")
    stripped_pages = [
        re.sub(r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", page["html"])
        for page in pages
    ]
    rows = collect_rows(
        extract_main_text(
            samples.create_df(spark, enumerate(stripped_pages), PAGE_SCHEMA)
        )
    )
    assert (
        fmean(row["text"] == article(pages[row["page_id"]])["text"] for row in rows)
        > 0.9
    )
