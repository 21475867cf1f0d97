import random

import pytest

from kiosque.llm.html_extraction import extract_main_text
from tests.llm.made_up import prose
from tests.support import rows

# Synthetic (HTML, expected main text) pairs. Some pages are deliberately malformed.
SINGLE_PAGE_CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "no markup": (" un \n deux ", "un deux"),
    "only clutter": (
        "<nav>a</nav><footer>b</footer><ul><li><a href=/>Accueil</a></ul>",
        "",
    ),
    "references": (
        "<p>&lt;b&gt; &amp;amp; &#233;&#x1F534;&nbsp;&eacute &nope; 1 < 2",
        "<b> &amp; é🔴 é &nope; 1 < 2",
    ),
    "endless reference": (f"<p>a&#{'9' * 5000};b", "a�b"),
    "inline elements": (
        "<P>un <B>de</b>ux<br/>trois<img alt='a > b'></P>",
        "un deux trois",
    ),
    "scripts": (
        '<title>t</title><style>p>a{}</style><script>w("</p>")</SCRIPT ><!-- <p>c -->un',
        "un",
    ),
    "left-out end tags": (
        "<p><b>un<p>deux<ul><li>a<li>b</ul><table><tr><td>c<td>d",
        "un\n\ndeux\n\na\n\nb\n\nc\n\nd",
    ),
    "stray and cut-off tags": ("</div></>un</b> deux<a href='x", "un deux"),
    "misnested tags": ("<b><p>un</b> deux</p>", "un deux"),
    "text around blocks": (
        "<div>un<p>deux</p>trois<hr>quatre</div>",
        "un\n\ndeux\n\ntrois\n\nquatre",
    ),
    "repeated paragraphs": (
        "<article><p>un<p>un<p><a href=/>lien</a></article>",
        "un\n\nun\n\nlien",
    ),
    "announced clutter": (
        "<header>Site</header><div id=cookie-notice>Oui ?</div><main><article><header><h1>Titre</h1></header>"
        "<p>un<span hidden>caché</span></p><div class='slot ad'>Achetez</div><form>Nom<input></form><p>deux</p>"
        "<section class=comments><article>Bravo</article></section></article><aside>Voir</aside></main>",
        "Titre\n\nun\n\ndeux",
    ),
    "names in camel case": (
        "<div CLASS=cookieBanner>Oui ?</div><div class=articleHeader>Titre</div><p>un<div id=commentList>Bravo</div>",
        "Titre\n\nun",
    ),
    "headings named after their words": (
        "<p>un<h2 id=related-work>Travaux</h2><p>deux",
        "un\n\nTravaux\n\ndeux",
    ),
    "comments in code": (
        "<pre>x = 1 <span class='token comment'># un</span></pre>",
        "x = 1 # un",
    ),
    "misleading wrappers": (
        "<form><div class='sidebar-left'><main><p>un</p></main><p>à côté</div></form>",
        "un",
    ),
    "unannounced comments": (
        "<div id=a><h1>Site</h1></div><div id=b><h1>Titre</h1><p>un deux trois<p>quatre</div><div id=c><p>Bravo</div>",
        "Titre\n\nun deux trois\n\nquatre",
    ),
    "comments as articles": (
        "<article><h1>Titre</h1>un</article><article>Un long avis</article>",
        "Titre\n\nun",
    ),
    "heading before the article": (
        "<p>Météo<h1>Titre</h1><article>un deux</article><p>Bravo",
        "Titre\n\nun deux",
    ),
    "article in equal parts": (
        "<div class=a><h1>Titre</h1><p>un deux trois<p>quatre</div><div class=a>cinq</div>",
        "Titre\n\nun deux trois\n\nquatre\n\ncinq",
    ),
    "deep nesting": ("<div><span>" * 20_000 + "fond", "fond"),
    "very long": (
        "<article>" + "<p>un deux</p>" * 50_000,
        "\n\n".join(["un deux"] * 50_000),
    ),
}


def extract_texts(spark, pages):
    df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)], "n long, url string, html string"
    )
    return [text for _, text in sorted(rows(extract_main_text(df), "n", "text"))]


@pytest.fixture(scope="module")
def single_texts(spark):
    return dict(
        zip(
            SINGLE_PAGE_CASES,
            extract_texts(
                spark, [(None, html) for html, _ in SINGLE_PAGE_CASES.values()]
            ),
        )
    )


@pytest.mark.parametrize("case", SINGLE_PAGE_CASES)
def test_extracts_main_text_without_site_template(single_texts, case):
    assert single_texts[case] == SINGLE_PAGE_CASES[case][1]


def test_removes_boilerplate_subtrees_only_on_hosts_where_they_recur(
    spark, as_if_large
):
    rng = random.Random(0)

    def make_paragraph():
        return " ".join(prose(rng, 30).split())

    tagline = make_paragraph()
    legal_notice = make_paragraph()
    shared_quote = make_paragraph()

    def render_page(blocks):
        body = "".join(f"<p>{block}</p>" for block in blocks)
        return f"<div><div class=x{rng.random()}><p>{tagline}</div><div>{body}<p>{legal_notice}</p></div></div>"

    articles = [
        [make_paragraph(), shared_quote if i < 4 else make_paragraph()]
        for i in range(20)
    ]
    articles += [articles[-1]] * 40
    hosts = ["https://www.phare.example", "HTTP://PHARE.example:80", "phare.example"]
    pages = [
        (f"{rng.choice(hosts)}/{i}", render_page(blocks))
        for i, blocks in enumerate(articles)
    ]
    pages += [
        ("https://phare.example/vide", render_page([])),
        ("https://autre.example/", f"<p>{tagline}<p>{legal_notice}"),
    ]
    assert extract_texts(spark, pages) == [
        *map("\n\n".join, articles),
        "",
        f"{tagline}\n\n{legal_notice}",
    ]
