"""Main texts of small pages, made up for the test."""

from vitalframe.llm.page_text import main_text, page_texts

PARAGRAPH = "Some plain sentence that belongs to the article &amp; goes on. "


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_leaves_out_what_surrounds_the_article():
    html = page(
        "<header>Site name</header><nav><ul><li><a href=/a>Menu</a></li></ul></nav><div class='cookie-notice'>We use "
        "cookies</div><article><h1>A  title</h1><script>var t='</p>';</script>"
        f"<p><b>First<br>line<p>{PARAGRAPH * 3}<div class=ad>Buy now</div><form><label>Mail</label></form><ul><li>one"
        "<li>t<i>w</i>o</ul></article><aside>More</aside><section id=comments><p>Nice!</p></section><footer>&copy; us</footer>")
    want = "A title First line " + " ".join([PARAGRAPH.replace("&amp;", "&").strip()] * 3) + " one two"
    assert main_text(html) == want


def test_finds_an_article_without_its_element():
    links = "".join(f"<li><a href=/{i}>Another page number {i}</a></li>" for i in range(30))
    html = page(f"<div><ul>{links}</ul></div><div><div><p>{PARAGRAPH * 5}</p><p>{PARAGRAPH * 4}</p></div></div>")
    assert main_text(html) == " ".join([PARAGRAPH.replace("&amp;", "&").strip()] * 9)


def test_keeps_articles_in_wrappers_with_telling_names():
    text = " ".join([PARAGRAPH.replace("&amp;", "&").strip()] * 6)
    inner = f"<p>{PARAGRAPH * 3}</p><p>{PARAGRAPH * 3}</p>"
    aside = "<div class=sidebar><p>Elsewhere</p></div><div id=comments class=comments-area><p>Nice!</p></div>"
    for wrapper in ("div class='layout has-sidebar'", "div class='content no-sidebar'", "div id=social-science", "form"):
        end = wrapper.split()[0]
        assert main_text(page(f"<{wrapper}><article>{inner}</article>{aside}</{end}>")) == text
        assert main_text(page(f"<{wrapper}><div>{inner}</div>{aside}</{end}>")) == text


def test_long_comments_do_not_replace_a_short_article():
    comments = "".join(f"<article class=comment><p>{PARAGRAPH * 4}</p></article>" for _ in range(9))
    html = page(f"<div class=has-sidebar><article><p>{PARAGRAPH}</p></article></div><div id=comments>{comments}</div>")
    assert main_text(html) == PARAGRAPH.replace("&amp;", "&").strip()


def test_keeps_all_sections_of_an_article():
    sections = "".join(f"<section>{''.join(f'<p>{k}{i} {PARAGRAPH * 5}</p>' for i in range(5))}</section>" for k in "ab")
    plain = " ".join(f"{k}{i} " + " ".join([PARAGRAPH.replace("&amp;", "&").strip()] * 5) for k in "ab" for i in range(5))
    menu = "<div>" + "".join(f"<a href=/{i}>Page {i}</a> " for i in range(20)) + "</div>"
    for tag in ("article", "main", "div"):
        html = page(f"{menu}<{tag}><h1>Heading</h1>{sections}<p><a href=/more>See also</a></p></{tag}><div>Imprint</div>")
        assert main_text(html).removesuffix(" See also") == "Heading " + plain


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", "<p>", "x"), (4, "u", "just text", "x"),
            (4, "u", "just text", "x"), (5, "u", deep, "x"), (6, "u", page("<nav>only menu</nav>"), "x"),
            (7, "u", "<p>" + "é " * 50_000, "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r for r in page_texts(df).collect()}
    assert [got[i]["text"] for i in range(1, 7)] == ["", "", "", "just text", "deep", ""]
    assert got[7]["n_chars"] == 99_999 and page_texts(df).count() == 8 and page_texts(df.limit(0)).count() == 0


def test_comments_longer_than_the_article_stay_out():
    """The blocks' names are usual ones; comments are made up."""
    names = ("comments", "comments-list", "comment-section", "commentlist", "comment-thread", "post-comments",
             "user-comments", "reader-comments", "disqus_thread", "reviews")
    article = f"<p>{PARAGRAPH * 2}</p><p>{PARAGRAPH * 2}</p>"
    text = " ".join([PARAGRAPH.replace("&amp;", "&").strip()] * 4)
    for name in names:
        for tag, inner in (("div", "div class=item"), ("ol", "li"), ("section", "article"), ("div", "p")):
            own = "".join(f"<{inner}>{PARAGRAPH * 3}</{inner.split()[0]}>" for _ in range(6))
            block = f"<{tag} class='{name}'>{own}</{tag}>"
            for outer in ("article", "main", "div"):
                if not (outer == "div" and inner == "article"):
                    assert main_text(page(f"<{outer}>{article}</{outer}>{block}")) == text, (name, tag, outer)
                    assert main_text(page(f"<{outer}>{article}{block}</{outer}>")) == text, (name, tag, outer)


def test_names_that_only_speak_of_comments_hide_nothing():
    text = " ".join([PARAGRAPH.replace("&amp;", "&").strip()] * 6)
    for name in ("has-comments", "post comments-open", "commentary", "sports-commentator"):
        assert main_text(page(f"<div class='{name}'><p>{PARAGRAPH * 6}</p></div><nav>Menu</nav>")) == text
