"""Labelled web pages for training, put together from common ways to build a page.

The parts and their names below are typical of blogs, news sites and shops. Each
generated page combines some of them around an article, with words taken from
given texts, so labels are known for every piece of text. The pages are made up
and serve only to fit a model.
"""

from __future__ import annotations

import random

# Elements around the article, the innermost last. Most sites name one of them.
ARTICLES = [
    ["article"], ["main"], ["main", "article"], ["article class='post'"], ["div class='content'"], ["div id='content'", "div"],
    ["div class='article-body'"], ["div id='main'", "div class='post-content'"], ["section class='entry-content'"],
    ["div class='story'"], ["div class='page'", "div class='text'"], ["div role='main'"], ["table", "tr", "td class='body'"],
    ["div class='container'", "article itemprop='articleBody'"], ["div class='wrapper'", "main class='content'"], ["div"],
]

# Other parts of a page. {menu} becomes short linked items, {items} the same as
# a list, {words} a few words and {prose} a paragraph or two.
PARTS = [
    "<nav>{items}</nav>", "<nav class='menu'>{menu}</nav>", "<ul class='menu'>{menu}</ul>", "<div id='navigation'>{items}</div>",
    "<div class='navbar'>{menu}</div>", "<div class='breadcrumbs'>{menu}</div>", "<div class='topbar'>{words}</div>",
    "<header><a href='/'>{words}</a></header>", "<header class='site-header'><h1>{words}</h1><p>{words}</p></header>",
    "<div class='header'><h2>{words}</h2>{menu}</div>", "<div id='header'>{prose}</div>", "<header>{prose}</header>",
    "<footer>&copy; {words} &middot; {prose}</footer>", "<footer class='site-footer'>{prose}{items}</footer>",
    "<div class='footer'>{prose}</div>", "<div id='footer'>&copy; {words}</div>", "<div class='copyright'>{words}</div>",
    "<aside>{prose}</aside>", "<aside class='sidebar'><h3>{words}</h3>{items}</aside>", "<div class='sidebar'>{prose}</div>",
    "<div id='sidebar'><h3>{words}</h3><p>{prose}</p></div>", "<div class='widget'><h4>{words}</h4>{prose}</div>",
    "<div class='related'><h3>{words}</h3>{items}</div>", "<section class='related-posts'>{items}</section>",
    "<div class='notice'>{prose}</div>", "<div class='cookie-notice'><p>{prose}</p><button>{words}</button></div>",
    "<div id='cookies'>{prose}</div>", "<div class='cookie-banner'>{words}</div>", "<div class='consent'>{prose}</div>",
    "<div class='alert'>{words}</div>", "<div role='alert'>{prose}</div>", "<p class='notice'>{prose}</p>",
    "<div class='disclaimer'><p>{prose}</p></div>", "<dialog>{prose}</dialog>", "<div class='popup modal'>{prose}</div>",
    "<div class='ad'>{prose}</div>", "<div class='ads'>{words}</div>", "<div class='advert'><p>{prose}</p></div>",
    "<div class='advertisement'>{prose}</div>", "<section class='sponsored'><h3>{words}</h3><p>{prose}</p></section>",
    "<div class='promo'><p>{prose}</p></div>", "<p class='ad'>{prose}</p>", "<div class='banner'>{words}</div>",
    "<form><label>{words}</label><input name='q'><button>{words}</button></form>", "<form class='search'><p>{prose}</p></form>",
    "<form action='/subscribe'><p>{prose}</p><input type='email'><button>{words}</button></form>",
    "<div class='newsletter'><p>{prose}</p></div>", "<div class='login'>{words}</div>", "<div class='share'>{menu}</div>",
    "<div class='social-links'>{menu}</div>", "<div class='pagination'>{menu}</div>", "<div class='tags'>{menu}</div>",
    "<section class='comments'><h2>{words}</h2><div class='comment'><p>{prose}</p></div></section>",
    "<div id='comments'><ol><li><b>{words}</b><p>{prose}</p></li><li><p>{prose}</p></li></ol></div>",
    "<section id='comments'><article class='comment'><h4>{words}</h4><p>{prose}</p></article></section>",
    "<ul class='comment-list'><li>{prose}</li><li>{prose}</li></ul>", "<div class='reader-comments'><p>{prose}</p></div>",
    "<div class='masthead'>{words}</div>", "<div class='site-nav'>{menu}</div>", "<div class='toolbar'>{menu}</div>",
    "<div class='gdpr'>{prose}</div>", "<div class='privacy policy'>{prose}</div>", "<div class='adsbygoogle'>{prose}</div>",
    "<div class='ad-slot'>{words}</div>", "<div class='dfp-ad'>{prose}</div>", "<div class='bottom legal'>{prose}</div>",
    "<div class='colophon'>{prose}</div>", "<div class='rightcol'><h4>{words}</h4>{items}</div>", "<div class='rail'>{prose}</div>",
    "<div class='subscribe signup'><p>{prose}</p></div>", "<div class='announcement'>{prose}</div>", "<div class='warning'>{prose}</div>",
    "<div class='message info'>{prose}</div>", "<div class='paywall'>{prose}</div>", "<div class='recommended'>{items}</div>",
    "<div id='disqus_thread'><p>{prose}</p></div>", "<div class='discussion'><p>{prose}</p><p>{prose}</p></div>",
    "<section class='user-comments'><h3>{words}</h3><p>{prose}</p></section>", "<div class='feedback'><p>{prose}</p></div>",
    "<div class='comment'>{prose}</div>", "<div class='replies responses'><p>{prose}</p></div>", "<div class='reviews'><p>{prose}</p></div>",
]

# Blocks of an article besides plain paragraphs.
BLOCKS = [
    "<h2>{words}</h2>", "<h3>{words}</h3>", "<ul><li>{words}</li><li>{prose}</li></ul>", "<ol><li>{prose}</li></ol>",
    "<blockquote><p>{prose}</p></blockquote>", "<blockquote>{prose}</blockquote>", "<pre>{words}</pre>", "<p><b>{prose}<br>",
    "<figure><img src='a.png'><figcaption>{words}</figcaption></figure>", "<p>{words}</p>", "<div>{prose}</div>",
    "<table><tr><th>{words}</th><td>{words}</td></tr></table>", "<section><h2>{words}</h2><p>{prose}</p></section>",
    "<p>{words} <a href='/x'>{words}</a> {prose}</p>", "<dl><dt>{words}</dt><dd>{prose}</dd></dl>",
]


def labelled_pages(texts: list[str], pages: int = 600, seed: int = 7) -> list[str]:
    """``pages`` generated pages with ``data-main`` labels, worded by ``texts``."""
    rng = random.Random(seed)
    words = [w for t in texts for w in t.replace("<", " ").replace("&", " ").split()] or ["text"]

    def some(least: int, most: int) -> str:
        n = rng.randint(least, most)
        start = rng.randrange(max(1, len(words) - n))
        return " ".join(words[start : start + n])

    def fill(part: str) -> str:
        def menu(around: str) -> str:
            return "".join(around.format(f"<a href='/x'>{some(1, 3)}</a>") for _ in range(rng.randint(2, 7)))

        while "{" in part:
            for slot, text in (
                ("{items}", "<ul>" + menu("<li>{}</li>") + "</ul>"),
                ("{menu}", menu("{} ")),
                ("{words}", some(1, 8)),
                ("{prose}", some(5, 60) + rng.choice([".", ".", ".", ""])),
            ):
                part = part.replace(slot, text, 1)
        return part

    def page() -> str:
        body = [f"<h1>{some(2, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 8)):
            body.append(fill(rng.choice(BLOCKS)) if rng.random() < 0.3 else f"<p>{some(1, 120)}.</p>")
            if rng.random() < 0.08:
                body.append(_labelled(fill(rng.choice(PARTS))))
        around = rng.choice(ARTICLES)
        opened = "".join(f"<{e}>" for e in around[:-1]) + f"<{around[-1]} data-main='yes'>"
        closed = "".join(f"</{e.split()[0]}>" for e in reversed(around))
        before, after = ([fill(rng.choice(PARTS)) for _ in range(rng.randint(0, 5))] for _ in range(2))
        return "<html><body>" + "".join(before) + opened + "".join(body) + closed + "".join(after) + "</body></html>"

    return [page() for _ in range(pages)]


def _labelled(part: str) -> str:
    """A part inside an article, labelled as no part of its text."""
    end = part.index(">")
    return f"{part[:end]} data-main='no'{part[end:]}"
