"""Labelled pages for training the main-text model, put together from common page parts.

The words are made up.  What the model learns from are the elements, their names, the lengths
of texts and the order of parts.
"""

from __future__ import annotations

import random

# Names that sites give to parts around the main text.
ASIDE_NAMES = {
    "nav": "nav navbar navigation menu main-menu topnav breadcrumb breadcrumbs pagination pager tabs toc",
    "header": "header site-header masthead top-bar topbar branding logo page-header",
    "footer": "footer site-footer bottom copyright legal colophon page-footer",
    "aside": "sidebar side-bar widget widgets rail related related-posts recommended more-stories popular trending tags",
    "notice": "cookie cookies cookie-notice consent notice notices alert warning banner gdpr popup modal overlay "
              "newsletter subscribe paywall message announcement disclaimer",
    "ad": "ad ads advert adverts advertisement sponsored sponsor promo promotion ad-slot adsbox banner-ad",
    "comments": "comments comment comment-list commentlist comment-body responses replies reply discussion "
                "reader-comments user-comments feedback disqus thread",
    "share": "share sharing social social-links follow-us toolbar actions author-box byline meta post-meta",
}
MAIN_NAMES = "content main main-content post post-content entry entry-content article article-body story " \
             "story-body text body-text page-content".split()


def labelled_pages(count: int = 400, seed: int = 11) -> list[str]:
    """Pages whose main elements carry ``data-label="main"`` and others ``data-label="other"``."""
    rng = random.Random(seed)

    def words(low: int, high: int, end: str = ".") -> str:
        made = ("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))
        return " ".join(made).capitalize() + end

    def name(kind: str) -> str:
        return f'{rng.choice(["class", "class", "id"])}="{rng.choice(ASIDE_NAMES[kind].split())}"'

    def links() -> str:
        items = [f'<a href="/{i}">{words(1, 3, "")}</a>' for i in range(rng.randint(2, 6))]
        return f"<ul><li>{'</li><li>'.join(items)}</li></ul>" if rng.random() < 0.7 else " ".join(items)

    def heading() -> str:
        tag = rng.choice(["h2", "h3", "h4", "h5", "strong"])
        return f"<{tag}>{words(1, 4, '')}</{tag}>"

    def prose() -> str:
        return rng.choice([f"<p>{words(3, 60)}</p>", words(3, 40), f"<p>{words(1, 12, '')}</p>", f"<span>{words(2, 30)}</span>"])

    def other(kind: str) -> str:
        tag = {"nav": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"],
               "aside": ["aside", "div", "section"], "comments": ["section", "div", "ol"]}.get(kind, ["div", "div", "section", "aside"])
        tag = rng.choice(tag)
        named = "" if tag in ("nav", "header", "footer", "aside") and rng.random() < 0.6 else " " + name(kind)
        if kind == "comments":
            each = [f'<{t} {name(kind)}><b>{words(1, 2, "")}</b><p>{words(3, 50)}</p></{t}>'
                    for t in rng.choices(["div", "li", "article"], k=rng.randint(1, 3))]
            inside = heading() + "".join(each)
        elif kind in ("nav", "share"):
            inside = links()
        elif kind == "footer":
            inside = rng.choice(["&copy; ", "", "© "]) + prose() + rng.choice(["", links()])
        elif kind == "header":
            inside = rng.choice([f"<h1>{words(1, 4, '')}</h1>", f"<a href='/'>{words(1, 3, '')}</a>", prose()]) + rng.choice(["", links()])
        else:
            inside = rng.choice(["", heading()]) + rng.choice([prose(), prose() + prose(), links()])
        return f'<{tag}{named} data-label="other">{inside}</{tag}>'

    def form() -> str:
        return (f'<form data-label="other"><label>{words(1, 4, "")}</label><input name="q"><select><option>{words(1, 2, "")}'
                f'<option>{words(1, 2, "")}</select><p>{words(2, 15)}</p><button>{words(1, 2, "")}</button></form>')

    def paragraph() -> str:
        kind = rng.random()
        if kind < 0.70:
            return f"<p>{words(1, rng.choice([4, 10, 40, 100]))}</p>"
        if kind < 0.78:
            return f"<h2>{words(1, 8, '')}</h2>"
        if kind < 0.84:
            return f"<ul><li>{words(1, 20)}</li><li>{words(1, 20, '')}</li></ul>"
        if kind < 0.88:
            return f"<blockquote>{words(5, 40)}</blockquote>"
        if kind < 0.91:
            return f"<pre>{words(3, 30, '')}</pre>"
        if kind < 0.94:
            return f"<table><tr><th>{words(1, 2, '')}</th><td>{words(1, 5, '')}</td></tr></table>"
        if kind < 0.97:
            return f"<p><a href='/x'>{words(2, 8, '')}</a> {words(3, 30)}</p>"
        return f"<figure><img src='x'><figcaption>{words(3, 12)}</figcaption></figure>"

    def page() -> str:
        main = [f"<h1>{words(1, 14, rng.choice(['', '.']))}</h1>"] * (rng.random() < 0.9)
        for _ in range(rng.randint(0, 7)):
            main.append(paragraph())
            if rng.random() < 0.2:
                main.append(rng.choice([lambda: other("ad"), lambda: other("notice"), lambda: other("aside"), form])())
        if rng.random() < 0.3:
            main.append(other(rng.choice(["comments", "share", "footer"])))
        tag = rng.choice(["article", "article", "main", "div", "div", "section"])
        named = f' class="{rng.choice(MAIN_NAMES)}"' if tag in ("div", "section") or rng.random() < 0.3 else ""
        body = f'<{tag}{named} data-label="main">{"".join(main)}</{tag}>'
        if rng.random() < 0.3:
            body = f'<{rng.choice(["main", "div"])} class="{rng.choice(["wrapper", "container", "page", "layout"])}">{body}'
        before = [other(k) for k in ("header", "nav", "notice", "ad", "aside") if rng.random() < 0.4]
        after = [other(k) for k in ("share", "comments", "aside", "ad", "notice", "footer") if rng.random() < 0.4]
        if rng.random() < 0.25:
            rng.choice([before, after]).append(form())
        return "<body>" + "".join(before) + body + "".join(after) + "</body>"

    return [page() for _ in range(count)]
