"""The visible text blocks of an HTML page, each with its place: in the article, or elsewhere."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that never hold article text.
SKIPPED = frozenset("""head title script style noscript template iframe object svg canvas nav header footer aside form
button select option textarea input label menu dialog""".split())
# Whole class and id names, and roles, that mark page furniture.
FURNITURE = frozenset("""ad ads adsbygoogle advert adverts advertisement advertising ad-banner ad-box ad-container ad-slot ad-unit
sponsor sponsored promo promotion banner sidebar side-bar menu main-menu nav navbar nav-bar navigation main-nav site-nav breadcrumb
breadcrumbs pagination pager cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice consent gdpr notice notices alert
newsletter newsletter-signup subscribe subscription signup sign-up login share sharing share-bar share-buttons social social-links
social-share related related-articles related-posts recommended popup modal overlay header site-header page-header footer site-footer
page-footer masthead complementary contentinfo search search-form widget""".split())
# The same for what readers wrote; unlike the others they hide even an article element inside them.
COMMENTS = frozenset("""comment comments comment-list comment-section comments-area comments-section reader-comments user-comments
disqus disqus_thread reply replies""".split())
ARTICLE = frozenset(["article", "main"])
BLOCKS = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag that ends an open element of the same kind, as the HTML standard has it.
SELF_CLOSING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
                "th": ("td", "th"), "option": ("option",)}


class _Open(NamedTuple):
    """An open element: what it adds to the counts of skipped and article elements, and furniture that it suspends."""

    tag: str
    hidden: bool = False
    furniture: bool = False
    article: bool = False
    suspended: int = 0


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.hidden = self.furniture = self.article = 0
        self.text: list[str] = []
        self.blocks: list[tuple[str, bool]] = []

    def _end_block(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                self.blocks.append((text, self.article > 0))
            self.text = []

    def _pop(self, count: int) -> None:
        for element in self.open[len(self.open) - count:][::-1]:
            self.hidden -= element.hidden
            self.furniture += element.suspended - element.furniture
            self.article -= element.article
        del self.open[len(self.open) - count:]

    def _close(self, tags: tuple[str, ...], limits: frozenset[str]) -> None:
        """End the innermost open element among ``tags``, unless one of ``limits`` lies between."""
        for depth, element in enumerate(reversed(self.open), 1):
            if element.tag in tags:
                return self._pop(depth)
            if element.tag in limits:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._close(("p",), BLOCKS - {"p"})
        elif tag in ("br", "td", "th", "img"):
            self.text.append(" ")
        if tag in SELF_CLOSING:
            self._close(SELF_CLOSING[tag], frozenset(["ul", "ol", "dl", "table", "select"]))
        if tag in VOID:
            return
        names = {name for key, value in attrs if key in ("class", "id", "role") for name in (value or "").lower().split()}
        hidden = tag in SKIPPED or any(key == "hidden" for key, _ in attrs) or not COMMENTS.isdisjoint(names)
        article = tag in ARTICLE
        furniture = not article and tag not in ("html", "body") and not FURNITURE.isdisjoint(names)
        # A class on an element around the article is about the page's layout, not about the article.
        suspended = self.furniture if article and not self.article else 0
        self.open.append(_Open(tag, hidden, furniture, article, suspended))
        self.hidden += hidden
        self.furniture += furniture - suspended
        self.article += article

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._close((tag,), frozenset() if tag in ("html", "body", *ARTICLE) else ARTICLE if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.hidden and not self.furniture:
            self.text.append(data)


def text_blocks(html: str) -> list[tuple[str, bool]]:
    """Blocks in page order, white space reduced to single spaces, with whether each is in the article.

    Page furniture (menus, adverts, forms, comments, scripts and the like) is left out. Unclosed and
    misnested elements are closed where the HTML standard closes them; a page cut off anywhere is read to
    its end.
    """
    parser = _Blocks()
    last = html.rfind("<")
    if re.match("[a-zA-Z/!]", html[last + 1:last + 2]) and ">" not in html[last:]:
        html = html[:last]  # a tag that the page's end cuts off
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks
