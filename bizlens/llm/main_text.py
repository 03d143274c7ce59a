"""Main text of web pages by scoring the element tree.

Each block of text passes points for its length and commas to the elements
above it, more to near ones. A container's points are discounted by the
share of its text that lies in links. The container with the most points is
kept, together with siblings that score close to it or read like prose.
Navigation, headers and footers of the site, sidebars, notices, adverts,
forms, scripts, styles and reader comments are removed first.

Markup is read leniently, as browsers do: unclosed paragraphs and list items
end where the next one begins, stray end tags are ignored, and a page cut
off in the middle of a tag ends before it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from bizlens.session import ship_package

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_SPACE = re.compile(r"\s+")

# Elements whose content is raw text, not markup.
_RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "title", "svg", "math", "object"}
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = set(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table caption thead "
    "tbody tfoot tr td th figure figcaption address center details summary header footer nav aside form fieldset dialog hgroup menu search".split()
)
_REMOVED = {"nav", "footer", "aside", "form", "dialog", "menu", "search", "button", "select", "head"}
_CONTAINERS = {"body", "main", "article", "section", "div", "td", "blockquote"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Words in class, id and role values that mark parts around an article.
_AROUND = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice popup modal newsletter subscribe subscription signup "
    "login share sharing social related recommended comment comments disqus replies respond pagination pager toolbar complementary contentinfo".split()
)
# Words that say nothing about what a part holds. A name marks page furniture
# only if all of its words do or say nothing: "site-footer" does, "no-sidebar"
# and "market-share" don't.
_NEUTRAL = set("site page main top bottom left right global box bar area list block section widget wrapper container inner outer slot unit links post item js".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Element:
    __slots__ = ("tag", "parent", "children", "points", "chars", "linked", "removed")

    def __init__(self, tag: str, parent: _Element | None, removed: bool):
        self.tag, self.parent, self.removed = tag, parent, removed
        self.children: list = []  # elements and pairs (text, in a link)
        self.points = self.chars = self.linked = 0.0


def _is_around(tag: str, attributes: str, parent: _Element) -> bool:
    """Whether an element is page furniture rather than content."""
    if tag in _REMOVED:
        return True
    if tag == "header":  # the header of an article holds its heading
        while parent is not None and parent.tag not in ("article", "main"):
            parent = parent.parent
        return parent is None
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    if _HIDDEN.search(attributes):
        return True
    for name in " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).split():
        words = {w.lower() for w in _WORDS.findall(name)}
        if words & _AROUND and words <= _AROUND | _NEUTRAL:
            return True
    return False


def _parse(page: str) -> list[_Element]:
    """The page's elements, each after the one that holds it."""
    root = here = _Element("html", None, False)
    elements = [root]
    at, end, links = 0, len(page), 0

    def text(piece: str) -> None:
        if piece and not here.removed:
            here.children.append((html.unescape(piece), links > 0))

    while at < end:
        found = _MARKUP.search(page, at)
        if not found:
            # A tag that never closes, as in a page cut short, isn't text.
            text(page[at:])
            break
        text(page[at : found.start()])
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if not tag:
            continue
        if tag in _RAW and not closing:
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = close.end() if close else end
        elif tag == "a":
            links = 0 if closing else 1
        elif tag in ("br", "hr"):
            text(" ")
        elif tag not in _BLOCKS and tag not in _REMOVED or tag in _VOID or tag in ("html", "head", "body") and closing:
            continue
        elif closing:
            node = here
            while node.parent is not None and node.tag != tag:
                if tag == "p" and node.tag != "p" or node.tag in ("article", "td", "th") and tag not in ("main", "section", "div", "body", "table", "tr"):
                    node = root
                    break
                node = node.parent
            if node.parent is not None:
                here, links = node.parent, 0
        elif tag == "html":
            continue
        else:
            if here.tag == "p" or here.tag in _HEADINGS and tag in _HEADINGS:
                here = here.parent
            if tag == "body" and here.tag == "head":
                here = here.parent
            own = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th")}.get(tag, ())
            while here.tag in own:
                here = here.parent
            node = _Element(tag, here, here.removed or _is_around(tag, found[3], here))
            here.children.append(node)
            elements.append(node)
            here, links = node, 0
    return elements


def _blocks(top: _Element) -> Iterator[tuple[_Element, str, int]]:
    """Runs of text between block boundaries below `top`, in page order,
    with the element that holds them and the characters inside links."""
    stack = [(top, 0)]
    run: list[tuple[str, bool]] = []

    def close(node: _Element):
        block = _SPACE.sub(" ", "".join(t for t, _ in run)).strip()
        linked = sum(len(t) for t, a in run if a)
        run.clear()
        return (node, block, min(linked, len(block)))

    while stack:
        node, k = stack.pop()
        while k < len(node.children):
            child = node.children[k]
            k += 1
            if isinstance(child, tuple):
                run.append(child)
            elif not child.removed:
                if run:
                    yield close(node)
                stack.append((node, k))
                node, k = child, 0
        if run:
            yield close(node)


def extract(page: str) -> str:
    """The main text of a page: one line per block, white space inside a
    block turned into single spaces. Empty if the page has no text."""
    elements = _parse(page)
    for node, block, linked in _blocks(elements[0]):
        if block:
            node.points += 1 + block.count(",") + block.count("，") + min(len(block) / 100, 3)
            node.chars += len(block)
            node.linked += linked
    # Every container passes half of its points on, other elements all.
    for node in reversed(elements[1:]):
        if node.chars:
            node.parent.points += node.points / 2 if node.tag in _CONTAINERS else node.points
            node.parent.chars += node.chars
            node.parent.linked += node.linked
    candidates = [e for e in elements if e.chars and (e.tag in _CONTAINERS or e.parent is None)]
    if not candidates:
        return ""
    weight = {"article": 2.0, "main": 1.5}
    score = lambda e: e.points * weight.get(e.tag, 1.0) * (1 - e.linked / e.chars)
    best = max(candidates, key=score)
    article = best
    while article is not None and article.tag not in ("article", "main"):
        article = article.parent
    # What a page itself marks as its article is kept whole.
    kept = [article or best]
    if article is None and best.parent is not None:
        least = max(2.0, 0.2 * score(best))
        kept = [e for e in best.parent.children if e is best or isinstance(e, _Element) and not e.removed and e.chars and (
            score(e) >= least if e.tag in _CONTAINERS else e.linked < 0.25 * e.chars and (e.chars > 80 or e.tag in _HEADINGS)
        )]
    return "\n".join(block for e in kept for _, block, _ in _blocks(e) if block)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_chars` for every page row.

    A NULL page counts as empty; a page without text gives an empty string.
    Repeated rows are extracted each on its own.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [extract(p or "") for p in part["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
