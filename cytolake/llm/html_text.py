"""Main text of web pages, chosen by the text that gathers on each tag path.

Every block of text has a path of block tags from the root. Length and
punctuation are summed per path, smoothed over neighbouring blocks in page
order, fused into one score and averaged over the path's container, so that
its number of blocks does not matter. Containers whose score reaches a share of
the main one's are content, with all that lies under them and with the whole
article or main element around them. Parts that HTML or their class names mark
as menus, notices, adverts, forms or comments never count.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A container is content from this share of the main container's score on.
CONTENT_SHARE = 0.25

# Elements that break a line of text; all others are part of a line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup: it ends at their own end tag only.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
# Elements inside a line or the head whose content is markup, but not text of the page.
INLINE_APART = frozenset("template noscript svg math select button object".split())
# Stands before the name of such an element that has no end tag of its own.
UNCLOSED = "?"
# Elements that never hold the main text.
APART = frozenset("nav footer aside form menu dialog head".split())
APART_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form".split())
# Whole class names and ids that mark such parts; a longer name that only contains one of them does not.
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsors sponsored promo promos promotion banner sidebar side-bar "
    "menu nav navbar nav-bar navigation main-nav site-nav nav-menu main-menu footer site-footer page-footer "
    "adsbygoogle ad-slot ad-container ad-banner breadcrumb breadcrumbs bread-crumb bread-crumbs cookie cookies cookie-banner cookie-notice cookie-consent "
    "consent notice alert popup modal newsletter subscribe share share-buttons sharing social social-links social-share widget "
    "pager pagination login signup".split()
)
# Names that mark the head of the page outside an article, but the article's own head inside one.
HEADER_NAMES = frozenset("header masthead site-header page-header".split())
# Parts that hold articles of their own: replies and suggestions.
OTHERS = frozenset("aside nav footer menu dialog".split())
OTHERS_NAMES = frozenset(
    "related related-posts related-articles recommended recommendations comment comments comment-list comments-area "
    "comments-section replies disqus disqus_thread".split()
)
# Words that name only the box round a part, and words that say that a part is absent or elsewhere.
BOX_WORDS = frozenset("area bar block box container inner list message panel section wrap wrapper".split())
NOT_WORDS = frozenset("has hide hides no not with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))",
    re.S,
)
ATTRIBUTE = re.compile(r"([\w-]+)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.S)
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；]")


def _part_name(name: str) -> str:
    """What a class name or id calls a part: its last word without words for boxes, such as comments in user-comments-list."""
    words = re.split("[-_]+", name)
    if not NOT_WORDS.isdisjoint(words):
        return name
    while len(words) > 1 and words[-1] in BOX_WORDS:
        words.pop()
    return words[-1]


def _stands_apart(tag: str, rest: str, in_article: bool) -> int:
    """1 if the element is set apart, 2 if it also holds articles other than the page's own, else 0."""
    if tag in APART or (tag == "header" and not in_article):
        return 2 if tag in OTHERS else 1
    if len(rest) < 3:
        return 0
    apart = 0
    for m in ATTRIBUTE.finditer(rest):
        name, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if name in ("class", "id") and tag not in ("html", "body", "main", "article") and tag not in HEADINGS:
            names = value.split()
            names += [part for part in map(_part_name, names) if part not in HEADER_NAMES]
            if not OTHERS_NAMES.isdisjoint(names):
                return 2
            if not APART_NAMES.isdisjoint(names) or not in_article and not HEADER_NAMES.isdisjoint(names):
                apart = 1
        if name == "hidden" or name == "role" and value in APART_ROLES:
            apart = 1
        if name == "style" and "display:none" in value.replace(" ", ""):
            apart = 1
    return apart


def text_blocks(page: str, around: frozenset[int] = frozenset()) -> tuple[list[str], list[int], list[int], list[int], list[int]]:
    """Blocks of text outside set-apart parts, the tag path of each, every path's parent and outermost article or main (or 0),
    and the paths of main headings.

    An element that holds the page's article or main element is never set apart. Where such an element is only found in a
    set-apart part, the page is read again with the places of the elements ``around`` it.
    """
    parent, article, number = [0], [0], {}
    stack = [("", 0, 0, 0)]  # tag, path, set apart, place in the page
    seen, covered, ends = set(), {"main": set(), "article": set()}, {}
    blocks, paths, line = [], [], []

    def end_line():
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            blocks.append(text)
            paths.append(stack[-1][1])
        line.clear()

    def close(depth):
        end_line()
        del stack[depth:]

    at, size = 0, len(page)
    while at < size:
        m = TAG.search(page, at)
        if not stack[-1][2]:
            line.append(page[at : m.start() if m else size])
        if not m:
            break
        at = m.end()
        if m[2] is None:
            continue
        tag, rest = m[2].lower(), m[3]
        if m[1]:
            if tag in BLOCKS or tag in INLINE_APART:
                names = (tag, UNCLOSED + tag)
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in names), 0)
                if tag in INLINE_APART:
                    if depth:
                        del stack[depth:]
                elif depth:
                    close(depth)
                else:
                    end_line()
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else size
        elif tag in INLINE_APART:
            if tag in ("svg", "math") and rest.endswith("/>"):
                continue
            # Without an end tag before the next such element, it ends where the next block starts or the one around it ends.
            if at > ends.get(tag, (0, True))[0]:
                end = re.compile(rf"<(/?){tag}(?=[\s/>])", re.I).search(page, at)
                ends[tag] = (end.start(), bool(end[1])) if end else (size, False)
            if tag in ("button", "select") and stack[-1][0] == UNCLOSED + tag:
                stack.pop()
            stack.append((tag if ends[tag][1] else UNCLOSED + tag, stack[-1][1], 2, m.start()))
        elif tag == "br":
            line.append(" ")
        elif tag in BLOCKS or tag == "head":
            while stack[-1][0].startswith(UNCLOSED):
                stack.pop()
            end_line()
            # A block ends an open paragraph, an item an open item.
            if stack[-1][0] == "p" or stack[-1][0] == tag and tag in ("li", "dd", "dt", "td", "th", "tr"):
                close(len(stack) - 1)
            if tag == "body":
                while stack[-1][0] == "head":
                    stack.pop()
            if tag in VOID or rest.endswith("/>") and tag == "hr":
                continue
            above = stack[-1]
            path = number.setdefault((above[1], tag), len(parent))
            if path == len(parent):
                parent.append(above[1])
                article.append(article[above[1]] or (path if tag in ("article", "main") else 0))
            apart = above[2]
            if apart < 2 and m.start() not in around:
                apart = max(apart, _stands_apart(tag, rest[:-1], article[above[1]] > 0))
            if tag in covered:
                if not above[2]:
                    seen.add(tag)
                elif tag == "main" or above[2] < 2:
                    k = len(stack) - 1
                    while k and stack[k][3] not in covered[tag]:
                        covered[tag].add(stack[k][3])
                        k -= 1
            stack.append((tag, path, apart, m.start()))
    end_line()
    if not around:
        inside = covered["main"] if "main" not in seen else ()
        inside = inside or (covered["article"] if not seen else ())
        if inside:
            return text_blocks(page, frozenset(inside))
    return blocks, paths, parent, article, [path for (_, tag), path in number.items() if tag == "h1"]


def main_text(page: str) -> str:
    """The main text of one page: its content blocks in page order, one line each."""
    blocks, paths, parent, article, headings = text_blocks(page)
    if not blocks:
        return ""
    path = np.array(paths)
    length = np.array([len(b) for b in blocks], dtype=float)
    marks = np.array([len(PUNCTUATION.findall(b)) for b in blocks], dtype=float)
    nodes = np.maximum(np.bincount(path, minlength=len(parent)), 1)
    ratio = (np.bincount(path, length, len(parent)) / nodes)[path]
    pauses = (np.bincount(path, marks, len(parent)) / nodes)[path]
    smooth = lambda x: np.convolve(np.pad(x, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")
    fused = smooth(ratio) * (1 + smooth(pauses))
    up = np.array(parent)
    score = np.bincount(up[path], fused, len(parent)) / np.maximum(np.bincount(up[path], minlength=len(parent)), 1)
    # The main container has the most text; it lies in an article or main element if the page has one.
    around = np.array(article)[path]
    weight = fused * (around > 0) if around.any() else fused
    main = np.bincount(up[path], weight, len(parent)).argmax()
    content = (score > 0) & (score >= CONTENT_SHARE * score[main])
    for i in range(1, len(parent)):  # parents come first
        content[i] |= content[up[i]]
    keep = content[up[path]]
    keep |= (around > 0) & np.isin(around, around[keep])
    if not around.any():
        # A page without an article element may have the headline beside the container of its text, or further out.
        above = {0}
        while main:
            above.add(main)
            main = up[main]
        keep |= np.isin(path, [h for h in headings if up[h] in above])
    return "\n".join(b for b, kept in zip(blocks, keep) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars.

    ``pages`` has page_id, url and html; other columns are ignored. White
    space inside a block is one space, blocks are joined by a line break. A
    page that is null, empty or without text gives an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
