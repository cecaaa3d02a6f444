"""Main text of web pages by composite text density.

Each element's density is its characters per tag, lowered where much of the
text is links. The element whose children have the largest sum of densities
holds the article, or its parent if several children of that hold article text;
the least density on the way up to and including the body is the threshold that
further parts of the page must reach. Menus, forms, adverts, notices,
reader comments and the like are cut by element name or by a whole class, id or
role name before densities are computed. Inside an article only adverts and
comments are cut by such names, and elements around the article never are. Of an
article's own header its headings stay.

Null and empty pages give an empty text. Unclosed and stray tags are tolerated.
Repeated rows each get a result.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.tables import map_batches, table

_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
#: The rest of a tag. Quotes only count after an equals sign; no step is ever taken back.
_ATTRIBUTES = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+)>""")
_LABEL = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style textarea title noscript template iframe svg object".split())
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
              "span strike strong sub sup time tt u var wbr math mfrac mi mn mo mrow msqrt msub msup mtext".split())
_NOISE_TAGS = set("nav header footer aside form button select dialog menu head".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Names of a class, id or role, or words that make up a whole name, of parts around the article.
_NOISE_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
                   "cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice popup "
                   "promo promoted related search share sharing sidebar social sponsor sponsored subscribe "
                   "widget".split())
#: Words that such a name may have besides: "related-posts", but not "related-work".
_FILL_WORDS = set("area articles bar box buttons icons links list posts site slot unit".split())
#: Of these, the ones that are clear inside an article too.
_CLEAR_WORDS = set("ad ads advert advertisement adverts comment comments disqus sponsored".split())
#: Words that name reader comments, and those that such a name may have besides.
_COMMENT_WORDS = set("comment comments disqus".split())
_COMMENT_FILL_WORDS = _FILL_WORDS | set("all article block container content feed post reader readers section thread "
                                        "threads user users wrapper".split())
_WHOLE = set("html body main article".split())
_ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPE = {"ul", "ol", "dl", "table", "div", "article", "section", "body", "main", "blockquote"}


def _names(attributes: str) -> Iterator[tuple[str, set[str]]]:
    """Kind (class, id or role) and words of each name of an element."""
    for kind, value in _LABEL.findall(attributes):
        for name in value.strip("\"'").lower().split():
            yield kind.lower(), set(re.split(r"[-_]+", name.strip("-_")))


def _names_comments(attributes: str) -> bool:
    """Whether a whole class, id or role name marks reader comments."""
    return any(words & _COMMENT_WORDS and words <= _COMMENT_WORDS | _COMMENT_FILL_WORDS
               for _, words in _names(attributes))


def _names_noise(attributes: str, inside: str) -> bool:
    """Whether a whole class, id or role name marks a part that does not belong to the article.

    ``inside`` is "article", "main" or empty. Ids there are often made from headings.
    """
    for kind, words in _names(attributes):
        clear = inside == "article" or inside == "main" and kind == "id"
        marks = _CLEAR_WORDS if clear else _NOISE_WORDS
        if words & marks and words <= marks | _FILL_WORDS:
            return True
    return False


class _Page:
    """Elements in page order (a parent comes before its children) and their text."""

    def __init__(self, source: str):
        self.parent, self.tag, self.noise, self.inside = [-1], ["body"], [False], [""]
        self.comments = [False]  # reader comments, or inside them
        self.title = [False]     # a heading in the header of an article
        self.texts: list[tuple[int, int, str]] = []  # (element, block, text)
        self.stack, self.block = [0], 0
        self._read(source)
        self._cut()

    def _read(self, source: str) -> None:
        """Reads tags and text in one forward pass."""
        at = 0
        while (start := source.find("<", at)) >= 0:
            name = _NAME.match(source, start)
            if not name and source[start + 1:start + 2] not in ("!", "?"):
                self._text(source[at:start + 1])
                at = start + 1
                continue
            self._text(source[at:start])
            if source.startswith("<!--", start):
                end = source.find("-->", start + 4) + 3
                at = end if end > 2 else len(source)
                continue
            rest = name and _ATTRIBUTES.match(source, name.end())
            # A quote that is never closed does not hide the end of the tag.
            end = rest.end() if rest else source.find(">", start) + 1
            if not end:
                at = start
                break
            at = end
            if name:
                at = self._tag(source, end, name[1], name[2].lower(), source[name.end():end - 1])
        self._text(source[at:])

    def _tag(self, source: str, end: int, closing: str, name: str, attributes: str) -> int:
        """Takes in one tag and gives the place to read on."""
        if closing:
            self._close(name)
        elif name not in _RAW:
            self._open(name, attributes)
        elif not attributes.rstrip().endswith("/"):
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, end)
            return close.end() if close else len(source)
        return end

    def _cut(self) -> None:
        """Drops the text of cut elements, unless they contain the article."""
        if True in self.noise:
            size = [0] * len(self.tag)
            for i, _, text in self.texts:
                size[i] += len(text.strip())
            for i in range(len(size) - 1, 0, -1):
                size[self.parent[i]] += size[i]
            under = self._under()
            left = sum(len(text.strip()) for i, _, text in self.texts if not under[i])
            # Teasers beside the text are articles too: an article counts if it outweighs all that is left.
            # Comments are often marked up as articles; they only count where there is no other text.
            around = set()
            for i, tag in enumerate(self.tag):
                if tag == "main" or tag == "article" and size[i] > left and not (left and self.comments[i]):
                    while i >= 0 and i not in around:
                        around.add(i)
                        i = self.parent[i]
            self.noise = [cut and i not in around for i, cut in enumerate(self.noise)]
            self.noise = self._under()
            self.texts = [t for t in self.texts if not self.noise[t[0]]]

    def _under(self) -> list[bool]:
        under = list(self.noise)
        for i in range(1, len(under)):
            under[i] = under[i] or under[self.parent[i]] and not self.title[i]
        return under

    def _text(self, text: str) -> None:
        if text:
            self.texts.append((self.stack[-1], self.block, text))

    def _open(self, name: str, attributes: str) -> None:
        if name in ("html", "body"):
            return
        if name not in _INLINE:
            self.block += 1
            self._end_open({"p"} | _ENDS_ITSELF.get(name, set()))
        top = self.stack[-1]
        inside = self.inside[top]
        comments = name not in _WHOLE | _HEADINGS and bool(attributes) and _names_comments(attributes)
        cut = comments or name in _NOISE_TAGS or name not in _WHOLE and bool(attributes) and (
            name not in _HEADINGS and _names_noise(attributes, inside) or bool(_HIDDEN.search(attributes)))
        self.comments.append(comments or self.comments[top])
        self.title.append(name in _HEADINGS and not cut and inside == "article" and self._in_header())
        self.parent.append(top)
        self.tag.append(name)
        self.noise.append(cut)
        self.inside.append("article" if "article" in (name, inside) else "main" if name == "main" else inside)
        if name not in _VOID:
            self.stack.append(len(self.tag) - 1)
        elif name == "br":
            self._text(" ")

    def _in_header(self) -> bool:
        """Whether the innermost part to be cut around this place is a header, below an article."""
        cut = next((i for i in reversed(self.stack) if self.noise[i] or self.tag[i] == "article"), 0)
        return self.tag[cut] == "header" and not self.comments[cut]

    def _end_open(self, names: set[str]) -> None:
        for k in range(len(self.stack) - 1, 0, -1):
            tag = self.tag[self.stack[k]]
            if tag in names:
                del self.stack[k:]
                return
            if tag in _SCOPE:
                return

    def _close(self, name: str) -> None:
        if name not in _INLINE:
            self.block += 1
        for k in range(len(self.stack) - 1, 0, -1):
            tag = self.tag[self.stack[k]]
            if tag == name:
                del self.stack[k:]
                return
            if name in _INLINE and tag not in _INLINE:
                return


def _chosen(page: _Page) -> list[bool]:
    """Which elements belong to the main text."""
    n = len(page.tag)
    chars, links, tags, link_tags = [0] * n, [0] * n, [1] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = in_link[page.parent[i]] or page.tag[i] == "a"
        link_tags[i] = int(page.tag[i] == "a")
        tags[i] = int(not page.noise[i])
    own = [0] * n
    for i, _, text in page.texts:
        size = len(text.strip())
        own[i] += size
        chars[i] += size
        links[i] += size * in_link[i]
    for i in range(n - 1, 0, -1):
        up = page.parent[i]
        for count in (chars, links, tags, link_tags):
            count[up] += count[i]
    share = links[0] / max(chars[0], 1)
    density, total = [0.0] * n, [0.0] * n
    for i in range(n - 1, -1, -1):
        if chars[i]:
            c, t, lc, lt = chars[i], max(tags[i], 1), max(links[i], 1), max(link_tags[i], 1)
            base = math.log(c / max(c - links[i], 1) * links[i] + share * c + math.e)
            density[i] = c / t * max(math.log(max(c / lc * t / lt, 1.0)) / math.log(max(base, 1.1)), 0.01)
        total[i] += own[i]
        if i:
            total[page.parent[i]] += density[i]
    best = max((i for i in range(n) if page.tag[i] not in _INLINE), key=lambda i: (total[i], -i))
    threshold, i, whole = density[best], best, False
    while i > 0:
        if page.tag[i] in ("article", "main"):
            best, whole = i, True
        i = page.parent[i]
        threshold = min(threshold, density[i])
    children: dict[int, list[int]] = {}
    for i in range(1, n):
        children.setdefault(page.parent[i], []).append(i)
    mostly_links = lambda i: link_tags[i] > 1 and 2 * links[i] > chars[i]
    # An article in several parts: a further child of the parent is about as dense, and not small.
    part, path = best, [best]
    while part > 0 and not whole:
        up = page.parent[part]
        if any(i != part and page.tag[i] not in _INLINE and not mostly_links(i) and 2 * density[i] >= density[part]
               and 5 * chars[i] >= chars[part] for i in children[up]):
            best = up
        path.append(up)
        part = up
    menus = {i for up in path[1:] for i in children[up] if mostly_links(i)} - set(path)
    beside = page.parent[best]
    keep = [False] * n
    for i in range(n):
        up = page.parent[i]
        # Besides the best element: its dense siblings, unless it is the page's article.
        sibling = (up == beside and page.tag[best] not in ("article", "main", "body")
                   and (density[i] >= threshold or re.fullmatch("h[1-6]", page.tag[i]) is not None))
        keep[i] = i == best or sibling or up >= 0 and keep[up] and i not in menus
    return keep


def main_text(source: str) -> str:
    """The article of one page: blocks in page order, one per line."""
    page = _Page(source)
    if not page.texts:
        return ""
    keep = _chosen(page)
    blocks: dict[int, list[str]] = {}
    for i, block, text in page.texts:
        if keep[i]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length for every page."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h or "") for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])
    return map_batches(pages.selectExpr("CAST(page_id AS BIGINT) page_id", "url", "html"), step,
                       "page_id long, url string, text string, n_chars long")


def extract_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every stored page."""
    return extract_pages(table(spark, source_dir, "pages"))
