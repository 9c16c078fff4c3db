"""Extract the main text of web pages with wrappers inferred per host.

A wrapper is a union-free expression over the pages of a host: elements in
order, each required, optional or repeated, with the texts that stand between
them. It starts as the structure of one page and is aligned with one structure
after another: what only one side has becomes optional, runs of alike siblings
become one repeated group, and a text that differs becomes a slot. Texts that
all pages hold at one place are the host's template. A page is read by matching
it with the wrapper; what stands in slots, outside menus and adverts, is its text.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # an odd quote must not hide the end of a tag
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+|[^>]*+)>|<[!?][^>]*>",
    re.S | re.I,
)
_CLOSED = re.compile(r"(?:-->|</[a-zA-Z]+\s*>)\Z")
_OPEN = re.compile(r"<[a-zA-Z/!?]")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements within a line of text; they neither end a block nor make structure.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and names of elements that hold no article text.
ASIDE = frozenset("aside button dialog footer form head header menu nav select title".split())
_ASIDE_NAME = re.compile(
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|cookies?|disqus|footer|header|login|masthead|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|"
    r"related|replies|search|share|sidebar|social|sponsor\w*|subscribe|toolbar|widget)",
    re.I,
)
ARTICLE = frozenset(("article", "main"))
#: Elements that hold the article whatever their names say.
HOLDERS = ARTICLE | {"html", "body"}
TEXT = "#"
#: Elements within one another that make structure; deeper ones only end a block of text.
DEEPEST = 100
#: Groups in which the pages of one host are aligned first, so that a host with most pages is spread over tasks.
PARTS = 256


def _length(node: list) -> int:
    """Characters of text in an element, without menus and the like."""
    return sum(len(p[2]) if p[0] == TEXT else _length(p) for p in node[2] if p[0][0] != "!")


def _tree(page: str) -> list:
    """The block elements of a page as [element, "1", parts], with each block of text as [TEXT, "1", text].

    Menus and the like have a "!" before their name. Neither its name nor being
    a form makes an element one if it contains the page's article: an article,
    main or form element with more text than the page has outside such elements.
    A tag that never ends takes the rest of the page with it.
    """
    root = ["page", "1", []]
    within: list[tuple[list, list]] = []
    path, block, at = [root], [], 0
    deeper: Counter[str] = Counter()
    # no tag ends behind the last bracket, so nothing has to be looked for there
    last = page.rfind(">") + 1

    def end_block() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        if text:
            path[-1][2].append([TEXT, "1", text])
        block.clear()

    m = None
    for m in _TOKEN.finditer(page, 0, last):
        block.append(page[at : m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if tag == "br":
            block.append(" ")
        if not tag or tag in INLINE:
            continue
        end_block()
        if m[2]:
            if deeper[tag]:
                deeper[tag] -= 1
                continue
            depth = next((i for i in range(len(path) - 1, 0, -1) if path[i][0].lstrip("!") == tag), 0)
            if depth:
                del path[depth:]
            continue
        if len(path) > DEEPEST:
            deeper[tag] += tag not in VOID
            continue
        if path[-1][0].lstrip("!") == "p" or path[-1][0] == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            path.pop()
        names = " ".join(a or b or c for a, b, c in _NAMED.findall(m[4])).split() if m[4] and tag not in HOLDERS else ()
        node = ["!" + tag if tag in ASIDE or any(map(_ASIDE_NAME.fullmatch, names)) else tag, "1", []]
        if tag in ARTICLE or tag == "form":
            named = [n for n in (*path, node) if n[0][0] == "!"]
            if named and all(n[0][1:] not in ASIDE or n[0] == "!form" for n in named):
                within.append((node, named))
        path[-1][2].append(node)
        if tag not in VOID:
            path.append(node)
    if not (m and m.end() == last and (m[1] or m[0].startswith("<!--")) and not _CLOSED.search(m[0])):
        block.append(_OPEN.split(page[at:], maxsplit=1)[0])
    end_block()
    if within:
        article, named = max(within, key=lambda w: _length(w[0]))
        if _length(article) > _length(root):
            for node in named:
                node[0] = node[0][1:]
    return root


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=7).digest())


def structure(page: str) -> list:
    """A page as [element, how often, parts]; how often is "1", "?" or "+".

    Texts are [TEXT, how often, digests, page]: what every page holds there,
    and a digest of the page, or 0 for several pages. Menus and the like are
    left without parts.
    """
    leaves: list = []

    def fold(node: list) -> list:
        parts: list = []
        for name, often, inner in node[2]:
            if name == TEXT:
                part = [name, often, [_digest(inner)], 0]
                leaves.append((part, inner))
            else:
                part = [name, often, []] if name[0] == "!" else fold([name, often, inner])
            if parts and parts[-1][0] == name:
                parts[-1] = align(parts[-1], part, same_page=True)
                parts[-1][1] = "+"
            else:
                parts.append(part)
        return [node[0], node[1], parts]

    root = fold(_tree(page))
    own = _digest("\n".join(text for _, text in leaves)) or 1
    for leaf, _ in leaves:
        leaf[3] = own
    return root


def align(one: list, two: list, same_page: bool = False) -> list:
    """The smallest expression found that covers both elements.

    Texts of other pages stay only where they are equal; those that one page
    repeats are all kept.
    """
    often = "+" if "+" in (one[1], two[1]) else "?" if "?" in (one[1], two[1]) else "1"
    if one[0] == TEXT:
        if same_page:
            one[2].extend(two[2])
            return one
        return [TEXT, often, sorted({*one[2]} & {*two[2]}), one[3] if one[3] == two[3] else 0]
    names, others = [p[0] for p in one[2]], [p[0] for p in two[2]]
    if names == others:
        return [one[0], often, [align(x, y, same_page) for x, y in zip(one[2], two[2], strict=True)]]
    parts = []
    for kind, a, b, c, d in SequenceMatcher(None, names, others, autojunk=False).get_opcodes():
        if kind == "equal":
            parts += [align(x, y, same_page) for x, y in zip(one[2][a:b], two[2][c:d], strict=True)]
        else:
            for part in one[2][a:b] + two[2][c:d]:
                part[1] = "?" if part[1] == "1" else part[1]
                parts.append(part)
    return [one[0], often, parts]


def read_page(page: str, wrapper: list) -> str:
    """The text of a page that is not the template of its host, one line per block.

    If the page has such text within article or main elements, only that counts.
    """
    lines: list[tuple[bool, str]] = []

    def walk(node: list, known: list, article: bool) -> None:
        article = article or node[0] in ARTICLE
        groups = [list(parts) for _, parts in groupby(node[2], itemgetter(0))]
        names, others = [g[0][0] for g in groups], [p[0] for p in known]
        found = known
        if names != others:
            found = [None] * len(groups)
            for a, b, n in SequenceMatcher(None, names, others, autojunk=False).get_matching_blocks():
                found[a : a + n] = known[b : b + n]
        for group, part in zip(groups, found, strict=True):
            for name, _, inner in group:
                if name == TEXT:
                    # what a single page holds says nothing about its host, and an article may stand on several
                    if article or not part or part[3] or _digest(inner) not in part[2]:
                        lines.append((article, inner))
                elif name[0] != "!":
                    walk([name, "1", inner], part[2] if part else [], article)

    walk(_tree(page), wrapper[2], False)
    bounded = any(article for article, _ in lines)
    return "\n".join(line for article, line in lines if article >= bounded)


@lru_cache(64)
def _parsed(wrapper: str) -> list:
    return json.loads(wrapper)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row (host, wrapper) per host of ``pages`` (host, html), the wrapper as JSON.

    Structures are merged in two steps, first within parts of a host. Each task
    reads its rows in order and holds one wrapper at a time.
    """

    @F.pandas_udf("string")
    def read(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: json.dumps(structure(t)))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, found = None, None
        for batch in batches:
            done = []
            for host, part, text in zip(batch["host"], batch["part"], batch["wrapper"], strict=True):
                if found is not None and key == (host, part):
                    found = align(found, json.loads(text))
                    continue
                if found is not None:
                    done.append((key[0], json.dumps(found)))
                key, found = (host, part), json.loads(text)
            yield pd.DataFrame(done, columns=["host", "wrapper"])
        if found is not None:
            yield pd.DataFrame([(key[0], json.dumps(found))], columns=["host", "wrapper"])

    found = pages.select("host", read("html").alias("wrapper"))
    for part in (F.pmod(F.xxhash64("wrapper"), F.lit(PARTS)), F.lit(0).cast("long")):
        rows = found.select("host", part.alias("part"), "wrapper").repartition("host", "part")
        found = rows.sortWithinPartitions("host", "part", "wrapper").mapInPandas(merge, "host string, wrapper string")
    return found


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row ``id_col``, ``url_col``, text (the article's main text) and n_chars.

    Character references are decoded, white space within a block becomes one
    blank, and blocks stand on lines of their own. Text that all pages of a host
    repeat at one place, if they are two or more, is left out. A null or empty page, and
    one without article text, gives an empty text. Pages without a host share a
    wrapper. Repeated rows are extracted each; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))

    @F.pandas_udf("string")
    def read(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([read_page(t, _parsed(w)) for t, w in zip(texts, found, strict=True)], dtype=object)

    texts = rows.join(infer_wrappers(rows), "host").select("id", "url", read("html", "wrapper").alias("text"))
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars"))
