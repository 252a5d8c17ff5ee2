"""Main text of web pages by site style trees.

All pages of a host are merged into one tree of element styles.  A text in it
matters if few of the pages repeat it, and a branch if its layout or its texts
differ from page to page (normalised entropy).  What matters little is the
site's own and is taken out of each page, also inside articles.

Few pages show little of what repeats, and adverts and menus may change with
every page.  So elements that say what they are by their name never count:
menus, footers, forms and the like.  A word in a class only points to such a
thing; the element stays if it holds most of the site's text.
"""

from __future__ import annotations

import html
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.frames import stored

LEAST_PAGES = 10  # different pages of a host that must show what is taken out
FEW_PAGES = 3  # the same for hosts with fewer pages, where four fifths of them must show it
LEAST_ENTROPY = 0.2
LEAST_HELD = 2 / 3  # of a site's text, for an element to stay though its class sounds like an advert or a menu

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")
_NUMBER = re.compile(r"\d+")
# Elements whose content is not text.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "xmp"}
# Elements that are not the article by their name.
CHROME = {"nav", "footer", "aside", "form", "header", "menu", "dialog", "button", "select", "head"}
# Words in class, id or role that hint at the same.
CHROME_WORDS = set(
    "ad ads advert advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs sidebar footer "
    "header masthead cookie cookies consent notice alert popup modal newsletter subscribe share social related comment comments "
    "disqus replies search form complementary contentinfo".split()
)
# A class, id or role of only these words, with one of the first four, holds what readers wrote.
COMMENTS = {"comment", "comments", "disqus", "replies"}
COMMENT_PARTS = COMMENTS | set("0 area block body box container content entry item list reader readers section thread user users wrap wrapper".split())
DEEPEST = 512  # nested elements; like in browsers, what is nested deeper counts as lying at this depth
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# An opening element closes an open one of these kinds.
BLOCKS = "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
CLOSED_BY = dict.fromkeys(BLOCKS, {"p"}) | {"li": {"li", "p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def host_of(url: str | None) -> str:
    """The host in lower case, without port; empty if there is none."""
    found = re.match(r"[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", url or "")
    return found[1].lower() if found else ""


def blocks_of(page: str) -> tuple[list[tuple[str, bool, list[str], str]], dict[str, tuple[tuple[str, ...], int]]]:
    """The page's blocks of text outside its chrome, and its tree of styles.

    A block is (style path, in an article, hinted, text).  The tree has for each
    style path those from the root down to it, and a checksum of its layout,
    which is the sequence of elements in it.

    A block's text lies between the borders of block elements.  ``hinted`` has
    the style paths of the elements around it that a word hints to be chrome;
    an article or main element and what encloses one are never among them.
    Readers' comments inside an article are chrome, however long they are.
    Unclosed and misplaced tags, and a page cut off anywhere, are accepted.
    """
    # Of each open element: name, style path, whether it is chrome or main or lies in such, and the numbers of the hinted ones.
    opened: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, ())]
    hints: list[str | None] = []  # style paths of hinted elements, None once they turn out to enclose an article
    blocks: list[tuple[str, bool, tuple[int, ...], str]] = []
    tree: dict[str, tuple[tuple[str, ...], int]] = {"": (("",), 0)}
    text: list[str] = []
    at, end = 0, len(page)

    def close_block() -> None:
        if text:
            _, path, chrome, main, hinted = next((e for e in reversed(opened) if e[0] not in INLINE), opened[0])
            line = _SPACE.sub(" ", html.unescape("".join(text))).strip()
            if line and not chrome:
                blocks.append((path, main, hinted, line))
            text.clear()

    while at < end:
        start = page.find("<", at)
        if start < 0:
            start = end
        found = _TOKEN.match(page, start) if start < end else None
        if start > at:
            text.append(page[at:start])
        if found is None:
            if start < end:
                text.append("<")
            at = start + 1
            continue
        at = max(found.end(), start + 1)
        if not found[2]:
            continue
        name = found[2].lower()
        if name not in INLINE:
            close_block()
        elif name == "br":
            text.append(" ")
        if found[1]:
            for i in range(len(opened) - 1, 0, -1):
                if opened[i][0] == name:
                    del opened[i:]
                    break
            continue
        if name in RAW:
            closing = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = closing.end() if closing else end
            continue
        if name in VOID or found[3].endswith("/") and name not in CHROME | MAIN:
            continue
        if name in CLOSED_BY:
            last = len(opened)
            for i in range(last - 1, 0, -1):
                if opened[i][0] in CLOSED_BY[name]:
                    last = i
                elif opened[i][0] not in INLINE:
                    break
            del opened[last:]
        marks = _NUMBER.sub("0", " ".join("".join(m) for m in _ATTRIBUTE.findall(found[3])).lower())  # post-17 and post-18 are one style
        words = set(re.split(r"[\s_-]+", marks)) if marks and name not in ("html", "body") else set()
        _, path, chrome, main, hinted = opened[-1]
        style = f"{name}.{marks}" if marks else name
        deep = len(opened) > DEEPEST
        if name not in INLINE and not deep:
            if not chrome:
                above, layout = tree[path]
                tree[path] = above, zlib.crc32(style.encode(), layout)
            path = f"{path}/{style}"
        hint = not words.isdisjoint(CHROME_WORDS - {"header"}) or not main and "header" in words
        chrome = chrome or name in CHROME - {"header"} or not main and name == "header"
        if main and hint and not chrome:
            chrome = any(part <= COMMENT_PARTS for part in (set(re.split(r"[_-]+", mark)) for mark in marks.split()) if part & COMMENTS)
        main = main or name in MAIN or "main" in words and not hint
        if name in MAIN and not chrome:
            for number in hinted:
                hints[number] = None
            hinted = ()
        elif hint and not deep:
            hinted = (*hinted, len(hints))
            hints.append(path)
        if not chrome and path not in tree:
            tree[path] = (*above, path), 0
        opened.append((name, path, chrome, main, hinted))
    close_block()
    return [(path, main, [hints[n] for n in hinted if hints[n] is not None], text) for path, main, hinted, text in blocks], tree


def _key(path: str) -> int:
    return zlib.crc32(path.encode())


def page_parts(page: str) -> tuple[list[dict], list[dict], list[dict]]:
    """The page's blocks with hashed style paths, how much text its hinted elements hold, and its tree.

    Where a page has an article, only the text in it counts as held.
    """
    found, tree = blocks_of(page)
    article = any(main for _, main, _, _ in found)
    size, held = 0, {}
    for _, main, hinted, text in found:
        counted = len(text) if main or not article else 0
        size += counted
        for path in set(hinted):
            held[path] = held.get(path, 0) + counted
    blocks = [{"path": _key(path), "hinted": [*map(_key, hinted)], "text": text} for path, _, hinted, text in found]
    hints = [{"path": _key(path), "held": n, "size": size} for path, n in held.items()]
    return blocks, hints, [{"path": _key(path), "above": [*map(_key, above)], "layout": layout} for path, (above, layout) in tree.items()]


def parsed(pages: DataFrame) -> DataFrame:
    """page_id, url, host, and the ``blocks``, ``hints`` and ``tree`` of ``page_parts``."""
    schema = (
        "page_id long, url string, host string, blocks array<struct<path: long, hinted: array<long>, text: string>>, "
        "hints array<struct<path: long, held: long, size: long>>, tree array<struct<path: long, above: array<long>, layout: long>>"
    )
    long = pa.int64()
    block = pa.list_(pa.struct([("path", long), ("hinted", pa.list_(long)), ("text", pa.string())]))
    hint = pa.list_(pa.struct([("path", long), ("held", long), ("size", long)]))
    node = pa.list_(pa.struct([("path", long), ("above", pa.list_(long)), ("layout", long)]))

    def run(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500).to_pydict()
                parts = [page_parts(page or "") for page in part["html"]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part["page_id"], long),
                        pa.array(part["url"], pa.string()),
                        pa.array(map(host_of, part["url"]), pa.string()),
                        *(pa.array([part[i] for part in parts], kind) for i, kind in enumerate((block, hint, node))),
                    ],
                    ["page_id", "url", "host", "blocks", "hints", "tree"],
                )

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, schema)


def style_tree(parsed_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trees of all hosts: their branches and their repeated texts.

    A branch has host, path, ``above`` (the paths down to it), ``pages`` that
    show it, the entropies ``layout`` and ``content``, and ``differing``, the
    characters below it weighted by how much they differ.  A text has host,
    path, content (a hash), pages and entropy, if over half of the pages with
    its element show it.  Entropy is 0 if all pages show
    the same and 1 if all differ.  Pages with the same text count once, so that
    copies of an article don't make it look like a part of the site.
    """
    pages = parsed_pages.withColumn("page", F.xxhash64("blocks.text"))
    total = F.sum("count")
    layouts = pages.select("host", "page", F.inline("tree")).distinct().groupBy("host", "path", "above", "layout").count()
    entropy = (F.log(total) - F.sum(F.col("count") * F.log("count")) / total) / F.log(total)
    nodes = stored(
        layouts.groupBy("host", "path", "above").agg(total.alias("pages"), F.when(total > 1, entropy).otherwise(1.0).alias("layout")),
        "site_text",
    )
    shown = pages.select("host", "page", F.inline("blocks")).select(
        "host", "path", "page", F.xxhash64("text").alias("content"), F.char_length("text").alias("chars")
    )
    contents = stored(shown.distinct().groupBy("host", "path", "content", "chars").count(), "site_text")
    weight = F.col("count") * F.col("chars")
    texts = contents.groupBy("host", "path").agg(F.sum(weight).alias("chars"), F.sum(weight * F.log("count")).alias("repeated"))
    below = (
        nodes.join(texts, ["host", "path"])
        .withColumn("differing", F.col("chars") - F.when(F.col("pages") > 1, F.col("repeated") / F.log("pages")).otherwise(0.0))
        .select("host", F.explode("above").alias("path"), "chars", "differing")
        .groupBy("host", "path")
        .agg((F.sum("differing") / F.sum("chars")).alias("content"), F.sum("differing").alias("differing"))
    )
    repeated = (
        contents.where(F.col("count") >= FEW_PAGES)
        .join(nodes.select("host", "path", F.col("pages").alias("_of")), ["host", "path"])
        .where(2 * F.col("count") > F.col("_of"))  # many copies of one article on a large site have a low entropy too
        .select("host", "path", "content", F.col("count").alias("pages"), (1 - F.log("count") / F.log("_of")).alias("entropy"))
    )
    return nodes.join(below, ["host", "path"]), repeated


def repeated_parts(parsed_pages: DataFrame) -> DataFrame:
    """What to take out of each host's pages: host, ``few`` and ``removed``.

    ``removed`` has the style paths that lie in a branch of little importance,
    and hashes of path and text for single texts.  A branch that holds a
    good part of what differs on the site stays.  ``few`` tells hosts with few pages.
    """
    branches, texts = style_tree(parsed_pages)
    sites = branches.where(F.size("above") == 1).select("host", F.col("pages").alias("site"), F.col("differing").alias("all_differing"))
    enough = F.col("pages") >= F.greatest(F.lit(FEW_PAGES), F.least(F.lit(LEAST_PAGES), F.col("site") * 0.8))
    low = branches.join(sites, "host").where(
        enough
        & (F.greatest("layout", "content") < LEAST_ENTROPY)
        & (F.col("differing") < LEAST_ENTROPY * F.col("all_differing"))
    )
    inside = (
        branches.select("host", "path", F.explode("above").alias("branch"))
        .join(low.select("host", F.col("path").alias("branch")), ["host", "branch"], "left_semi")
        .select("host", F.col("path").alias("part"))
    )
    single = texts.where(F.col("entropy") < LEAST_ENTROPY).join(sites, "host").where(enough)
    return (
        inside.unionByName(single.select("host", F.xxhash64("path", "content").alias("part")))
        .groupBy("host")
        .agg(F.collect_set("part").alias("removed"))
        .join(sites.select("host", (F.col("site") < LEAST_PAGES).alias("few")), "host")
    )


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page (page_id, url, html).

    White space inside a block becomes one space, and blocks are joined by
    line breaks in page order.  A null or empty page, or one without main
    text, has an empty text; pages without a host form one site.  Repeated
    rows stay.  On a host with few pages, a page that shares most of its text
    with the others is a copy of an article and stays whole.
    """
    blocks = stored(parsed(pages), "site_text")
    holding = (
        blocks.select("host", F.inline("hints"))
        .groupBy("host", "path")
        .agg(F.sum("held").alias("held"), F.sum("size").alias("size"))
        .where((F.col("held") > 0) & (F.col("held") >= F.col("size") * F.lit(LEAST_HELD)))
        .groupBy("host")
        .agg(F.collect_set("path").alias("holding"))
    )
    sites = stored(repeated_parts(blocks).join(holding, "host", "full"), "site_text")
    none = F.array().cast("array<bigint>")

    def parts(block: Column) -> Column:
        return F.array(block["path"], F.xxhash64(block["path"], F.xxhash64(block["text"])))

    def chars(blocks: Column) -> Column:
        return F.aggregate(blocks, F.lit(0), lambda n, b: n + F.char_length(b["text"]))

    own = F.filter("blocks", lambda b: F.size(F.array_except(b["hinted"], F.coalesce("holding", none))) == 0)
    found = F.array_intersect(F.flatten(F.transform("own", parts)), "removed")
    rest = F.filter("own", lambda b: ~F.arrays_overlap(parts(b), F.col("found")))
    copied = F.col("few") & (2 * chars(F.col("rest")) < chars(F.col("own")))
    kept = F.when(F.col("removed").isNull() | copied, F.col("own")).otherwise(F.col("rest"))
    return (
        blocks.join(sites, "host", "left")
        .select("page_id", "url", "removed", "few", own.alias("own"))
        .withColumn("found", found)
        .withColumn("rest", rest)
        .select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )
