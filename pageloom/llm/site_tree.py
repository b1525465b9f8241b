"""Main text of web pages, found with a style tree per site.

The pages of a host share templates. Their element trees are merged: branches (containers such as div, ul
or nav) on the same path of tags and classes become one node of the site's tree, which counts the layouts and the
texts seen there. A node's importance is the normalised entropy of both: content differs from page to page,
template parts repeat. Pages of a host that read the same count once, so that copies don't pass for a template.
What pages say of a branch weighs more than its entropy: what lies in an article or main element is important; menus,
headers, footers, side bars, notices, adverts, forms and comments are not, nor is what surrounds an article. A page's
text is the page without the branches that are of low importance in its site's tree, and all below them but articles.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.llm.text import stored
from pageloom.session import ship_package

TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>)""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: The usual tags of running text; they matter only if their attributes say so.
CONTENT = INLINE | frozenset("p li h1 h2 h3 h4 h5 h6 tr th dt dd pre blockquote".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is not markup and never shown as text.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
BRANCHES = frozenset("html body div section ul ol dl table td figure center details".split())
MAIN = frozenset("article main".split())
FURNITURE = frozenset("head nav header footer aside form noscript template button select dialog menu svg object".split())
#: Words in a class, id or role that mark page furniture.
FURNITURE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disqus footer header masthead menu modal nav navbar navigation newsletter notice notices
    pagination popup promo promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
ROOT, PLAIN = 0, -1
#: Branches seen less often on a host, and hosts above which their nodes are joined instead of sent to every task.
LEAST_SEEN = 5
#: Weight of what pages say of a branch in its importance; entropy has the rest.
SAID_WEIGHT = 0.75
BROADCAST_HOSTS = 200_000


def _names(attributes: str) -> list[str] | str:
    """The words in an element's class, id and role, without numbers."""
    if "=" not in attributes:
        return []
    values = " ".join(v.strip("\"'") for _, v in ATTRIBUTE.findall(attributes))
    return values and re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", values).lower())


def read_page(page: str) -> tuple[list[tuple], list[tuple[int, str]]]:
    """Branches of a page, each (node, role, parent, in main text, layout), and its text as (branch, piece) in order.

    role is 1 for main text, 0 for page furniture, None for others. layout lists the kinds of child branches, runs
    as one. Unclosed and stray tags are tolerated; the time is linear in the page's length.
    """
    branches: list[tuple] = [(0, None, ROOT, False, [])]
    pieces: list[tuple[int, str]] = []
    stack: list[tuple[str, int]] = [("", ROOT)]  # tag and branch; PLAIN elements only match their end tags
    opened, at, inside = Counter(), 0, ROOT

    def close(tag: str) -> None:
        nonlocal inside
        while True:
            name, _ = stack.pop()
            opened[name] -= 1
            if name == tag:
                break
        inside = next(b for _, b in reversed(stack) if b != PLAIN)

    while match := TAG.search(page, at):
        if match.start() > at:
            pieces.append((inside, html.unescape(page[at : match.start()])))
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            pieces.append((inside, " "))
        if match[1] or match[4]:
            if opened[tag]:
                close(tag)
            continue
        attributes = match[3] or match[6]
        if not attributes and tag in CONTENT and not opened[tag] and stack[-1][0] not in ("p", "li"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            continue
        if stack[-1][0] == "p" and tag not in INLINE or stack[-1][0] == tag == "li":
            close(stack[-1][0])
        names = _names(attributes or "")
        role = 0 if tag in FURNITURE or tag not in ("html", "body", "main") and not FURNITURE_NAMES.isdisjoint(names) else None
        role = 1 if role is None and (tag in MAIN or "main" in names and "role" in match[0]) else role
        if role is None and tag not in BRANCHES:
            if opened[tag]:
                stack.append((tag, PLAIN))
                opened[tag] += 1
            continue
        kind = f"{tag}.{'.'.join(names)}"
        node = xxhash.xxh64_intdigest(f"{branches[inside][0]}/{kind}") - (1 << 63)
        layout = branches[inside][4]
        if not layout or layout[-1] != kind:
            layout.append(kind)
        branches.append((node, role, inside, role == 1 or branches[inside][3], []))
        inside = len(branches) - 1
        stack.append((tag, inside))
        opened[tag] += 1
    pieces.append((inside, html.unescape(page[at:])))
    return branches, pieces


def tree_nodes(branches: list[tuple]) -> list[tuple[int, int | None]]:
    """The node of the site's tree that each branch of a page belongs to, and what the page says of it: 1 for a part of
    its article, 0 for furniture and what surrounds an article, None if it says nothing. Such branches have different nodes."""
    marked = any(b[1] == 1 for b in branches)
    nodes, furniture = [], []
    for node, role, parent, main, _ in branches:
        furniture.append(role == 0 or bool(furniture) and furniture[parent])
        said = 0 if furniture[-1] else int(main) if marked else None
        nodes.append((node if said is None else node ^ (said + 1), said))
    return nodes


def page_nodes(page: str) -> tuple[int, list[tuple[int, int | None, int, int | None]]]:
    """A hash of all that a page shows, and (node, what the page says of it, hash of its layout, hash of its own text or
    None) of its branches."""
    branches, pieces = read_page(page)
    own = [[] for _ in branches]
    for branch, piece in pieces:
        own[branch].append(piece)
    texts = [" ".join("".join(x).split()) for x in own]
    signed = lambda s: xxhash.xxh64_intdigest(s) - (1 << 63)
    nodes = [(*n, signed("|".join(b[4])), signed(t) if t else None) for n, b, t in zip(tree_nodes(branches), branches, texts)]
    return signed(repr(nodes)), nodes


def page_text(page: str, cut: set[int]) -> str:
    """Text of a page without the branches on the nodes of cut and all below them but articles, which stand for themselves.
    If that leaves nothing, only what the page itself calls unimportant is cut."""
    branches, pieces = read_page(page)
    nodes = tree_nodes(branches)

    def left(gone) -> str:
        alive = [not gone(*nodes[0])]
        for (_, role, parent, *_), node in zip(branches[1:], nodes[1:]):
            alive.append((alive[parent] or role == 1) and not gone(*node))
        return " ".join("".join(p for k, p in pieces if alive[k]).split())

    return left(lambda node, said: node in cut) or left(lambda node, said: said == 0)


def low_importance_nodes(pages: DataFrame, least: float = 0.3) -> DataFrame:
    """host and nodes, the array of its style tree's nodes whose importance is below least. pages has host and html."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shown, ends, flat = [], [0], []
            for page in batch.column(1):
                told, nodes = page_nodes(page.as_py() or "")
                shown.append(told)
                flat += nodes
                ends.append(len(flat))
            columns = [pa.array(c, t) for c, t in zip(zip(*flat) if flat else [()] * 4, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
            nodes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["node", "said", "layout", "text"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shown, pa.int64()), nodes], names=["host", "shown", "nodes"])

    branches = "array<struct<node: long, said: int, layout: long, text: long>>"
    seen = pages.select("host", "html").mapInArrow(run, f"host string, shown long, nodes {branches}").distinct()
    each = seen.select("host", F.inline("nodes")).unpivot(["host", "node", "said"], ["layout", "text"], "kind", "value")
    values = each.where("value IS NOT NULL").groupBy("host", "node", "said", "kind", "value").agg(F.count("*").alias("n"))
    # entropy of the shares n / all, over its largest possible value log(all)
    spread = values.groupBy("host", "node", "said", "kind").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.log("n")).alias("same"))
    entropy = F.when(F.col("all") < LEAST_SEEN, 1.0).otherwise(1 - F.col("same") / (F.col("all") * F.log("all")))
    of = lambda kind: F.max(F.when(F.col("kind") == kind, entropy))
    nodes = spread.groupBy("host", "node", "said").agg(of("layout").alias("layout"), of("text").alias("text"))
    # a branch without text of its own is judged by the branches in it
    entropy = F.coalesce(0.1 * F.col("layout") + 0.9 * F.col("text"), F.lit(1.0))
    importance = F.when(F.col("said").isNull(), entropy).otherwise(SAID_WEIGHT * F.col("said") + (1 - SAID_WEIGHT) * entropy)
    return nodes.where(importance < least).groupBy("host").agg(F.collect_list("node").alias("nodes"))


def main_text(pages: DataFrame, least: float = 0.3) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page, read whole.

    Character references are decoded; white space within and between blocks becomes one space. Null and empty pages,
    and pages of furniture alone, have an empty text. Pages without a host form one site. Repeated rows are kept; other
    columns are not read.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1))
    hosted = pages.select("page_id", "url", host.alias("host"), "html")
    nodes = stored(low_importance_nodes(hosted, least), "site-tree")
    small = nodes.count() <= BROADCAST_HOSTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = batch.column("nodes").to_pylist()
            texts = [page_text(page.as_py() or "", set(cut or ())) for page, cut in zip(batch.column("html"), cuts)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    joined = hosted.join(F.broadcast(nodes) if small else nodes, "host", "left").select("page_id", "url", "html", "nodes")
    return joined.mapInArrow(run, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
