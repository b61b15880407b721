"""Main text of web pages by wrapper induction.

Pages of one host come out of few templates. Each page's block elements form a
tree; the trees of a host are aligned by simple tree matching, the largest
order-preserving match of their nodes. An aligned node whose text is the same
on every page belongs to the template, one whose text varies is a slot filled
per page. Slots are content unless they sit in a part that its element or class
names as navigation, advert, form and so on, or consist mostly of links. Inside
a marked article links do not count against a slot, nor does a constant text
that only some of the articles have. The part of the template that holds most of
the text of a host's slots is where its stories are; slots elsewhere, such as
adverts that change from page to page, are dropped on every page that has that part.

Texts are compared by their smallest and largest hash, so equal trees reduce to
one row per node. Each tree is aligned on its own with the commonest of its
host, so a host with many different trees is spread over many tasks.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparktally.llm import tables
from sparktally.session import broadcast_if_small, checkpointed

#: Elements that hold no readable text; what they enclose is skipped.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title"}
#: Elements that do not end a block.
INLINE = set(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
    "time tt u var wbr".split()
)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements and class or id words that mark a part as no content.
ASIDE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "menu", "button", "select", "dialog"}
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
    "menu modal nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored widget".split()
)
#: Words that name an article's own head when inside of it.
HEADER_WORDS = {"header"}
MAX_LINK_SHARE = 0.5
#: Elements that divide a page into parts, and the share of a part's text that one inside it must hold to replace it.
PARTS = set("html body div section article main center table tbody tr td".split())
MIN_STORY_SHARE = 0.75

# A quote opens a value only right after an equals sign.
_TAG = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|[!?/][^>]*>)", re.S
)
_NAMES = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# An element that opens where one of these is open ends it first.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}


def parse(page: str) -> tuple[str, list[tuple[int, str, int]]]:
    """A page's tree as text and its blocks ``(node, text, characters in links)``.

    The tree lists ``parent:label`` per node in order of appearance. Siblings
    of one label in a row share a node, so a list's length does not matter.
    """
    nodes, last = ["-1:"], {}
    open_: list[tuple[str, int]] = [("", 0)]
    blocks: list[tuple[int, str, int]] = []
    run: list[str] = []
    linked = links = at = 0

    def flush() -> None:
        nonlocal run, linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            blocks.append((open_[-1][1], text, linked))
        run, linked = [], 0

    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            run.append(text)
            linked += len(text) * (links > 0)
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in INLINE:
            if name == "a":
                links = 0 if closing else 1
            elif name == "br":
                run.append(" ")
            continue
        flush()
        links = 0
        if name in RAW:
            if not closing:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif closing:
            depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k][0] == name), 0)
            if depth:
                del open_[depth:]
        else:
            for_closing = _ENDS.get(name, {"p"})
            while open_[-1][0] in for_closing:
                open_.pop()
            parent = open_[-1][1]
            words = " ".join(sorted({w for m in _NAMES.finditer(tag[3]) for w in re.findall(r"[a-z]+", (m[1] or m[2] or m[3] or "").lower())}))
            label = f"{name} {words}".strip()
            if last.get(parent, ("", 0))[0] != label:
                last[parent] = (label, len(nodes))
                nodes.append(f"{parent}:{label}")
            if name not in VOID:
                open_.append((name, last[parent][1]))
    flush()
    return "|".join(nodes), blocks


def match_trees(a: str, b: str) -> dict[int, int]:
    """Simple tree matching: nodes of ``b`` that align with nodes of ``a``.

    Equal subtrees share a kind, and each pair of kinds is matched once. Nodes are
    numbered in order of appearance, so equal subtrees align number by number.
    """
    kinds: dict[tuple[str, tuple[int, ...]], int] = {}
    sizes: list[int] = []

    def read(tree: str) -> tuple[list[int], dict[int, list[int]]]:
        labels, children = [], defaultdict(list)
        for k, node in enumerate(tree.split("|")):
            parent, _, label = node.partition(":")
            labels.append(label)
            children[int(parent)].append(k)
        found = [0] * len(labels)
        for k in range(len(labels) - 1, -1, -1):
            below = tuple(found[c] for c in children[k])
            found[k] = kinds.setdefault((labels[k], below), len(kinds))
            if found[k] == len(sizes):
                sizes.append(1 + sum(sizes[c] for c in below))
        return found, children

    (a_kinds, a_children), (b_kinds, b_children) = read(a), read(b)
    known = list(kinds)
    matched: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def size(x: int, y: int) -> int:
        return sizes[x] if x == y else matched[x, y][0] if known[x][0] == known[y][0] else 0

    waiting = [(a_kinds[0], b_kinds[0])]
    while waiting:
        x, y = waiting[-1]
        if x == y or (x, y) in matched:
            waiting.pop()
            continue
        xs, ys = known[x][1], known[y][1]
        # Equal children at both ends always belong to a largest match.
        shorter = min(len(xs), len(ys))
        head = next((k for k in range(shorter) if xs[k] != ys[k]), shorter)
        tail = next((k for k in range(shorter - head) if xs[-1 - k] != ys[-1 - k]), shorter - head)
        left, right = xs[head : len(xs) - tail], ys[head : len(ys) - tail]
        p_kinds, q_kinds = sorted(set(left)), sorted(set(right))
        first = [(p, q) for p in p_kinds for q in q_kinds if p != q and known[p][0] == known[q][0] and (p, q) not in matched]
        if first:
            waiting += first
            continue
        pairs = [(k, k) for k in range(head)] + [(len(xs) - k, len(ys) - k) for k in range(tail, 0, -1)]
        if left and right:
            gains = np.array([[size(p, q) for q in q_kinds] for p in p_kinds])
            middle = align(gains, np.searchsorted(p_kinds, left), np.searchsorted(q_kinds, right))
            pairs += [(head + i, head + j) for i, j in middle]
        matched[x, y] = 1 + sum(size(xs[i], ys[j]) for i, j in pairs), pairs

    nodes, open_ = {}, [(0, 0)]
    while open_:
        x, y = open_.pop()
        if a_kinds[x] == b_kinds[y]:
            nodes.update((y + k, x + k) for k in range(sizes[a_kinds[x]]))
        else:
            nodes[y] = x
            open_ += [(a_children[x][i], b_children[y][j]) for i, j in matched[a_kinds[x], b_kinds[y]][1]]
    return nodes


def align(gains: np.ndarray, xs: np.ndarray, ys: np.ndarray) -> list[tuple[int, int]]:
    """The pairs of an order-preserving match of ``xs`` with ``ys`` of largest summed ``gains[x, y]``.

    Memory grows with the length of ``ys`` only: ``xs`` is halved and the best cut of ``ys`` found from both sides.
    """

    def best(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(columns) + 1, np.int64)
        for x in rows:
            np.maximum.accumulate(np.maximum(sums[1:], sums[:-1] + gains[x][columns]), out=sums[1:])
        return sums

    pairs, parts = [], [(0, len(xs), 0, len(ys))]
    while parts:
        a, b, c, d = parts.pop()
        if a == b or c == d:
            continue
        if b - a == 1:
            row = gains[xs[a]][ys[c:d]]
            if row.max() > 0:
                pairs.append((a, c + int(row.argmax())))
            continue
        middle = (a + b) // 2
        cut = c + int((best(xs[a:middle], ys[c:d]) + best(xs[middle:b][::-1], ys[c:d][::-1])[::-1]).argmax())
        parts += [(a, middle, c, cut), (middle, b, cut, d)]
    return pairs


def story_part(tree: str, chars: dict[int, int]) -> tuple[int, int]:
    """The part of a host's template that holds its stories, as first node and the one after its last.

    ``chars`` is the text per node, over all pages, that neither is template nor
    consists of links. From the root down, a part is left for the one inside it
    that holds most of its text, unless it has paragraphs, headings or lists of its own.
    """
    parents, names = [], []
    for node in tree.split("|"):
        parent, _, label = node.partition(":")
        parents.append(int(parent))
        names.append(label.split(" ")[0])
    sums, ends, children = [chars.get(k, 0) for k in range(len(names))], list(range(1, len(names) + 1)), defaultdict(list)
    for k in range(len(names) - 1, 0, -1):
        sums[parents[k]] += sums[k]
        ends[parents[k]] = max(ends[parents[k]], ends[k])
        children[parents[k]].append(k)
    part = 0
    while names[part] not in ("article", "main") and not chars.get(part, 0):
        filled = [k for k in children[part] if sums[k]]
        if not filled or any(names[k] not in PARTS for k in filled):
            break
        largest = max(filled, key=lambda k: sums[k])
        if sums[largest] < MIN_STORY_SHARE * sums[part]:
            break
        part = largest
    return part, ends[part]


def content_region(tree: str, chars: dict[int, int]) -> tuple[list[bool], list[bool]]:
    """For each node, whether no aside holds it, and whether an article does.

    ``chars`` is the length of each node's own text. A name does not make an
    aside of a part that encloses the article, which is when its articles hold
    at least as much text as all that is outside of it and of other asides.
    """
    parents, named, inside = [], [], []
    for node in tree.split("|"):
        parent, _, label = node.partition(":")
        above = int(parent)
        name, *words = label.split() or [""]
        article = above >= 0 and inside[above]
        marks = (ASIDE_WORDS - HEADER_WORDS if article else ASIDE_WORDS) & set(words)
        aside = (name in ASIDE_TAGS and not (name == "header" and article)) or bool(marks)
        parents.append(above)
        named.append(aside and name not in ("body", "html", "article", "main"))
        inside.append(article or name in ("article", "main"))

    def outside_asides() -> list[bool]:
        good: list[bool] = []
        for above, aside in zip(parents, named, strict=True):
            good.append((above < 0 or good[above]) and not aside)
        return good

    good = outside_asides()
    plain = sum(chars.get(k, 0) for k, g in enumerate(good) if g)
    articles = [chars.get(k, 0) * i for k, i in enumerate(inside)]
    for k in range(len(parents) - 1, 0, -1):
        articles[parents[k]] += articles[k]
    # What is inside a named part is not plain, so plain text is all outside of it.
    named = [aside and (i or not held or held < plain) for aside, i, held in zip(named, inside, articles, strict=True)]
    return outside_asides(), inside


def _host(url: str | None) -> str:
    return re.sub(r"^(?:[a-zA-Z][\w+.-]*:)?//", "", url or "").split("/")[0].split("?")[0].split("#")[0].lower()


def _hash(*parts: object) -> int:
    return int.from_bytes(blake2b(repr(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


_FACTS = pa.schema([
    ("host", pa.string()), ("shape", pa.int64()), ("tree", pa.string()),
    *((name, pa.int64()) for name in ("node", "pages", "low", "high", "chars", "links")),
])
_PLACES = pa.schema([
    ("host", pa.string()), ("good", pa.bool_()), ("inside", pa.bool_()), ("varies", pa.bool_()),
    *((name, pa.int64()) for name in ("shape", "node", "slot", "above", "pages", "low", "high", "chars", "links", "texts", "marked")),
    ("aligned", pa.list_(pa.int64())),
])
_PARTS = pa.schema([("host", pa.string()), ("first", pa.int64()), ("end", pa.int64())])
_BLOCKS = pa.list_(pa.struct([("node", pa.int64()), ("text", pa.string())]))


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Facts about each node's text, summed over the pages of a batch; the first node's row has the tree."""
    for batch in batches:
        found: dict[tuple[str, int, str | None, int], list[int]] = {}
        for url, page in zip(batch.column(0), batch.column(1), strict=True):
            tree, blocks = parse(page.as_py() or "")
            texts, links = defaultdict(list), Counter()
            texts[0] = []
            for node, text, linked in blocks:
                texts[node].append(text)
                links[node] += linked
            host, shape = _host(url.as_py()), _hash(tree)
            for node, parts in texts.items():
                text = "\n".join(parts)
                mark = crc32(text.encode("utf-8", "replace"))
                fact = found.setdefault((host, shape, None if node else tree, node), [0, mark, mark, 0, 0])
                fact[:] = fact[0] + 1, min(fact[1], mark), max(fact[2], mark), fact[3] + len(text), fact[4] + links[node]
        if found:
            rows = [(*key, *fact) for key, fact in found.items()]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _FACTS, strict=True)], schema=_FACTS)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each tree with its host's commonest: a row per node with text, its slot and the nearest slot from it upwards.

    The first node's row lists all slots that the tree has.
    """
    for batch in batches:
        for row in batch.to_pylist():
            tree, shape, facts = row["tree"], row["shape"], row["facts"]
            aligned = match_trees(row["commonest"], tree)
            above: list[int] = []
            for k, node in enumerate(tree.split("|")):
                above.append(aligned[k] if k in aligned else above[int(node.partition(":")[0])])
            good, inside = content_region(tree, {f["node"]: f["chars"] for f in facts})
            slots = {f["node"]: aligned.get(f["node"], -1) for f in facts}
            texts = _hash(*sorted((slots[f["node"]], f["node"] if slots[f["node"]] < 0 else 0, f["low"]) for f in facts))
            varies = any(f["low"] != f["high"] for f in facts)
            marked = max(f["pages"] for f in facts) if any(inside) else 0
            yield pa.RecordBatch.from_pylist([
                f | {"host": row["host"], "shape": shape, "slot": slots[f["node"]], "good": good[f["node"]], "inside": inside[f["node"]],
                     "varies": varies, "texts": texts, "marked": 0 if f["node"] else marked, "above": above[f["node"]],
                     "aligned": None if f["node"] else sorted(aligned.values())}
                for f in facts
            ], schema=_PLACES)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(r["host"], *story_part(r["commonest"], {s["slot"]: s["chars"] for s in r["slots"]})) for r in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist([dict(zip(_PARTS.names, row, strict=True)) for row in rows], schema=_PARTS)


def content_nodes(pages: DataFrame) -> DataFrame:
    """``host, shape, nodes``: for each tree of a host, the nodes whose text is content."""
    facts = pages.select("url", "html").mapInArrow(_facts, from_arrow_schema(_FACTS)).groupBy("host", "shape", "node").agg(
        F.max("tree").alias("tree"), F.sum("pages").alias("pages"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.sum("chars").alias("chars"), F.sum("links").alias("links"),
    )
    fact = F.struct("node", "pages", "low", "high", "chars", "links")
    shapes = checkpointed(facts.groupBy("host", "shape").agg(F.max("tree").alias("tree"), F.max("pages").alias("pages"), F.collect_list(fact).alias("facts")))
    commonest = shapes.groupBy("host").agg(F.min_by("tree", F.struct(-F.col("pages"), "tree")).alias("commonest"))
    trees = shapes.join(broadcast_if_small(commonest), "host").select("host", "shape", "tree", "facts", "commonest")
    places = checkpointed(trees.repartition("host", "shape").mapInArrow(_place, from_arrow_schema(_PLACES)))

    # A node that aligns with nothing is a slot of its own tree alone.
    slots = places.where("slot >= 0").groupBy("host", "slot").agg(
        *(F.sum(c).alias(f"all_{c}") for c in ("pages", "chars", "links")), F.min("low").alias("all_low"), F.max("high").alias("all_high"),
        (F.max("varies") | (F.min("texts") != F.max("texts"))).alias("telling"),
    )
    hosts = places.groupBy("host").agg(F.sum("marked").alias("articles"))
    joined = places.join(broadcast_if_small(slots), ["host", "slot"], "left").join(broadcast_if_small(hosts), "host")
    n, low, high, chars, links = (F.coalesce(f"all_{c}", c) for c in ("pages", "low", "high", "chars", "links"))
    # A constant text is template only where other texts vary among the very pages that hold it.
    template = F.coalesce("telling", "varies") & (n > 1) & (low == high)
    # An article may repeat a text or consist of links; what all articles share is template still.
    content = (~template | (F.col("inside") & (n < F.col("articles")))) & (F.col("inside") | (links <= MAX_LINK_SHARE * chars))
    joined = checkpointed(joined.select("host", "shape", "node", "slot", "above", "aligned", "chars", "links", (F.col("good") & content).alias("content")))

    # The part of the template that holds the stories; a tree that lacks it keeps all its content.
    filled = joined.where("content AND slot >= 0").groupBy("host", "slot").agg(F.sum(F.col("chars") - F.col("links")).alias("chars"))
    filled = filled.groupBy("host").agg(F.collect_list(F.struct("slot", "chars")).alias("slots")).join(broadcast_if_small(commonest), "host")
    parts = checkpointed(filled.select("host", "commonest", "slots").mapInArrow(_parts, from_arrow_schema(_PARTS)))
    joined = joined.join(broadcast_if_small(parts), "host", "left")
    within = (F.col("above") >= F.col("first")) & (F.col("above") < F.col("end"))
    nodes = joined.groupBy("host", "shape").agg(
        F.max(F.array_contains("aligned", F.col("first"))).alias("has_part"),
        F.collect_list(F.when(F.col("content") & within, F.col("node"))).alias("within"),
        F.collect_list(F.when(F.col("content"), F.col("node"))).alias("all"),
    )
    return nodes.select("host", "shape", F.when(F.col("has_part"), F.col("within")).otherwise(F.col("all")).alias("nodes"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, shapes, texts = [], [], []
        for url, page in zip(batch.column(1), batch.column(2), strict=True):
            tree, blocks = parse(page.as_py() or "")
            hosts.append(_host(url.as_py()))
            shapes.append(_hash(tree))
            texts.append([{"node": node, "text": text} for node, text, _ in blocks])
        yield pa.record_batch({
            "page_id": batch.column(0), "url": batch.column(1), "host": pa.array(hosts, pa.string()),
            "shape": pa.array(shapes, pa.int64()), "blocks": pa.array(texts, _BLOCKS),
        })


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id, url, html``).

    Blocks are joined by line breaks, white space within one is a blank. NULL
    html gives an empty text. Pages without a URL count as one host.
    """
    rules = broadcast_if_small(checkpointed(content_nodes(pages)))
    blocks = "page_id bigint, url string, host string, shape bigint, blocks array<struct<node:bigint,text:string>>"
    read = pages.select("page_id", "url", "html").mapInArrow(_read, blocks).join(rules, ["host", "shape"], "left")
    kept = F.filter("blocks", lambda b: F.array_contains("nodes", b["node"]))
    text = F.coalesce(F.when(F.col("nodes").isNotNull(), F.array_join(F.transform(kept, lambda b: b["text"]), "\n")), F.lit(""))
    return read.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(tables.read(spark, folder, "pages"))
