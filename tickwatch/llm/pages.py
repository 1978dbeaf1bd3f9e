"""Main text of web pages by wrapper induction.

Pages of one host are filled from one template. Each page is reduced to the
tree of its block elements and texts, in which siblings are ordered nodes of
their own. Texts that stand in the same place on most pages of a host belong to
its template. The host's wrapper is the tree of these texts, taken from the page
that has the most of them. Simple tree matching aligns each page with the
wrapper: texts that agree are template, and all others fill slots. The article's
slot is the article or main element whose texts vary the most.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickwatch.llm.tables import kept, read_table, small
from tickwatch.llm.words import text_chunks

LEAST_PAGES = 10  # pages of a host that must have a text before it counts as template
# Comments, elements whose content is no text, declarations, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|object|math|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address header footer nav aside form fieldset details summary hr center".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends an open element of these kinds, unless one of the second kinds lies between.
PARAGRAPH_ENDS = BLOCKS - {"html", "body"}
ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "th": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
}
NOT_ARTICLE = frozenset("nav footer aside form button label head".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NOT_ARTICLE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog menu menubar toolbar".split())
# Whole class names and ids of parts whose text can differ on each page. What is the same on all pages is left to the host's wrapper.
NOT_ARTICLE_NAMES = frozenset("ad ads advert advertisement adsbygoogle sponsored sidebar navbar breadcrumb breadcrumbs pagination comments".split())
ARTICLE = frozenset(["article", "main"])


@dataclass
class Page:
    """The tree of a page in document order: for each node its parent, code and text.

    Elements have no text; each block of text is a leaf. The code of an element
    stands for its tag and those around it, and is odd for article and main
    elements. The code of a text also stands for the text and for how many
    equal ones come before it, so no two texts of a page share a code.
    """

    parents: list[int] = field(default_factory=lambda: [-1])
    codes: list[int] = field(default_factory=lambda: [0])
    texts: list[str] = field(default_factory=lambda: [""])
    copies: dict[int, int] = field(default_factory=dict)
    headings: set[int] = field(default_factory=set)

    def add(self, parent: int, code: int, text: str = "") -> int:
        self.parents.append(parent)
        self.codes.append(code)
        self.texts.append(text)
        return len(self.codes) - 1

    def add_element(self, parent: int, tag: str) -> int:
        return self.add(parent, path_code(self.codes[parent], tag) | (tag in ARTICLE))

    def add_text(self, parent: int, text: str) -> int:
        code = path_code(self.codes[parent], " " + text)
        copy = self.copies[code] = self.copies.get(code, -1) + 1
        return self.add(parent, path_code(code, str(copy)) if copy else code, text)


def path_code(parent: int, label: str) -> int:
    """An even number below 2 ** 63 for a label below the parent's code."""
    return xxh64_intdigest(label, parent) >> 1 & ~1


def hidden(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element says that it is no part of an article."""
    if tag in NOT_ARTICLE or tag == "header" and not in_article:
        return True
    if tag in ARTICLE or tag in ("html", "body") or "=" not in attributes:
        return False
    for name, *values in ATTRIBUTES.findall(attributes):
        if not (NOT_ARTICLE_ROLES if name.lower() == "role" else NOT_ARTICLE_NAMES).isdisjoint("".join(values).lower().split()):
            return True
    return False


def read_page(html: str, holders: frozenset[int] = frozenset()) -> Page:
    """Build the tree. Elements left open are closed where their parent or a like element requires it.

    Text of elements that are no part of an article is skipped. If all articles
    lie in such elements, the first one is read nevertheless, and if there is no
    text at all, forms are. The elements around them are known by where they
    start once the page has been read, and it is then read again with these
    ``holders``.
    """
    page = Page()
    # Tag, node, whether it is skipped, its start if it is no part of an article, and whether it is in an article.
    stack: list[tuple[str, int, bool, int, bool]] = [("", 0, False, -1, False)]
    open_tags: Counter[str] = Counter()
    found_holders: set[int] = set()
    forms: set[int] = set()
    plain_article = False
    parts: list[str] = []
    at = 0

    def flush() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            parts.clear()
            if text:
                node = page.add_text(stack[-1][1], text)
                if next((tag for tag, *_ in reversed(stack) if tag in BLOCKS), "") in HEADINGS:
                    page.headings.add(node)

    def close(index: int) -> None:
        if any(tag in BLOCKS for tag, *_ in stack[index:]):
            flush()
        open_tags.subtract(tag for tag, *_ in stack[index:])
        del stack[index:]

    for found in MARKUP.finditer(html):
        if found.start() > at and not stack[-1][2]:
            parts.append(html[at : found.start()])
        at = found.end()
        tag = found[3]
        if not tag:
            continue
        tag = tag.lower()
        if found[2]:
            if open_tags[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            continue
        if tag == "br":
            parts.append(" ")
        if tag in PARAGRAPH_ENDS and open_tags["p"]:
            index = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in BLOCKS), 0)
            if stack[index][0] == "p":
                close(index)
        if tag in ENDS and any(open_tags[t] for t in ENDS[tag][0]):
            own, limits = ENDS[tag]
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in own:
                    close(i)
                    break
                if stack[i][0] in limits:
                    break
        if tag in BLOCKS:
            flush()
        if tag in VOID:
            continue
        _, node, skipped, _, in_article = stack[-1]
        if tag in ARTICLE and not skipped:
            plain_article = True
        elif tag in ARTICLE and not found_holders:
            found_holders.update(s for *_, s, _ in stack if s >= 0)
        start = found.start() if found.start() not in holders and hidden(tag, found[4], in_article) else -1
        if start >= 0 and tag == "form" and not skipped:
            forms.add(start)
        skipped = skipped or start >= 0
        if tag in BLOCKS and not skipped:
            node = page.add_element(node, tag)
        stack.append((tag, node, skipped, start, in_article or tag in ARTICLE))
        open_tags[tag] += 1
    if found_holders and not plain_article:
        return read_page(html, holders | found_holders)
    if at < len(html) and not stack[-1][2]:
        parts.append(html[at:])
    flush()
    return read_page(html, holders | forms) if forms and not any(page.texts) else page


def align(parents: list[int], codes: list[int], wrapper_parents: list[int], wrapper_codes: list[int]) -> set[int]:
    """Simple tree matching: the texts of a page that agree with the wrapper's in label, order and parents.

    Finds the most nodes that agree, among those that are or hold equal texts.
    Only pairs of such nodes are looked at, from the leaves up.
    """
    inner = set(wrapper_parents)
    places = {code: node for node, code in enumerate(wrapper_codes) if node not in inner}
    # For each pair of nodes, the pairs of their children that can be matched, each with its number of nodes.
    below: dict[int, dict[int, list[tuple[int, int, int]]]] = defaultdict(lambda: defaultdict(list))
    chosen: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for a in range(len(codes) - 1, 0, -1):
        if a in below:
            for b, pairs in below.pop(a).items():
                chosen[a, b] = best = in_order(pairs)
                below[parents[a]][wrapper_parents[b]].append((a, b, 1 + sum(p[2] for p in best)))
        elif b := places.get(codes[a]):
            below[parents[a]][wrapper_parents[b]].append((a, b, 1))
    matched, todo = set(), in_order(below[0][0])
    while todo:
        a, b, _ = todo.pop()
        if (a, b) in chosen:
            todo.extend(chosen[a, b])
        else:
            matched.add(a)
    return matched


def in_order(pairs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The heaviest pairs that increase in both places."""
    pairs = sorted(pairs)
    if all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:], strict=False)):
        return pairs
    weights, before = [], []
    for i, (a, b, weight) in enumerate(pairs):
        last = max((j for j in range(i) if pairs[j][0] < a and pairs[j][1] < b), key=weights.__getitem__, default=-1)
        weights.append(weight + (weights[last] if last >= 0 else 0))
        before.append(last)
    at, out = max(range(len(pairs)), key=weights.__getitem__), []
    while at >= 0:
        out.append(pairs[at])
        at = before[at]
    return out[::-1]


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host: ``host``, its wrapper's tree (``parents`` and ``codes``) and ``slot``, the code of the article's element.

    Pages with the same texts in the same places count once. A text belongs to
    the template if more than half of the host's pages have it, and at least
    LEAST_PAGES. A host without such texts has an empty wrapper.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, htmls in text_chunks(batches, "html"):
            rows = []
            for host, html in zip(batch.column("host").to_pylist(), htmls, strict=True):
                page = read_page(html)
                key = xxh64_intdigest(np.array([c for c, t in zip(page.codes, page.texts, strict=True) if t], np.int64).tobytes()) >> 1
                rows.append({"host": host, "page": key, "parents": page.parents, "codes": page.codes, "chars": list(map(len, page.texts))})
            yield pa.RecordBatch.from_pylist(rows, TREES)

    trees = pages.mapInArrow(measure, "host string, page long, parents array<int>, codes array<long>, chars array<int>")
    trees = kept(trees.dropDuplicates(["host", "page"]))
    totals = trees.groupBy("host").agg(F.count("*").alias("pages")).filter(F.col("pages") >= LEAST_PAGES)
    texts = trees.select("host", F.explode(F.arrays_zip("codes", "chars")).alias("t")).filter("t.chars > 0")
    texts = texts.groupBy("host", F.col("t.codes").alias("code")).count().filter(F.col("count") >= LEAST_PAGES)
    common = texts.join(small(kept(totals)), "host").filter("2 * count > pages").groupBy("host").agg(F.collect_set("code").alias("common"))
    common = small(kept(common))
    fit = F.struct(F.size(F.array_intersect("codes", "common")).alias("texts"), -F.size("codes"), "page")
    models = trees.join(common, "host").groupBy("host").agg(F.max_by(F.struct("parents", "codes", "common"), fit).alias("m"))

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"host": r["host"], **wrapper_of(r["parents"], r["codes"], set(r["common"]))} for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, WRAPPERS)

    wrappers = kept(models.select("host", "m.*").mapInArrow(prune, "host string, wrapper_parents array<int>, wrapper_codes array<long>"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[tuple[str, int, int], int] = defaultdict(int)
            columns = ("host", "parents", "codes", "chars", "wrapper_parents", "wrapper_codes")
            for host, parents, codes, chars, *wrapper in zip(*(batch.column(c).to_pylist() for c in columns), strict=True):
                for (code, depth), n in varying_chars(parents, codes, chars, *wrapper).items():
                    held[host, code, depth] += n
            yield pa.RecordBatch.from_pylist([{"host": h, "slot": c, "depth": d, "chars": n} for (h, c, d), n in held.items()], SLOTS)

    aligned = trees.join(small(wrappers), "host", "left").select("host", "parents", "codes", "chars", "wrapper_parents", "wrapper_codes")
    slots = aligned.mapInArrow(weigh, "host string, slot long, depth int, chars long").groupBy("host", "slot", "depth").agg(F.sum("chars").alias("chars"))
    slots = slots.groupBy("host").agg(F.max_by("slot", F.struct("chars", -F.col("depth"), "slot")).alias("slot"))
    return wrappers.join(slots, "host", "full")


TREES = pa.schema([("host", pa.string()), ("page", pa.int64()), ("parents", pa.list_(pa.int32())), ("codes", pa.list_(pa.int64())), ("chars", pa.list_(pa.int32()))])
WRAPPERS = pa.schema([("host", pa.string()), ("wrapper_parents", pa.list_(pa.int32())), ("wrapper_codes", pa.list_(pa.int64()))])
SLOTS = pa.schema([("host", pa.string()), ("slot", pa.int64()), ("depth", pa.int32()), ("chars", pa.int64())])


def wrapper_of(parents: list[int], codes: list[int], common: set[int]) -> dict:
    """The page's tree with only the common texts and the elements that hold them."""
    stays = [code in common for code in codes]
    stays[0] = True
    for node in range(len(codes) - 1, 0, -1):
        stays[parents[node]] |= stays[node]
    numbers, left = {-1: -1}, [node for node, stay in enumerate(stays) if stay]
    for node in left:
        numbers[node] = len(numbers) - 1
    return {"wrapper_parents": [numbers[parents[node]] for node in left], "wrapper_codes": [codes[node] for node in left]}


def varying_chars(parents: list[int], codes: list[int], chars: list[int], *wrapper: list[int] | None) -> dict[tuple[int, int], int]:
    """Characters that are no template in each kind of article or main element, by its code and depth."""
    template = align(parents, codes, *wrapper) if wrapper[0] else ()
    held, depths = [0 if node in template else n for node, n in enumerate(chars)], [0] * len(codes)
    for node in range(len(codes) - 1, 0, -1):
        held[parents[node]] += held[node]
    found: dict[tuple[int, int], int] = defaultdict(int)
    for node in range(1, len(codes)):
        depths[node] = depths[parents[node]] + 1
        if codes[node] & 1 and held[node]:
            found[codes[node], depths[node]] += held[node]
    return found


def main_text(html: str, wrapper_parents: list[int] | None = None, wrapper_codes: list[int] | None = None, slot: int | None = None) -> str:
    """Texts of the page in the wrapper's slot, without those of the template, one per line.

    A page that has no such slot gives its own article elements, or all of its
    text that isn't template. A heading that all pages share stays if text of
    this page follows it.
    """
    page = read_page(html)
    template = align(page.parents, page.codes, wrapper_parents, wrapper_codes) if wrapper_parents else ()
    roots = {node for node, code in enumerate(page.codes) if code == slot} if slot else set()
    roots = roots or {node for node, code in enumerate(page.codes) if code & 1} or {0}
    inside = [False] * len(page.codes)
    for node, parent in enumerate(page.parents):
        inside[node] = node in roots or parent >= 0 and inside[parent]
    texts = [node for node, text in enumerate(page.texts) if text and inside[node]]
    own = [node not in template for node in texts]
    for i in range(len(texts) - 2, -1, -1):
        own[i] |= own[i + 1] and texts[i] in page.headings
    return "\n".join(page.texts[node] for node, stays in zip(texts, own, strict=True) if stays)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page row; null and empty pages have an empty text.

    Pages without a readable host share one wrapper.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    wrappers = kept(learn_wrappers(pages.select("host", "html")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, htmls in text_chunks(batches, "html"):
            known = zip(*(batch.column(c).to_pylist() for c in ("wrapper_parents", "wrapper_codes", "slot")), strict=True)
            texts = [main_text(html, *wrapper) for html, wrapper in zip(htmls, known, strict=True)]
            lengths = pa.array(map(len, texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])

    joined = pages.join(small(wrappers), "host", "left").select("page_id", "url", "html", "wrapper_parents", "wrapper_codes", "slot")
    return joined.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
