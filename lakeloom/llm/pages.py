"""Main text of web pages by site template removal.

Sites repeat their menus, notices and boxes on page after page. Every block outside
running prose is hashed, Spark counts on how many different pages of a host each hash
occurs, and blocks that recur on many of them, and on a fair share of the host's pages,
are deleted. Copies of one article count once. Paragraphs, headings, lists, tables and
words within a sentence only go together with a block around them, whether or not the
page marks its article, so a sentence that a site prints many times stays in its texts.

Elements that their markup names as something else than the article (menus, page
headers and footers, sidebars, notices, adverts, forms, scripts, reader comments) go
whatever their count. What is left of the outermost articles, or of the main element,
or of the body, is the text.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterable

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.groups import cut
from lakeloom.llm.tables import with_results
from lakeloom.session import fresh_dir

#: A block on this many different pages of a host, and on this share of them, belongs to the site's template.
RECURRING_PAGES = 10
RECURRING_SHARE = 0.1
#: Elements nested deeper than this become neighbours, as in browsers; their text stays.
DEEPEST = 400

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|iframe|select)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"'=]+|=\s*(?:\"[^\"]*\"|'[^']*')|[\"'=])*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s\"'>=/]+)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
_BOX_ID = re.compile(r"(?:^|\s)id\s*=\s*[\"']?(?:comments?|replies|sidebar|newsletter|related|share|sharing|subscribe|disqus|widget)[\"'\s]*(?=\s|/?$)", re.I)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[^\W\d_]+")
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
_PROSE = _INLINE | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table caption thead tbody tfoot tr td th figure figcaption br hr article main".split())
_LISTS = frozenset("ul ol dl table".split())
_CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS_ITEMS = frozenset("ul ol dl table div section article main aside nav body td th blockquote form header footer svg".split())
#: Start tags that end a drawing whose own end tag is missing.
_ENDS_DRAWING = frozenset("p div h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table blockquote pre hr br img b i em strong span section article main".split())
_NOT_TEXT = frozenset("svg head title nav footer aside form button menu dialog object audio video canvas map".split())
_NOT_TEXT_ROLES = frozenset("navigation banner complementary contentinfo search dialog alertdialog alert form menu menubar toolbar".split())
_NOT_TEXT_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices "
    "newsletter subscribe subscription popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer "
    "comment comments disqus respond reply replies share sharing social related recommended recommendations widget login signup search toolbar masthead".split()
)
#: Words that only say where or how a box stands: "related-posts" is a box, "related-work" is a subject.
_LAYOUT_WORDS = frozenset(
    "area article articles bar bottom box block btn button buttons container entry form global group head header icons inner item items link links list main more "
    "news outer page panel post posts primary row secondary section site slot stories story thread title top unit widgets wrap wrapper x".split()
)
#: Class names that inside an article are as likely to mark a part of its text.
_SUBJECTS = frozenset("banner notice notices overlay promotion reply replies respond search social subscription".split())
_COMMENTS = frozenset("comment comments reply replies".split())
_COMMENT_PARTS = _COMMENTS | frozenset("body content depth div item reader single thread user".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that may hold a whole page, whatever they are named.
_WRAPPERS = frozenset("form div section table center".split())


class Element:
    __slots__ = ("anchor", "children", "drop", "holds_article", "inside", "label", "name", "part")

    def __init__(self, name: str, drop: bool = False, part: bool = False, inside: bool = False, label: str = ""):
        self.name, self.drop, self.part, self.inside, self.holds_article = name, drop, part, inside or part, False
        self.label = label  # its class, or else its id
        self.anchor = False  # its id names a box, or the section of an article
        self.children: list[Element | str] = []


def _names_box(words: list[str], is_id: bool, inside: bool) -> bool:
    """Whether a whole class name or id, given as its words, is that of a box beside the text.

    Inside an article an id of one word is more often the anchor of a section.
    """
    if not all(w in _NOT_TEXT_NAMES or w in _LAYOUT_WORDS for w in words) or _NOT_TEXT_NAMES.isdisjoint(words):
        return False
    return not inside or len(words) > 1 or not (is_id or words[0] in _SUBJECTS)


def _marked(name: str, rest: str, inside: bool) -> tuple[bool, bool, str]:
    """Whether the attributes name something else than the article, whether the element is the article, and its class or else its id.

    Class names and ids never delete headings, words inside an article's sentences, or
    articles other than reader comments.
    """
    drop = box = comment = False
    label = ""
    part = name in ("article", "main")
    for m in _ATTRIBUTE.finditer(rest):
        key, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if key in ("class", "id"):
            label = value if key == "class" else label or value
            for own in value.split():
                words = [w.lower() for w in _NAME_PARTS.findall(own)]
                box |= _names_box(words, key == "id", inside)
                comment |= _COMMENT_PARTS.issuperset(words) and not _COMMENTS.isdisjoint(words)
        elif key == "role":
            drop |= value.lower() in _NOT_TEXT_ROLES
            part |= value.lower() in ("main", "article")
        elif key == "itemprop":
            part |= value.lower() == "articlebody"
        elif key == "style":
            drop |= "display:none" in value.replace(" ", "").lower()
        elif key in ("hidden", "aria-hidden"):
            drop |= key == "hidden" or value.lower() == "true"
    if part:
        drop |= comment and name != "main"
    elif name not in _HEADINGS and not (inside and name in _INLINE):
        drop |= box
    return drop, part and not drop, label


def parse(page: str) -> Element:
    """The element tree of a page. Missing end tags are supplied as browsers do for paragraphs, list items and cells."""
    root = Element("body")
    stack, at, drawing = [root], 0, 0  # drawing: where the last svg stands in the stack
    for m in _TAG.finditer(page):
        if m.start() > at:
            stack[-1].children.append(page[at : m.start()])
        at = m.end()
        if m["name"] is None:
            continue
        name = m["name"].lower()
        if m["end"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name == name:
                    del stack[k:]
                    break
                if name in _INLINE and stack[k].name not in _INLINE:
                    break
            continue
        if name in ("html", "body"):
            continue
        if drawing and name in _ENDS_DRAWING:
            if drawing < len(stack) and stack[drawing].name == "svg" and all(e.name != "foreignobject" for e in stack[drawing:]):
                del stack[drawing:]
                drawing = 0
        if name not in _INLINE and name not in ("br", "svg") and "-" not in name:
            ends = _CLOSES_ITSELF.get(name, {"p"})
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name in ends:
                    del stack[k:]
                    break
                if stack[k].name in _HOLDS_ITEMS:
                    break
        inside = stack[-1].inside
        drop, part, label = _marked(name, m["rest"], inside) if m["rest"] else (False, name in ("article", "main"), "")
        if name == "header":
            drop |= not any(e.name in ("article", "main") for e in stack)
        element = Element(name, drop or name in _NOT_TEXT, part, inside, label)
        element.anchor = inside and name == "div" and _BOX_ID.search(m["rest"]) is not None
        stack[-1].children.append(element)
        if element.part:
            for e in stack:
                e.holds_article = True
        if name == "svg" and m["rest"].endswith("/"):
            continue
        if name not in _EMPTY and len(stack) < DEEPEST:
            if name == "svg":
                drawing = len(stack)
            stack.append(element)
    if at < len(page):
        stack[-1].children.append(page[at:])
    for e in text_roots(root):
        _judge_by_content(e)
    return root


def _judge_by_content(root: Element) -> None:
    """Keep forms and boxes around most of the text, and delete boxes in an article whose id could be an anchor but that start with no heading.

    Older sites wrap whole pages into a form, or into an element named for something in it.
    """
    sizes: dict[int, int] = {}

    def measure(e: Element) -> int:
        sizes[id(e)] = sum(len(c.strip()) if isinstance(c, str) else measure(c) for c in e.children)
        return sizes[id(e)]

    def walk(e: Element) -> None:
        for c in e.children:
            if isinstance(c, str):
                continue
            if c.anchor:
                first = next((x for x in c.children if not isinstance(x, str) or x.strip()), None)
                c.drop |= isinstance(first, Element) and first.name not in _HEADINGS
            if c.drop and 2 * sizes[id(c)] > sizes[id(root)] and c.name in _WRAPPERS and _COMMENTS.isdisjoint(w.lower() for w in _NAME_PARTS.findall(c.label)):
                c.drop = False
            walk(c)

    measure(root)
    walk(root)


def blocks(element: Element, recurring: frozenset[int] = frozenset(), hashes: dict[int, int] | None = None) -> str:
    """Text of a tree without what is not the article: one space between words and between blocks."""
    out: list[str] = []

    def walk(e: Element) -> None:
        if (e.drop and not e.holds_article) or (recurring and hashes and hashes.get(id(e)) in recurring):
            return
        edge = e.name not in _INLINE
        if edge:
            out.append(" ")
        for c in e.children:
            out.append(entities.unescape(c)) if isinstance(c, str) else walk(c)
        if edge:
            out.append(" ")

    walk(element)
    return " ".join("".join(out).split())


def text_roots(tree: Element) -> list[Element]:
    """The outermost articles, or else main elements, or else the whole body."""
    for names in (("article",), None):
        found: list[Element] = []

        def walk(e: Element) -> None:
            if e.drop and not e.holds_article:
                return
            if e.part and (names is None or e.name in names):
                found.append(e)
                return
            for c in e.children:
                if not isinstance(c, str):
                    walk(c)

        walk(tree)
        if found:
            return found
    return [tree]


def _is_prose(e: Element, flat: bool, linked: bool, twin: bool) -> bool:
    """Whether an element is part of the running text, so that it can only go with a block around it.

    ``flat``: it holds no block; ``linked``: all its text is in links; ``twin``: the element beside it looks the same.
    """
    if e.name in _LISTS and not e.inside:
        return not linked  # a list of nothing but links is a menu
    if e.name in _PROSE:
        return True
    return flat and (not e.label or twin or "-" in e.name)  # a paragraph or word in other markup


def subtree_hashes(tree: Element) -> tuple[dict[int, int], set[int]]:
    """Hashes of the subtrees that may be template, by element; and those of them that the markup alone doesn't delete.

    Elements that hold an article are no candidates, nor is prose.
    """
    hashes: dict[int, int] = {}
    undecided: set[int] = set()

    def walk(e: Element, dropped: bool, twin: bool) -> tuple[str, bool, bool]:
        dropped |= e.drop and not e.holds_article
        parts, flat, linked = [], True, True
        elements = [c for c in e.children if not isinstance(c, str)]
        twins = {id(x) for pair in zip(elements, elements[1:]) if pair[0].label and pair[0].label == pair[1].label and pair[0].name == pair[1].name for x in pair}
        for c in e.children:
            if isinstance(c, str):
                parts.append(" ".join(c.split()))
                linked &= not parts[-1]
                continue
            content, c_flat, c_linked = walk(c, dropped, id(c) in twins)
            parts.append(content)
            flat &= c_flat and (c.name in _INLINE or c.name == "br" or "-" in c.name)
            linked &= c_linked
        content = e.name + "(" + "|".join(parts) + ")"
        if not (e is tree or e.part or e.holds_article or len(content) < len(e.name) + 3 or _is_prose(e, flat, linked, twin)):
            digest = hashes[id(e)] = xxhash.xxh64_intdigest(content.encode("utf-8", "replace")) - (1 << 63)
            if not dropped:
                undecided.add(digest)
            content = f"{digest:x}"
        return content, flat, linked or e.name == "a"

    walk(tree, False, False)
    return hashes, undecided


def extract(page: str | None, recurring: Iterable[int] = ()) -> str:
    """Main text of one page; ``recurring`` are the hashes of its site's template."""
    if not isinstance(page, str):
        return ""
    tree, template = parse(page), frozenset(recurring)
    hashes = subtree_hashes(tree)[0] if template else None
    return " ".join(filter(None, (blocks(e, template, hashes) for e in text_roots(tree))))


def main_text(pages: DataFrame, recurring_pages: int = RECURRING_PAGES, recurring_share: float = RECURRING_SHARE) -> DataFrame:
    """``page_id``, ``url`` and ``result`` (text, n_chars) of every page.

    A page without html has an empty text. Pages without a host in their url have no
    site to compare with; only their own markup counts.
    """
    rows = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("key"), F.lower(F.expr("try_parse_url(url, 'HOST')")).alias("host"))

    def hashed(pages: pd.Series) -> pd.DataFrame:
        found = []
        for page in pages:
            tree = parse(page)
            hashes, undecided = subtree_hashes(tree)
            text = " ".join(blocks(e) for e in text_roots(tree))
            found.append((xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63), sorted(set(hashes.values())), sorted(undecided)))
        return pd.DataFrame(found, columns=["article", "subtrees", "undecided"])

    parsed = with_results(rows.where("host is not null and html is not null"), ["html"], hashed, "article long, subtrees array<long>, undecided array<long>")
    seen = cut(parsed.select("key", "host", "result"))  # numbers only, read three times below
    subtrees = seen.select("key", "host", "result.article", "result.undecided", F.explode("result.subtrees").alias("subtree"))
    template = (
        subtrees.groupBy("host", "subtree", "article").agg(F.max(F.array_contains("undecided", F.col("subtree"))).alias("needed"))
        .groupBy("host", "subtree").agg(F.count("*").alias("n"), F.max("needed").alias("needed"))
        .where((F.col("n") >= recurring_pages) & F.col("needed"))
    )
    sizes = seen.groupBy("host").agg(F.count_distinct("result.article").alias("pages")).where(F.col("pages") * recurring_share > recurring_pages)
    template = template.join(sizes, "host", "left").where(F.col("pages").isNull() | (F.col("n") >= F.col("pages") * recurring_share))
    own = subtrees.where(F.array_contains("undecided", F.col("subtree"))).select("key", "host", "subtree")
    path = fresh_dir(pages.sparkSession, "site-templates")
    own.join(template, ["host", "subtree"], "left_semi").groupBy("key").agg(F.collect_set("subtree").alias("recurring")).write.mode("overwrite").parquet(path)
    found = pages.sparkSession.read.parquet(path)  # its stored size tells Spark how to join it

    def texts(pages: pd.Series, recurring: pd.Series) -> pd.DataFrame:
        text = [extract(p, () if r is None else r) for p, r in zip(pages, recurring)]
        return pd.DataFrame({"text": text, "n_chars": [len(t) for t in text]})

    return with_results(rows.join(found, "key", "left"), ["html", "recurring"], texts, "text string, n_chars long").select("page_id", "url", "result")
