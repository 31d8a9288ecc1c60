"""Main text of web pages: boosted trees judge each block of the page, and a block is only kept inside kept blocks."""

from __future__ import annotations

import html
import random
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.frames import read, with_computed
from eventlens.llm.trees import Trees, fit_trees

#: Elements whose content is no text of the page. Without an end tag, only code reaches to the end of the page.
SKIPPED = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in
           "script style textarea noscript template svg iframe select button title".split()}
CODE = ("script", "style")
TOKEN = re.compile(r"""<!--(?:-?>|.*?(?:-->|\Z))|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)"""
                   r"""(?P<attributes>(?:"[^"]*"|'[^']*'|[^>"'])*+)>|</?[a-z!?][^>]*>""", re.I | re.S)
#: A tag that ends itself; a slash at the end of a bare value belongs to the value.
SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/\Z""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Blocks that end when the next of their kind begins.
ITEMS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
ASIDE_TAGS = set("nav header footer aside form fieldset dialog menu".split())
ASIDE_WORDS = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright
disclaimer discussion footer form header login masthead menu modal nav navbar navigation newsletter notice pagination popup
promo related replies reply respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Words that make a name tell of a state of the whole page, such as has-sidebar or comments-open.
STATES = set("has have with without no not is open opened closed enabled disabled active inactive".split())
MAIN_WORDS = set("article body content entry main post story text".split())

#: Pages whose wording is used to lay out the labelled pages that the trees learn from.
FIT_PAGES = 300


@dataclass
class Page:
    """Blocks in page order, each with its parent, and the pieces of text with the block that they stand in."""

    parents: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: [""])
    attributes: list[str] = field(default_factory=lambda: [""])
    pieces: list[tuple[int, str, bool]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Read a page as browsers do for blocks: missing end tags are added, stray ones ignored, scripts and forms' parts skipped."""
    page, stack, at, link, unended = Page(), [0], 0, False, set()
    while token := TOKEN.search(source, at):
        if token.start() > at:
            page.pieces.append((stack[-1], html.unescape(source[at : token.start()]), link))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            link = not token["end"]
        elif tag in SKIPPED:
            page.pieces.append((stack[-1], " ", False))
            if not token["end"] and tag not in unended and not SELF_CLOSED.search(token["attributes"]):
                end = SKIPPED[tag].search(source, at)
                if end:
                    at = end.end()
                elif tag in CODE:
                    at = len(source)
                else:
                    unended.add(tag)
        elif tag in ("br", "hr"):
            page.pieces.append((stack[-1], " ", False))
        elif tag in BLOCKS and token["end"]:
            open_ = next((i for i in range(len(stack) - 1, 0, -1) if page.tags[stack[i]] == tag), 0)
            if open_:
                del stack[open_:]
        elif tag in BLOCKS:
            if page.tags[stack[-1]] == "p" or page.tags[stack[-1]] in ITEMS.get(tag, "").split():
                stack.pop()
            link = False
            page.parents.append(stack[-1])
            page.tags.append(tag)
            page.attributes.append(token["attributes"])
            stack.append(len(page.tags) - 1)
    page.pieces.append((stack[-1], html.unescape(source[at:]), link))
    return page


def named_aside(tag: str, attributes: str) -> bool:
    """Whether a block's names say that it stands beside the article. Names of a state don't; an article's have to begin so."""
    for name in " ".join(NAMES.findall(attributes)).lower().replace('"', " ").replace("'", " ").split():
        words = re.findall(r"[a-z]+", name)
        if not STATES.intersection(words) and not ASIDE_WORDS.isdisjoint(words[:1] if tag == "article" else words):
            return True
    return False


def features(page: Page) -> np.ndarray:
    """One row for each block: its tag, the words of its attributes, depth, density of its subtree, and its siblings.

    Names never set aside the page itself, its main element, or a block with a headline or article and half of all text.
    """
    n = len(page.tags)
    own, links, stops = [0] * n, [0] * n, [0] * n
    for block, text, link in page.pieces:
        size = len(text.strip())
        own[block] += size
        links[block] += size * link
        stops[block] += text.count(".") + text.count(",")
    text, below, children, depth = own[:], [1] * n, [0] * n, [0] * n
    holds = [tag in ("main", "article", "h1") for tag in page.tags]
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        text[parent] += text[i]
        links[parent] += links[i]
        stops[parent] += stops[i]
        below[parent] += below[i]
        children[parent] += 1
        holds[parent] |= holds[i]
    rows, aside, main = [], [0] * n, [0] * n
    for i in range(n):
        parent, tag = page.parents[i], page.tags[i]
        words = set(re.findall(r"[a-z]+", " ".join(NAMES.findall(page.attributes[i])).lower())) if page.attributes[i] else ()
        outer = tag in ("", "html", "body", "main") or (holds[i] and 2 * text[i] >= text[0])
        is_aside = tag in ASIDE_TAGS or (not outer and named_aside(tag, page.attributes[i]))
        is_main = tag in ("article", "main") or (not is_aside and any(w in MAIN_WORDS for w in words))
        depth[i] = depth[parent] + 1
        aside[i], main[i] = aside[parent] or is_aside, main[parent] or is_main
        rows.append([is_aside, is_main, aside[parent], main[parent], tag == "p", tag[:1] == "h" and tag[1:].isdigit(),
                     tag == "li", depth[i], np.log1p(text[i]), text[i] / below[i], links[i] / max(text[i], 1),
                     stops[i] / max(text[i], 1), children[parent], text[i] / max(text[parent], 1), own[i] / max(text[i], 1)])
    return np.array(rows, float)


def kept_blocks(page: Page, chance: np.ndarray) -> np.ndarray:
    """The likeliest choice of blocks in which nothing is kept inside a dropped block."""
    chance = np.clip(chance, 1e-4, 1 - 1e-4)
    keep, drop = np.log(chance), np.log(1 - chance)
    for i in range(len(chance) - 1, 0, -1):
        keep[page.parents[i]] += max(keep[i], drop[i])
        drop[page.parents[i]] += drop[i]
    kept = np.ones(len(chance), bool)
    for i in range(1, len(chance)):
        kept[i] = kept[page.parents[i]] and keep[i] > drop[i]
    return kept


def main_text(page: Page, kept: np.ndarray) -> str:
    """Text of the kept blocks; each block, and all white space, becomes one space."""
    parts, last = [], -1
    for block, text, _ in page.pieces:
        if kept[block]:
            parts.append(text if block == last else " " + text)
        last = block
    return " ".join("".join(parts).split())


def labelled_page(texts: list[str], choose: random.Random) -> tuple[str, set[str]]:
    """Lay out a page from given wording, with the names of its parts as ids; also the ids of the parts to drop."""
    some = lambda n: html.escape(" ".join(choose.choice(texts).split()[:n]))
    names, dropped = iter(range(1000)), set()

    def other_name() -> str:
        return "".join(choose.choices("bcdfgklmnprst", k=3)) + "-x"

    def side() -> str:
        part = f"part{next(names)}"
        dropped.add(part)
        word, tag = choose.choice(sorted(ASIDE_WORDS)), choose.choice(sorted(ASIDE_TAGS))
        style = choose.random()
        tag, attribute = (tag, "") if style < 0.4 else (choose.choice(["div", "section", "ul"]), f' class="{word}"')
        links = lambda: "".join(f'<li><a href="/x">{some(3)}</a></li>' for _ in range(choose.randint(2, 8)))
        inner = choose.choice([
            links, lambda: some(25), lambda: "".join(f"<p>{some(40)}</p>" for _ in range(choose.randint(1, 4))),
            lambda: f"<div><h3>{some(4)}</h3><p>{some(30)}</p></div>"])()
        if style > 0.85:  # only its links tell what it is
            tag, attribute, inner = "ul", f' class="{other_name()}"', links()
        return f'<{tag}{attribute} name="{part}">{inner}</{tag}>'

    def paragraph() -> str:
        return choose.choice([f"<p>{some(80)}</p>"] * 5 + [f"<h2>{some(6)}</h2>", f"<ul><li>{some(12)}</li><li>{some(9)}</li></ul>",
                                                          f"<blockquote>{some(30)}</blockquote>", f"<p>{some(2)}</p>"])

    wrap = choose.choice(["<article>{}</article>", "<main>{}</main>", '<div class="content">{}</div>', "<div>{}</div>",
                          '<main><article class="post">{}</article></main>', '<div id="story"><div>{}</div></div>',
                          f'<div class="{other_name()}"><section class="{other_name()}">{{}}</section></div>'])
    body = f"<h1>{some(8)}</h1>" + "".join(paragraph() for _ in range(choose.randint(1, 9)))
    if choose.random() < 0.3:
        body += side()
    before, after = ("".join(side() for _ in range(choose.randint(0, 3))) for _ in range(2))
    return f"<html><body>{before}{wrap.format(body)}{after}</body></html>", dropped


def fit_blocks(pages: DataFrame, pages_used: int = FIT_PAGES, layouts: int = 1200, seed: int = 7) -> Trees:
    """Learn from pages laid out with the wording of at most ``pages_used`` pages, chosen by a hash of their html."""
    choose, texts = random.Random(seed), []
    for row in pages.where("html is not null").orderBy(F.xxhash64("html")).limit(pages_used).select("html").toLocalIterator():
        texts += [t for _, t, _ in parse(row.html).pieces if len(t) > 40]
    rows, labels = [], []
    for _ in range(layouts if texts else 0):
        source, dropped = labelled_page(texts, choose)
        page = parse(source)
        good = np.ones(len(page.tags))
        for i in range(1, len(page.tags)):
            name = re.search(r'name="(\w+)"', page.attributes[i])
            good[i] = good[page.parents[i]] and not (name and name[1] in dropped)
        rows.append(features(page)[1:])
        labels.append(good[1:])
    if not rows:
        return Trees([], [], 0, 1.0)
    return fit_trees(pages.sparkSession, np.concatenate(rows), np.concatenate(labels), trees=15, depth=4)


def extract_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """Add ``text``, the main text of the whole ``html``: empty for null, empty and textless pages."""
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def compute(rows: pa.RecordBatch, *_) -> list:
        parsed = [parse(source or "") for source in rows["html"].to_pylist()]
        table = [features(page) for page in parsed]
        chance = shared.value.chance(np.concatenate(table))
        parts = np.split(chance, np.cumsum([len(t) for t in table])[:-1])
        return [pa.array([main_text(p, kept_blocks(p, c)) for p, c in zip(parsed, parts, strict=True)], pa.string())]

    return with_computed(pages, "text string", compute, text="html")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, folder, "pages", "page_id", "url", "html")
    return extract_text(pages, fit_blocks(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
