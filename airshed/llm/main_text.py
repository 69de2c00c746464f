"""Extract the main text of web pages by deducing each host's page template.

Pages of one host are filled-in copies of a template. A page is read as tokens:
its containers (by their path) and its text blocks. Over all pages of a host each
token has an occurrence vector, and tokens with equal vectors form an
equivalence class. A class that holds markup and covers most pages is a candidate
for the template. Its tokens are validated on the pages: each must always follow
the same token of its own or a wider class, so that classes are ordered and nest.
What is left between valid tokens fills the template's slots. The article is all
slots below the smallest valid container that holds the text and its headline.

A vector is kept as the sum of one hash per page, so it is summed like a count
and no task ever holds a host. An article or main element decides only
between containers that hold most of the text. Hosts with too few pages for a
template are read page by page, by the same rule.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import stored
from airshed.operators.sizing import fits_broadcast

#: Pages that a template needs at least, and the share of a host's pages that a template class covers.
MIN_PAGES, MIN_COVERAGE = 3, 0.5
#: The share of links in a repeated container that makes it a menu.
MENU_LINKS = 0.5
#: The share of the text that the article's container holds at least, and an article or main element that is preferred to it.
WHOLE, MOST = 0.9, 0.5
#: Occurrence vectors are summed modulo this.
VECTORS = 2**62
#: Templates of up to so many hosts are sent to the pages, which then need no shuffle.
MAX_BROADCAST_HOSTS = 100_000

#: Elements whose content is not shown as text. Unclosed, the first kind takes the rest of the page with it, the other only its own tag.
UNPARSED = {*"script style title textarea".split()}
UNSEEN = UNPARSED | {*"noscript template svg iframe object select button annotation".split()}
CONTAINERS = {*"html body div section article main nav header footer aside form ul ol dl table figure blockquote details dialog menu fieldset".split()}
INLINE = {*"a abbr b bdi bdo br cite code data dfn em font i img kbd label mark q s samp small span strike strong sub sup time tt u var wbr ins del input".split()} | {
    *"math mi mn mo ms mtext mrow msup msub msubsup mfrac msqrt mroot mover munder munderover mtable mtr mtd mspace mstyle mpadded mphantom semantics".split()
}
#: Containers inside so many others count as part of the innermost of these.
MAX_DEPTH = 100
BOILERPLATE = {*"nav header footer aside form menu dialog fieldset".split()}
MAIN = {"article", "main"}
#: Containers that are never judged by their names.
UNNAMED = {*"html body main article".split()}
#: Words in a class, id or role that mark a container as something other than the article.
BOILERPLATE_WORDS = {
    *"ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
}
#: Words that say nothing of their own in a name such as ``comments-area``.
NEUTRAL_WORDS = {
    *"area bar block body bottom box col column container content global group holder inner item items left link links list main outer page panel post posts primary right row secondary section site slot top unit wrap wrapper".split()
}
TAG_NAME = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
TAG_PART = re.compile(r"""=\s*(["'])|>""")
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def remembered(function: Callable) -> Callable:
    """``function`` with its latest results kept. Unlike the standard cache, it can be sent to workers that lack this package."""
    known: dict = {}

    def call(*args):
        if args not in known:
            if len(known) >= 10_000:
                known.clear()
            known[args] = function(*args)
        return known[args]

    return call


def read_markup(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Texts and tags of a page in order: (text, False, "", "") or ("", whether it closes, name, attributes).

    Comments and elements without visible text are skipped. The reader only moves
    forward: what is known to occur nowhere further on is not looked for again.
    """
    last = {mark: page.rfind(mark) for mark in ">\"'"}
    unclosed: set[str] = set()
    at = 0
    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            start = len(page)
        if start > at:
            yield page[at:start], False, "", ""
        if start == len(page):
            return
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        name = TAG_NAME.match(page, start + 1)
        if start > last[">"] or not (name or page[start + 1 : start + 2] in ("!", "?", "/")):
            yield "<", False, "", ""
            at = start + 1
            continue
        if not name:
            at = page.find(">", start) + 1
            continue
        end = name.end()
        while (part := TAG_PART.search(page, end)) and part[1]:
            # A value without a closing quote ends with its tag.
            end = page.index(part[1], part.end()) + 1 if last[part[1]] >= part.end() else part.end()
        if not part:
            # The last sign that ends a tag stands inside a quoted value, so quotes are out of order from here on.
            last |= {'"': -1, "'": -1}
            end = page.find(">", name.end())
        else:
            end = part.start()
        tag, attributes = name[2].lower(), page[name.end() : end]
        at = end + 1
        if tag not in UNSEEN:
            yield "", name[1] == "/", tag, attributes
        elif not name[1] and not (attributes.endswith("/") and tag not in UNPARSED):
            closing = None if tag in unclosed else re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            if closing:
                at = closing.end()
            elif tag in UNPARSED:
                return
            else:
                unclosed.add(tag)


@dataclass
class Block:
    path: str  # containers around the block, outermost first
    text: str
    linked: int  # characters inside links
    level: int  # 1 or 2 in a heading of that level, else 0


@remembered
def label_of(tag: str, attributes: str) -> str:
    """A container's tag and classes, after ``!`` if a name tells of boilerplate and ``^`` if it only tells of a header.

    A name tells something if all its words do or are neutral: ``related-posts``, but not ``related-work``.
    Ids and names with digits differ between pages and are left out.
    """
    names = [(kind.lower(), name) for kind, *value in NAMES.findall(attributes) for name in "".join(value).lower().split()]
    classes = sorted({name for kind, name in names if kind == "class" and not re.search(r"[\d/]", name)})
    words = [{*re.split(r"[-_]+", name)} for _, name in names] if tag not in UNNAMED else []
    telling = {word for parts in words if parts <= BOILERPLATE_WORDS | NEUTRAL_WORDS for word in parts & BOILERPLATE_WORDS}
    return ("!" if telling - {"header"} else "^" if telling else "") + ".".join([tag, *classes])


def tag_of(label: str) -> str:
    return label.lstrip("!^").split(".")[0]


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without scripts and comments; unclosed and stray tags are tolerated."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []  # tag and label of open containers
    parts: list[str] = []
    path, linked, in_link, level = "", 0, False, 0
    articles: set[str] = set()
    opened: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(path, text, linked, level))
        parts.clear()
        linked = 0

    for text, closing, tag, attributes in read_markup(page):
        if not tag:
            decoded = html.unescape(text) if "&" in text else text
            parts.append(decoded)
            linked += in_link * len(decoded.strip())
            continue
        if tag in INLINE:
            in_link = not closing if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        in_link = False
        level = int(tag[1]) if tag in ("h1", "h2") and not closing else 0
        if tag in CONTAINERS:
            if not closing:
                label = label_of(tag, attributes)
                if tag == "article":
                    # The first article of its kind is told from those that follow, such as teasers.
                    place = f"{path}/{label}"
                    label += ".~" if place in articles else ""
                    articles.add(place)
                stack.append((tag, label))
                opened[tag] += 1
            elif opened[tag]:
                while (last := stack.pop()[0]) != tag:
                    opened[last] -= 1
                opened[tag] -= 1
            path = "/".join(label for _, label in stack[:MAX_DEPTH])
    end_block()
    return blocks


def token_of(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def text_token(block: Block) -> int:
    return token_of(f"{block.path}\n{block.text}")


@remembered
def containers_of(path: str) -> tuple[str, ...]:
    """The paths of all containers around a block, outermost first."""
    labels = path.split("/") if path else []
    return tuple("/".join(labels[: i + 1]) for i in range(len(labels)))


def is_boilerplate(path: str, spared: frozenset[str] = frozenset(), confirmed: frozenset[int] | None = None) -> bool:
    """Whether a landmark or a telling name marks a container around the block as something other than the article.

    ``spared`` containers hold the article. With ``confirmed``, a name counts only
    on containers in it. A header inside the article is part of it.
    """
    inside = False
    for container in containers_of(path):
        label = container.rpartition("/")[2]
        tag = tag_of(label)
        inside = inside or tag in MAIN
        if container in spared or (inside and (tag == "header" or label[0] == "^")) and label[0] != "!":
            continue
        if tag in BOILERPLATE or (label[0] in "!^" and (confirmed is None or token_of(container) in confirmed)):
            return True
    return False


def headline_of(own: list[Block]) -> Block | None:
    """The first heading of the article: one outside boilerplate, else one in a container that only its name or a form marks."""
    hidden = {*BOILERPLATE} - {"form"}
    open_to = lambda b: not any(tag_of(label) in hidden or label[:1] == "^" for label in b.path.split("/"))
    for level in (1, 2):
        heads = [b for b in own if b.level == level]
        if found := next((b for b in heads if not is_boilerplate(b.path)), None) or (level == 1 and next(filter(open_to, heads), None)):
            return found
    return None


def weigh(blocks: list[Block], template_texts: frozenset[int]) -> tuple[dict[str, list[int]], frozenset[str]]:
    """Per container the characters of article text in it and whether it has the headline; and the containers that surely hold the article."""
    own = [b for b in blocks if text_token(b) not in template_texts] or blocks
    headline = headline_of(own)
    spared = frozenset(containers_of(headline.path)) if headline else frozenset()
    size = lambda found: sum(max(0, len(b.text) - 2 * b.linked) for b in found)
    if own and not headline and size(b for b in own if not is_boilerplate(b.path)) < (1 - WHOLE) * size(own):
        # Names and forms mark all there is, so they do not tell.
        marked = [b for b in own if not any(tag_of(label) in BOILERPLATE - {"form"} for label in b.path.split("/"))]
        spared = frozenset(containers_of(max(marked, key=lambda b: len(b.text) - 2 * b.linked).path)) if marked else spared
    by_path: Counter[str] = Counter()
    for block in own:
        by_path[block.path] += max(0, len(block.text) - 2 * block.linked)
    weights: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for path, chars in by_path.items():
        if not is_boilerplate(path, spared):
            for container in ("", *containers_of(path)):
                weights[container][0] += chars
    for container in ("", *containers_of(headline.path)) if headline else ():
        weights[container][1] = 1
    return weights, spared


def article_container(weights: dict[str, list[int]]) -> str:
    """The smallest container with the headline and nearly all text, or an article or main element with most of it."""
    chars, heads = (max((w[i] for w in weights.values()), default=0) for i in (0, 1))
    fits = [(tag_of(c.rpartition("/")[2]) in MAIN, c.count("/"), c) for c, w in weights.items() if c and w[1] >= WHOLE * heads and w[0] >= MOST * chars]
    return max((f for f in fits if f[0] or weights[f[2]][0] >= WHOLE * chars), default=(False, 0, ""))[2]


def extract(page: str, template_texts: frozenset[int] = frozenset(), host_slot: str | None = None, confirmed: frozenset[int] | None = None) -> str:
    """The main text of a page: its blocks joined by blank lines."""
    blocks = read_blocks(page)
    weights, spared = weigh(blocks, template_texts)
    top = host_slot if host_slot is not None and weights.get(host_slot, [0])[0] else article_container(weights)
    spared |= frozenset(containers_of(top))
    body = [b for b in blocks if (not top or b.path == top or b.path.startswith(f"{top}/")) and not is_boilerplate(b.path, spared, confirmed)]
    if template_texts:
        # Text that all pages share stays: it may be a heading. Only containers that hold nothing else, and mostly links, are menus.
        own = {c for b in body if text_token(b) not in template_texts for c in containers_of(b.path)}
        chars: Counter[str] = Counter()
        links: Counter[str] = Counter()
        for b in body:
            chars[b.path] += len(b.text)
            links[b.path] += b.linked
        body = [b for b in body if b.path in own or b.path == top or links[b.path] < MENU_LINKS * chars[b.path]]
    return "\n\n".join(b.text for b in body)


def page_tokens(blocks: list[Block]) -> dict[int, str | None]:
    """The tokens of a page in order of their first occurrence; containers with their paths."""
    tokens: dict[int, str | None] = {}
    for block in blocks:
        for container in containers_of(block.path):
            tokens.setdefault(token_of(container), container)
        tokens.setdefault(text_token(block), None)
    return tokens


def _batch(found: dict[tuple[str, int], list], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    hosts, tokens = zip(*found, strict=True)
    columns = [hosts, tokens, *zip(*found.values(), strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.string(), pa.int64(), *kinds], strict=True)], ["host", "token", *names])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and token of a batch: the token's part of the occurrence vector, and its pages."""
    for batch in batches:
        found: dict[tuple[str, int], list] = {}
        for host, key, page in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            blocks = read_blocks(page or "")
            # A container counts once per page: what repeats inside it is content.
            counts = Counter(text_token(b) for b in blocks)
            for token, slot in page_tokens(blocks).items():
                entry = found.setdefault((host, token), [0, 0, slot])
                entry[0] = (entry[0] + token_of(f"{key} {counts.get(token, 1)}")) % VECTORS
                entry[1] += 1
        if found:
            yield _batch(found, ["vector", "pages", "slot"], [pa.int64(), pa.int64(), pa.string()])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and candidate token of a batch: the least and greatest token that it follows, and the article text in a container."""
    for batch in batches:
        found: dict[tuple[str, int], list] = {}
        for host, page, candidates in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            ranks = {c["token"]: (-c["pages"], c["vector"]) for c in candidates}
            blocks = read_blocks(page or "")
            tokens = page_tokens(blocks)
            weights, _ = weigh(blocks, frozenset(t for t in ranks if tokens.get(t, "") is None))
            before: list[tuple[tuple[int, int], int]] = []  # last tokens of ever narrower classes
            for token, slot in tokens.items():
                if token not in ranks:
                    continue
                while before and before[-1][0] > ranks[token]:
                    before.pop()
                place = before[-1][1] if before else 0
                before.append((ranks[token], token))
                entry = found.setdefault((host, token), [place, place, 0, 0, slot])
                entry[0], entry[1] = min(entry[0], place), max(entry[1], place)
                if slot in weights:
                    entry[2] += weights[slot][0]
                    entry[3] += weights[slot][1]
        if found:
            yield _batch(found, ["least", "greatest", "chars", "heads", "slot"], [pa.int64()] * 4 + [pa.string()])


def with_hosts(pages: DataFrame, hosts: DataFrame, how: str) -> DataFrame:
    return pages.join(F.broadcast(hosts) if fits_broadcast(hosts, MAX_BROADCAST_HOSTS) else hosts, "host", how)


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Per host with a template: host, template_texts (tokens of texts that belong to it), host_slot (the article's container) and confirmed (named containers that recur).

    ``pages`` has host, key (of the page) and html.
    """
    hosted = pages.where(F.col("host").isNotNull())
    tokens = stored(
        hosted.mapInArrow(_occurrences, "host string, token long, vector long, pages long, slot string")
        .groupBy("host", "token")
        .agg(F.pmod(F.sum(F.col("vector").cast("decimal(20,0)")), F.lit(Decimal(VECTORS))).cast("long").alias("vector"), F.sum("pages").alias("pages"), F.max("slot").alias("slot"))
        .where(F.col("pages") >= MIN_PAGES),
        "page-tokens",
    )
    named = F.when(F.substring_index("slot", "/", -1).rlike("^[!^]"), F.col("token"))
    hosts = tokens.groupBy("host").agg(F.max(F.when(F.col("slot").isNotNull(), F.col("pages"))).alias("most"), F.collect_list(named).alias("confirmed"))
    # Tokens on most pages of a host: no more than a page holds, twice over.
    classes = tokens.groupBy("host", "vector", "pages").agg(F.count("slot").alias("markup"), F.collect_list("token").alias("tokens")).where("markup > 0")
    candidates = stored(
        classes.join(hosts.select("host", "most"), "host")
        .where(F.col("pages") >= MIN_COVERAGE * F.col("most"))
        .select("host", F.explode("tokens").alias("token"), "pages", "vector")
        .groupBy("host")
        .agg(F.collect_list(F.struct("token", "pages", "vector")).alias("candidates")),
        "template-candidates",
    )
    valid = (
        with_hosts(hosted, candidates, "inner")
        .select("host", "html", "candidates")
        .mapInArrow(_places, "host string, token long, least long, greatest long, chars long, heads long, slot string")
        .groupBy("host", "token")
        .agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"), F.sum("chars").alias("chars"), F.sum("heads").alias("heads"), F.max("slot").alias("slot"))
        .where("least = greatest")
    )
    slots = valid.groupBy("host").agg(
        F.collect_list(F.when(F.col("slot").isNull(), F.col("token"))).alias("template_texts"),
        F.max("chars").alias("chars"),
        F.max("heads").alias("heads"),
        F.collect_list(F.when(F.col("slot").isNotNull(), F.struct("slot", "chars", "heads"))).alias("slots"),
    )
    label = lambda s: F.substring_index(s["slot"], "/", -1)
    landmark = lambda s: label(s).rlike(rf"^({'|'.join(sorted(MAIN))})(\.|$)")
    holds = lambda s: (s["chars"] > 0) & (s["heads"] >= WHOLE * F.col("heads")) & (s["chars"] >= F.when(landmark(s), MOST).otherwise(WHOLE) * F.col("chars"))
    ranked = F.transform(F.filter("slots", holds), lambda s: F.struct(landmark(s).alias("landmark"), F.size(F.split(s["slot"], "/")).alias("depth"), s["slot"].alias("slot")))
    return slots.select("host", "template_texts", F.array_max(ranked)["slot"].alias("host_slot")).join(hosts.select("host", "confirmed"), "host")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` (page_id, url, html) with ``text`` and ``n_chars``.

    A null or empty html, or one without an article, gives an empty text; a page
    whose url names no host is read without a template; repeated rows are read alike.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    keyed = pages.select("page_id", "url", "html", host.alias("host"))
    templates = stored(deduce_templates(keyed.select("host", F.xxhash64("page_id", "url").alias("key"), "html")), "page-templates")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in (2, 3, 4, 5)), strict=True)
            texts = [extract(page, frozenset(known or ()), slot, None if named is None else frozenset(named)) if page else "" for page, known, slot, named in rows]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    joined = with_hosts(keyed, templates, "left").select("page_id", "url", "html", "template_texts", "host_slot", "confirmed")
    return joined.mapInArrow(extracted, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long")
