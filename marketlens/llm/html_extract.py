"""Main text of web pages, by deducing the template that the pages of a host share.

Pages are read as tokens: the containers that open, and blocks of text with the containers
around them. Tokens of one host that occur equally often on each of its pages form an
equivalence class. Classes found on nearly all pages are the template, if they nest: a class
lies wholly between two neighbouring tokens of another or beside it. What the template does
not fix are its slots. Text in an article element is always part of the article, however often
it recurs; beside it, and on pages without one, the slots are. Menus, headers, footers,
sidebars, notices, adverts, forms and comments are known by their containers.

Occurrence vectors are never built: each token adds up a hash of its (page, count) pairs, and
equal sums mean equal vectors. Pages that are copies count once. What repeats is known from
MIN_PAGES different pages of a host on; with fewer, the containers decide alone.

NULL html counts as empty and gives empty text. A NULL url is a host of its own. Repeated rows
give repeated results. Pages are read whole, each in one task.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import join_groups, stored

MIN_PAGES = 5
TEMPLATE_SHARE = 0.95
#: Elements whose content is never text of the page.
CODE = "script|style"
RAW = "noscript|template|iframe|svg|select|textarea|button|object|canvas|title"
#: A slash right after an unquoted value belongs to the value.
SELF_CLOSED = r"""(?=[\s/>])(?:[^>]*[\s"'])?/>"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{CODE}|{RAW}){SELF_CLOSED}"
    rf"|<(?P<code>{CODE})(?=[\s/>])[^>]*>.*?(?:</(?P=code)\s*>|\Z)"
    # Without a closing tag of its own, such an element is only a tag.
    rf"|<(?P<raw>{RAW})(?=[\s/>])[^>]*>.*?</(?P=raw)\s*>"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attrs>(?:[^<>"']|"[^"<]*"|'[^'<]*')*+|[^<>]*)>"""
    r"|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
CONTAINERS = set("html head body main article section div nav header footer aside form fieldset "
                 "ul ol dl table figure details dialog menu".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre address "
                          "figcaption hr legend summary tbody thead tfoot".split())
OUTSIDE = set("head nav footer aside form menu dialog".split())
#: Words in class, id or role that mark what does not belong to the article.
SIGNS = set("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion "
            "menu nav navbar navigation breadcrumb breadcrumbs sidebar complementary cookie cookies "
            "consent gdpr notice notification popup modal overlay newsletter subscribe signup login "
            "search comment comments disqus reply replies respond social share sharing related "
            "recommended widget footer contentinfo masthead pagination pager".split())
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
TOKENS = "host string, page long, token long, is_text boolean, position double, n int"


def signed_hash(text: str) -> int:
    from xxhash import xxh64_intdigest

    value = xxh64_intdigest(text.encode(errors="replace"))
    return value - (value >> 63 << 64)


def is_outside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than the article."""
    if tag in OUTSIDE or tag == "header" and not in_article:
        return True
    named = " ".join(ATTRIBUTE.findall(attributes)).lower() if attributes else ""
    return bool(named) and not SIGNS.isdisjoint(re.split(r"[^a-z]+", named))


def read_page(page: str) -> Iterator[tuple[str, str, str]]:
    """Containers and text blocks in page order: (path, zone, text), text empty for containers.

    The zone is ``article``, ``main``, ``outside`` or ``body``.
    """
    open_ones = [("", "", "body")]  # tag, path, zone
    leaf_zone, parts, at = None, [], 0

    def block() -> Iterator[tuple[str, str, str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield open_ones[-1][1], leaf_zone or open_ones[-1][2], text

    for found in MARKUP.finditer(page):
        parts.append(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        yield from block()
        leaf_zone = None
        if tag not in CONTAINERS:
            if not found["end"] and is_outside(tag, found["attrs"], True):
                leaf_zone = "outside"
        elif found["end"]:
            depth = next((i for i in range(len(open_ones) - 1, 0, -1) if open_ones[i][0] == tag), 0)
            if depth:
                del open_ones[depth:]
        else:
            _, path, zone = open_ones[-1]
            if zone != "outside":
                if tag not in ("html", "body") and is_outside(tag, found["attrs"], zone == "article"):
                    zone = "outside"
                elif tag == "article" or tag == "main" and zone == "body":
                    zone = tag
            open_ones.append((tag, f"{path}/{tag}", zone))
            yield f"{path}/{tag}", zone, ""
    parts.append(page[at:])
    yield from block()


def token_of(path: str, text: str) -> int:
    return signed_hash(f"{path}\n{text}")


def article_text(page: str | None, template: set[int]) -> str:
    """Text of the article and of the slots beside it, one block per line."""
    blocks = [(zone, text) for path, zone, text in read_page(page or "")
              if text and (zone == "article" or zone != "outside" and token_of(path, text) not in template)]
    marked = [text for zone, text in blocks if zone != "body"]
    return "\n".join(marked or [text for _, text in blocks])


def page_tokens(pages: DataFrame) -> DataFrame:
    """How often and where each token occurs on each page, with the page itself as token 0."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for host, page in zip(frame["host"], frame["html"]):
                number = signed_hash(page)
                tokens = [(token_of(path, text), bool(text)) for path, _, text in read_page(page)]
                places = {token: i / len(tokens) for i, token in reversed(list(enumerate(tokens)))}
                rows.append((host, number, 0, False, 0.0, 1))
                rows += [(host, number, *token, places[token], n) for token, n in Counter(tokens).items()]
            yield pd.DataFrame(rows, columns=["host", "page", "token", "is_text", "position", "n"])

    return pages.select("host", "html").filter("html IS NOT NULL").mapInPandas(run, TOKENS)


def nested_classes(tokens: pd.DataFrame) -> pd.DataFrame:
    """The tokens whose classes nest: none has tokens in two gaps of a more frequent class."""
    kept: list[pd.DataFrame] = []
    classes = sorted((group for _, group in tokens.groupby("vector")), key=lambda c: (-c["pages"].max(), -len(c)))
    for group in classes:
        low, high = group["position"].min(), group["position"].max()
        if all(len({int((other["position"] < edge).sum()) for edge in (low, high)}) == 1
               or (low <= other["position"].min() and other["position"].max() <= high) for other in kept):
            kept.append(group)
    return pd.concat(kept) if kept else tokens.head(0)


def host_templates(pages: DataFrame) -> DataFrame:
    """host and the text tokens of its template, for hosts with enough different pages."""
    by_page = page_tokens(pages).groupBy("host", "token", "page").agg(
        F.max("n").alias("n"), F.max("is_text").alias("is_text"), F.max("position").alias("position"))
    tokens = stored(by_page.groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("vector"),
        F.max("is_text").alias("is_text"), F.avg("position").alias("position"))
        .filter(F.col("pages") >= MIN_PAGES))
    sizes = tokens.filter("token = 0").select(F.col("host").alias("_host"), F.col("pages").alias("all_pages"))
    shared = tokens.filter("token <> 0").join(sizes, F.col("host").eqNullSafe(F.col("_host")))
    shared = shared.filter(F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))

    def nest(host: pd.DataFrame) -> pd.DataFrame:
        inner = nested_classes(host)
        return pd.DataFrame({"host": host["host"].iloc[:1], "template": [inner[inner["is_text"]]["token"].tolist()]})

    return shared.select("host", "token", "pages", "vector", "is_text", "position").groupBy("host").applyInPandas(
        nest, "host string, template array<long>")


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and text (empty if there is none) of every page."""
    host = F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)
    rows = pages.select("page_id", "url", host.alias("host"), "html")
    templates = stored(host_templates(rows))
    rows = join_groups(rows, templates, "host", F.col("page_id"), "left")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [article_text(page, set() if template is None else set(template))
                     for page, template in zip(frame["html"], frame["template"])]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts})

    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.select("page_id", "url", "html", "template").mapInPandas(
        run, f"page_id {kind}, url string, text string")
