"""Main text of web pages by markup and by comparison with the nearest page.

Pages are sorted by host and URL path, and each is compared with its neighbours
of the same host: text lines in their longest common subsequence belong to the
site's template and go. Two kinds of lines need no comparison: those in elements
that never hold an article (menus, forms, adverts and the like) always go, and
those inside a declared article always stay, so that passages quoted on several
pages survive. A copy of the page is no template and takes nothing away: what two
pages of one template do not share are different stories, while copies differ in
nothing, in numbers or in a few words of a line.

Null and empty pages give an empty text; pages without a host or a neighbour rest
on markup alone; repeated pages count as copies; further columns are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|$)|<[!?/][^>]*(?:>|$)|([^<]+|<)",
    re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[^\W\d_]+")
# Elements that break a text line.
BLOCKS = set("address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section table tbody td tfoot "
             "th thead tr ul".split())
# Elements that hold no article text, and words in class, id and role that say so.
CHROME = set("nav footer aside form menu dialog select button header".split())
CHROME_NAMES = re.compile(
    r"(?:^|[-_\s])(?:ads?|advert\w*|sponsor\w*|promo\w*|sidebar|comments?|cookies?|notice|banner|newsletter|"
    r"subscribe|share|social|related|breadcrumbs?|menu|nav|navbar|navigation|footer|header|popup|modal|"
    r"complementary|contentinfo|search)(?:$|[-_\s])", re.I)
VOID = set("br hr img input meta link area base col embed source track wbr".split())


@dataclass
class Lines:
    """Text lines of a page; ``declared`` marks those inside an article element."""

    text: list[str] = field(default_factory=list)
    declared: list[bool] = field(default_factory=list)


def lines(html: str | None) -> Lines:
    out, parts, article, skip, depth = Lines(), [], 0, "", 0

    def end() -> None:
        line = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if line:
            out.text.append(line)
            out.declared.append(article > 0)

    for m in _TOKEN.finditer(html or ""):
        close, tag, attributes, text = m[2], (m[3] or "").lower(), m[4], m[5]
        if text:
            if not skip:
                parts.append(text)
            continue
        if not tag:
            continue
        if skip:
            if tag == skip:
                depth += -1 if close else 1
            if depth == 0 or tag in ("article", "main") and not close and not article:
                skip = ""  # an article ends a menu that was never closed
            if skip or close:
                continue
        if tag in BLOCKS:
            end()
        if close:
            if tag in ("article", "main"):
                article = max(0, article - 1)
            continue
        if tag in ("article", "main"):
            article += 1
        named = attributes and tag not in ("html", "body", "article", "main") and any(
            CHROME_NAMES.search(a or b or c) for a, b, c in _NAMES.findall(attributes))
        if tag not in VOID and (named or tag in CHROME and not (tag == "header" and article)):
            end()
            skip, depth = tag, 1
    end()
    return out


def common(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``."""
    places: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    tails: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            at = bisect_left(tails, j)
            chain = (i, chains[at - 1] if at else None)
            if at == len(tails):
                tails.append(j)
                chains.append(chain)
            else:
                tails[at], chains[at] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def is_copy(page: list[str], other: list[str], shared: set[int], copy_share: float) -> bool:
    """Whether the lines that two pages do not share tell the same story."""
    theirs = Counter(other) - Counter(page[i] for i in shared)
    own_words = Counter(_WORD.findall(" ".join(t for i, t in enumerate(page) if i not in shared).lower()))
    their_words = Counter(_WORD.findall(" ".join(theirs.elements()).lower()))
    if not own_words:
        return True
    if not their_words:  # the other page lies within this one: a shorter copy or an empty template
        return sum(len(page[i]) for i in shared) >= copy_share * sum(map(len, page))
    return 2 * (own_words & their_words).total() >= max(own_words.total(), their_words.total())


def main_text(page: Lines, neighbours: list[Lines], copy_share: float = 0.8) -> str:
    """The page's own and declared lines, joined by one space."""
    template: set[int] = set()
    # Where every line is declared, no comparison could take one away.
    for other in neighbours if not all(page.declared) else ():
        shared = common(page.text, other.text)
        if not is_copy(page.text, other.text, shared, copy_share):
            template |= shared
    return " ".join(t for i, t in enumerate(page.text) if page.declared[i] or i not in template)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
            html_col: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    def run(batches):
        def stream():
            for batch in batches:
                for i, url, host, html in zip(*(batch.column(c).to_pylist() for c in range(4))):
                    yield i, url, host, lines(html)

        before, now, rows = None, None, []

        def result(page, *around):
            near = [o[3] for o in around if o and page[2] and o[2] == page[2]]
            text = main_text(page[3], near)
            rows.append((page[0], page[1], text, len(text)))

        def flush():
            out = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int64()))],
                ["page_id", "url", "text", "n_chars"])
            rows.clear()
            return out

        for after in stream():
            if now:
                result(now, before, after)
            before, now = now, after
            if len(rows) >= 1000:
                yield flush()
        if now:
            result(now, before)
        if rows:
            yield flush()

    url = F.coalesce(url_col, F.lit(""))
    keyed = pages.select(
        F.col(id_col).cast("long").alias("i"), F.col(url_col).alias("u"),
        F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)).alias("host"),
        F.col(html_col).alias("h"), F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1).alias("path"))
    return (keyed.repartitionByRange("host", "path", "i").sortWithinPartitions("host", "path", "i")
            .select("i", "u", "host", "h")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))
