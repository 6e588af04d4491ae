"""Main text of web pages by tag-path ratios.

Text blocks that share the path of tags from the root belong to one kind of node. For each
path of a page, the text length and the punctuation per node are smoothed over neighbouring
paths and multiplied; article text scores high on both. The paths above a threshold show which
element holds the article, and its blocks are the result.

Menus, comments and the like are left out first. Forms and elements that only a class or id
marks as such may also be wrapped around the article, and then stay.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.arrow import with_text_columns

#: Share of a page's best path score from which a path counts as article text.
THRESHOLD = 0.3

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var".split())
#: Share of a page's text from which a form, or an element marked by its class or id, is a wrapper.
WRAPPER = 0.5
#: Elements whose content is never article text.
ASIDE = frozenset("aside audio button canvas dialog fieldset footer head iframe menu nav noscript object "
                  "script select style svg template textarea title video".split())
ASIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
#: Words in a class or id that name such content.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|promoted|related|replies|share|"
    r"sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar)(?:$|[\s_-])", re.I)
#: An opening tag ends these open elements, up to the nearest element that holds them.
ENDED_BY = {"li": ({"li", "p"}, {"ul", "ol"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
            "tr": ({"tr", "td", "th", "p"}, {"table"}), "td": ({"td", "th", "p"}, {"tr", "table"}),
            "th": ({"td", "th", "p"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


class Blocks(HTMLParser):
    """Collects (path of the holding elements, text) for each run of text outside ``ASIDE``.

    ``doubtful`` has the first and last block of each element that is aside unless it is a wrapper.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # tag, and whether it or one around it is aside
        self.doubts: list[tuple[int, int]] = []  # depth and number in ``doubtful`` of the open ones
        self.doubtful: list[list[int]] = []  # first block, the one after the last, whether the article is inside or around
        self.seen: set[str] = set()  # of "main" and "article"; comments may be further articles
        self.blocks: list[tuple[tuple[str, ...], str]] = []
        self.parts: list[str] = []

    def flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((tuple(t for t, _ in self.open if t not in INLINE), text))
        self.parts = []

    def close_from(self, at: int) -> None:
        """Close the open elements from depth ``at`` on."""
        while self.doubts and self.doubts[-1][0] >= at:
            self.flush()
            self.doubtful[self.doubts.pop()[1]][1] = len(self.blocks)
        del self.open[at:]

    def kept_blocks(self) -> list[tuple[tuple[str, ...], str]]:
        """The blocks outside all doubtful elements that are no wrappers."""
        self.flush()
        self.close_from(0)
        sums = [0]
        for _, text in self.blocks:
            sums.append(sums[-1] + len(text))
        kept, at = [], 0
        for first, end, inside, around in self.doubtful:
            elsewhere = "article" in self.seen and not around
            if first >= at and not inside and (elsewhere or sums[end] - sums[first] < WRAPPER * sums[-1]):
                kept += self.blocks[at:first]
                at = end
        return kept + self.blocks[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.flush()
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self.flush()
            ended, within = ENDED_BY.get(tag, ({"p"}, {"td", "th", "li", "table"}))
            for at in range(len(self.open) - 1, -1, -1):
                name = self.open[at][0]
                if name in ended:
                    self.close_from(at)
                elif name in within or name not in INLINE:
                    break
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}"
        # The header of an article holds its title; any other header belongs to the site.
        site_header = tag == "header" and not any(t in ("article", "main") for t, _ in self.open)
        aside = (tag in ASIDE or site_header or "hidden" in given or (given.get("role") or "").lower() in ASIDE_ROLES)
        doubtful = tag == "form" or tag not in ("html", "body", "main", "article") and bool(ASIDE_NAMES.search(names))
        if (aside or doubtful) and tag in INLINE:
            self.flush()
        aside = aside or bool(self.open) and self.open[-1][1]
        if tag in ("main", "article") and not aside and tag not in self.seen:
            self.seen.add(tag)
            for _, i in self.doubts:
                self.doubtful[i][2] = True
        if doubtful and not aside:
            self.doubts.append((len(self.open), len(self.doubtful)))
            self.doubtful.append([len(self.blocks), len(self.blocks), False, any(t == "article" for t, _ in self.open)])
        self.open.append((tag, aside))

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if tag not in INLINE:
                    self.flush()
                elif self.open[at][1]:
                    self.parts = []
                self.close_from(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1][1]:
            self.parts.append(data)


def article_blocks(blocks: list[tuple[tuple[str, ...], str]]) -> list[str]:
    """The blocks of the elements whose tag paths carry the most text and punctuation per node."""
    if not blocks:
        return []
    paths: dict[tuple[str, ...], list[int]] = {}
    for path, text in blocks:
        sums = paths.setdefault(path, [0, 0, 0])
        for i, x in enumerate((1, len(text), len(PUNCTUATION.findall(text)))):
            sums[i] += x
    ratios = [(length / n, (marks + 1) / n) for n, length, marks in paths.values()]
    smooth = []
    for i in range(len(ratios)):
        near = [(ratios[j], 2 if i == j else 1) for j in (i - 1, i, i + 1) if 0 <= j < len(ratios)]
        smooth.append([sum(r[k] * w for r, w in near) / sum(w for _, w in near) for k in (0, 1)])
    scores = [length * marks for length, marks in smooth]
    limit = THRESHOLD * max(scores)
    holders = {path[:-1] for path, score in zip(paths, scores) if score >= limit}
    return [text for path, text in blocks if any(path[:len(h)] == h for h in holders)]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty for an empty page."""
    html = html or ""
    last = html.rfind("<")
    if last > html.rfind(">") and re.match(r"<([/!?a-zA-Z]|$)", html[last:]):
        html = html[:last]  # cut off within a tag
    parser = Blocks()
    parser.feed(html)
    parser.close()
    return "\n".join(article_blocks(parser.kept_blocks()))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for each row of ``pages`` (page_id, url, html).

    A null html counts as an empty page, and an empty page has an empty text.
    """
    texts = with_text_columns(pages.select("page_id", "url", F.col("html").cast("string").alias("text")),
                              lambda pages: [(main_text(html),) for html in pages], pa.schema([("main", pa.string())]))
    return texts.select("page_id", "url", F.col("main").alias("text"), F.char_length("main").cast("long").alias("n_chars"))
