"""Main text of web pages: page structure, then differences to the page with the nearest URL.

A page is read as lines of text, each inside an article, inside page furniture
(menus, footers, adverts, comments) or in neither. Furniture goes and articles
stay. Lines in neither are compared with those of the page next to it in the
order of URLs of its host: a longest common subsequence aligns the two pages,
and the lines that they share belong to the site's template and go too. Copies
of a page say nothing about the template, so the next page that differs counts.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.batches import map_texts, stored

# A tag ends before the next "<" outside quotes, so that broken tags are read once.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b(?:[^<>"']|"[^"]*"|'[^']*')*+>.*?(?:</\1\s*>|\Z)|"""
                    r"""<[!?][^<>]*+>|<(/?)([a-z][a-z0-9-]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.I | re.S)
_INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = set("nav header footer aside form button select menu dialog head".split())
_ARTICLE = {"article", "main"}
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Words in an element's class, id or role that mark page furniture.
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav\w*|"
    r"newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?=$|[\s_-])", re.I)
#: Within an article only these whole names do, as an article may have its own header or speak of social matters.
_ARTICLE_FURNITURE_NAMES = re.compile(r"(?:^|\s)(?:ads?|advert|advertisement|comments|newsletter|share|sponsored)(?=$|\s)", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)


def page_lines(html: str) -> list[tuple[str, bool]]:
    """Lines of text outside page furniture, and whether each stands in an article."""
    lines: list[tuple[str, bool]] = []
    text: list[str] = []
    stack: list[tuple[str, bool, bool]] = []  # element, in furniture, in an article
    opened: Counter[str] = Counter()  # elements of each name on the stack
    furniture = article = False

    def end_line() -> None:
        if text:
            if line := " ".join(unescape("".join(text)).split()):
                lines.append((line, article))
            text.clear()

    place = 0
    for token in _TOKEN.finditer(html):
        if not furniture and token.start() > place:
            text.append(html[place:token.start()])
        place = token.end()
        closing, name, rest = token[2], (token[3] or "").lower(), token[4]
        if not name:
            continue
        if name not in _INLINE:
            end_line()
        if closing:
            # An end tag without a start is passed over; others also end what stands open inside.
            while opened[name]:
                ended = stack.pop()
                opened[ended[0]] -= 1
                if ended[0] == name:
                    end_line() if ended[1:] != (furniture, article) else None
                    furniture, article = stack[-1][1:] if stack else (False, False)
                    break
        elif name not in _EMPTY and not rest.endswith("/"):
            named = " ".join(filter(None, (x for m in _NAMES.finditer(rest) for x in m.groups())))
            is_page = name in ("html", "body")
            now = furniture or not is_page and (
                name in _FURNITURE and not (name == "header" and article) or bool((_ARTICLE_FURNITURE_NAMES if article else _FURNITURE_NAMES).search(named)) or bool(_HIDDEN.search(rest)))
            if now and not furniture:
                end_line()
            furniture, article = now, article or name in _ARTICLE
            if name in ("p", "li") and stack and stack[-1][0] == name:
                opened[stack.pop()[0]] -= 1  # its end tag may be left out
            stack.append((name, furniture, article))
            opened[name] += 1
    if not furniture:
        text.append(html[place:])
    end_line()
    return lines


def template_lines(mine: list[str], other: list[str]) -> set[int]:
    """Places in ``mine`` of a longest common subsequence of lines with ``other``.

    For each line of ``mine`` a row of bits marks with zeros where, in ``other``, the longest common subsequence up to that line
    grows. Only every so many rows are kept, and those between are made again on the way back.
    """
    where: dict[str, int] = {}
    for j, line in enumerate(other):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(other)) - 1

    def rows(row: int, lines: list[str]) -> list[int]:
        out = [row]
        for line in lines:
            same = row & where.get(line, 0)
            row = (row + same | row - same) & full
            out.append(row)
        return out

    step = isqrt(len(mine)) + 1
    kept = [full]
    for start in range(0, len(mine), step):
        kept.append(rows(kept[-1], mine[start:start + step])[-1])
    places, j = set(), (full ^ kept[-1]).bit_length() - 1
    for block in range(len(kept) - 2, -1, -1):
        made = rows(kept[block], mine[block * step:(block + 1) * step])
        for i in range(len(made) - 2, -1, -1):
            if j >= 0 and made[i] >> j & 1:
                # This line is what let the subsequence grow at j.
                places.add(block * step + i)
                j = ((full ^ made[i]) & ((1 << j) - 1)).bit_length() - 1
    return places


def _with_neighbours(pages: DataFrame) -> DataFrame:
    """``before`` and ``after``: the nearest pages of the same ``part``, in the order of ``own``, with other lines."""
    for name, order in (("before", F.asc("own")), ("after", F.desc("own"))):
        window = Window.partitionBy("part").orderBy(order)
        pages = (pages.withColumn(name, F.lag("own").over(window))
                 .withColumn(name, F.when(F.col(f"{name}.content") != F.col("own.content"), F.col(name)))
                 .withColumn(name, F.last(name, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, 0))))
    return pages


def _nearest_pages(pages: DataFrame) -> DataFrame:
    """(page, near): the neighbour in the order of host and path that shares more of the path and is no copy.

    A global sort spreads a large host over many tasks; the pages on both
    sides of a border between tasks meet through four rows for each task.
    """
    ordered = stored(pages.select(F.struct("host", "path", "page", "content").alias("own"))
                     .repartitionByRange("own").withColumn("part", F.spark_partition_id()), "pages-by-url")
    inside = _with_neighbours(ordered)
    # The first and last page of each partition of the sort, and the page next to each that differs from it.
    ends = inside.groupBy("part").agg(F.array(
        F.min("own"), F.max("own"), F.min_by("after", "own"), F.max_by("before", "own")).alias("own"))
    ends = ends.select(F.col("part").alias("of"), F.lit(0).alias("part"), F.explode("own").alias("own")).where("own is not null")
    ends = _with_neighbours(ends).groupBy(F.col("of").alias("part")).agg(
        F.min_by("before", "own").alias("ahead"), F.max_by("after", "own").alias("behind"))

    def common(other: str):
        alike = F.expr(f"aggregate(sequence(1, 1 + length(own.path)), 0, (n, i) -> "
                       f"if(n = i - 1 and substr(own.path, 1, i) = substr({other}.path, 1, i), i, n))")
        return F.when(F.col(f"{other}.host") == F.col("own.host"), alike).otherwise(-1)

    near = (inside.join(F.broadcast(ends), "part")
            .withColumn("before", F.coalesce("before", "ahead")).withColumn("after", F.coalesce("after", "behind"))
            .withColumn("alike_before", common("before")).withColumn("alike_after", common("after")))
    return near.where("greatest(alike_before, alike_after) >= 0").select(
        F.col("own.page").alias("page"),
        F.when(F.col("alike_before") >= F.col("alike_after"), F.col("before.page")).otherwise(F.col("after.page")).alias("near"))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The id and URL columns and ``text``: the page's own lines in order, joined by blanks.

    A page without HTML or without lines has an empty text. A page without a
    URL, or alone on its host but for copies, is compared with none and keeps
    all its lines.
    Repeated ids each keep their row.
    """

    def read(pages: list[str]) -> list[list]:
        found = [page_lines(html) for html in pages]
        return [[[{"line": line, "own": own} for line, own in lines] for lines in found]]

    made = map_texts(pages, [id_column, url_column], html_column, "lines array<struct<line:string,own:boolean>>", read)
    # Few pages have open lines where sites mark up their articles; the others are done.
    is_open = F.exists("lines", lambda x: ~x.own)
    text = F.array_join(F.transform("lines", lambda x: x.line), " ").alias("text")
    read_pages = stored(made.withColumn("page", F.when(is_open, F.concat_ws("-", F.xxhash64(url_column, "lines"), id_column))), "page-lines")
    whole = read_pages.where("page is null").select(id_column, url_column, text)
    opened = read_pages.where("page is not null")
    parts = opened.select("page", F.regexp_extract(F.lower(url_column), r"^[a-z]+://([^/?#]+)", 1).alias("host"),
                          F.regexp_extract(url_column, r"^[A-Za-z]+://[^/?#]+([^?#]*)", 1).alias("path"), F.xxhash64("lines").alias("content"))
    near = _nearest_pages(parts.where("host != ''").distinct())
    others = opened.groupBy(F.col("page").alias("near")).agg(F.first(F.filter("lines", lambda x: ~x.own)).alias("other"))
    paired = opened.join(near.join(others, "near").select("page", "other"), "page", "left")

    def clean(_: list[str], lines: list[list[dict]], others: list[list[dict] | None]) -> list[list]:
        out = []
        for mine, other in zip(lines, others):
            places = [i for i, x in enumerate(mine) if not x["own"]]
            shared = template_lines([mine[i]["line"] for i in places], [x["line"] for x in other or ()])
            drop = {places[i] for i in shared}
            out.append(" ".join(x["line"] for i, x in enumerate(mine) if i not in drop))
        return [out]

    return whole.unionByName(map_texts(paired, [id_column, url_column], "page", "text string", clean, ("lines", "other")))
