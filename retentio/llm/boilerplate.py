"""Removal of lines that a site repeats on many of its pages.

Menus, licence notes and footers stand on a large share of a site's pages,
whereas a sentence that happens to recur doesn't. For each site, the pages
that contain a line are counted and set against all pages of the site. Copies
and near copies of a page count as one page, or an article that a site shows
twice would lose all that both have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm import minhash
from retentio.llm.components import connected_components
from retentio.llm.texts import staged
from retentio.session import BROADCAST_ROW_LIMIT

# A line goes if it stands on more than this share of its site's pages ...
MOST_SHARE = 0.05
# ... and on more than one, as nothing repeats on a single page.
FEWEST_PAGES = 2
# Pages that share this much of their word shingles are near copies.
LEAST_LIKENESS = 0.8
# Near copies are looked for among pages that agree in this many neighbouring bins of their fingerprints.
BAND_BINS = 4


def page_lines(text: Column) -> Column:
    return F.split(text, "\n")


def line_hashes(text: Column) -> Column:
    """The different lines of a text but those of white space, as sorted hashes."""
    lines = F.filter(page_lines(text), lambda x: F.trim(x) != "")
    return F.array_sort(F.array_distinct(F.transform(lines, lambda x: F.xxhash64(x))))


def common_lines(pages: DataFrame, totals: DataFrame) -> DataFrame:
    """site, hashes: the lines that stand on more than MOST_SHARE of a site's pages.

    pages has site and lines, a row for each page; totals has site and pages. A site has
    fewer such lines than lines on an average page divided by MOST_SHARE.
    """
    each = pages.select("site", F.explode("lines").alias("line"))
    found = each.groupBy("site", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= FEWEST_PAGES)
    often = found.join(totals, "site").where(F.col("n") > MOST_SHARE * F.col("pages"))
    # Read back from a table, the lists leave adaptive execution free to split a large site's pages in a join.
    return staged(often.groupBy("site").agg(F.collect_list("line").alias("hashes")), "common-lines")


def with_common_lines(pages: DataFrame, lists: DataFrame) -> DataFrame:
    """row (the page as given) and hashes (its site's common lines, null if there are none)."""
    size = lists.agg(F.sum(F.size("hashes"))).first()[0] or 0
    lists = F.broadcast(lists) if size <= BROADCAST_ROW_LIMIT else lists
    # Pages without a site match nothing, and are dealt out by their text.
    dealt = F.coalesce(F.col("source").cast("string"), F.xxhash64("text").cast("string"))
    rows = pages.select(F.struct("*").alias("row"), dealt.alias("dealt"))
    return rows.join(lists, (F.col("dealt") == F.col("site")) & F.col("row.source").isNotNull(), "left").select("row", "hashes")


def near_copies(pages: DataFrame) -> DataFrame:
    """node, component: the pages that have near copies on their site, and the smallest page of each group.

    pages has site, page (a number) and fingerprint. Pages that agree in a band of
    their fingerprints are compared with the first of them, so no group is paired up.
    """
    bands = F.regexp_extract_all("fingerprint", F.lit(".{%d}" % (BAND_BINS * minhash.STORED_BITS // 4)), F.lit(0))
    banded = pages.select("site", "page", F.posexplode(bands).alias("at", "bins")).select("page", F.xxhash64("site", "at", "bins").alias("band"))
    first = banded.groupBy("band").agg(F.min("page").alias("first"), F.max("page").alias("last")).where("first < last").select("band", "first")
    pairs = banded.join(first, "band").where("page > first").select("page", "first").distinct()
    prints = pages.select("page", "fingerprint")
    firsts = prints.select(F.col("page").alias("first"), F.col("fingerprint").alias("other"))
    alike = pairs.join(prints, "page").join(firsts, "first").where(minhash.likeness(F.col("fingerprint"), F.col("other")) >= LEAST_LIKENESS)
    return connected_components(alike.select(F.col("page").alias("a"), F.col("first").alias("b")))


def boilerplate(pages: DataFrame) -> DataFrame:
    """site, hashes: for each site the hashes of its boilerplate lines; needs source and text, neither of them null.

    Lines are first counted on all different pages. Only pages that hold one of the lines found are
    then searched for near copies, and the lines are counted again with each group as one page.
    """
    pages = pages.select(F.col("source").cast("string").alias("source"), "text")
    different = pages.select(F.col("source").alias("site"), line_hashes(F.col("text")).alias("lines")).distinct()
    totals = different.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    common = common_lines(different, totals)

    held = with_common_lines(pages, common).where("hashes is not null").select(
        F.col("row.source").alias("site"), F.col("row.text").alias("text"), line_hashes(F.col("row.text")).alias("all"), "hashes")
    held = held.where(F.arrays_overlap("all", "hashes")).select(
        "site", F.xxhash64("site", "all").alias("page"), F.array_intersect("all", "hashes").alias("lines"), minhash.fingerprint(F.col("text")).alias("fingerprint"))
    held = staged(held.groupBy("site", "page").agg(F.first("lines").alias("lines"), F.min("fingerprint").alias("fingerprint")), "pages-with-common-lines")

    groups = near_copies(held).select(F.col("node").alias("page"), "component")
    grouped = held.join(groups, "page", "left").select("site", "page", F.coalesce("component", "page").alias("group"), "lines")
    copies = grouped.where("page != group").groupBy("site").agg(F.count(F.lit(1)).alias("copies"))
    totals = totals.join(copies, "site", "left").select("site", (F.col("pages") - F.coalesce("copies", F.lit(0))).alias("pages"))
    once = grouped.select("site", "group", F.explode("lines").alias("line")).distinct().select("site", F.array("line").alias("lines"))
    return common_lines(once, totals)


def without_boilerplate(pages: DataFrame) -> DataFrame:
    """The pages as given, with boilerplate lines taken out of text.

    Needs the columns source (the site) and text; all others pass unchanged, whatever
    their names. Pages without a source belong to no site and stay as they are, and so do null texts
    and lines of white space. Copies of a page are cleaned like the page itself. On a site
    whose pages are all near copies of one another, menu included, nothing goes.
    """
    found = with_common_lines(pages, boilerplate(pages.where("source is not null and text is not null")))
    text = F.col("row.text")
    kept = F.array_join(F.filter(page_lines(text), lambda x: ~F.array_contains("hashes", F.xxhash64(x))), "\n")
    cleaned = F.when(F.col("hashes").isNull(), text).otherwise(kept)
    return found.select(*((cleaned if c == "text" else F.col("row")[c]).alias(c) for c in pages.columns))
