"""Removal of lines that most pages of a site repeat, such as menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What has no visible text, what begins or ends a line, and what disappears within one.
HIDDEN = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->"
BREAKS = r"(?i)</?(address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
TAGS = r"<[^>]*>"
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*@)?([^/?#:@]+)"
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}

#: DuckDB over ``pages``: what :func:`drop_site_lines` returns with its default limits.
SITE_LINES_SQL = rf"""
WITH bare AS (
  SELECT page_id, nullif(lower(regexp_extract(url, '{HOST}', 2)), '') AS host,
         regexp_replace(regexp_replace(regexp_replace(coalesce(html, ''), '{HIDDEN}', '', 'g'), '{BREAKS}', chr(10), 'g'),
                        '{TAGS}', '', 'g') AS text
  FROM pages
), lines AS (
  SELECT page_id, host, list_filter(list_transform(string_split(
    replace(replace(replace(replace(replace(replace(text, '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
            '&#39;', ''''), '&amp;', '&'), chr(10)), lambda x: trim(x, ' ' || chr(9) || chr(13))), lambda x: x <> '') AS lines
  FROM bare
), counts AS (
  SELECT host, line, count(*) AS pages FROM (SELECT host, unnest(list_distinct(lines)) AS line FROM lines WHERE host IS NOT NULL)
  GROUP BY host, line
), common AS (
  SELECT host, list(line) AS common
  FROM counts JOIN (SELECT host, count(*) AS total FROM lines GROUP BY host) USING (host)
  WHERE pages >= 3 AND pages > 0.2 * total GROUP BY host
)
SELECT page_id, lines.host, CAST(len(lines) AS BIGINT) AS n_lines,
       CAST(len(list_filter(lines, lambda x: list_contains(coalesce(common, []), x))) AS BIGINT) AS n_dropped,
       array_to_string(list_filter(lines, lambda x: NOT list_contains(coalesce(common, []), x)), chr(10)) AS text
FROM lines LEFT JOIN common ON lines.host = common.host
"""


def visible_lines(html: Column) -> Column:
    """The lines of text that a page shows, without the white space around them."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, "")
    text = F.regexp_replace(F.regexp_replace(text, BREAKS, "\n"), TAGS, "")
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    lines = F.transform(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.filter(lines, lambda line: line != "")


def drop_site_lines(pages: DataFrame, ratio: float = 0.2, least_pages: int = 3) -> DataFrame:
    """Text of each page without the lines that over ``ratio`` of all pages of its host have.

    Pages are grouped by the host of their ``url``. A line counts once a page, and it is boilerplate if
    ``least_pages`` pages have it and their share of the host's pages exceeds ``ratio``. So a host has few such
    lines however many pages it has: at most the mean number of lines of a page divided by ``ratio``.

    Returns one row for each input row: ``page_id, host, n_lines, n_dropped, text``. Pages without a host keep
    all their lines; a missing page has none. Repeated rows count as pages of their own.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 2))
    lines = pages.select("page_id", F.when(host != "", host).alias("host"), visible_lines(F.col("html")).alias("lines"))
    key = F.unhex(F.md5("line"))
    hosted = lines.where("host IS NOT NULL")
    counts = hosted.select("host", F.explode(F.array_distinct("lines")).alias("line")).groupBy("host", key.alias("key")).agg(F.count("*").alias("pages"))
    totals = pages.select(host.alias("host")).where("host != ''").groupBy("host").agg(F.count("*").alias("total"))
    common = (
        counts.where(F.col("pages") >= least_pages)
        .join(totals, "host")
        .where(F.col("pages") > ratio * F.col("total"))
        .groupBy("host")
        .agg(F.collect_list("key").alias("common"))
    )
    is_common = lambda line: F.coalesce(F.array_contains("common", F.unhex(F.md5(line))), F.lit(False))
    kept = F.filter("lines", lambda line: ~is_common(line))
    return (
        lines.join(common, "host", "left")
        .select("page_id", "host", F.size("lines").cast("long").alias("n_lines"), kept.alias("kept"))
        .select("page_id", "host", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text"))
    )
