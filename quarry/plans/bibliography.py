"""Bibliography queries over conference papers, proceedings volumes and journal articles.

Tables (all text columns): ``inproceedings(pub_key, author, title, booktitle, year, pages)``,
``proceedings(pub_key, title, booktitle, year, editor, publisher)`` and
``articles(pub_key, author, title, journal, year)``. ``author`` and ``editor`` hold whole
author lists and are compared as opaque strings; ``year`` is text and may be junk.

Each query has a plain-scan form and, where a substring filter is selective, a form that
goes through a trigram table (see ``quarry.operators.trigram``); both return the same rows.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strict_integer
from quarry.operators.sketch import approx_top_counts
from quarry.operators.trigram import input_fingerprint, trigram_candidates, trigram_index
from quarry.session import new_work_dir, read_table, shared_dir
from quarry.sinks.tables import layout_table, write_layout_by_key, write_replace


def decade(year: Column) -> Column:
    """Decade of a text year: the year read as an integer (spaces and a sign allowed),
    divided by 10 with the remainder dropped, times 10. NULL when the year does not read."""
    y = strict_integer(year, "bigint")
    return (y - y % 10).cast("bigint")


def prolific_conferences(inproceedings: DataFrame, proceedings: DataFrame,
                         year: str = "2018", threshold: int = 200) -> DataFrame:
    """Titles of ``year`` proceedings whose booktitle had at least ``threshold`` papers in
    some decade; one row per qualifying decade, so titles repeat."""
    busy = (
        inproceedings.select("booktitle", decade(F.col("year")).alias("decade"))
        .where(F.col("decade").isNotNull() & F.col("booktitle").isNotNull())
        .groupBy("booktitle", "decade")
        .agg(F.count(F.lit(1)).alias("papers"))
        .where(F.col("papers") >= threshold)
        .select("booktitle")
    )
    vols = proceedings.where(F.col("year") == year).select("title", "booktitle")
    return vols.join(busy, "booktitle").select("title")


def dual_venue_authors(inproceedings: DataFrame, first: str = "sigmod", second: str = "vldb",
                       threshold: int = 10) -> DataFrame:
    """Author strings with at least ``threshold`` papers whose booktitle contains ``first``
    and as many containing ``second``, ignoring case. A paper may count for both.

    The disjunctive prefilter runs before the shuffle so only venue-matching papers move.
    """
    low = F.lower(F.col("booktitle"))
    a, b = first.lower(), second.lower()
    hits = inproceedings.select("author", low.contains(a).alias("_a"), low.contains(b).alias("_b")).where(
        F.col("_a") | F.col("_b")
    )
    return (
        hits.groupBy("author")
        .agg(F.count_if("_a").alias("_na"), F.count_if("_b").alias("_nb"))
        .where((F.col("_na") >= threshold) & (F.col("_nb") >= threshold))
        .select("author")
    )


def papers_per_decade(inproceedings: DataFrame, low: str = "1970", high: str = "2019") -> DataFrame:
    """Papers per decade for text years between ``low`` and ``high`` (compared as text)."""
    return (
        inproceedings.where(F.col("year").between(low, high))
        .select(decade(F.col("year")).alias("decade"))
        .where(F.col("decade").isNotNull())
        .groupBy("decade")
        .agg(F.count(F.lit(1)).alias("total_publications"))
        .orderBy("decade")
    )


def keyword_authors(articles: DataFrame, proceedings: DataFrame, keyword: str = "data") -> DataFrame:
    """(author, title) rows of articles and (editor, title) rows of proceedings whose title
    contains ``keyword`` ignoring case; NULL authors dropped, repeats kept."""
    kw = keyword.lower()
    arts = articles.select("author", "title")
    eds = proceedings.select(F.col("editor").alias("author"), "title")
    rows = arts.unionByName(eds)
    return rows.where(F.lower("title").contains(kw) & F.col("author").isNotNull()).select("author")


def top_author_counts(authors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent author strings, ties broken by author."""
    return (
        authors.groupBy("author")
        .agg(F.count(F.lit(1)).alias("publication_count"))
        .orderBy(F.desc("publication_count"), F.asc("author"))
        .limit(k)
    )


def top_keyword_authors(articles: DataFrame, proceedings: DataFrame, keyword: str = "data",
                        k: int = 10) -> DataFrame:
    """The ``k`` most frequent article authors and proceedings editors over titles that
    contain ``keyword`` ignoring case."""
    return top_author_counts(keyword_authors(articles, proceedings, keyword), k)


def approx_top_keyword_authors(articles: DataFrame, proceedings: DataFrame, keyword: str = "data",
                               k: int = 10, capacity: int = 65_536) -> DataFrame:
    """Top ``k`` keyword authors from bounded-memory frequency summaries.

    Each task keeps at most ``capacity`` counters; the candidates are counted exactly, see
    ``approx_top_counts``.
    """
    return approx_top_counts(keyword_authors(articles, proceedings, keyword), "author", k, capacity).select(
        "author", F.col("estimate").cast("double").alias("publication_count")
    )


# --------------------------------------------------------------------------- indexed forms


def trigram_search(papers: DataFrame, index: DataFrame | None, needle: str,
                   key: str = "pub_key", text: str = "booktitle") -> DataFrame:
    """Rows of ``papers`` whose ``text`` contains ``needle`` ignoring case.

    With an index and a needle of three or more characters, candidates are the keys holding
    every trigram of the needle; each candidate is rechecked against the text, so the
    result equals a plain substring scan.
    """
    cond = F.lower(F.col(text)).contains(needle.lower())
    if index is None or len(needle) < 3:
        return papers.where(cond)
    cand = trigram_candidates(index, [needle], key)
    return papers.join(cand, key, "left_semi").where(cond)


def dual_venue_authors_indexed(inproceedings: DataFrame, index: DataFrame, first: str = "sigmod",
                               second: str = "vldb", threshold: int = 10) -> DataFrame:
    """``dual_venue_authors`` with candidates found through the booktitle trigram index."""
    cand = trigram_candidates(index, [first, second], "pub_key")
    papers = inproceedings.join(cand, "pub_key", "left_semi")
    return dual_venue_authors(papers, first, second, threshold)


def top_keyword_authors_indexed(articles: DataFrame, article_index: DataFrame, proceedings: DataFrame,
                                proceedings_index: DataFrame, keyword: str = "data",
                                k: int = 10) -> DataFrame:
    """``top_keyword_authors`` with titles prefiltered through title trigram indexes."""
    arts = articles.join(trigram_candidates(article_index, [keyword], "pub_key"), "pub_key", "left_semi")
    procs = proceedings.join(trigram_candidates(proceedings_index, [keyword], "pub_key"), "pub_key", "left_semi")
    return top_keyword_authors(arts, procs, keyword, k)


# --------------------------------------------------------------------------- jobs (spark, data_dir)


def run_prolific_conferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of 2018 proceedings whose venue had 200 papers in some decade."""
    return prolific_conferences(read_table(spark, data_dir, "inproceedings", parse_heavy=False),
                                read_table(spark, data_dir, "proceedings", parse_heavy=False))


def run_dual_venue_authors(spark, data_dir):
    """Author strings with at least 10 SIGMOD and 10 VLDB papers."""
    return dual_venue_authors(read_table(spark, data_dir, "inproceedings", parse_heavy=False))


def run_papers_per_decade(spark, data_dir):
    """Conference papers per decade for years 1970 to 2019."""
    return papers_per_decade(read_table(spark, data_dir, "inproceedings", parse_heavy=False))


def run_top_keyword_authors(spark, data_dir):
    """The ten most frequent authors and editors over titles containing 'data'."""
    return top_keyword_authors(read_table(spark, data_dir, "articles", parse_heavy=False), read_table(spark, data_dir, "proceedings", parse_heavy=False))


def run_approx_top_keyword_authors(spark, data_dir):
    """The keyword top ten from bounded-memory frequency summaries."""
    return approx_top_keyword_authors(read_table(spark, data_dir, "articles", parse_heavy=False),
                                      read_table(spark, data_dir, "proceedings", parse_heavy=False))


def build_index_timed(df: DataFrame, key: str, text: str) -> tuple[DataFrame, float]:
    """Build (or reuse, for unchanged input) a trigram index; returns it with the seconds
    spent building or finding it, which are reported apart from query time."""
    t0 = time.perf_counter()
    index = trigram_index(df, key, text, f"{shared_dir(df.sparkSession)}/trigram-tables")
    return index, time.perf_counter() - t0


def run_trigram_index_build(spark, data_dir):
    """The trigram table of the papers' venue names."""
    index, _ = build_index_timed(read_table(spark, data_dir, "inproceedings", parse_heavy=False), "pub_key", "booktitle")
    return index


def run_trigram_search(spark, data_dir, needle: str = "VLDB"):
    """Papers whose venue name contains 'VLDB', found through the trigram table."""
    papers = read_table(spark, data_dir, "inproceedings", parse_heavy=False)
    index, _ = build_index_timed(papers, "pub_key", "booktitle")
    return trigram_search(papers, index, needle).select("pub_key")


def run_dual_venue_authors_indexed(spark, data_dir):
    """dual_venue_authors through the trigram table."""
    papers = read_table(spark, data_dir, "inproceedings", parse_heavy=False)
    work = new_work_dir(spark, "dual_venue_authors_indexed")
    index, seconds = build_index_timed(papers, "pub_key", "booktitle")
    spark.createDataFrame([("booktitle", seconds)], "index string, build_seconds double").write.parquet(
        f"{work}/build_time"
    )
    return dual_venue_authors_indexed(papers, index)


def run_top_keyword_authors_indexed(spark, data_dir):
    """top_keyword_authors through trigram tables of titles."""
    arts = read_table(spark, data_dir, "articles", parse_heavy=False)
    procs = read_table(spark, data_dir, "proceedings", parse_heavy=False)
    work = new_work_dir(spark, "top_keyword_authors_indexed")
    ai, t1 = build_index_timed(arts, "pub_key", "title")
    pi, t2 = build_index_timed(procs, "pub_key", "title")
    spark.createDataFrame([("articles.title", t1), ("proceedings.title", t2)],
                          "index string, build_seconds double").write.parquet(f"{work}/build_time")
    return top_keyword_authors_indexed(arts, ai, procs, pi)


def _year_layout(df: DataFrame) -> DataFrame:
    fp = input_fingerprint(df)
    if fp == "empty":
        return df
    return layout_table(df, "year", f"{shared_dir(df.sparkSession)}/layout-tables", fp)


def run_prolific_conferences_on_layout(spark, data_dir):
    """``prolific_conferences`` with proceedings read from their copy laid out by year, so
    the ``year = '2018'`` filter skips row groups by their statistics."""
    return prolific_conferences(read_table(spark, data_dir, "inproceedings", parse_heavy=False),
                                _year_layout(read_table(spark, data_dir, "proceedings", parse_heavy=False)))


def run_papers_per_decade_on_layout(spark, data_dir):
    """``papers_per_decade`` over the papers' copy laid out by year; the text range filter
    skips row groups wholly outside it (most rows match, so little is skipped)."""
    return papers_per_decade(_year_layout(read_table(spark, data_dir, "inproceedings", parse_heavy=False)))


def layout_with_build_time(df, out_dir: str, name: str, key: str):
    """``df`` rewritten under ``out_dir/name`` laid out by ``key``. The seconds that it took are in
    the one-row table ``out_dir/build_time``, so that they can be set against the time queries save."""
    started = time.monotonic()
    table = write_layout_by_key(df, f"{out_dir}/{name}", key)
    took = [(name, key, time.monotonic() - started)]
    write_replace(df.sparkSession.createDataFrame(took, "table_name string, key string, seconds double"), f"{out_dir}/build_time")
    return table


def run_layout_by_key(spark, data_dir):
    """The papers table rewritten laid out by year."""
    papers = read_table(spark, data_dir, "inproceedings", parse_heavy=False)
    return layout_with_build_time(papers, new_work_dir(spark, "layout_by_key"), "inproceedings", "year")


def run_write_replace(spark, data_dir):
    """The proceedings table written over any earlier version and read back."""
    work = new_work_dir(spark, "write_replace")
    return write_replace(read_table(spark, data_dir, "proceedings", parse_heavy=False), f"{work}/proceedings")


# --------------------------------------------------------------------------- reference SQL
# The same queries in plain SQL over the raw tables (DuckDB dialect), used by the tests as
# an independent statement of each result.

_DECADE_SQL = ("(CASE WHEN regexp_full_match(year, '\\s*[+-]?[0-9]+\\s*') "
               "THEN TRY_CAST(trim(year) AS BIGINT) - TRY_CAST(trim(year) AS BIGINT) % 10 END)")

PROLIFIC_CONFERENCES_SQL = f"""
WITH busy AS (
  SELECT booktitle, {_DECADE_SQL} AS decade, count(*) AS papers
  FROM inproceedings GROUP BY 1, 2)
SELECT p.title FROM proceedings p JOIN busy b ON p.booktitle = b.booktitle
WHERE p.year = '2018' AND b.decade IS NOT NULL AND b.papers >= 200"""

DUAL_VENUE_AUTHORS_SQL = """
SELECT author FROM inproceedings
GROUP BY author
HAVING count(*) FILTER (WHERE contains(lower(booktitle), 'sigmod')) >= 10
   AND count(*) FILTER (WHERE contains(lower(booktitle), 'vldb')) >= 10"""

PAPERS_PER_DECADE_SQL = f"""
SELECT decade, count(*) AS total_publications
FROM (SELECT {_DECADE_SQL} AS decade FROM inproceedings WHERE year BETWEEN '1970' AND '2019')
WHERE decade IS NOT NULL GROUP BY decade ORDER BY decade"""

TOP_KEYWORD_AUTHORS_SQL = """
SELECT author, count(*) AS publication_count
FROM (SELECT author, title FROM articles UNION ALL SELECT editor AS author, title FROM proceedings)
WHERE contains(lower(title), 'data') AND author IS NOT NULL
GROUP BY author ORDER BY publication_count DESC, author LIMIT 10"""

TRIGRAM_INDEX_BUILD_SQL = """
SELECT DISTINCT substring(lower(booktitle), i, 3) AS trigram, pub_key
FROM inproceedings, range(1, length(lower(booktitle)) - 1) AS r(i)
WHERE booktitle IS NOT NULL AND length(lower(booktitle)) >= 3"""

TRIGRAM_SEARCH_SQL = "SELECT pub_key FROM inproceedings WHERE contains(lower(booktitle), 'vldb')"

LAYOUT_BY_KEY_SQL = "SELECT * FROM inproceedings"

WRITE_REPLACE_SQL = "SELECT * FROM proceedings"
