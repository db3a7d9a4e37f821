"""Current versions, validation and normalisation into the three tables.

``latest_versions``  -> one current record per pmid
``validate``         -> accepted flag and rejection reason
``build_pub_info``   -> one typed publication row per accepted article
``explode_authors``  -> one row per author entry
``explode_keywords`` -> one lower-cased row per keyword occurrence
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litspark.functions import (
    author_full_name,
    first_abstract_section,
    last_affiliation,
    lower_keyword,
    parse_pub_month,
    reject_reason,
)

ARTICLE_COLUMNS = ("pmid", "version", "fetched_at", "search_date", "journal", "country", "title",
                   "abstract_sections", "pub_date", "authors", "keyword_lists")

#: The fields that tell deliveries of one version apart, in the order in which they settle ties.
CONTENT_COLUMNS = ("title", "journal", "country", "search_date", "abstract_sections", "pub_date", "authors", "keyword_lists")


def tie_breakers():
    """Final sort keys for records that agree on every ranking key but differ in content.

    Such records should be repeats of one record; when they are not, these keys
    still make the choice the same on every run.  They are scalars (text fields,
    list sizes, date parts), so the nested lists themselves need not travel
    through the shuffle when a job does not use them.
    """
    keys = [F.col(c) for c in ("title", "journal", "country", "search_date")]
    keys += [F.size(c) for c in ("abstract_sections", "authors", "keyword_lists")]
    keys += [F.col("pub_date")[f] for f in ("year", "month", "day", "medline_date")]
    return tuple(k.asc_nulls_first() for k in keys)


def latest_first():
    """Order that picks the current record of a pmid: highest version, latest delivery,
    smallest request id."""
    return (F.desc("version"), F.desc("fetched_at"), F.asc("request_id"), *tie_breakers())


def latest_versions(citations: DataFrame, columns=ARTICLE_COLUMNS, with_reason: bool = False,
                    by_content: bool = False) -> DataFrame:
    """One row per pmid: its latest delivered version.

    Planned as ``row_number() = 1`` so Spark inserts a partial group limit before
    the shuffle: each map task forwards at most one row per pmid, which keeps a
    pmid delivered very many times from piling up in one reducer.

    With ``with_reason`` the rejection reason is computed before the shuffle
    and kept as a ``reason`` column, so validation afterwards needs none of the
    nested lists and Catalyst can leave out the ones a job does not read.

    With ``by_content`` records that tie on every ranking key are ordered by all their fields, nested
    lists element by element, instead of by the scalar :func:`tie_breakers`.
    """
    order = latest_first()
    if by_content:
        order = (*order[:3], *[F.asc_nulls_first(c) for c in CONTENT_COLUMNS])
    w = Window.partitionBy("pmid").orderBy(*order)
    rows = citations.withColumn("reason", reject_reason()) if with_reason else citations
    keep = [*columns, "reason"] if with_reason else list(columns)
    return (rows
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1)
            .select(*keep))


def validate(articles: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason`` (first NULL required field, else NULL).

    A ``reason`` column computed earlier (see :func:`latest_versions`) is reused.
    """
    if "reason" not in articles.columns:
        articles = articles.withColumn("reason", reject_reason())
    return articles.withColumn("accepted", F.col("reason").isNull())


def accepted(articles: DataFrame) -> DataFrame:
    """Rows whose required fields are all present (keywords are never required)."""
    return validate(articles).filter("accepted").drop("accepted", "reason")


def rejected(articles: DataFrame) -> DataFrame:
    """Side output of :func:`validate`: rejected rows with their reason."""
    return validate(articles).filter(~F.col("accepted")).drop("accepted")


def with_pub_month(articles: DataFrame) -> DataFrame:
    """Add ``month_label`` and ``pub_month`` parsed from ``pub_date``."""
    parsed = parse_pub_month("pub_date")
    return (articles.withColumn("_pm", parsed)
            .withColumn("month_label", F.col("_pm.month_label"))
            .withColumn("pub_month", F.col("_pm.pub_month"))
            .drop("_pm"))


def build_pub_info(accepted_articles: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Publication table rows: first abstract section, country and parsed month."""
    parsed = parse_pub_month("pub_date")
    return accepted_articles.select(
        "pmid", "title",
        first_abstract_section("abstract_sections").alias("abstract"),
        "country",
        parsed["month_label"].alias("month_label"),
        parsed["pub_month"].alias("pub_month"),
        *carry,
    )


def explode_authors(accepted_articles: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Author table rows: one per entry in list order (``author_pos`` from 0).

    An empty author list gives one row with NULL position, name and affiliation.
    The title (and any ``carry`` columns, such as the article's month) ride
    through the explode, so no join back to the articles is needed.
    """
    return (accepted_articles
            .select("pmid", "title", *carry, F.posexplode_outer("authors").alias("author_pos", "a"))
            .select("pmid", "title",
                    F.col("author_pos").cast("int").alias("author_pos"),
                    author_full_name("a.fore_name", "a.last_name").alias("author"),
                    last_affiliation("a.affiliations").alias("affiliation"), *carry))


def explode_keywords(accepted_articles: DataFrame, lower: bool = True,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Keyword table rows: one per keyword occurrence across all lists.

    NULL or empty ``keyword_lists`` and each empty inner list give one NULL row.
    """
    kw = (accepted_articles
          .select("pmid", "title", *carry, F.explode_outer("keyword_lists").alias("kl"))
          .select("pmid", "title", F.explode_outer("kl").alias("keyword"), *carry))
    if lower:
        kw = kw.withColumn("keyword", lower_keyword("keyword"))
    return kw


def keyword_occurrences(accepted_articles: DataFrame) -> DataFrame:
    """Raw keywords as written (not lower-cased), one row per occurrence, NULLs kept."""
    return explode_keywords(accepted_articles, lower=False)


def join_article_authors(pub_info: DataFrame, author_rows: DataFrame) -> DataFrame:
    """Author rows with their publication's title, country and month, matched by ``pmid``.

    Titles never link the two, since articles may share one.
    """
    return (author_rows.select("pmid", "author_pos", "author", "affiliation")
            .join(pub_info.select("pmid", "title", "country", "month_label"), "pmid")
            .select("pmid", "author_pos", "title", "author", "affiliation", "country", "month_label"))
