"""Co-authorship and keyword networks: pair counts and spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.functions import affiliation_country, keyword_key, name_key
from litspark.operators import articles as ops
from litspark.operators.cooccurrence import pair_counts
from litspark.operators.reports import named_authors
from litspark.operators.variants import variant_groups
from litspark.plans.corpus import Corpus
from litspark.plans.sql_common import articles_sql
from litspark.session import materialize


def _slices(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def coauthor_pair_counts(spark: SparkSession, table_dir: str, min_articles: int = 2) -> DataFrame:
    """``(author_a, author_b, n_articles)``: named authors who wrote at least ``min_articles`` together."""
    rows = named_authors(Corpus(spark, table_dir).authors)
    return pair_counts(rows, "author", min_articles, ("author_a", "author_b"), _slices(spark))


COAUTHOR_PAIR_COUNTS_SQL = articles_sql("""
SELECT a.author AS author_a, b.author AS author_b, count(*) AS n_articles
FROM (SELECT DISTINCT pmid, author FROM authors WHERE author IS NOT NULL) a
JOIN (SELECT DISTINCT pmid, author FROM authors WHERE author IS NOT NULL) b
  ON a.pmid = b.pmid AND a.author < b.author
GROUP BY ALL HAVING count(*) >= 2""", "authors")


def keyword_cooccurrence_pairs(spark: SparkSession, table_dir: str, min_articles: int = 2) -> DataFrame:
    """``(keyword_a, keyword_b, n_articles)``: keywords found together on at least ``min_articles`` articles."""
    rows = Corpus(spark, table_dir).keywords.filter(F.col("keyword") != "")
    return pair_counts(rows, "keyword", min_articles, ("keyword_a", "keyword_b"), _slices(spark))


KEYWORD_COOCCURRENCE_PAIRS_SQL = articles_sql("""
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_articles
FROM (SELECT DISTINCT pmid, keyword FROM keywords WHERE keyword IS NOT NULL AND keyword <> '') a
JOIN (SELECT DISTINCT pmid, keyword FROM keywords WHERE keyword IS NOT NULL AND keyword <> '') b
  ON a.pmid = b.pmid AND a.keyword < b.keyword
GROUP BY ALL HAVING count(*) >= 2""", "keywords")


def author_country_collaboration(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(country_a, country_b, n_articles, share)``: articles on which authors from two countries met.

    Countries come from the affiliations; ``share`` is relative to the articles with two or more.
    """
    places = F.flatten(F.transform("authors", lambda a: F.coalesce(a["affiliations"], F.array())))
    countries = (Corpus(spark, table_dir).accepted.select("pmid", F.explode(places).alias("place"))
                 .select("pmid", affiliation_country("place").alias("country")).filter("country IS NOT NULL").distinct())
    countries = materialize(countries, "article-countries")
    several = countries.groupBy("pmid").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    pairs = pair_counts(countries, "country", 1, ("country_a", "country_b"), _slices(spark))
    return pairs.withColumn("share", F.col("n_articles") / several.agg(F.count(F.lit(1))).scalar())


AUTHOR_COUNTRY_COLLABORATION_SQL = articles_sql("""
SELECT a.country AS country_a, b.country AS country_b, count(*) AS n_articles,
  count(*) / (SELECT count(*) FROM (SELECT pmid FROM places GROUP BY pmid HAVING count(*) > 1)) AS share
FROM places a JOIN places b ON a.pmid = b.pmid AND a.country < b.country
GROUP BY ALL""", "accepted", ctes=("""entries AS (
  SELECT pmid, unnest(authors) AS entry FROM accepted)""", """affiliations AS (
  SELECT pmid, regexp_replace(regexp_replace(split_part(place, 'Electronic address:', 1),
    '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'), '\\.$', '') AS place
  FROM (SELECT pmid, unnest(entry.affiliations) AS place FROM entries))""", """places AS (
  SELECT DISTINCT pmid, country FROM (
    SELECT pmid, regexp_replace(split_part(place, ',', -1), '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') AS country
    FROM affiliations WHERE contains(place, ','))
  WHERE country <> '')"""))


def author_name_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Name keys (accents, case and spacing removed) with two or more raw spellings."""
    rows = named_authors(Corpus(spark, table_dir).authors)
    return variant_groups(rows, "author", name_key, "name_key", "n_rows").select(
        "name_key", "n_variants", "variants", "n_rows")


def keyword_variant_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keyword keys (compatibility form, case folding, spacing) with two or more raw spellings."""
    raw = ops.keyword_occurrences(Corpus(spark, table_dir).accepted).filter(F.col("keyword") != "")
    return variant_groups(raw, "keyword", keyword_key, "key", "n_occurrences").select(
        "key", "n_variants", "variants", "n_occurrences")
