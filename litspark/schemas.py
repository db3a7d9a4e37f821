"""Schemas of the article records and of the three stored tables."""

from pyspark.sql import types as T

PUB_DATE = T.StructType([
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("medline_date", T.StringType()),
])

AUTHOR = T.StructType([
    T.StructField("fore_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("affiliations", T.ArrayType(T.StringType())),
])

# One delivered article record, as the citations table holds it.
CITATION = T.StructType([
    T.StructField("pmid", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("search_date", T.DateType()),
    T.StructField("journal", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("abstract_sections", T.ArrayType(T.StringType())),
    T.StructField("pub_date", PUB_DATE),
    T.StructField("authors", T.ArrayType(AUTHOR)),
    T.StructField("keyword_lists", T.ArrayType(T.ArrayType(T.StringType()))),
])

PUB_INFO = T.StructType([
    T.StructField("pmid", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("abstract", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("month_label", T.StringType()),
    T.StructField("pub_month", T.DateType()),
])

AUTHORS = T.StructType([
    T.StructField("pmid", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("author_pos", T.IntegerType()),
    T.StructField("author", T.StringType()),
    T.StructField("affiliation", T.StringType()),
])

KEYWORDS = T.StructType([
    T.StructField("pmid", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("keyword", T.StringType()),
])

STORE_TABLES = {"pub_info": PUB_INFO, "authors": AUTHORS, "keywords": KEYWORDS}

REJECT = T.StructType([
    T.StructField("pmid", T.LongType()),
    T.StructField("reason", T.StringType()),
])

# Malformed records of landed XML files.
QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("text", T.StringType()),
])

DASHBOARD = T.StructType([
    T.StructField("panel", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("detail", T.StringType()),
])
