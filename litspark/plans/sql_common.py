"""DuckDB SQL fragments that restate the article rules independently of Spark.

The jobs' tests run these statements over the same Parquet tables (registered as
views under their table names) and compare the answers with the Spark jobs.
Each fragment is a ``WITH`` list entry; ``articles_sql`` stitches them together.
"""

# Final ordering keys for records equal on every ranking key (as in the Spark jobs).
TIE_BREAKERS_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in (
    "title", "journal", "country", "search_date", "len(abstract_sections)", "len(authors)", "len(keyword_lists)",
    "pub_date.year", "pub_date.month", "pub_date.day", "pub_date.medline_date"))



def _nulls_first(value: str) -> str:
    """A value inside a list or struct that sorts null first."""
    return f"({value} IS NOT NULL, coalesce({value}, ''))"


def _list_nulls_first(items: str, name: str, item: str) -> str:
    return f"({items} IS NOT NULL, list_transform(coalesce({items}, []), lambda {name}: {item}))"


# All fields of a record as ordering keys: null first, lists and structs element by element.
CONTENT_ORDER_SQL = ", ".join([
    *[f"{c} ASC NULLS FIRST" for c in ("title", "journal", "country", "search_date")],
    _list_nulls_first("abstract_sections", "s", _nulls_first("s")),
    *[_nulls_first(f"pub_date.{f}") for f in ("year", "month", "day", "medline_date")],
    _list_nulls_first("authors", "a", f"({_nulls_first('a.fore_name')}, {_nulls_first('a.last_name')}, "
                      f"{_list_nulls_first('a.affiliations', 'f', _nulls_first('f'))})"),
    _list_nulls_first("keyword_lists", "l", _list_nulls_first("l", "k", _nulls_first("k")))])

# Latest delivered version per pmid: highest version, latest delivery, smallest request.
CURRENT_ARTICLES_SQL = """
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY pmid ORDER BY version DESC, fetched_at DESC, request_id ASC, """ + TIE_BREAKERS_SQL + """) AS rn
    FROM citations)
  WHERE rn = 1)"""

# Current articles with every required field present.
ACCEPTED_ARTICLES_SQL = """
accepted AS (
  SELECT * FROM current
  WHERE title IS NOT NULL AND pub_date IS NOT NULL AND authors IS NOT NULL
    AND abstract_sections IS NOT NULL AND country IS NOT NULL)"""

# Year text and month number text of each accepted article, 'None' when absent.
_Y = "coalesce(pub_date.year, 'None')"
_M = ("coalesce(CASE pub_date.month WHEN 'Jan' THEN '01' WHEN 'Feb' THEN '02' WHEN 'Mar' THEN '03' "
      "WHEN 'Apr' THEN '04' WHEN 'May' THEN '05' WHEN 'Jun' THEN '06' WHEN 'Jul' THEN '07' "
      "WHEN 'Aug' THEN '08' WHEN 'Sep' THEN '09' WHEN 'Oct' THEN '10' WHEN 'Nov' THEN '11' "
      "WHEN 'Dec' THEN '12' ELSE pub_date.month END, 'None')")

# Month label and typed month of a set of articles named by the placeholder ``{src}``.
PUB_MONTH_SQL_TEMPLATE = f"""
SELECT *,
  CASE WHEN ok THEN strftime(make_date(CAST(y AS INT), CAST(m AS INT), 1), '%Y-%m')
       ELSE y || '-' || m END AS month_label,
  CASE WHEN ok THEN make_date(CAST(y AS INT), CAST(m AS INT), 1) END AS pub_month
FROM (
  SELECT *, regexp_full_match(y, '[0-9]{{4}}') AND regexp_full_match(m, '[0-9]{{1,2}}')
            AND coalesce(TRY_CAST(m AS INT) BETWEEN 1 AND 12, false) AS ok
  FROM (SELECT *, {_Y} AS y, {_M} AS m FROM {{src}}))"""

PUB_INFO_SQL = """
pub_info AS (
  SELECT pmid, title, abstract_sections[1] AS abstract, country, month_label, pub_month
  FROM (""" + PUB_MONTH_SQL_TEMPLATE.replace("{src}", "accepted") + """))"""

AUTHORS_SQL = """
authors AS (
  SELECT a.pmid, a.title, CAST(i - 1 AS INT) AS author_pos,
         a.authors[i].fore_name || ' ' || a.authors[i].last_name AS author,
         a.authors[i].affiliations[-1] AS affiliation
  FROM accepted a, range(1, len(a.authors) + 1) t(i)
  UNION ALL
  SELECT pmid, title, NULL, NULL, NULL FROM accepted WHERE len(authors) = 0)"""

KEYWORD_LISTS_SQL = """
keyword_lists AS (
  SELECT a.pmid, a.title, a.keyword_lists[i] AS kl
  FROM accepted a, range(1, coalesce(len(a.keyword_lists), 0) + 1) t(i)
  UNION ALL
  SELECT pmid, title, NULL FROM accepted
  WHERE keyword_lists IS NULL OR len(keyword_lists) = 0)"""



def full_lower_sql(expr: str) -> str:
    """DuckDB expression lower-casing ``expr`` by the Unicode full case mapping.

    DuckDB's ``lower`` maps one character to one character: it turns the dotted
    capital I into a plain ``i`` and ignores the final-sigma rule.  The two
    replacements restore both rules before lower-casing.
    """
    return ("lower(regexp_replace(replace(" + expr + ", 'İ', 'i̇'), "
            "'(\\pL)Σ([^\\pL]|$)', '\\1ς\\2', 'g'))")


KEYWORDS_SQL = """
keywords AS (
  SELECT l.pmid, l.title, """ + full_lower_sql("l.kl[j]") + """ AS keyword
  FROM keyword_lists l, range(1, coalesce(len(l.kl), 0) + 1) t(j)
  UNION ALL
  SELECT pmid, title, NULL FROM keyword_lists WHERE kl IS NULL OR len(kl) = 0)"""

ALL_FRAGMENTS = {
    "current": CURRENT_ARTICLES_SQL,
    "accepted": ACCEPTED_ARTICLES_SQL,
    "pub_info": PUB_INFO_SQL,
    "authors": AUTHORS_SQL,
    "keyword_lists": KEYWORD_LISTS_SQL,
    "keywords": KEYWORDS_SQL,
}

_DEPENDS = {
    "current": [],
    "accepted": ["current"],
    "pub_info": ["accepted"],
    "authors": ["accepted"],
    "keyword_lists": ["accepted"],
    "keywords": ["keyword_lists"],
}


def articles_sql(body: str, *needs: str, ctes: tuple[str, ...] = ()) -> str:
    """``WITH`` the named fragments (and what they depend on), extra ``ctes``, then ``body``."""
    ordered: list[str] = []

    def visit(name: str) -> None:
        for dep in _DEPENDS[name]:
            visit(dep)
        if name not in ordered:
            ordered.append(name)

    for name in needs:
        visit(name)
    parts = [ALL_FRAGMENTS[n] for n in ordered] + ["\n" + c for c in ctes]
    return "WITH " + ",".join(parts) + "\n" + body
