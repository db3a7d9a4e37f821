"""Column expressions used across the library."""

from litspark.functions.articles import (
    MONTH_NUMBERS,
    REQUIRED_FIELDS,
    affiliation_country,
    author_full_name,
    first_abstract_section,
    last_affiliation,
    lower_keyword,
    month_number,
    parse_pub_month,
    pub_date_parts,
    reject_reason,
    utc_date,
)
from litspark.functions.text import (
    TOKEN_SEPARATOR,
    abstract_text,
    article_text,
    code_point_length,
    keyword_key,
    name_key,
    tokens,
)

__all__ = [
    "MONTH_NUMBERS", "REQUIRED_FIELDS", "TOKEN_SEPARATOR", "abstract_text", "affiliation_country",
    "article_text",
    "author_full_name", "code_point_length", "first_abstract_section", "keyword_key",
    "last_affiliation", "lower_keyword", "month_number", "name_key", "parse_pub_month", "pub_date_parts",
    "reject_reason", "tokens", "utc_date",
]
