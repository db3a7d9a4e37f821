"""Text expressions: search tokens, document text and spelling keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litspark.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

# Token separators: every run of characters outside Unicode letters (L) and numbers (N).
TOKEN_SEPARATOR = r"[^\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Search tokens: lower-case by full case mapping, split at separators, drop empties."""
    return F.filter(F.split(F.lower(_col(text)), TOKEN_SEPARATOR), lambda t: t != F.lit(""))


def article_text(title: Column | str = "title",
                 sections: Column | str = "abstract_sections",
                 keyword_lists: Column | str = "keyword_lists") -> Column:
    """Title, every abstract section and every keyword joined by spaces, NULLs skipped."""
    return F.concat_ws(
        " ",
        _col(title),
        _col(sections),
        F.transform(_col(keyword_lists), lambda kws: F.concat_ws(" ", kws)),
    )


def abstract_text(sections: Column | str = "abstract_sections") -> Column:
    """All abstract sections joined by single spaces (NULL sections skipped)."""
    return F.concat_ws(" ", _col(sections))


def _collapse(s: str) -> str:
    return " ".join(s.split())


def name_key_py(s: str | None) -> str | None:
    """Spelling key of a person's name: accents, case and spacing removed."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    stripped = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")
    return _collapse(stripped.lower())


def keyword_key_py(s: str | None) -> str | None:
    """Spelling key of a keyword: compatibility form, case folding and spacing removed."""
    if s is None:
        return None
    return _collapse(unicodedata.normalize("NFKC", s).casefold())


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Arrow-batched :func:`name_key_py` (Spark has no Unicode normalisation built in)."""
    return names.map(name_key_py, na_action="ignore")


@F.pandas_udf(T.StringType())
def keyword_key(keywords: pd.Series) -> pd.Series:
    """Arrow-batched :func:`keyword_key_py`."""
    return keywords.map(keyword_key_py, na_action="ignore")


def code_point_length(text: Column | str) -> Column:
    """Length in Unicode code points (``char_length`` counts code points, not UTF-16 units)."""
    return F.char_length(_col(text))
