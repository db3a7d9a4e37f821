"""Column expressions over article fields.

Every function takes and returns ``Column`` objects, so they stay inside
whole-stage code generation and work the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Printed month abbreviations and the month numbers they stand for.
MONTH_NUMBERS = {
    "Jan": "01", "Feb": "02", "Mar": "03", "Apr": "04", "May": "05", "Jun": "06",
    "Jul": "07", "Aug": "08", "Sep": "09", "Oct": "10", "Nov": "11", "Dec": "12",
}

# Required fields of an article, in the order a rejection reason names them.
REQUIRED_FIELDS = ("title", "pub_date", "authors", "abstract_sections", "country")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_abstract_section(sections: Column | str) -> Column:
    """First abstract section; NULL for a NULL or empty array."""
    return F.get(_col(sections), 0)


def month_number(month: Column | str) -> Column:
    """Map ``Jan``..``Dec`` (exact, case-sensitive) to ``01``..``12``; other values pass."""
    month = _col(month)
    mapping = F.create_map(*[F.lit(x) for pair in MONTH_NUMBERS.items() for x in pair])
    return F.coalesce(F.try_element_at(mapping, month), month)


def pub_date_parts(pub_date: Column | str) -> Column:
    """Struct ``(year, month)``: the printed year and month number as text, ``None`` when absent."""
    pub_date = _col(pub_date)
    return F.struct(F.coalesce(pub_date["year"], F.lit("None")).alias("year"),
                    F.coalesce(month_number(pub_date["month"]), F.lit("None")).alias("month"))


def parse_pub_month(pub_date: Column | str) -> Column:
    """Struct ``(month_label, pub_month)`` from the printed issue year and month.

    ``y`` is the year text or ``None``; ``m`` the month number text or ``None``.
    A four-digit year with a one- or two-digit month from 1 to 12 gives the first
    of that month and the ``yyyy-MM`` label; anything else gives a NULL date and
    the label ``y-m`` (``2021-None``, ``None-None``), which is never NULL.
    """
    parts = pub_date_parts(pub_date)
    y, m = parts["year"], parts["month"]
    parsable = (y.rlike("^[0-9]{4}$") & m.rlike("^[0-9]{1,2}$")
                & m.try_cast("int").between(1, 12))
    pub_month = F.when(
        parsable,
        F.try_to_date(F.concat(y, F.lit("-"), F.lpad(m, 2, "0"), F.lit("-01")), "yyyy-MM-dd"),
    )
    label = F.coalesce(F.date_format(pub_month, "yyyy-MM"), F.concat(y, F.lit("-"), m))
    return F.struct(label.alias("month_label"), pub_month.alias("pub_month"))


def author_full_name(fore: Column | str, last: Column | str) -> Column:
    """``fore last`` joined by one space; NULL when either part is NULL."""
    return F.concat(_col(fore), F.lit(" "), _col(last))


def last_affiliation(affiliations: Column | str) -> Column:
    """Last listed affiliation; NULL for a NULL or empty list."""
    return F.try_element_at(_col(affiliations), F.lit(-1))


def lower_keyword(keyword: Column | str) -> Column:
    """Lower-case by the Unicode default full case mapping; nothing else changes."""
    return F.lower(_col(keyword))


def reject_reason(prefix: str = "") -> Column:
    """Name of the first NULL required field, or NULL when the article passes."""
    expr = None
    for field in REQUIRED_FIELDS:
        cond = F.col(prefix + field).isNull()
        expr = F.when(cond, F.lit(field)) if expr is None else expr.when(cond, F.lit(field))
    return expr


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def affiliation_country(affiliation: Column | str) -> Column:
    """The country that an affiliation ends with: what follows its last comma, else NULL.

    A trailing ``Electronic address:`` part and one final full stop are left out.
    """
    def trim(text):
        return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")

    place = F.substring_index(_col(affiliation), "Electronic address:", 1)
    place = F.regexp_replace(trim(place), r"\.\z", "")
    country = trim(F.substring_index(place, ",", -1))
    return F.when(F.contains(place, F.lit(",")) & (country != ""), country)
