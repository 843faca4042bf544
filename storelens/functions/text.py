"""Text cleaning expressions: trimming, list parsing, event-type spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_WS = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (tabs, CR too)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def event_type_norm(c) -> Column:
    """Event type as counted: trimmed, lower-cased, '-' read as '_'."""
    return F.regexp_replace(F.lower(strip_ws(c)), "-", "_")


def list_items(c, lower: bool = False) -> Column:
    """Parse list-like text into a string array.

    Deletes every single quote, double quote and square bracket, splits on
    commas, trims each item and drops blank ones.  Order and repeats are kept;
    null text gives an empty array.  Works for JSON arrays, Python-style list
    literals and plain comma lists alike.
    """
    cleaned = F.regexp_replace(_col(c), r"['\"\[\]]", "")
    items = F.transform(F.split(cleaned, ","), lambda x: F.lower(strip_ws(x)) if lower else strip_ws(x))
    items = F.filter(items, lambda x: x != "")
    return F.coalesce(items, F.array().cast("array<string>"))


def json_id_list(c) -> Column:
    """A JSON array of ids; null unless the text as a whole is one array.

    Spark's parser ignores what follows the first value.  What could follow an
    array unnoticed inside an object is an error inside another array, and the
    other way round, so the text has to parse in both.
    """
    in_object = F.from_json(F.concat(F.lit('{"ids":'), _col(c), F.lit("}")), "ids array<string>")["ids"]
    in_array = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), "array<array<string>>")
    return F.when(F.size(in_array) == 1, in_object)


def json_score_list(c) -> Column:
    return F.from_json(_col(c), "array<double>")


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero on the decimal value of a double."""
    return F.round(_col(c), digits)


def whole_number(c) -> Column:
    """Integer value of text such as '41' or '41.0'; anything else is null."""
    text = strip_ws(c)
    as_double = text.try_cast("double")
    return F.when(
        text.rlike(r"^[+-]?[0-9]+(\.0*)?$") & (F.abs(as_double) < F.lit(2147483648.0)),
        as_double.cast("int"),
    )
