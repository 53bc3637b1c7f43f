"""JSON fields read with built-in JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_json(c, schema: str) -> Column:
    """The text as one JSON value; NULL for single quotes, bare ``NaN``, trailing text or several values.

    The parser ignores what follows a value, so the text is read as the only
    element of an array and as the only field of an object: no trailing text
    closes both.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), f"array<{schema}>", strict)
    field = F.from_json(F.concat(F.lit('{"v":'), _col(c), F.lit("}")), f"v {schema}", strict)
    return F.when((F.size(values) == 1) & field["v"].isNotNull(), values[0])


def json_object_map(c) -> Column:
    """A JSON object as ``map<string,string>`` (nested values kept as JSON text); NULL when invalid."""
    return strict_json(c, "map<string,string>")


def json_first_element(c, name: str) -> Column:
    """Element 0 of the array stored under ``name`` in a valid JSON object, as text."""
    c = _col(c)
    valid = json_object_map(c).isNotNull()
    return F.when(valid, F.get_json_object(c, f"$.{name}[0]"))


def product_status(extend_info) -> Column:
    """Top-level ``product_status`` as an integer (number or quoted digits), else NULL."""
    value = json_object_map(extend_info).getItem("product_status")
    return F.when(value.rlike(r"^-?[0-9]+\z"), value.try_cast("int"))


def has_extra_keys(extend_info) -> Column:
    """Whether the object has a key other than ``product_status``; NULL for invalid JSON."""
    m = json_object_map(extend_info)
    return F.when(m.isNotNull(), F.size(F.filter(F.map_keys(m), lambda k: k != "product_status")) > 0)


def status_label(extend_info) -> Column:
    """``Self`` when ``product_status`` has the text 0, otherwise ``Third Party``."""
    value = json_object_map(extend_info).getItem("product_status")
    return F.when(F.coalesce(value == "0", F.lit(False)), F.lit("Self")).otherwise(F.lit("Third Party"))
