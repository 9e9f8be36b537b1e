"""Column expressions over the JSON body of a feed response.

A body is parsed in two steps with declared schemas.  The first takes the body
as a whole and leaves the elements of ``list`` as text; the second types one
element.  A bad body never fails a task but is classified, and a mistyped
element spoils only itself.  The bare token ``NaN`` is accepted as a number and
then treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airq.functions.numeric import nan_to_null
from airq.functions.timefns import epoch_to_timestamp
from airq.schemas import CONCENTRATIONS, PAYLOAD_BODIES, PAYLOAD_ELEMENT

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
# Numbers that the JSON parser takes along with NaN, but that no JSON text may hold.
INFINITE = r"[\[:,]\s*[+-]?(Infinity|INF)\s*[\],}]"
TEXT = r'"(?:[^"\\]++|\\.)*+"'

# Why a response yields no reading, in the order the checks apply.
REJECT_REASONS = ("status", "null_body", "malformed", "no_list", "empty_list", "no_dt")


def parse_body(body: Column | str) -> Column:
    """The body as a struct whose ``list`` holds each element's text; NULL if it isn't one JSON object."""
    b = F.col(body) if isinstance(body, str) else body
    # Inside brackets, text after the object makes the whole invalid or adds elements.
    bodies = F.from_json(F.concat(F.lit("["), b, F.lit("]")), PAYLOAD_BODIES, JSON_OPTIONS)
    single = F.get(F.filter(F.array(bodies), lambda found: F.size(found) == 1), 0)
    # A text may hold anything, so texts are left out before a body is refused.
    infinite = b.rlike(INFINITE) & F.regexp_replace(b, TEXT, '""').rlike(INFINITE)
    return F.when(~infinite, F.get(single, 0))


def parse_element(element: Column) -> Column:
    """Type the text of one list element."""
    return F.from_json(element, PAYLOAD_ELEMENT, JSON_OPTIONS)


def element_time(element: Column) -> Column:
    """Epoch seconds of an element, which may be written with a decimal point; NULL if it has none."""
    return element.getField("dt").try_cast("bigint")


def first_element(payload: Column) -> Column:
    """The first element of ``list``; NULL for a missing or empty list."""
    return parse_element(F.get(payload.getField("list"), 0))


def reject_reason(status: Column, body: Column, payload: Column, first: Column) -> Column:
    """First reason a response gives no reading, or NULL when it is a reading."""
    elements = payload.getField("list")
    return (
        F.when(status.isNull() | (status != F.lit(200)), F.lit("status"))
        .when(body.isNull(), F.lit("null_body"))
        .when(payload.isNull(), F.lit("malformed"))
        .when(elements.isNull(), F.lit("no_list"))
        .when(F.size(elements) == F.lit(0), F.lit("empty_list"))
        .when(element_time(first).isNull(), F.lit("no_dt"))
    )


def element_columns(element: Column, with_time: bool = False) -> dict[str, Column]:
    """Typed columns of one list element: dt, aqi_index and the concentrations.

    JSON null, a missing field and NaN all become NULL.
    """
    comps = element.getField("components")
    cols: dict[str, Column] = {
        "dt": element_time(element),
        "aqi_index": element.getField("main").getField("aqi").cast("bigint"),
    }
    if with_time:
        cols["reading_time"] = epoch_to_timestamp(element_time(element))
    for c in CONCENTRATIONS:
        cols[c] = nan_to_null(comps.getField(c))
    return cols
