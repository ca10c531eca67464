"""Expressions over saved provider-registry responses.

A response body is JSON with ``result_count`` and ``results``; the first
result decides the record. Individuals (``NPI-1``) carry their own name and
taxonomies; any other type is an organisation represented by its authorised
official.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.columns import col
from carelake.schemas import REGISTRY_BODY

INDIVIDUAL = "NPI-1"

# Outcomes of one lookup, in the order they are tested.
TIMEOUT, HTTP_ERROR, MALFORMED, NOT_FOUND, FOUND = (
    "TIMEOUT", "HTTP_ERROR", "MALFORMED", "NOT_FOUND", "FOUND",
)
USABLE_OUTCOMES = (FOUND, NOT_FOUND)


def parsed_body(body: str | Column) -> Column:
    return F.from_json(col(body), REGISTRY_BODY)


def first_result(parsed: Column) -> Column:
    return F.try_element_at(parsed.getField("results"), F.lit(1))


def outcome(http_status: str | Column, body: str | Column) -> Column:
    """TIMEOUT, HTTP_ERROR, MALFORMED, NOT_FOUND or FOUND for one response."""
    status, text = col(http_status), col(body)
    parsed = parsed_body(text)
    count = parsed.getField("result_count")
    results = parsed.getField("results")
    valid_json = text.isNotNull() & (text != "") & F.try_parse_json(text).isNotNull()
    return (
        F.when(status.isNull(), F.lit(TIMEOUT))
        .when(status != 200, F.lit(HTTP_ERROR))
        .when(~valid_json, F.lit(MALFORMED))
        .when(count.isNull() | (count <= 0) | results.isNull() | (F.size(results) < 1), F.lit(NOT_FOUND))
        .otherwise(F.lit(FOUND))
    )


def record_fields(body: str | Column) -> dict[str, Column]:
    """Typed fields of the first result, by the individual/organisation rule."""
    r = first_result(parsed_body(body))
    basic = r.getField("basic")
    kind = r.getField("enumeration_type")
    person = kind == F.lit(INDIVIDUAL)
    taxonomies = r.getField("taxonomies")
    return {
        "enumeration_type": kind,
        "first_name": F.when(person, basic.getField("first_name")).otherwise(
            basic.getField("authorized_official_first_name")),
        "last_name": F.when(person, basic.getField("last_name")).otherwise(
            basic.getField("authorized_official_last_name")),
        "organization_name": F.when(person, F.lit(None).cast("string")).otherwise(
            basic.getField("organization_name")),
        "position": F.when(person, F.try_element_at(taxonomies, F.lit(1)).getField("desc")).otherwise(
            basic.getField("authorized_official_title_or_position")),
        "last_updated": basic.getField("last_updated"),
        "taxonomy_count": F.when(taxonomies.isNull(), F.lit(0)).otherwise(F.size(taxonomies)),
    }
