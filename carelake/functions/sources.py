"""Per-source expressions: choose a value by the row's source system."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.columns import col
from carelake.schemas import DEFAULT_FILE_SOURCE, SOURCES, SourceSystem


def by_source(source: str | Column, value: Callable[[SourceSystem], Column | str]) -> Column:
    """CASE over the known source systems; an unknown source raises.

    A row from a database the configuration does not describe cannot be
    namespaced safely, so it stops the job instead of joining the wrong keys.
    """
    s = col(source)
    expr = None
    for src in SOURCES:
        v = value(src)
        v = F.lit(v) if isinstance(v, str) else v
        expr = F.when(s == src.name, v) if expr is None else expr.when(s == src.name, v)
    unknown = F.raise_error(F.concat(F.lit("unknown source system: "), F.coalesce(s, F.lit("NULL"))))
    return expr.otherwise(unknown.cast("string"))


def source_prefix(source: str | Column) -> Column:
    return by_source(source, lambda s: s.prefix)


def namespaced(source: str | Column, key: str | Column) -> Column:
    """Key with the source's prefix (``HA-``/``HB-``); NULL stays NULL."""
    return F.concat(source_prefix(source), col(key).cast("string"))


def patient_key(source: str | Column, raw: str | Column) -> Column:
    """Replace the hospital's own patient marker by its prefix."""
    return by_source(source, lambda s: F.replace(col(raw), F.lit(s.patient_marker), F.lit(s.prefix)))


def provider_dimension_key(source: str | Column, raw: str | Column) -> Column:
    """Provider-dimension id: the hospital's marker replaced by its tag."""
    return by_source(
        source, lambda s: F.replace(col(raw), F.lit(s.provider_marker), F.lit(s.provider_tag))
    )


def patient_key_by_marker(raw: str | Column) -> Column:
    """Claim patient ids: the rewrite is chosen by the id's own marker,
    whatever the claim's source; other ids are kept."""
    c = col(raw)
    expr = None
    for s in SOURCES:
        branch = F.replace(c, F.lit(s.patient_marker), F.lit(s.prefix))
        cond = c.startswith(s.patient_marker)
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr.otherwise(c)


def source_from_path(path: str | Column) -> Column:
    """Hospital of a claim file from its path; unmatched paths fall to the
    default hospital."""
    p = col(path)
    expr = None
    for s in SOURCES:
        if s is DEFAULT_FILE_SOURCE:
            continue
        cond = p.contains(s.file_marker)
        expr = F.when(cond, F.lit(s.name)) if expr is None else expr.when(cond, F.lit(s.name))
    return expr.otherwise(F.lit(DEFAULT_FILE_SOURCE.name))
