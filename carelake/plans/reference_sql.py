"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<name>.sql`` file beside the job modules states in plain SQL what one
job returns, over views named after the raw tables. A file may begin with a
``-- uses: a, b`` line naming other files whose results it reads; they are
prepended as common table expressions, so every statement is self-contained.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _closure(name: str, seen: list[str]) -> None:
    for dep in _uses(_read(name)):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def compose(deps: list[str], body: str) -> str:
    """``body`` with the named statements prepended as common table
    expressions (keeping a leading ``WITH RECURSIVE``)."""
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(_read(d))}\n)" for d in deps)
    upper = body.upper()
    if upper.startswith("WITH RECURSIVE "):
        return f"WITH RECURSIVE {ctes},\n{body[len('WITH RECURSIVE '):]}"
    if upper.startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def reference_sql(name: str) -> str:
    """The self-contained SQL statement of job ``name``."""
    deps: list[str] = []
    _closure(name, deps)
    return compose(deps, _body(_read(name)))
