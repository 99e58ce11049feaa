"""Reference SQL for the deterministic jobs, as plain DuckDB statements.

Each ``<name>.sql`` file sits beside the module that implements the job and
states, over the raw tables registered as views under their own names, what
the job must return.  Tests run both and compare rows.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

PACKAGE = Path(__file__).resolve().parent


@lru_cache(maxsize=None)
def available() -> dict[str, Path]:
    """Every ``.sql`` file in the package, by job name."""
    return {p.stem: p for p in sorted(PACKAGE.rglob("*.sql"))}


def _constants() -> dict[str, str]:
    from fleetrisk.plans import models_sql, reports_sql

    out = {}
    for module in (reports_sql, models_sql):
        out.update({k.lower(): v for k, v in vars(module).items() if k.isupper() and isinstance(v, str)})
    return out


SHARED_FRAGMENTS = {"features", "level_actions", "fleet", "display"}


def names() -> list[str]:
    """Every job with reference SQL."""
    return sorted(set(available()) | (set(_constants()) - SHARED_FRAGMENTS))


def reference_sql(name: str) -> str:
    """The SQL text stored for job ``name``."""
    if name in available():
        return available()[name].read_text()
    consts = _constants()
    if name in consts and name not in SHARED_FRAGMENTS:
        return consts[name]
    raise KeyError(f"no reference SQL for {name}")


def is_ordered(name: str) -> bool:
    """Whether the job's row order is part of its result."""
    from fleetrisk.plans import reports_sql

    return name in reports_sql.ORDERED
