"""Look up a ready-to-run query by name, and the DuckDB SQL that states its result."""

from __future__ import annotations

import importlib
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

PLAN_MODULES = ["reports", "enrich", "redirects", "catalog_jobs", "opengraph", "approximate", "traffic", "visits"]

USES = "-- uses:"
SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"


def find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The function of (spark, root) that runs the query called ``name``."""
    for module_name in PLAN_MODULES:
        try:
            module = importlib.import_module(f"linklytics.plans.{module_name}")
        except ModuleNotFoundError:
            continue
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise KeyError(name)


def _read_sql(path: Path) -> str:
    """The SQL of a file. ``-- uses: x`` puts shared definitions before it, and ``{{query}}`` stands for another query's SQL."""
    sql = re.sub(r"\{\{(\w+)\}\}", lambda m: f"({_read_sql(SQL_DIR / (m[1] + '.sql'))})", path.read_text())
    for line in path.read_text().splitlines():
        if line.startswith(USES):
            return (SQL_DIR / "shared" / f"{line.removeprefix(USES).strip()}.sql").read_text() + sql
    return sql


def result_sql() -> dict[str, str]:
    """DuckDB SQL, over views named after the tables, stating what a query returns."""
    return {p.stem: _read_sql(p) for p in sorted(SQL_DIR.glob("*.sql"))}
