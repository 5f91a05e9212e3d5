"""Expected-result SQL for DuckDB, one file per query, named for what it computes.

Each file states a query's result over the operational tables registered as
views under their names (shop_users, shop_products, shop_orders,
order_messages); the tests compare the Spark jobs with it.
"""

from __future__ import annotations

from importlib import resources


def _sql_files(package: str) -> dict[str, str]:
    folder = resources.files(package)
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL stating the query's exact result."""
    return _sql_files(__name__)


def exact_references() -> dict[str, str]:
    """Exact answers that approximate queries are checked against within
    their stated error (``exact/``)."""
    return _sql_files(f"{__name__}.exact")
