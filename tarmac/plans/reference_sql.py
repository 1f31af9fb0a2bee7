"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/<job>.sql`` file computes a job's result directly from the input tables,
registered as views under their table names, without sharing any code with the Spark
implementation. ``{deliveries}`` expands to the common delivery and line definitions and
``{coupons}`` to detail fields decoded in SQL (it needs ``{deliveries}`` before it). ``{latest_coupons}``
after both is the latest detail of every ticket and coupon.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    for part in ("deliveries", "coupons", "latest_coupons"):
        marker = "{" + part + "}"
        if marker in text:
            text = text.replace(marker, (SQL_DIR / f"_{part}.sql").read_text().strip())
    return text


def reference_queries() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
