"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each `<job>.sql` file holds the final SELECT of one job; `first_batch_warehouse.sql`
holds the common table expressions of the first-batch warehouse that they read.
The raw tables are expected as views named regions_case, stores_case, sales_case
and, for the second-batch jobs, their `_updates` counterparts.
"""

from __future__ import annotations

from importlib import resources

PREFIXES = {
    "first": ["first_batch_warehouse.sql"],
    "merged": ["first_batch_warehouse.sql", "second_batch_merge.sql"],
    "none": [],
}
SHARED = {"first_batch_warehouse.sql", "second_batch_merge.sql"}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def reference_sql(job: str) -> str:
    """The complete reference statement of a job."""
    body = _text(f"{job}.sql")
    first = body.splitlines()[0] if body else ""
    prefix_name = "first"
    if first.startswith("-- reads:"):
        prefix_name = first.split(":", 1)[1].strip()
    parts = [_text(name) for name in PREFIXES[prefix_name]] + [body]
    return "\n".join(parts)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = []
    for entry in resources.files(__package__).iterdir():
        name = entry.name
        if name.endswith(".sql") and name not in SHARED:
            names.append(name[:-4])
    return sorted(names)
