"""Reference SQL (DuckDB) stating what each query returns.

Archive queries keep their SQL in `plans/sql/`, live-feed queries in
`streaming/sql/`, one `<query>.sql` file each. Shared definitions of each
family are in that folder's `common.sql` and spliced in where a query file
says `{common}`; `{NAME}` stands for the statement of another query. The SQL is an independent statement of the results, used to
test the Spark queries.
"""

from __future__ import annotations

import os

_ROOT = os.path.dirname(os.path.dirname(__file__))
_SQL_DIRS = [os.path.join(_ROOT, "plans", "sql"), os.path.join(_ROOT, "streaming", "sql")]


def _files() -> dict[str, str]:
    out = {}
    for d in _SQL_DIRS:
        for f in os.listdir(d):
            if f.endswith(".sql") and f != "common.sql":
                out[f[:-4]] = d
    return out


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(_files())


def reference_sql(name: str) -> str:
    """The complete reference statement for query `name`."""
    folder = _files()[name]
    with open(os.path.join(folder, "common.sql")) as fh:
        common = fh.read()
    with open(os.path.join(folder, f"{name}.sql")) as fh:
        body = fh.read()
    body = body.replace("{common}", common)
    for other in _files():
        if f"{{{other}}}" in body:
            body = body.replace(f"{{{other}}}", reference_sql(other))
    return body
