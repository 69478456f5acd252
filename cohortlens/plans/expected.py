"""Expected-result SQL of the jobs, for DuckDB over the same tables as views.

Each job whose result SQL can state has a file ``sql/<job>.sql``; the tests
compare the job's output with it. A file may use another one as a subquery
by writing ``{{name}}`` (shared parts live in ``sql/parts``), which is
replaced by that file's SQL in parentheses.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


INCLUDE = re.compile(r"\{\{([\w/]+)\}\}")


def sql_for(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    return INCLUDE.sub(lambda m: "(" + sql_for(m.group(1)) + ")", text)


def all_sql() -> dict[str, str]:
    if not os.path.isdir(SQL_DIR):
        return {}
    return {f[:-4]: sql_for(f[:-4]) for f in sorted(os.listdir(SQL_DIR)) if f.endswith(".sql")}
