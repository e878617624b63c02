"""Reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file lies beside the code of its query and is written
for DuckDB over the stored tables registered as views under their names.
The test suite runs them and compares the Spark jobs' results with theirs.
"""

from __future__ import annotations

import os

_PACKAGE = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    out = {}
    for folder, _dirs, files in os.walk(_PACKAGE):
        for name in sorted(files):
            if name.endswith(".sql"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    out[name[: -len(".sql")]] = fh.read()
    return out
