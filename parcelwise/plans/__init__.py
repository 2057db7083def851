"""Plans: the extracts, cost calculations, load jobs, warehouse runs and reports.

The ``.sql`` files beside the plans state in DuckDB SQL, over the source tables as
views, what some of the jobs return; the tests compare the jobs with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Every ``<job>.sql`` file of this package, by job name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
