"""DuckDB SQL stating what some reports return, used to check them.

Each ``.sql`` file lives in a ``sql`` folder beside the code of its report
and is named after it; it reads the stored tables registered as views under
their own names.
"""

from __future__ import annotations

from pathlib import Path

FOLDERS = [Path(__file__).parent / "plans" / "sql", Path(__file__).parent / "streaming" / "sql"]


def reference_queries() -> dict[str, str]:
    out = {}
    for folder in FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
