"""DuckDB SQL of the queries, for checking them against a second engine.

Each ``<query>.sql`` file lies in a ``sql`` folder beside the module that
implements the query and is written for DuckDB over views named after the
input tables.  Parameters appear as ``{name}`` and are replaced literally.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = [_ROOT / "operators" / "sql", _ROOT / "plans" / "sql"]


def names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def render(name: str, **params) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            sql = path.read_text(encoding="utf-8")
            for key, value in params.items():
                sql = sql.replace("{" + key + "}", str(value))
            return sql
    raise KeyError(name)
