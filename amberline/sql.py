"""DuckDB statements of what the jobs return, written independently of them as a cross-check.

Each lies in ``<job name>.sql`` beside the job's code and may use the views of ``shared_views.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_VIEWS_PATH = _PACKAGE_DIR / "shared_views.sql"


def with_shared_views(statement: str) -> str:
    """A statement that uses the shared views, as one that needs only the input tables."""
    return (
        f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
    )


def load_statements() -> dict[str, str]:
    """Job name -> one self-contained statement over the input tables."""
    files = sorted(set(_PACKAGE_DIR.rglob("*.sql")) - {_SHARED_VIEWS_PATH})
    return {
        file.stem: with_shared_views(file.read_text(encoding="utf-8")) for file in files
    }
