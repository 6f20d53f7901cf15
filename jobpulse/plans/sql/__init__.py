"""Reference SQL (DuckDB dialect) stating what each report returns.

Each file is run over the input tables registered as views under their own names
and serves as an independent check of the Spark implementation.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
