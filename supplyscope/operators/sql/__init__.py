"""Reference SQL of the deterministic reports, in DuckDB's dialect.

Each ``<report>.sql`` states what the report of the same name returns, over
views named after the six tables. Tests run it next to the Spark job as an
independent statement of the definition. ``{name}`` splices the body of
another file as a CTE, so shared definitions are written once.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """The SQL text of ``name`` with every ``{part}`` replaced by that part's body."""
    return _PLACEHOLDER.sub(lambda m: "(" + load(m.group(1)).strip().rstrip(";") + ")", _raw(name))
