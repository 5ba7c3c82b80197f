"""Expected-result SQL kept beside the operators, as a cross-check of their results.

Each ``sql/<name>.sql`` file next to an operator module states in plain SQL
(DuckDB dialect, over views named after the stored tables) what the operator
of that name returns.  A first line ``-- uses: a, b`` lets a text read the results
of other operators by their names.
"""

from __future__ import annotations

from importlib import resources

_USES = "-- uses: "
_PACKAGES = ("starsales.operators", "starsales.plans", "starsales.streaming")


def expected_sql() -> dict[str, str]:
    """All expected-result SQL texts by operator name."""
    out: dict[str, str] = {}
    for package in _PACKAGES:
        folder = resources.files(package) / "sql"
        if not folder.is_dir():
            continue
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return {name: _with_used(text, out) for name, text in out.items()}


def _with_used(text: str, texts: dict[str, str]) -> str:
    """The text with the results that it uses as common table expressions."""
    first, _, body = text.partition("\n")
    if not first.startswith(_USES):
        return text
    used = ", ".join(f"{name} AS (\n{texts[name]})" for name in first.removeprefix(_USES).split(", "))
    return f"WITH {used}\nSELECT * FROM (\n{body})"
