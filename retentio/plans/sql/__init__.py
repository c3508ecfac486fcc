"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each `<job>.sql` is an independent statement of a job's result over the five
source sheets registered as views under their own names. Tests run the job
in Spark and the statement in DuckDB and compare. Shared common table
expressions live in `_*.sql` fragments and are pulled in by a line
`-- include: <fragment>`; a job whose final result equals another job's
holds only `-- same as: <job>`.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expand_sql(text: str) -> str:
    """Replaces `-- include: <fragment>` lines by the fragment's text."""
    return _expand(text)


def _expand(text: str) -> str:
    out = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- include:"):
            name = stripped.split(":", 1)[1].strip()
            out.append(_expand((_HERE / f"_{name}.sql").read_text()).rstrip())
        else:
            out.append(line)
    return "\n".join(out) + "\n"


def reference_sql(job: str) -> str:
    """The expanded reference statement of a job."""
    text = (_HERE / f"{job}.sql").read_text()
    first = text.strip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- same as:"):
        return reference_sql(first.split(":", 1)[1].strip())
    return _expand(text)


def jobs_with_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
