"""Reference SQL (DuckDB dialect) stating what each job returns, for tests.

Each file is named for the job it checks and reads the stored tables as views of the same
names.  ``load(name)`` returns the text; ``{merge_facts}`` in it stands for the query of that name.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return text.replace("{merge_facts}", load("merge_facts")) if "{merge_facts}" in text else text


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
