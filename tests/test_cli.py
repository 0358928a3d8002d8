from pathlib import Path

import pytest

from riskloom.catalog import JOBS


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []
