"""Example SQL query files that run over the stored marketing tables."""

import os

FOLDER = os.path.dirname(__file__)


def example_files() -> list[str]:
    return sorted(os.path.join(FOLDER, f) for f in os.listdir(FOLDER) if f.endswith(".sql"))
