"""Small files shipped with the library."""

from __future__ import annotations

import os

RESOURCE_DIR = os.path.dirname(os.path.abspath(__file__))


def resource_path(name: str) -> str:
    return os.path.join(RESOURCE_DIR, name)
