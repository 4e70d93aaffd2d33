"""Python workers import the library from the folder that holds it."""

from __future__ import annotations

import os
from pathlib import Path

import tessitura

ROOT = str(Path(tessitura.__file__).resolve().parents[1])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
