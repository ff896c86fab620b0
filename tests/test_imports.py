"""Every module imports without a running Spark session."""

from __future__ import annotations

import os
import subprocess
import sys

import eventide

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(eventide.__file__)))

SCRIPT = """
import importlib, pkgutil, eventide
for mod in pkgutil.walk_packages(eventide.__path__, "eventide."):
    importlib.import_module(mod.name)
print("ok")
"""


def test_all_modules_import_without_a_session():
    done = subprocess.run([sys.executable, "-c", SCRIPT], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr
    assert done.stdout.strip() == "ok"
