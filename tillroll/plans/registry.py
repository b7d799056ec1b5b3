"""Reuse of written training sets and fitted models.

A result is fixed by its parameters, a snapshot of the input files (paths,
sizes, modification times) and the code that makes it.  Every job writes to a
folder of its own and publishes that folder's name once it is complete, so an
interrupted run leaves nothing behind that counts, and jobs that run at the
same time don't write over each other.
"""

from __future__ import annotations

import hashlib
import json
from functools import cache
from importlib.resources import files

from pyspark.sql import SparkSession

from tillroll.session import checkpoint_root
from tillroll.sources.tables import TABLE_ORDER, table_path


@cache
def code_version() -> str:
    """Digest of the code, with all constants in it, that training sets and models depend on."""
    digest = hashlib.sha1()
    for part in ("functions", "models", "operators", "plans", "sources"):
        for file in sorted(files("tillroll").joinpath(part).iterdir(), key=lambda f: f.name):
            if file.name.endswith(".py"):
                digest.update(file.read_bytes())
    return digest.hexdigest()


def _entry(spark: SparkSession, kind: str, key: dict) -> str:
    text = json.dumps(dict(key, code=code_version()), sort_keys=True, default=str)
    return f"{checkpoint_root(spark)}/tillroll/registry/{kind}-{hashlib.sha1(text.encode()).hexdigest()[:16]}"
