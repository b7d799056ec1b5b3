"""Feature-name rules."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept in feature names; everything else is deleted.
NAME_DROP = "[^A-Za-z0-9_]"


def clean_name(text: str) -> str:
    return re.sub(NAME_DROP, "", text)


def clean_name_col(c: Column) -> Column:
    return F.regexp_replace(c, NAME_DROP, "")
