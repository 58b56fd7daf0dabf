"""Re-using column expressions built from column names.

Building a large expression costs one round trip to the JVM per node. The
provider scans apply the same expressions (HTML to text, region and
experience rules, time parsing) to the same column names, so each is built
once per process and shared: a Column is an immutable description that any
number of DataFrames can use.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def on_columns(builder: Callable[..., Column]) -> Callable[..., Column]:
    """``builder`` applied to columns given by name, built once per names and options."""
    cache: dict = {}

    @functools.wraps(builder)
    def build(*names: str, **options) -> Column:
        key = (names, tuple(sorted(options.items())))
        if key not in cache:
            cache[key] = builder(*(F.col(n) for n in names), **options)
        return cache[key]

    return build
