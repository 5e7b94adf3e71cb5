"""Registry of predefined queries by name, built from the public functions of sibling modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roomtide.plans import (
    gifts,
    log,
    payloads,
    rankings,
    rooms,
    vehicles,
    viewers,
    warehouse,
    words,
)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


QUERIES = {
    name: Query(
        member, inspect.getdoc(member), getattr(module, f"{name.upper()}_SQL", None)
    )
    for module in (
        rankings,
        gifts,
        words,
        payloads,
        log,
        rooms,
        viewers,
        vehicles,
        warehouse,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
