"""Texts out of the optional JSON detail of a sample."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_detail(detail: Column) -> Column:
    """Whether the detail is one valid JSON object and nothing else."""
    # the key listing alone accepts text after the object, single quotes and raw control characters
    alone = F.concat(F.lit("["), detail, F.lit("]"))
    strict = F.try_parse_json(alone).isNotNull() & F.coalesce(F.json_array_length(alone) == 1, F.lit(False))
    return F.json_object_keys(detail).isNotNull() & strict


def detail_text(detail: Column, name: str) -> Column:
    """The field ``name`` of a valid detail if it is a string, else null."""
    field = F.try_variant_get(F.try_parse_json(detail), f"$.{name}", "variant")
    is_text = F.schema_of_variant(field) == "STRING"
    return F.when(is_detail(detail) & is_text, F.try_variant_get(field, "$", "string"))


def log_messages(log: Column) -> Column:
    """The messages of a log, one per line that is not blank, with every number replaced by ``#``."""
    lines = F.filter(F.split(log, "\n", -1), lambda line: line.rlike(r"(?U)\S"))
    return F.transform(lines, lambda line: F.regexp_replace(line, "[0-9]+", "#"))
