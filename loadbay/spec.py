"""Declarative description of a load job: the target entity, how feed
columns map to its fields, which lookups fill references, and which fields
a row needs before it may load."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Entity:
    """A target table: its name and typed fields. The name is kept apart
    from the field names, so a column that happens to carry the table's
    name is not mistaken for a field."""

    name: str
    schema: StructType
    key: str
    action_column: str = "action"

    @property
    def fields(self) -> list[str]:
        return [f.name for f in self.schema.fields]


@dataclass(frozen=True)
class Lookup:
    """Fill ``target`` with ``returned`` of the lookup table's row whose
    ``search`` column equals the feed row's ``source`` column. With
    ``created``, a record counts only for runs scheduled after that time, and
    a value that several records hold by then stays unresolved."""

    target: str
    table: DataFrame | str
    search: str
    source: str
    returned: str
    created: str | None = None


# A converter is a job's own mapping step: (DataFrame, target column) -> DataFrame.
Converter = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class Job:
    """A load job.

    ``accepts`` picks the delivered rows that concern the job. ``mappers``
    build fields from raw columns in one projection, ``option_sets`` translate a
    source column's labels to codes (target: source and set), and
    ``converters`` are the hook for all other mappings. ``lookups`` fill
    references in the order given, from tables named in the load. A row loads
    once its ``required`` fields are present; ``key`` matches rows between
    stages. ``record`` says how a ready row becomes a record of the target
    table, whose key is its first column; ``action`` is the column that tells
    upserts from deletes (None: every row is an upsert).
    """

    job_id: str
    entity: Entity
    mappers: Mapping[str, Column] = field(default_factory=dict)
    converters: Mapping[str, Converter] = field(default_factory=dict)
    required: Sequence[str] = ()
    key: str = "batch_key"
    option_sets: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    lookups: Sequence[Lookup] = ()
    record: Mapping[str, Column] = field(default_factory=dict)
    action: str | None = "action"
    accepts: Callable[[DataFrame], DataFrame] = lambda delivered: delivered
