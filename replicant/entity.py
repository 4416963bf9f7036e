"""Declarative description of a replicated table.

An :class:`Entity` holds everything the generic operators need to know about
one table: its topic, its key, the image fields with their wire and stored
types, the ordered validation rules, the target schema's limits and the
foreign keys.  Nothing else in the package hard-codes a table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column


@dataclass(frozen=True)
class Field:
    """One column of a row image.

    ``wire_type`` is the Spark DDL type used to decode the JSON member,
    ``stored_type`` the type in the replica.  ``parse`` names the safe parser
    that turns wire text into the stored value (``"decimal"`` or
    ``"timestamp"``); ``None`` means the decoded value is stored as is.
    ``fallback`` marks key columns that are taken from ``after`` and, when
    NULL there, from ``before``.  ``max_length`` and ``not_null`` are the
    target schema's limits, enforced before rows reach a strict target.
    """

    name: str
    wire_type: str
    stored_type: str
    parse: str | None = None
    fallback: bool = False
    max_length: int | None = None
    not_null: bool = False


@dataclass(frozen=True)
class Rule:
    """A validation rule: ``error_type`` fires when ``condition`` is true.

    ``condition`` receives the classified frame's column namespace (a
    function ``c(name) -> Column``) and returns a boolean Column.  Rules with
    ``upserts_only`` apply to ops r, c and u only.
    """

    error_type: str
    condition: Callable[[Callable[[str], Column]], Column]
    upserts_only: bool = True


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class Entity:
    name: str
    table: str
    topic: str
    dead_letter_topic: str
    key: str
    fields: tuple[Field, ...]
    rules: tuple[Rule, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    checks: tuple[tuple[str, str], ...] = field(default=())

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def payload_fields(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if f.name != self.key)

    @property
    def fallback_fields(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if f.fallback)

    def get(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def image_ddl(self) -> str:
        """Type of a decoded row image."""
        return "struct<" + ",".join(f"{f.name}:{f.wire_type}" for f in self.fields) + ">"

    def envelope_ddl(self) -> str:
        """Type of a parsed envelope; texts are read as VARIANT, which keeps what type they had in the JSON."""
        types = {f.name: "variant" if f.wire_type == "string" else f.wire_type for f in self.fields}
        image = "struct<" + ",".join(f"{name}:{kind}" for name, kind in types.items()) + ">"
        return f"struct<before:{image},after:{image},op:variant>"

    def replica_columns(self) -> list[str]:
        return self.field_names
