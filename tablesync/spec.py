"""Table specifications: columns, types, constraints, defaults, keys and change timestamp."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum
from typing import Any


class Generated(Enum):
    """Column defaults that are generated at insert time."""

    CURRENT_TIME = "current_time"
    CURRENT_USER = "current_user"


@dataclass(frozen=True)
class Field:
    """A column definition. ``type`` is a Spark SQL type name; ``max_length`` counts code points."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: Generated | int | str | None = None


@dataclass(frozen=True)
class TableSpec:
    """The expected schema and keys of a table. Column names are lowercase.

    ``stamp`` is the timestamp column that writers advance on every change. ``placeholder_key`` is a
    sentinel value meaning "no key"; such rows are never loaded into a keyed table.
    """

    name: str
    fields: tuple[Field, ...]
    keys: tuple[str, ...]
    stamp: str | None = None
    placeholder_key: int | str | None = None

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError(f"{self.name} needs at least one key column")
        undeclared = {*self.keys, self.stamp} - {*self.columns, None}
        if undeclared:
            raise ValueError(
                f"{self.name} does not declare {', '.join(sorted(undeclared))}"
            )
        if self.stamp and self.field(self.stamp).type != "timestamp_ntz":
            raise ValueError(f"The stamp of {self.name} must be a timestamp_ntz column")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.keys]

    @property
    def key(self) -> str:
        """The single key column. Raises ``ValueError`` if the key is composite."""
        if len(self.keys) > 1:
            raise ValueError(
                f"{self.name} has a composite key, but a single column is needed"
            )
        return self.keys[0]

    @property
    def writer(self) -> str | None:
        """The audit column recording who wrote a row, identified by its current-user default."""
        names = (
            field.name
            for field in self.fields
            if field.default is Generated.CURRENT_USER
        )
        return next(names, None)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> TableSpec:
        """Build a spec from parsed JSON, in which ``generated`` names a generated default."""
        fields = []
        for entry in map(dict, config["fields"]):
            if "generated" in entry:
                entry["default"] = Generated(entry.pop("generated"))
            fields.append(Field(**entry))
        return cls(**{**config, "fields": tuple(fields), "keys": tuple(config["keys"])})
