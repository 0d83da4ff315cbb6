"""Schema definitions for tables, their constraints and the source CSV exports."""

from __future__ import annotations

from dataclasses import dataclass, replace

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. A foreign key has the same name as its ``parent`` table's primary key."""

    name: str
    type: str
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    parent: str | None = None


def primary_key(name: str) -> Field:
    """Define a required, unique surrogate key."""
    return Field(name, "bigint", required=True, unique=True)


def foreign_key(parent: Table) -> Field:
    """Define a required foreign key that references ``parent``."""
    return Field(parent.key, "bigint", required=True, parent=parent.name)


@dataclass(frozen=True)
class Table:
    """A table schema whose first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def key_columns(self) -> list[str]:
        """The primary key column followed by the foreign key columns."""
        return [self.key, *(field.name for field in self.foreign_keys)]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def with_types(self, **types: str) -> Table:
        """Return a copy with the given column types overridden."""
        fields = tuple(
            replace(field, type=types.get(field.name, field.type))
            for field in self.fields
        )
        return replace(self, fields=fields)

    def with_narrow_keys(self) -> Table:
        """Return a copy with 32-bit primary and foreign keys."""
        return self.with_types(**dict.fromkeys(self.key_columns, "int"))


@dataclass(frozen=True)
class ExportField:
    """An export column: its internal name, CSV header and staging data type."""

    name: str
    header: str
    type: str = "string"


@dataclass(frozen=True)
class Export:
    """The schema of one type of legacy CSV export."""

    name: str
    file_kind: str
    staging_table: str
    fields: tuple[ExportField, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def numeric_fields(self) -> list[ExportField]:
        return [field for field in self.fields if field.type != "string"]

    @property
    def staged(self) -> Table:
        """The staging table schema: a surrogate ``id``, ``line_no`` and the typed fields."""
        fields = (Field(field.name, field.type) for field in self.fields)
        return Table(
            self.staging_table,
            (primary_key("id"), Field("line_no", "bigint", required=True), *fields),
        )

    @property
    def text_ddl(self) -> str:
        return ", ".join(f"{name} string" for name in self.columns)
