"""Declared table schemas.

A ``TableSpec`` describes one table as the source database declares it: ordered columns
with source type, width, scale, nullability, default and identity, the primary key,
indexes and foreign keys. Specs are small metadata objects; they come from the source
catalog (``tableshift.plans.catalog.specs_from_catalog``), from a DataFrame schema, or
are written by hand. They are used only to build column expressions; table data never
passes through them.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

from tableshift.functions import types as st

ACTIONS = ("NO_ACTION", "RESTRICT", "CASCADE", "SET_NULL")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    source_type: str | None
    width: int | None = None
    scale: int | None = None
    nullable: bool = True
    primary_key: bool = False
    autoinc: bool = False
    default: str | None = None
    next_value: int | None = None
    comment: str | None = None
    check_width: bool = True

    @property
    def logical_type(self) -> str | None:
        return st.logical_type(self.source_type)

    @property
    def supported(self) -> bool:
        return self.logical_type is not None

    @property
    def target_type(self) -> str | None:
        return st.target_type(self.source_type, self.width, self.scale)

    @property
    def spark_type(self) -> T.DataType:
        """The Spark type of the migrated column; unsupported types travel as text."""
        return st.spark_type(self.source_type, self.width, self.scale) or T.StringType()

    @property
    def max_chars(self) -> int | None:
        if self.check_width and self.logical_type in st.WIDTH_TYPES and self.width:
            return self.width
        return None


@dataclass(frozen=True)
class IndexSpec:
    name: str
    columns: tuple[tuple[str, bool], ...]  # (column name, descending)
    unique: bool = False
    comment: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    name: str
    table: str
    columns: tuple[str, ...]
    ref_table: str
    ref_columns: tuple[str, ...]
    on_update: str = "NO_ACTION"
    on_delete: str = "NO_ACTION"

    def __post_init__(self):
        if len(self.columns) != len(self.ref_columns):
            raise ValueError(f"{self.name}: {self.columns} do not pair with {self.ref_columns}")
        for action in (self.on_update, self.on_delete):
            if action not in ACTIONS:
                raise ValueError(f"{self.name}: unknown referential action {action}")

    def with_actions(self, on_delete: str | None = None, on_update: str | None = None) -> "ForeignKey":
        return replace(self, on_delete=on_delete or self.on_delete, on_update=on_update or self.on_update)


@dataclass(frozen=True)
class SequenceSpec:
    name: str
    start: int = 1
    increment: int = 1
    minimum: int | None = None
    maximum: int | None = None
    cycle: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    indexes: tuple[IndexSpec, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    comment: str | None = None
    owner: str | None = None
    db_id: int | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name!r}")

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def autoinc(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.autoinc]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def without_widths(self) -> "TableSpec":
        return replace(self, columns=tuple(replace(c, check_width=False) for c in self.columns))

    def with_columns(self, **changes: dict) -> "TableSpec":
        """Copy with some columns changed, e.g. ``with_columns(fee={"width": 12})``."""
        cols = tuple(replace(c, **changes[c.name]) if c.name in changes else c for c in self.columns)
        return replace(self, columns=cols)

    @staticmethod
    def from_schema(name: str, schema: T.StructType, primary_key: tuple[str, ...] = (),
                    not_null: tuple[str, ...] = ()) -> "TableSpec":
        """A spec that declares exactly the types a DataFrame already has."""
        cols = []
        for f in schema.fields:
            source, width, scale = st.source_type_of(f.dataType)
            cols.append(ColumnSpec(f.name, source, width, scale,
                                   nullable=f.name not in not_null and f.name not in primary_key,
                                   primary_key=f.name in primary_key))
        return TableSpec(name, tuple(cols), primary_key=tuple(primary_key))


def parse_include(include: str | None) -> list[str] | None:
    """A comma-separated allow-list of table names; items are trimmed and empty items
    dropped. None means every table."""
    if include is None:
        return None
    names = [item.strip() for item in include.split(",")]
    names = [n for n in names if n]
    return names or None
