"""Column roles of a labelled table.

The operators never hard-code column names; a job passes a ``DatasetSpec`` that says
which column is the key, which is the label, which are dropped, derived, imputed,
scaled and one-hot encoded.  ``PASSENGER_SPEC`` describes the passenger table that
the bundled jobs prepare.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    key: str
    label: str
    raw_columns: tuple[str, ...]
    drop_columns: tuple[str, ...]
    numeric_features: tuple[str, ...]
    categorical_features: tuple[str, ...]
    median_columns: tuple[str, ...]
    mode_columns: tuple[str, ...]
    # family size = sum of these counts + 1; the flag marks a size of exactly one
    family_parts: tuple[str, ...] = ()
    family_size: str | None = None
    alone_flag: str | None = None
    class_names: dict = field(default_factory=dict)

    @property
    def derived_columns(self) -> tuple[str, ...]:
        return tuple(c for c in (self.family_size, self.alone_flag) if c)


PASSENGER_SPEC = DatasetSpec(
    name="voyagers",
    key="passenger_id",
    label="survived",
    raw_columns=("passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp",
                 "parch", "ticket", "fare", "cabin", "embarked"),
    drop_columns=("passenger_id", "name", "ticket", "cabin"),
    numeric_features=("pclass", "age", "sibsp", "parch", "fare", "family_size", "is_alone"),
    categorical_features=("sex", "embarked"),
    median_columns=("age", "fare"),
    mode_columns=("embarked",),
    family_parts=("sibsp", "parch"),
    family_size="family_size",
    alone_flag="is_alone",
    class_names={1: "survived", 0: "not_survived"},
)

# Spark types of the raw passenger columns, used when reading text sources back.
PASSENGER_SCHEMA = (
    "passenger_id BIGINT, survived INT, pclass INT, name STRING, sex STRING, age DOUBLE, "
    "sibsp BIGINT, parch BIGINT, ticket STRING, fare DOUBLE, cabin STRING, embarked STRING"
)
