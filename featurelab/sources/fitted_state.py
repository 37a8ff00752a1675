"""Save and load fitted operator state so later jobs can transform without refitting.

Supports any fitted operator, and any dataclass whose fields are fitted operators or plain values.
Lookup tables are stored as Parquet; all other state goes into one human-readable JSON file.
"""

from __future__ import annotations

from dataclasses import fields, is_dataclass
from types import UnionType
from typing import Any, TypeVar, get_args, get_type_hints

from pyspark.sql import SparkSession

from featurelab.operators.lookup import LookupTable
from featurelab.runtime.storage import read_json, write_json
from featurelab.sources.output import OutputFolder

Fitted = TypeVar("Fitted")

_STATE_FILE = "state.json"


def save_fitted(spark: SparkSession, path: str, fitted: Any) -> None:
    """Save or overwrite the state at ``path``. It cannot be loaded until the save completes."""
    output, tables = OutputFolder(spark, path), {}

    def serialize(value: Any, field_path: list[str]) -> Any:
        if isinstance(value, LookupTable):
            table_name = "_".join(field_path) or "table"
            tables[table_name] = value.table
            return {"table": table_name, "keys": value.keys}
        if is_dataclass(value):
            names = (field.name for field in fields(value))
            return {
                name: serialize(getattr(value, name), [*field_path, name])
                for name in names
            }
        return value

    state = serialize(fitted, [])
    write_json(spark, output.path(_STATE_FILE), None)
    output.tables(tables)
    write_json(spark, output.path(_STATE_FILE), state)


def load_fitted(spark: SparkSession, path: str, fitted_type: type[Fitted]) -> Fitted:
    """Load an instance of ``fitted_type`` written by ``save_fitted``."""

    def deserialize(state: Any, type_hint: Any) -> Any:
        if state is None:
            return None
        if isinstance(type_hint, UnionType):
            type_hint = get_args(type_hint)[0]
        if type_hint is LookupTable:
            return LookupTable(
                spark.read.parquet(f"{path}/{state['table']}"), state["keys"]
            )
        if is_dataclass(type_hint):
            field_hints = get_type_hints(type_hint).items()
            return type_hint(
                **{name: deserialize(state[name], hint) for name, hint in field_hints}
            )
        return state

    fitted = deserialize(read_json(spark, f"{path}/{_STATE_FILE}"), fitted_type)
    if fitted is None:
        raise FileNotFoundError(f"{path} holds state that was not saved completely")
    return fitted
