"""Keep a trained model on shared storage, so that later jobs score new documents without training again."""

from collections.abc import Iterator
from dataclasses import fields, is_dataclass
from io import BytesIO
from typing import get_type_hints

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tokenwharf.sources.storage import Location

_METADATA_FILE = "_model.json"
_ARRAYS_DIR = "arrays"


def save_model(spark: SparkSession, model: object, folder: str) -> None:
    """Write a quality model or a masked model to a new folder: arrays and tables as Parquet, then all else as JSON."""
    place = Location(spark, folder)
    arrays = []
    settings = {}
    if place.children():
        raise FileExistsError(f"{folder} is not empty")
    for name, value in _flatten_fields(model):
        if isinstance(value, DataFrame):
            value.write.parquet((place / name).path)
        elif isinstance(value, np.ndarray):
            np.save(content := BytesIO(), value)
            arrays.append((name, content.getvalue()))
        else:
            settings[name] = value
    spark.createDataFrame(arrays, "name string, content binary").write.parquet(
        (place / _ARRAYS_DIR).path
    )
    (place / _METADATA_FILE).write_json(
        {"kind": type(model).__name__, "settings": settings}
    )


def load_model[Model](spark: SparkSession, kind: type[Model], folder: str) -> Model:
    """The model of this kind that `save_model` wrote. Nothing is unpickled, so a folder cannot make code run."""
    place = Location(spark, folder)
    stored = (place / _METADATA_FILE).read_json()
    if stored is None or stored["kind"] != kind.__name__:
        raise FileNotFoundError(f"{folder} holds no complete {kind.__name__}")
    arrays = spark.read.parquet((place / _ARRAYS_DIR).path).collect()
    values = stored["settings"] | {name: np.load(BytesIO(raw)) for name, raw in arrays}

    def rebuilt(part: type, *path: str) -> object:
        if is_dataclass(part):
            return part(
                **{
                    name: rebuilt(inner, *path, name)
                    for name, inner in get_type_hints(part).items()
                }
            )
        name = ".".join(path)
        return (
            spark.read.parquet((place / name).path)
            if part is DataFrame
            else values[name]
        )

    return rebuilt(kind)


def _flatten_fields(value: object, *path: str) -> Iterator[tuple[str, object]]:
    """What nested dataclasses hold, by dotted names."""
    if is_dataclass(value):
        for field in fields(value):
            yield from _flatten_fields(getattr(value, field.name), *path, field.name)
    else:
        yield ".".join(path), value
