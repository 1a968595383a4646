"""JSON persistence for fitted models and verified vocabularies, so they can be reused."""

import json
from base64 import b64decode, b64encode
from collections.abc import Callable
from dataclasses import asdict, is_dataclass
from typing import Any, TypeVar, get_args, get_origin, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from stashlens.sources.files import Location

Model = TypeVar("Model")


def save_model(spark: SparkSession, path: str, model: object) -> None:
    """Atomically write a model to a new file."""
    content = {"kind": type(model).__name__, "model": asdict(model)}
    Location(spark, path).create_text(json.dumps(content, default=_to_json))


def load_model(spark: SparkSession, path: str, model_class: type[Model]) -> Model:
    """Load a model that reproduces the saved model's results exactly. No code in the file is run."""
    content = json.loads(Location(spark, path).read_text())
    if content.get("kind") != model_class.__name__:
        raise ValueError(f"{path} holds no {model_class.__name__}.")
    return _from_json(content["model"], model_class)


def load_or_create_model(
    spark: SparkSession,
    path: str | None,
    model_class: type[Model],
    factory: Callable[[], Model],
) -> Model:
    """Load the model at ``path``, creating and saving it first if it does not exist.

    If ``path`` is ``None``, create the model without saving it.
    """
    if path is None:
        return factory()
    if not Location(spark, path).exists():
        save_model(spark, path, factory())
    return load_model(spark, path, model_class)


def _to_json(value: bytes | frozenset | np.ndarray) -> Any:
    if isinstance(value, bytes):
        return b64encode(value).decode()
    if isinstance(value, frozenset):
        return sorted(value)
    return {"dtype": value.dtype.name, "values": value.tolist()}


def _from_json(value: Any, target_type: Any) -> Any:
    if is_dataclass(target_type):
        fields = get_type_hints(target_type)
        return target_type(
            **{
                name: _from_json(value[name], field_type)
                for name, field_type in fields.items()
            }
        )
    if collection_type := get_origin(target_type):
        return collection_type(
            _from_json(element, get_args(target_type)[0]) for element in value
        )
    if target_type is np.ndarray:
        return np.array(value["values"], value["dtype"])
    return b64decode(value) if target_type is bytes else value
