"""Persistence for fitted models."""

from __future__ import annotations

from typing import TypeVar

from pyspark.ml import Model

M = TypeVar("M", bound=Model)


def save_and_reload(model: M, path: str) -> M:
    """Save ``model`` to a new directory and reload it, so that callers use exactly what was persisted."""
    model.save(path)
    return type(model).load(path)
