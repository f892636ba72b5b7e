"""Versioned model storage in the warehouse. Each training run adds a version; earlier ones are kept for rollback."""

from __future__ import annotations

import uuid
from typing import Protocol

from tiffinlake.sources.folders import HadoopFolder
from tiffinlake.sources.warehouse import Warehouse


class Model(Protocol):
    """A model that can be saved to a path, such as a Spark ML model."""

    def save(self, path: str) -> None:
        """Write the model to a new folder."""


def _list_versions(warehouse: Warehouse, name: str) -> tuple[HadoopFolder, list[str]]:
    folder = HadoopFolder(warehouse.spark, f"{warehouse.path}/models/{name}")
    return folder, [version for version in folder.names() if version.isdigit()]


def save_model(warehouse: Warehouse, name: str, model: Model) -> None:
    """Save `model` as the latest version of `name`, publishing it only after the write completes."""
    folder, versions = _list_versions(warehouse, name)
    staging_dir = f"draft-{uuid.uuid4().hex}"
    model.save(f"{folder.path}/{staging_dir}")
    folder.move(staging_dir, f"{int(versions[-1]) + 1 if versions else 1:08d}")


def has_model(warehouse: Warehouse, name: str) -> bool:
    """Return whether any version of `name` exists."""
    return bool(_list_versions(warehouse, name)[1])


def get_latest_model_path(warehouse: Warehouse, name: str) -> str:
    """Return the path of the latest version of `name`."""
    folder, versions = _list_versions(warehouse, name)
    if not versions:
        raise FileNotFoundError(f"No model has been stored at {folder.path}.")
    return f"{folder.path}/{versions[-1]}"
