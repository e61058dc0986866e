"""Save and load versioned ML models in the warehouse."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from wardledger.storage.warehouse import Warehouse


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save `model` as the next version under `models/<name>`, staging it so readers never see a partial write."""
    model_dir = warehouse.path("models", name)
    with warehouse.staging_folder() as staging_dir:
        model.save(f"{staging_dir}/model")
        warehouse.files.move(
            f"{staging_dir}/model",
            f"{model_dir}/{len(warehouse.files.names(model_dir)) + 1:06d}",
        )


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest saved version of a model."""
    model_dir = warehouse.path("models", name)
    versions = warehouse.files.names(model_dir)
    if not versions:
        raise FileNotFoundError(f"no model at {model_dir}")
    return PipelineModel.load(f"{model_dir}/{versions[-1]}")
