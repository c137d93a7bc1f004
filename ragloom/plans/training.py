"""Training jobs: fit a model on recorded labels, save it, and evaluate it on held-out traces."""

import logging
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.operators.learned_judges import LearningTask, compute_held_out_metrics
from ragloom.sources.scratch import materialize
from ragloom.sources.tables import Warehouse

log = logging.getLogger(__name__)

_MODEL_PATH_KEY = "model_path"


@dataclass(frozen=True)
class TrainingResult:
    """A model's predictions for all examples, and its stored held-out metrics."""

    predictions: DataFrame
    quality: DataFrame


def train(
    warehouse: Warehouse, name: str, task: LearningTask, examples: DataFrame
) -> TrainingResult:
    """Fit a model on the training split, and save it with its held-out metrics under table ``name``."""
    metrics_table = warehouse.table(name)
    examples = materialize(examples)
    model = task.fit(examples.filter(~F.col("held_out")))
    path = f"{metrics_table.path}/model={uuid4().hex}"
    model.save(path)

    predictions = task.predict(model, examples)
    metrics = metrics_table.replace(
        compute_held_out_metrics(predictions, task.report_by), {_MODEL_PATH_KEY: path}
    )
    log.info("held-out quality of %s: %s", name, metrics.collect())
    return TrainingResult(predictions, metrics)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the model from the latest completed training run for ``name``."""
    path = warehouse.table(name).note(_MODEL_PATH_KEY)
    if path is None:
        raise FileNotFoundError(f"no model named {name} has been trained")
    return PipelineModel.load(path)
