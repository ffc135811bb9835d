"""Save fitted models to an output folder and load them back."""

from dataclasses import asdict

from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
)

from tablewright.models.linear import LinearModel, LogisticModel
from tablewright.models.neighbours import NeighbourClassifier, NeighbourModel
from tablewright.models.trees import TreeModel, TreeScoreModel
from tablewright.sources.outputs import OutputFolder

Model = LinearModel | TreeModel | NeighbourModel

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        LinearModel,
        LogisticModel,
        TreeModel,
        TreeScoreModel,
        NeighbourModel,
        DecisionTreeRegressionModel,
        RandomForestRegressionModel,
    )
}


def save_model(model: Model, folder: OutputFolder) -> None:
    """Write the "model" JSON document, plus any "trees" or "examples" artifacts it requires."""
    if isinstance(model, TreeModel):
        model.fitted.write().overwrite().save(folder.path("trees"))
        details = type(model.fitted).__name__
    elif isinstance(model, NeighbourModel):
        folder.write_table(
            "examples", model.index.points.select("id", "label", "features")
        )
        details = asdict(model.learner)
    else:
        details = asdict(model)
    folder.write_json("model", {"kind": type(model).__name__, "details": details})


def load_model(folder: OutputFolder) -> Model:
    metadata = folder.read_json("model")
    model_class = _MODEL_CLASSES[metadata["kind"]]
    details = metadata["details"]
    if issubclass(model_class, TreeModel):
        return model_class(_MODEL_CLASSES[details].load(folder.path("trees")))
    if model_class is NeighbourModel:
        return NeighbourClassifier(**details).fit(folder.read_table("examples"))
    return model_class(**details)
