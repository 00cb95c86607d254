"""Random Cut Forest anomaly scoring on Spark."""

from wakeline.forest.estimator import RandomCutForest, RandomCutForestModel, load_forest

__all__ = ["RandomCutForest", "RandomCutForestModel", "load_forest"]
