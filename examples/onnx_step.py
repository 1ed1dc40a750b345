"""Adapter for externally trained step models exported to ONNX. Requires ``onnxruntime``."""

from functools import cached_property
from importlib import import_module

import numpy as np
from pyspark.sql import SparkSession

from windrow.sources.text_files import TextFolder


class OnnxStep:
    """A :class:`windrow.operators.rollout.GridStepModel` that runs an ONNX model.

    The graph's first two inputs are the previous and current states, and its first output is the
    next state. All are float tensors of shape [window, variable, row, col], with dynamic window,
    row and column axes. ``reach`` is the receptive field radius in cells, which allows inference on
    overlapping tiles. Use ``None`` for networks that need the full grid. Each task loads the model
    from shared storage, so the weights are never serialized with the query plan.
    """

    def __init__(self, spark: SparkSession, path: str, reach: int | None):
        self._folder, self._name = TextFolder.holding(spark, path)
        self.reach = reach

    @cached_property
    def _session(self):
        ort = import_module("onnxruntime")
        options = ort.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        with self._folder.open(self._name) as model_file:
            return ort.InferenceSession(model_file.read(), options)

    def __call__(self, previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        input_names = (model_input.name for model_input in self._session.get_inputs())
        states = (state.astype(np.float32) for state in (previous, current))
        return self._session.run(None, dict(zip(input_names, states)))[0]
