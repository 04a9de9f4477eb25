"""Save and load trained classifiers, so that multiple datasets can be scored consistently with the same model.

Models are stored as NumPy archives of plain arrays. They contain no pickled objects, so loading never executes code.
"""

from __future__ import annotations

import io
import json
import zipfile
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from twinsite.errors import InvalidSetting
from twinsite.llm.boosting import BoostedTrees, IsotonicCurve
from twinsite.llm.language import LanguageModel
from twinsite.llm.lexicon import Lexicon
from twinsite.llm.toxicity import FEATURES, ToxicityModel
from twinsite.storage import StoragePath


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Atomically write the language model to a new file."""
    _save_arrays(
        spark,
        path,
        "language",
        asdict(model) | {"languages": json.dumps(model.languages)},
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a language model. Its predictions are identical to those of the saved model."""
    arrays = _load_arrays(spark, path, "language")
    languages = tuple(json.loads(arrays["languages"].item()))
    calibration = arrays["sharpness"].item(), arrays["half_length"].item()
    return LanguageModel(
        languages, arrays["embeddings"], arrays["weights"], *calibration
    )


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Atomically write the toxicity model to a new file."""
    lexicon = {
        "terms": json.dumps(model.lexicon.terms),
        "strengths": model.lexicon.strengths,
    }
    _save_arrays(
        spark,
        path,
        "toxicity",
        {"inputs": FEATURES}
        | lexicon
        | asdict(model.trees)
        | asdict(model.calibration),
    )


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a toxicity model that scores identically to the saved one. Raise if it was trained on different features."""
    arrays = _load_arrays(spark, path, "toxicity")
    if tuple(arrays["inputs"]) != FEATURES:
        raise InvalidSetting(f"{path} was fitted on other features; train it again")
    return ToxicityModel(
        Lexicon.of(json.loads(arrays["terms"].item()), arrays["strengths"]),
        BoostedTrees(arrays["features"], arrays["thresholds"], arrays["leaves"]),
        IsotonicCurve(arrays["margins"], arrays["chances"]),
    )


def _save_arrays(spark: SparkSession, path: str, model_type: str, arrays: dict) -> None:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, kind=model_type, **arrays)
    StoragePath(spark, path).create_bytes(buffer.getvalue())


def _load_arrays(
    spark: SparkSession, path: str, model_type: str
) -> dict[str, np.ndarray]:
    file = StoragePath(spark, path)
    content = file.read_bytes() if file.is_file() else b""
    arrays = (
        dict(np.load(io.BytesIO(content)))
        if zipfile.is_zipfile(io.BytesIO(content))
        else {}
    )
    if arrays.get("kind") != model_type:
        raise InvalidSetting(f"there is no {model_type} model at {path}")
    return arrays
