"""Hyperparameters and presets for the five boosted models."""

from __future__ import annotations

from ast import literal_eval
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, replace


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for one boosted model. Each boosting round adds one tree."""

    max_rounds: int
    learning_rate: float
    max_depth: int = 5
    min_leaf_rows: int = 20
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    max_bins: int = 32
    patience: int = 50
    seed: int = 42

    def as_params(self, model_name: str) -> dict[str, object]:
        """Return the settings as run parameters, with keys prefixed by the model name."""
        return {f"{model_name}_{name}": value for name, value in asdict(self).items()}

    @classmethod
    def from_params(cls, model_name: str, params: Mapping[str, str]) -> TreeSettings:
        """Parse settings from a run record's string parameters. The inverse of ``as_params``."""
        return cls(
            *(
                literal_eval(params[f"{model_name}_{field.name}"])
                for field in fields(cls)
            )
        )


Settings = Mapping[str, TreeSettings]

# Many rounds at a low learning rate, for when accuracy is worth hours of training.
THOROUGH_SETTINGS: Settings = {
    "stage1": TreeSettings(1000, 0.02),
    "stage2": TreeSettings(1000, 0.02),
    "stage3a_a": TreeSettings(
        2000,
        0.01,
        max_depth=6,
        min_leaf_rows=10,
        row_fraction=0.8,
        feature_fraction=0.7,
    ),
    "stage3a_b": TreeSettings(
        2000, 0.01, max_depth=7, min_leaf_rows=30, feature_fraction=0.7
    ),
    "stage3b": TreeSettings(1000, 0.02),
}

# The default: the same tree settings with fewer rounds and a higher learning rate. MLlib makes one
# pass over the data per tree level, but its first tree fits the label without shrinkage, so later
# trees only need to refine the fit.
STANDARD_SETTINGS: Settings = {
    "stage1": replace(THOROUGH_SETTINGS["stage1"], max_rounds=64, learning_rate=0.15),
    "stage2": replace(THOROUGH_SETTINGS["stage2"], max_rounds=64, learning_rate=0.15),
    "stage3a_a": replace(
        THOROUGH_SETTINGS["stage3a_a"], max_rounds=64, learning_rate=0.05
    ),
    "stage3a_b": replace(
        THOROUGH_SETTINGS["stage3a_b"], max_rounds=64, learning_rate=0.05
    ),
    "stage3b": replace(THOROUGH_SETTINGS["stage3b"], max_rounds=64, learning_rate=0.15),
}

PRESETS = {"standard": STANDARD_SETTINGS, "thorough": THOROUGH_SETTINGS}
