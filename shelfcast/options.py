"""Forecast run options and their serialization to run parameters."""

from __future__ import annotations

from ast import literal_eval
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields

from shelfcast.functions.blend import LOW_VOLUME_UNITS
from shelfcast.functions.signals import StockoutRule
from shelfcast.models.settings import STANDARD_SETTINGS, Settings, TreeSettings
from shelfcast.operators.sales import CAP_QUANTILE, MIN_SALE_DAYS
from shelfcast.operators.splits import Holdout

_SCALAR_OPTIONS = (
    "day_first",
    "cap_quantile",
    "min_sale_days",
    "low_threshold",
    "identity_from_training",
)
_STOCKOUT_PREFIX = "oos_"


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a forecast run.

    ``day_first`` controls how ambiguous dates are parsed.
    ``low_threshold`` is the maximum number of units sold on a low-volume day.
    ``identity_from_training`` excludes validation and test days from the SKU volume statistics.
    """

    run_name: str = field(default="forecast", compare=False)
    day_first: bool = True
    cap_quantile: float = CAP_QUANTILE
    min_sale_days: int = MIN_SALE_DAYS
    low_threshold: float = LOW_VOLUME_UNITS
    identity_from_training: bool = False
    stockout_rule: StockoutRule = StockoutRule()
    holdout: Holdout = Holdout()
    settings: Settings = field(default_factory=lambda: STANDARD_SETTINGS)

    def __post_init__(self) -> None:
        if not 0 < self.cap_quantile <= 1:
            raise ValueError(
                f"cap_quantile must be above 0 and at most 1, not {self.cap_quantile}"
            )
        if not self.low_threshold > 0:
            raise ValueError(f"low_threshold must be above 0, not {self.low_threshold}")

    def as_params(self) -> dict[str, str]:
        """Serialize all options except ``run_name`` for run records and model bundles."""
        params = {name: getattr(self, name) for name in _SCALAR_OPTIONS} | asdict(
            self.holdout
        )
        for name, value in asdict(self.stockout_rule).items():
            params[_STOCKOUT_PREFIX + name] = value
        for model, tree_settings in self.settings.items():
            params |= tree_settings.as_params(model)
        return {name: str(value) for name, value in params.items()}

    @classmethod
    def from_params(cls, params: Mapping[str, str]) -> RunOptions:
        """Deserialize ``as_params`` output. Options missing from older records use defaults."""
        params = cls().as_params() | dict(params)

        def parse_dataclass(config_cls: type, prefix: str = ""):
            return config_cls(
                *(literal_eval(params[prefix + f.name]) for f in fields(config_cls))
            )

        return cls(
            **{name: literal_eval(params[name]) for name in _SCALAR_OPTIONS},
            stockout_rule=parse_dataclass(StockoutRule, _STOCKOUT_PREFIX),
            holdout=parse_dataclass(Holdout),
            settings={
                model: TreeSettings.from_params(model, params)
                for model in STANDARD_SETTINGS
            },
        )
