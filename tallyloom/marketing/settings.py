"""Configuration for marketing mix modelling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from tallyloom.choices import require_choice
from tallyloom.operators.series import SeriesSpec


@dataclass(frozen=True)
class ColumnRoles:
    """Column names of the panel, by modelling role."""

    group: str
    time: str
    version: str
    """Deduplication order: the row with the highest version is the current one for its group and time."""
    target: str
    """Units sold."""
    revenue: str
    media: Sequence[str]
    base: Sequence[str]
    """Non-media sales drivers, in attribution order."""
    indicators: Sequence[str] = ()
    """Binary (0/1) sales drivers, which are never scaled or log-transformed."""
    random_slopes: Sequence[str] = ()
    """Sales drivers whose effect differs by group."""

    @property
    def keys(self) -> list[str]:
        return [self.group, self.time]

    @property
    def drivers(self) -> list[str]:
        return [*self.media, *self.base]

    @property
    def continuous(self) -> list[str]:
        return [name for name in self.drivers if name not in self.indicators]

    @property
    def series(self) -> SeriesSpec:
        return SeriesSpec([self.group], self.time)


@dataclass(frozen=True)
class FeatureSettings:
    """Candidate feature transformations. Half-lives and lags are measured in rows within a group."""

    half_lives: Mapping[str, Sequence[float]]
    lags: Mapping[str, Sequence[int]]
    curve_rates: Mapping[str, float]
    stocking_lags: Sequence[int] = ()
    usual_half_life: float = 2
    """Default half-life for jobs that use a single adstock per media channel."""

    def curve_rate(self, variable: str) -> float:
        """Return a media channel's saturation rate. There is no default, since it depends on the channel's unit."""
        if self.curve_rates.get(variable) is None:
            raise ValueError(f"No curve rate is configured for {variable!r}")
        return float(self.curve_rates[variable])


@dataclass(frozen=True)
class PriorSettings:
    """Prior means and scales for the Bayesian model."""

    source: str = "lasso"
    """Source of the prior means: a 'lasso', a 'mixed' model, or the coefficients of an 'earlier' run.

    With 'sheet', both means and standard deviations come from the stored prior sheet named by ``sheet``.
    """
    sheet: str | None = None
    std: float = 5.0
    positive: Sequence[str] = ()
    negative: Sequence[str] = ()
    signed_std: float = 1.0
    """Prior standard deviation of ``positive`` and ``negative`` terms, whose means cannot have the opposite sign."""
    group_scale: float = 1.0
    noise_scale: float = 1.0

    def __post_init__(self) -> None:
        require_choice(
            "prior source", self.source, ("lasso", "mixed", "earlier", "sheet")
        )
        if self.source == "sheet" and not self.sheet:
            raise ValueError("Priors from a sheet need the sheet's name")


@dataclass(frozen=True)
class ModelSettings:
    """Train/test split, scaling, log transformation and algorithm settings for a model."""

    algorithm: str = "lasso"
    transformation: str = "loglog"
    """What to log-transform: target and continuous variables ('loglog'), target ('semilog') or nothing ('linear')."""
    split: str = "sequential"
    test_share: float = 0.2
    scale_range: Sequence[float] | None = None
    folds: int = 5
    seed: int = 0
    sold_weeks_only: bool = False
    """Fit and evaluate the model only on rows with a positive target, instead of treating the others as 0."""
    fill_drivers: bool = False
    """Impute missing drivers from a neighbouring week instead of using 0, and drop rows that cannot be imputed."""
    group_effects: bool = True
    """Whether the Bayesian model lets the intercept and the random slopes differ by group."""
    priors: PriorSettings = field(default_factory=PriorSettings)

    def __post_init__(self) -> None:
        require_choice("algorithm", self.algorithm, ("lasso", "bayesian"))
        require_choice(
            "transformation", self.transformation, ("loglog", "semilog", "linear")
        )
        require_choice("split", self.split, ("sequential", "random", "none"))


@dataclass(frozen=True)
class RefreshSettings:
    """Settings for a model refresh: its initial prior sheet and the start of its second run."""

    newer_from: str
    driver_width: float = 1.0
    intercept_width: float = 5.0
    noise_scale: float = 5.0
    """Scale of the half-normal prior on the residual standard deviation."""


@dataclass(frozen=True)
class MarketModelSettings:
    """Settings for fitting a separate model per group. See ``tallyloom.models.priors`` for the fields of a prior."""

    min_rows: int
    noise: Mapping[str, Any]
    default_prior: Mapping[str, Any]
    priors: Mapping[str, Mapping[str, Any]]
    """Priors keyed by driver name or 'intercept'. Other terms fall back to ``default_prior``."""


@dataclass(frozen=True)
class MixSettings:
    """The contents of ``marketing_mix.yml``."""

    run_name: str
    roles: ColumnRoles
    features: FeatureSettings
    models: Mapping[str, ModelSettings]
    refresh: RefreshSettings
    market_models: MarketModelSettings
    backtest: Mapping[str, int | None]
    """Arguments for ``tallyloom.operators.splitters.build_rolling_origin_splits``."""

    @classmethod
    def parse(cls, config: Mapping[str, Any]) -> "MixSettings":
        """Validate a parsed YAML document and convert it to typed settings."""
        models = {
            name: ModelSettings(
                **{**model, "priors": PriorSettings(**model.get("priors", {}))}
            )
            for name, model in config["models"].items()
        }
        roles = ColumnRoles(**config["roles"])
        features = FeatureSettings(**config["features"])
        refresh = RefreshSettings(**config["refresh"])
        market_models = MarketModelSettings(**config["market_models"])
        return cls(
            config["run_name"],
            roles,
            features,
            models,
            refresh,
            market_models,
            config["backtest"],
        )
