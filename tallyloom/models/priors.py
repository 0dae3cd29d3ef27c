"""Prior distributions for coefficients and the noise standard deviation, selected by name in the settings."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyloom.choices import require_choice

PRIOR_FAMILIES = ("normal", "half_normal", "exponential", "uniform")
SIGN_BOUNDS = {
    "any": (-math.inf, math.inf),
    "positive": (0.0, math.inf),
    "negative": (-math.inf, 0.0),
}

# Derivative of each family's log density with respect to log(sigma), as a function of x = sigma / scale.
NOISE_LOG_PRIOR_GRADIENTS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "half_normal": lambda x: -(x**2),
    "exponential": lambda x: -x,
    "half_cauchy": lambda x: -2 * x**2 / (1 + x**2),
}

# Small relative precision for families with no quadratic term, so that every normal factor is a proper density.
_WEAK_PRECISION = 1e-5


class TruncatedNormal(NamedTuple):
    """Density proportional to ``exp(shift * x - precision * x^2 / 2)`` on the interval ``[low, high]``."""

    precision: float
    shift: float
    low: float
    high: float


@dataclass(frozen=True)
class Prior:
    """Prior distribution of a coefficient. ``sign`` optionally constrains it to be positive or negative.

    'normal' has mean ``centre`` and standard deviation ``scale``; 'uniform' spans ``centre`` +/- ``scale``.
    'half_normal' and 'exponential' decay from zero in the direction of ``sign`` and ignore ``centre``.
    """

    family: str = "normal"
    scale: float = 1.0
    sign: str = "any"
    centre: float = 0.0

    def __post_init__(self) -> None:
        require_choice("prior family", self.family, PRIOR_FAMILIES)
        require_choice("sign", self.sign, SIGN_BOUNDS)
        if self.scale <= 0 or (self.sign == "any" and not self.is_centred):
            raise ValueError(
                f"A prior needs a positive scale, and a sign if it starts at zero, unlike {self}"
            )
        if (density := self.density()).low >= density.high:
            raise ValueError(f"{self} allows no value")

    @property
    def is_centred(self) -> bool:
        return self.family in ("normal", "uniform")

    def density(self) -> TruncatedNormal:
        """Return the prior as a truncated normal, approximating uniform and exponential as limiting cases."""
        (low, high), precision = SIGN_BOUNDS[self.sign], self.scale**-2
        if self.family == "uniform":
            low = max(low, self.centre - self.scale)
            high = min(high, self.centre + self.scale)
            return TruncatedNormal(
                _WEAK_PRECISION * precision,
                _WEAK_PRECISION * precision * self.centre,
                low,
                high,
            )
        if self.family == "exponential":
            return TruncatedNormal(
                _WEAK_PRECISION * precision,
                (1 if high == 0 else -1) / self.scale,
                low,
                high,
            )
        return TruncatedNormal(
            precision, precision * self.centre * self.is_centred, low, high
        )


@dataclass(frozen=True)
class NoisePrior:
    """Prior distribution of the noise standard deviation."""

    family: str = "half_normal"
    scale: float = 1.0

    def __post_init__(self) -> None:
        require_choice("noise prior family", self.family, NOISE_LOG_PRIOR_GRADIENTS)

    def slope(self, sigma: np.ndarray) -> np.ndarray:
        """Return the derivative of the log density of ``log(sigma)``, including the Jacobian term."""
        return 1 + NOISE_LOG_PRIOR_GRADIENTS[self.family](sigma / self.scale)
