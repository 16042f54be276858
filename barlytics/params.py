"""Rule parameters of the bar-strength strategy."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Optional


@dataclass(frozen=True)
class StrategyParams:
    """Parameters of the long-only bar-strength rule.

    entry_threshold: buy when bar strength is strictly below this value and
        the bar's low ties or sets the rolling low.
    exit_threshold: sell every open position when bar strength is strictly
        above this value.
    lookback: number of bars (rows, not calendar days) in the rolling low,
        the current bar included.
    max_open: cap on positions open at once per symbol; ``None`` means no cap.
    point_value: dollars per price point used for dollar P&L.
    """

    entry_threshold: float = 0.2
    exit_threshold: float = 0.6
    lookback: int = 10
    max_open: Optional[int] = 3
    point_value: float = 20.0

    def with_(self, **changes) -> "StrategyParams":
        return replace(self, **changes)


DEFAULT_PARAMS = StrategyParams()

# Point value used when neither the run nor the security master gives one.
FALLBACK_POINT_VALUE = 20.0
