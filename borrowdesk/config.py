"""Business settings for hard-to-borrow classification and sector scoring."""

import math
from collections.abc import Mapping
from dataclasses import astuple, dataclass, fields, is_dataclass
from typing import NamedTuple

WEIGHT_SUM_TOLERANCE = 1e-9


class Axis(NamedTuple):
    """One criterion of the hard-to-borrow flag, met when ``column >= threshold``."""

    name: str
    column: str
    threshold: float


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the hard-to-borrow rule, its two momentum warnings and the dashboard's amber status."""

    utilization_pct: float = 85.0
    fee_bps: float = 300.0
    days_to_cover: float = 2.0
    axes_required: int = 2
    availability_drop_pct: float = -15.0
    fee_jump_bps: float = 100.0
    amber_utilization_pct: float = 75.0
    amber_fee_bps: float = 200.0

    def __post_init__(self) -> None:
        if not all(map(math.isfinite, astuple(self))):
            raise ValueError(f"thresholds must be finite: {self}")
        if not 1 <= self.axes_required <= len(self.axes):
            raise ValueError(
                f"axes_required must be 1, 2 or 3, not {self.axes_required}"
            )

    @property
    def axes(self) -> tuple[Axis, Axis, Axis]:
        """The three criteria: utilization (supply tightness), fee (cost) and days-to-cover (crowding)."""
        return (
            Axis("utilization", "utilization_pct", float(self.utilization_pct)),
            Axis("fee", "borrow_fee_bps", float(self.fee_bps)),
            Axis("days_to_cover", "days_to_cover_proxy", float(self.days_to_cover)),
        )


@dataclass(frozen=True)
class SectorWeights:
    """Component weights for the sector pressure score."""

    utilization: float = 1 / 3
    fee: float = 1 / 3
    htb: float = 1 / 3

    def __post_init__(self) -> None:
        weights = astuple(self)
        if not (min(weights) >= 0 and abs(sum(weights) - 1) <= WEIGHT_SUM_TOLERANCE):
            raise ValueError(f"weights must be non-negative and sum to 1: {self}")


@dataclass(frozen=True)
class Settings:
    """Hard-to-borrow thresholds and sector weights shared by all outputs."""

    thresholds: Thresholds = Thresholds()
    weights: SectorWeights = SectorWeights()


@dataclass(frozen=True)
class FaultRates:
    """The fraction of rows affected by each type of injected fault."""

    missing: float = 0.006
    negative: float = 0.004
    duplicate: float = 0.004

    def __post_init__(self) -> None:
        if not all(0 <= rate <= 1 for rate in astuple(self)):
            raise ValueError(f"fault rates must lie between 0 and 1: {self}")


def from_mapping[Kind](cls: type[Kind], values: Mapping) -> Kind:
    """Build a settings dataclass from a nested mapping, such as parsed JSON. Omitted fields keep their defaults."""
    nested_types = {
        field.name: field.type for field in fields(cls) if is_dataclass(field.type)
    }
    return cls(
        **{
            **values,
            **{
                name: from_mapping(type_, values.get(name, {}))
                for name, type_ in nested_types.items()
            },
        }
    )


DEFAULT_SETTINGS = Settings()
DEFAULT_THRESHOLDS = Thresholds()
EQUAL_WEIGHTS = SectorWeights()
DEFAULT_FAULT_RATES = FaultRates()
