"""Securities-lending analytics on Apache Spark, from raw borrow feeds to trading desk reports."""

from borrowdesk.config import FaultRates, SectorWeights, Settings, Thresholds

__all__ = ["FaultRates", "SectorWeights", "Settings", "Thresholds"]
