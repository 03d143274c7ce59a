"""Column expressions shared by the operators (all JVM-side built-ins), join
helpers, and the per-series NumPy model code run inside grouped tasks."""

from bizlens.functions.exprs import nsum, period_floor

__all__ = ["nsum", "period_floor"]
