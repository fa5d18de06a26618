"""Column-level helpers shared by the operators."""

from pulseframe.functions.columns import (
    epoch,
    epoch_seconds,
    finite,
    micros_between,
    seconds_between,
    site_key,
)

__all__ = ["epoch", "epoch_seconds", "finite", "micros_between", "seconds_between", "site_key"]
