"""pulseframe: vital-sign and eye-tracking analytics as Spark DataFrame jobs.

The library scores recordings of blood oxygen (SpO2) and pulse for cognitive
workload, finds low-oxygen and fast-pulse episodes, relates them to gaze data
and reports per recording.  Every operator is a ``DataFrame -> DataFrame``
function keyed by recording, built from Spark's own operators so that the
optimizer can push filters, prune columns and plan shuffles.
"""

from pulseframe.config import WorkloadConfig

__all__ = ["WorkloadConfig"]
__version__ = "0.1.0"
