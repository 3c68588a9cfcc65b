"""gaugeflow: Spark jobs for river-gauge, wave-sensor, canal and weather time series.

Every operator takes DataFrames and returns a DataFrame. Work is keyed by series
and, for ordered scans, by time chunk, so a single hot series never lands in
one task. The named jobs in :mod:`gaugeflow.plans` read a folder of Parquet
tables and chain the operators.
"""

from gaugeflow.session import get_session, use_utc

__all__ = ["get_session", "use_utc"]
