"""Time series analyses: cadence, anomalies, resampling and energy.

Samples are partitioned by day before sorting to mitigate skew, so a series that dominates the feed
is still distributed across many tasks.
"""
