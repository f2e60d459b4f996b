"""Per-series statistical forecasters used inside grouped Spark tasks.

Each fitter works on a block of equally long series at once (an ``(S, T)``
float matrix) and scores many parameter candidates per series in the same
pass, so one Python call fits a whole bucket of series.  Spark decides which
series land in a bucket and runs the buckets in parallel
(:mod:`hiercast.operators.forecast`).
"""
