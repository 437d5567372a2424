"""pitwall: race-weekend analytics on Spark.

Turns raw timing-feed laps, hand-entered rosters, team standings, official
results and weather-service payloads into per-driver measures (clean-air pace,
wet-weather index, sector means, team form), trains per-race gradient-boosted
lap-time models and publishes finishing orders, podiums, hold-out errors and
feature importances -- for any number of races in one Spark job.

Sub-packages:
    sources    -- table readers with fixed schemas, the lap store, forecast parsing
    functions  -- column-level helpers (code normalisation, unit conversion, labels)
    operators  -- DataFrame -> DataFrame building blocks (laps, pace, wet, weather ...)
    plans      -- presets, feature tables, model runs and the runnable jobs
    streaming  -- Structured Streaming versions of the lap and weather jobs
"""

__version__ = "0.1.0"
