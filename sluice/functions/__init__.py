"""Column-level building blocks: constants of the alerting rule, JSON codecs, window helpers."""
