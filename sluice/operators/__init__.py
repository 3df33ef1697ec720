"""DataFrame operators: ordered per-partition scans, time repair and lateness, windowed counts,
consumer-group positions."""
