"""sluice: threshold alerting and windowed counting over keyed sensor readings, on Spark.

Readings arrive as keyed JSON records on a partitioned log ("topic").  The
library decodes them, repairs invalid record times, classifies each depth
against an exact decimal threshold, routes the resulting assessments to two
topics, and counts alerts per key in tumbling or hopping windows, with the
lateness rule and live count table of a stream processor.  Consumer-group
bookkeeping (positions, lag, redelivery) is analysed from the same dumps.

Every operator is a ``DataFrame -> DataFrame`` function, so the same code runs
on batch tables and on Structured Streaming inputs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
