"""Structured Streaming forms of the jobs: stateful time repair, the counting job with its live
count table, and the classifier stream."""
