"""General DataFrame -> DataFrame operators used by the sample-tracking jobs."""
