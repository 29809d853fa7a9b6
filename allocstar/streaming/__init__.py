"""Incremental jobs on Structured Streaming: new log files and late staging facts."""
