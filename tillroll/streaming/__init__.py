"""Incremental versions of the cleaning and landing jobs on Structured
Streaming: file sources, checkpointed progress and exactly-once file sinks, so
a stopped query resumes without losing or repeating rows."""

from tillroll.streaming.clean import clean_stream, row_digest, start_clean_stream

__all__ = ["clean_stream", "row_digest", "start_clean_stream"]
