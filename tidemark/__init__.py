"""tidemark: event-time analytics over archived and live message logs, on Spark.

The library reads topic archives (one row per stored record with its raw JSON value),
decodes them into typed event tables, assigns event-time windows, computes per-key
sequences, and reproduces the watermark, idleness and lateness behaviour of a streaming
engine as deterministic Spark jobs. Every public function takes and returns DataFrames.
"""

from tidemark.session import build_session, configure_session, work_dir

__all__ = ["build_session", "configure_session", "work_dir"]
