"""riverbed: event-stream ingest and analytics as Spark DataFrame and Structured Streaming jobs.

The package turns invoice CSV lines into keyed Avro or JSON messages, lands message topics in
Parquet with checkpointed stop and resume, counts activity events in tumbling event-time windows
with a bounded-disorder watermark and allowed lateness, and keeps expiring per-user totals with a
permanent blocklist and periodic snapshots.  Every stateful operator has an exact batch form
(reproducible replay over a message clock) and a streaming form.

Layout:

* ``sources``    topic envelopes, offline topic folders, CSV line scans
* ``functions``  column functions: JSON field conversion, ISO time text, Avro datums
* ``operators``  DataFrame -> DataFrame operators (decoders, windows, user totals, retail typing)
* ``plans``      whole jobs wired from tables on disk
* ``streaming``  Structured Streaming forms of the jobs
"""

__all__ = ["session"]


def _ship_with_tasks() -> None:
    """Serialize this package's Python helpers by value, so executors need no installed copy."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
