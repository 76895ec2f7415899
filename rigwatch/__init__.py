"""rigwatch: fleet monitoring for mining-pool accounts, written as Spark jobs.

The library loads account registries and landed pool snapshots, assigns
machines to sites, reconciles registered machine counts with the machines the
pool lists, raises offline / low-hashrate / missing alerts, routes them to
channels and builds the daily status reports from the stored history.

Layout:

* ``sources``   - readers for the landed tables (fixed schemas) and the YAML registry.
* ``functions`` - Column expressions: site naming habits, machine state, UTC time
  parts, count parsing, message text, quantile buckets.
* ``operators`` - DataFrame -> DataFrame building blocks (readings, cycles,
  registry, alerts, runs, routing, ...).
* ``plans``     - end-to-end jobs ``job(spark, data_dir) -> DataFrame``.
* ``sinks``     - idempotent table writers (partition overwrite, versioned logs).
* ``streaming`` - Structured Streaming jobs (alerts, hourly offline report,
  sample landing).
"""

from rigwatch.config import Params

__all__ = ["Params"]
