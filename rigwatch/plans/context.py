"""A job's view of one landed folder: tables plus the derived frames most jobs share.

``Fleet(spark, data_dir)`` reads nothing until a property is used; each
property is a lazy DataFrame, so Catalyst still prunes columns and pushes
filters into the parquet scans of every job that uses it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rigwatch.config import Params, session_params
from rigwatch.operators import cycles as cyc
from rigwatch.operators import readings as rd
from rigwatch.operators import registry as reg
from rigwatch.sources.registry_yaml import registry_entries
from rigwatch.session import checkpoint_dir
from rigwatch.sources.tables import Tables


class Fleet:
    def __init__(self, spark: SparkSession, data_dir: str, params: Params | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.params = params or session_params(spark)
        self.tables = Tables(spark, data_dir)

    # landed tables -------------------------------------------------------
    @property
    def docs(self) -> DataFrame:
        return self.tables.docs

    @property
    def polls(self) -> DataFrame:
        return self.tables.polls

    @property
    def samples(self) -> DataFrame:
        return self.tables.samples

    @property
    def thresholds(self) -> DataFrame:
        return rd.with_minimums(self.tables.thresholds, self.params.min_hashrates)

    @property
    def routes(self) -> DataFrame:
        return self.tables.routes

    @property
    def scans(self) -> DataFrame:
        return self.tables.scans

    # registry ------------------------------------------------------------
    @cached_property
    def entries(self) -> DataFrame:
        return registry_entries(self.docs)

    @cached_property
    def registry(self) -> DataFrame:
        """account, site, registered_count, doc_id - the registry in force.

        Checkpointed once into the shared checkpoint folder: the YAML files are
        parsed a single time per job, and the lineage stops there.
        """
        checkpoint_dir(self.spark)
        return reg.load(self.entries, self.params).checkpoint(eager=True)

    # readings and cycles -------------------------------------------------
    def readings(self, columns: list[str] | None = None) -> DataFrame:
        return rd.readings(self.samples, columns)

    def site_readings(self, columns: list[str] | None = None) -> DataFrame:
        cols = columns or ["account", "coin", "poll_ts", "worker", "hashrate"]
        return rd.with_site(self.readings(cols))

    @cached_property
    def states(self) -> DataFrame:
        """account, coin, poll_ts, worker, hashrate, site, state."""
        return rd.worker_states(self.samples, self.thresholds, self.params)

    @cached_property
    def cycles(self) -> DataFrame:
        """account, poll_ts, status."""
        return cyc.cycles(self.polls)

    @cached_property
    def cycle_log(self) -> DataFrame:
        return cyc.cycle_log(self.polls)
