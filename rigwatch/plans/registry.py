"""Registry jobs: raw registry files to the registry of registered machine counts.

``registry_load`` is the production path (newest file per account wins,
M / H / D sites, valid non-negative counts, rejects quarantined, table
written). The other jobs expose each step of the classic reshaping - wide
columns, unpivot, present counts, integer counts, and the packed ``M-H-D``
text form - so a user can inspect every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rigwatch.operators import registry as reg
from rigwatch.plans.context import Fleet
from rigwatch.session import table_path
from rigwatch.sinks.tables import read_table, replace_table

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("registered_count", T.LongType()),
        T.StructField("doc_id", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("registered_count", T.LongType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)


def registry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per parseable file and account, with its raw site -> count-text map."""
    return reg.ingest(Fleet(spark, data_dir).entries)


def wide(f: Fleet) -> DataFrame:
    return reg.wide(f.entries, f.params)


def registry_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registered account with its raw M, H and D count text (newest file)."""
    return wide(Fleet(spark, data_dir))


def registry_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide registry unpivoted to one row per account and site, absent sites included."""
    f = Fleet(spark, data_dir)
    return reg.unpivot(wide(f), f.params)


def registry_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivoted registry rows whose count is given (zeros kept)."""
    f = Fleet(spark, data_dir)
    return reg.present(reg.unpivot(wide(f), f.params))


def count_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present counts read as decimal numbers and truncated toward zero."""
    f = Fleet(spark, data_dir)
    return reg.counts_as_int(reg.present(reg.unpivot(wide(f), f.params)))


def counts_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's site counts packed into one M-H-D text."""
    f = Fleet(spark, data_dir)
    return reg.concat_counts(wide(f), f.params)


def counts_split_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed counts split back to one row per element, labelled by position."""
    f = Fleet(spark, data_dir)
    return reg.split_explode(reg.concat_counts(wide(f), f.params), f.params)


def registry_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct (account, packed counts) groups = number of registered accounts."""
    f = Fleet(spark, data_dir)
    return reg.group_count(reg.concat_counts(wide(f), f.params))


def registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry files into the registry table; rejects go to the quarantine
    table with their reason (and the parser's message for unparseable files).

    Both tables are rewritten whole from the landed files, so reloading the same
    files changes nothing.
    """
    f = Fleet(spark, data_dir)
    path = table_path(spark, data_dir, "registry")
    replace_table(reg.load(f.entries, f.params), path)
    rejects = reg.quarantine(f.entries, f.params, with_error=True)
    replace_table(rejects, table_path(spark, data_dir, "registry_quarantine"))
    return read_table(spark, path, REGISTRY_SCHEMA)


def registry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry files, entries and values rejected when loading, with the reason."""
    f = Fleet(spark, data_dir)
    return reg.quarantine(f.entries, f.params)


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each account's registered counts with its validity period,
    written as the versioned registry table."""
    f = Fleet(spark, data_dir)
    path = table_path(spark, data_dir, "registry_history")
    replace_table(reg.history(f.entries, f.params), path)
    return read_table(spark, path, HISTORY_SCHEMA)


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites whose registered count a newer registry file adds, removes or changes,
    per account and file - the audit trail of registry edits."""
    f = Fleet(spark, data_dir)
    return reg.changes(f.entries, f.params)
