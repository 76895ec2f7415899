"""The account registry: how many machines each account has registered per site.

Registry files land over time; an account may appear again in a later file
with other counts, and the same file may be loaded twice. The building blocks
here take the flat entry rows of ``sources.registry_yaml`` and derive:

* the raw per-file view (``ingest``: one map of site -> count text per file and account),
* the newest raw view per account (``wide``, ``unpivot``, ``present``),
* the cleaned registry (``load``: M / H / D sites with a valid integer count),
* what was rejected and why (``quarantine``),
* every version of an account's counts with its validity period (``history``),
* the packed ``M-H-D`` text form (``concat`` and ``split_explode``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.config import DEFAULT, Params
from rigwatch.functions.counts import count_to_int, count_value

NAN_TEXT = "nan"


def ingest(entries: DataFrame) -> DataFrame:
    """doc_id, account, sites MAP<site, text> for every parseable file and account."""
    rows = entries.where(F.col("parsed") & F.col("account").isNotNull())
    pairs = F.filter(
        F.collect_list(F.struct(F.col("site").alias("key"), F.col("raw_value").alias("value"))),
        lambda e: e["key"].isNotNull(),
    )
    return rows.groupBy("doc_id", "account").agg(F.map_from_entries(pairs).alias("sites"))


def newest_per_account(df: DataFrame) -> DataFrame:
    """Keep, per account, the rows of its newest file (greatest loaded_ts, then doc_id)."""
    w = Window.partitionBy("account").orderBy(F.col("loaded_ts").desc(), F.col("doc_id").desc())
    return df.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def account_versions(entries: DataFrame) -> DataFrame:
    """One row per (account, doc_id) of a parseable file holding the account."""
    return (
        entries.where(F.col("parsed") & F.col("account").isNotNull())
        .select("account", "doc_id", "loaded_ts")
        .distinct()
    )


def wide(entries: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """account plus one text column per site, from the account's newest file."""
    newest = newest_per_account(account_versions(entries)).select("account", "doc_id")
    maps = ingest(entries).join(newest, on=["account", "doc_id"], how="left_semi")
    return maps.select(
        "account", *[F.try_element_at("sites", F.lit(s)).alias(s) for s in params.sites]
    )


def unpivot(wide_df: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """account, site, registered_text: one row per account and site, absent ones null."""
    return wide_df.unpivot("account", list(params.sites), "site", "registered_text")


def present(long_df: DataFrame) -> DataFrame:
    """Rows whose count text is given: not null and not the text ``nan``."""
    c = F.col("registered_text")
    return long_df.where(c.isNotNull() & (c != F.lit(NAN_TEXT)))


def counts_as_int(present_df: DataFrame) -> DataFrame:
    """account, site, registered_count: text read as a decimal and truncated;
    rows whose text is no finite number are dropped."""
    return (
        present_df.select("account", "site", count_to_int(F.col("registered_text")).alias("registered_count"))
        .where(F.col("registered_count").isNotNull())
    )


def valid_counts(entries: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Entry rows of parseable files whose site is a known site and whose count
    is a finite, non-negative number: account, doc_id, loaded_ts, site, registered_count."""
    value = count_value(F.col("raw_value"))
    return entries.where(
        F.col("parsed")
        & F.col("entry_ok")
        & F.col("site").isin(*params.sites)
        & value.isNotNull()
        & (value >= 0)
        & count_to_int(F.col("raw_value")).isNotNull()
    ).select(
        "account",
        "doc_id",
        "loaded_ts",
        "site",
        count_to_int(F.col("raw_value")).alias("registered_count"),
    )


def load(entries: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """account, site, registered_count, doc_id: the registry in force.

    Each account takes its whole entry from the newest file holding it, even if
    that entry lacks sites an older one had. One window pass over the entry
    rows (a handful per account) ranks the files of each account.
    """
    held = entries.where(F.col("parsed") & F.col("account").isNotNull())
    newest = newest_per_account(held)
    return valid_counts(newest, params).select("account", "site", "registered_count", "doc_id")


def quarantine(entries: DataFrame, params: Params = DEFAULT, with_error: bool = False) -> DataFrame:
    """doc_id, account, site, raw_value, reason for every rejected file, entry or
    value; ``with_error`` adds the YAML parser's message for unparseable files."""
    value = count_value(F.col("raw_value"))
    reason = (
        F.when(~F.col("parsed"), F.lit("unparseable"))
        .when(~F.col("entry_ok"), F.lit("bad_entry"))
        .when(F.col("site").isNull(), F.lit(None))
        .when(~F.col("site").isin(*params.sites), F.lit("bad_site"))
        .when(
            value.isNull() | (value < 0) | count_to_int(F.col("raw_value")).isNull(),
            F.lit("bad_count"),
        )
    )
    cols = ["doc_id", "account", "site", "raw_value", "reason"] + (["error"] if with_error else [])
    return entries.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*cols)


def history(entries: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """account, site, doc_id, registered_count, valid_from, valid_to for every
    version (file) of an account; a version lasts until the next one loads."""
    w = Window.partitionBy("account").orderBy("loaded_ts", "doc_id")
    versions = account_versions(entries).withColumn("valid_to", F.lead("loaded_ts").over(w))
    counts = valid_counts(entries, params)
    return counts.join(versions, on=["account", "doc_id", "loaded_ts"], how="inner").select(
        "account",
        "site",
        "doc_id",
        "registered_count",
        F.col("loaded_ts").alias("valid_from"),
        "valid_to",
    )


def concat_counts(wide_df: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """account, packed: the site texts joined with '-', a missing one written nan."""
    parts = [F.coalesce(F.col(s), F.lit(NAN_TEXT)) for s in params.sites]
    return wide_df.select("account", F.concat_ws("-", *parts).alias("packed"))


def split_explode(packed_df: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """account, pos, site, registered_text: one row per '-'-separated element,
    labelled with its site by position (null beyond the known sites)."""
    labels = F.array(*[F.lit(s) for s in params.sites])
    exploded = packed_df.select("account", F.posexplode(F.split("packed", "-", -1)).alias("pos", "registered_text"))
    return exploded.select(
        "account",
        F.col("pos").cast("int").alias("pos"),
        F.try_element_at(labels, (F.col("pos") + 1).cast("int")).alias("site"),
        "registered_text",
    )


def group_count(packed_df: DataFrame) -> DataFrame:
    """groups: number of distinct (account, packed) pairs."""
    return packed_df.select("account", "packed").distinct().agg(F.count(F.lit(1)).alias("groups"))


def changes(entries: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """account, site, doc_id, loaded_ts, previous_count, registered_count, change
    for every site whose count a registry version adds, removes or changes
    against the account's previous version (the first version adds its sites)."""
    w = Window.partitionBy("account").orderBy("loaded_ts", "doc_id")
    versions = account_versions(entries).withColumn("prev_doc", F.lag("doc_id").over(w))
    counts = valid_counts(entries, params).select("account", "doc_id", "site", "registered_count")
    cur = counts.join(versions.select("account", "doc_id"), on=["account", "doc_id"], how="inner")
    prev = counts.select(
        "account", F.col("doc_id").alias("prev_doc"), "site", F.col("registered_count").alias("previous_count")
    ).join(versions.select("account", "doc_id", "prev_doc"), on=["account", "prev_doc"], how="inner").drop("prev_doc")
    both = cur.join(prev, on=["account", "doc_id", "site"], how="full_outer").join(
        versions.select("account", "doc_id", "loaded_ts"), on=["account", "doc_id"], how="inner"
    )
    change = (
        F.when(F.col("previous_count").isNull(), F.lit("added"))
        .when(F.col("registered_count").isNull(), F.lit("removed"))
        .when(F.col("previous_count") != F.col("registered_count"), F.lit("changed"))
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "account", "site", "doc_id", "loaded_ts", "previous_count", "registered_count", "change"
    )
