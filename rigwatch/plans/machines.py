"""Jobs that follow physical machines through their scans: what is missing by name, what
it costs, where machines moved, and how each has done under all its names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.functions.sites import site_of
from rigwatch.functions.states import LOW, OFFLINE, OK, UNKNOWN
from rigwatch.functions.timeparts import utc_day
from rigwatch.operators import cycles as cyc
from rigwatch.operators import machines as mc
from rigwatch.operators.alerts import MISSING
from rigwatch.plans.context import Fleet
from rigwatch.plans.oracle_parts import CYCLES, STATES, with_ctes

# the latest scan of each machine, and each machine's latest scan by the time of every cycle
MACHINES = (
    STATES
    + ","
    + CYCLES
    + """,
live AS (SELECT account, poll_ts FROM cycles WHERE status IN ('ok', 'empty')),
machines AS (
  SELECT serial, unnest(arg_max({account: account, worker: worker, site: site}, (scanned_ts, scan_id)))
  FROM machine_scans WHERE serial IS NOT NULL GROUP BY serial
),
machines_by_time AS (
  SELECT t.poll_ts, s.serial, arg_max(s.rated_hashrate, (scanned_ts, scan_id)) AS rating,
         unnest(arg_max({account: s.account, worker: s.worker, rated_hashrate: s.rated_hashrate}, (scanned_ts, scan_id)))
  FROM (SELECT DISTINCT poll_ts FROM live) t JOIN machine_scans s ON s.scanned_ts <= t.poll_ts
  WHERE s.serial IS NOT NULL GROUP BY t.poll_ts, s.serial
),
machine_states AS (
  SELECT m.*, coalesce(s.state, 'missing') AS state, s.hashrate
  FROM machines_by_time m SEMI JOIN live l ON l.account = m.account AND l.poll_ts = m.poll_ts
  LEFT JOIN states s ON s.account = m.account AND s.poll_ts = m.poll_ts AND s.worker = m.worker
)"""
)


def machine_states(f: Fleet) -> DataFrame:
    """Every machine at every ok or empty cycle of the account it then ran under, with its
    worker's state and hashrate there; ``missing`` if the pool did not list the worker.

    Machines whose latest scan lacks the account or worker are left out meanwhile.
    """
    placed = mc.stints(f.scans).where("account IS NOT NULL AND worker IS NOT NULL").drop("site")
    at = mc.at_cycles(placed, cyc.live_cycles(f.polls))
    states = f.states.select("account", "poll_ts", "worker", "hashrate", "state")
    joined = at.join(states, ["account", "poll_ts", "worker"], "left")
    return joined.withColumn("state", F.coalesce("state", F.lit(MISSING)))


HASHRATE_LOSS_DAILY_SQL = with_ctes(
    MACHINES,
    """
SELECT CAST(timezone('UTC', poll_ts) AS DATE) AS day, account, 0.25 * sum(rating) AS expected,
       0.25 * sum(CASE WHEN state = 'missing' THEN rating ELSE 0 END) AS missing_loss,
       0.25 * sum(CASE WHEN state = 'offline' THEN rating ELSE 0 END) AS offline_loss,
       0.25 * sum(CASE WHEN state = 'low' THEN greatest(rating - hashrate, 0) ELSE 0 END) AS low_loss
FROM machine_states WHERE account IS NOT NULL AND worker IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2
""",
)


def hashrate_loss_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashrate (times hours) each account should have had per day, and what it lost to
    missing, offline and low machines, valued at the machines' rated hashrates.

    A missing or offline machine loses its whole rating for the length of a cycle, a low
    one what it falls short of it. Machines never rated are left out.
    """
    f = Fleet(spark, data_dir)
    hours = f.params.poll_minutes / 60
    rated = machine_states(f).where(F.col("rating").isNotNull())

    def lost(state: str, amount: F.Column) -> F.Column:
        return F.sum(F.when(F.col("state") == state, amount).otherwise(0.0)) * hours

    return rated.groupBy(utc_day("poll_ts").alias("day"), "account").agg(
        (F.sum("rating") * hours).alias("expected"),
        lost(MISSING, F.col("rating")).alias("missing_loss"),
        lost(OFFLINE, F.col("rating")).alias("offline_loss"),
        lost(LOW, F.greatest(F.col("rating") - F.col("hashrate"), F.lit(0.0))).alias("low_loss"),
    )


MACHINE_RECORD_SQL = with_ctes(
    MACHINES,
    """
, m AS (
  SELECT *, lag(state) OVER (PARTITION BY serial ORDER BY poll_ts) AS prev FROM machine_states
  WHERE account IS NOT NULL AND worker IS NOT NULL
)
SELECT serial, count(DISTINCT (account, worker))::BIGINT AS names, count(*)::BIGINT AS cycles,
       count(*) FILTER (state = 'ok')::BIGINT AS ok, count(*) FILTER (state = 'low')::BIGINT AS low,
       count(*) FILTER (state = 'offline')::BIGINT AS offline, count(*) FILTER (state = 'unknown')::BIGINT AS unknown,
       count(*) FILTER (state = 'missing')::BIGINT AS missing,
       count(*) FILTER (state IN ('offline', 'missing') AND prev NOT IN ('offline', 'missing'))::BIGINT AS drops,
       avg(hashrate / rated_hashrate) FILTER (state IN ('ok', 'low') AND rated_hashrate > 0) AS delivered
FROM m GROUP BY serial
""",
)


def machine_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each physical machine's cycles by state, over all names it has run under, how often
    it dropped out, and the mean share of its rated hashrate that it delivered."""
    s = machine_states(Fleet(spark, data_dir))
    down = F.col("state").isin(OFFLINE, MISSING)
    # a machine is at one place at a time, so a window holds at most one row per cycle
    was_down = F.lag(down).over(Window.partitionBy("serial").orderBy("poll_ts"))
    share = F.when(F.col("state").isin(OK, LOW) & (F.col("rated_hashrate") > 0), F.col("hashrate") / F.col("rated_hashrate"))
    per_name = (
        s.withColumn("_drop", down & ~was_down)
        .withColumn("_share", share)
        .groupBy("serial", "account", "worker")
        .agg(
            F.count(F.lit(1)).alias("cycles"),
            *[F.count_if(F.col("state") == state).alias(state) for state in (OK, LOW, OFFLINE, UNKNOWN, MISSING)],
            F.count_if("_drop").alias("drops"),
            F.sum("_share").alias("_total"),
            F.count("_share").alias("_shares"),
        )
    )
    counts = ["cycles", OK, LOW, OFFLINE, UNKNOWN, MISSING, "drops"]
    return per_name.groupBy("serial").agg(
        F.count(F.lit(1)).alias("names"),
        *[F.sum(c).alias(c) for c in counts],
        F.try_divide(F.sum("_total"), F.sum("_shares")).alias("delivered"),
    )


MISSING_MACHINE_NAMES_SQL = with_ctes(
    MACHINES,
    """
, latest AS (SELECT account, max(poll_ts) AS poll_ts FROM live GROUP BY account)
SELECT m.serial, m.account, m.worker, m.site, l.poll_ts,
       (SELECT max(r.poll_ts) FROM readings r WHERE r.account = m.account AND r.worker = m.worker) AS last_seen
FROM machines m JOIN latest l ON l.account = m.account
WHERE m.worker IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM readings r WHERE r.account = m.account AND r.worker = m.worker AND r.poll_ts = l.poll_ts)
""",
)


def latest_live_cycles(f: Fleet) -> DataFrame:
    """account, latest_ts: each account's latest cycle that did not fail."""
    return cyc.live_cycles(f.polls).groupBy("account").agg(F.max("poll_ts").alias("latest_ts"))


def missing_machine_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines that their account's latest cycle does not list, with where they stand and
    when the pool last listed them.

    A machine is where its latest scan says. Listed but offline is not missing; after an
    empty cycle every machine is.
    """
    f = Fleet(spark, data_dir)
    latest = latest_live_cycles(f)
    listed = (
        f.samples.select("account", "worker", "poll_ts")
        .where(F.col("worker").isNotNull())
        .join(latest, "account")
        .groupBy("account", "worker")
        .agg(F.max("poll_ts").alias("last_seen"), F.bool_or(F.col("poll_ts") == F.col("latest_ts")).alias("_listed"))
    )
    machines = mc.current_machines(f.scans).where(F.col("worker").isNotNull()).join(latest, "account")
    return (
        machines.join(listed, ["account", "worker"], "left")
        .where(~F.coalesce("_listed", F.lit(False)))
        .select("serial", "account", "worker", "site", F.col("latest_ts").alias("poll_ts"), "last_seen")
    )


REPAIR_WORKLIST_SQL = with_ctes(
    MACHINES,
    """
, latest AS (SELECT account, max(poll_ts) AS poll_ts FROM live GROUP BY account),
names AS (
  SELECT account, worker, serial, site FROM machines WHERE account IS NOT NULL AND worker IS NOT NULL
  UNION ALL
  SELECT DISTINCT account, worker, NULL, site FROM states s
  WHERE NOT EXISTS (SELECT 1 FROM machines m WHERE m.account = s.account AND m.worker = s.worker)
),
at_all AS (
  SELECT n.*, l.poll_ts, coalesce(s.state, 'missing') AS state FROM names n JOIN live l ON l.account = n.account
  LEFT JOIN states s ON s.account = n.account AND s.worker = n.worker AND s.poll_ts = l.poll_ts
)
SELECT a.account, a.worker, a.serial, a.site, a.state AS fault,
       (SELECT min(b.poll_ts) FROM live b WHERE b.account = a.account AND b.poll_ts > coalesce(
          (SELECT max(c.poll_ts) FROM at_all c WHERE c.account = a.account AND c.worker = a.worker
             AND c.state IN ('ok', 'unknown')), TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS since
FROM at_all a JOIN latest t ON t.account = a.account AND t.poll_ts = a.poll_ts
WHERE a.state IN ('offline', 'low') OR (a.state = 'missing' AND a.serial IS NOT NULL)
""",
)


def repair_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines that are missing, offline or low at their account's latest cycle, where they
    stand, and since when their worker has been at fault without a break.

    Workers that are offline or low but belong to no scanned machine are listed too. The
    stretch begins at the cycle after the last one without a fault, so a worker's history
    is one aggregate, not a row per cycle.
    """
    f = Fleet(spark, data_dir)
    live = cyc.live_cycles(f.polls).select("account", "poll_ts")
    by_time = Window.partitionBy("account").orderBy("poll_ts")
    chain = live.withColumn("_next", F.lead("poll_ts").over(by_time))
    bounds = live.groupBy("account").agg(F.min("poll_ts").alias("_first"), F.max("poll_ts").alias("_latest"))
    good = F.col("state").isin(OK, UNKNOWN)
    workers = (
        f.states.join(chain, ["account", "poll_ts"])
        .join(bounds, "account")
        .groupBy("account", "worker")
        .agg(
            F.max(F.when(F.col("poll_ts") == F.col("_latest"), F.col("state"))).alias("_state"),
            F.max(F.when(good, F.struct("poll_ts", "_next")))["_next"].alias("_since"),
            F.bool_or(good).alias("_was_good"),
        )
    )
    machines = mc.current_machines(f.scans).where("account IS NOT NULL AND worker IS NOT NULL")
    both = machines.join(workers, ["account", "worker"], "full_outer").join(bounds, "account")
    fault = F.coalesce("_state", F.lit(MISSING))
    return both.where(fault.isin(OFFLINE, LOW) | ((fault == MISSING) & F.col("serial").isNotNull())).select(
        "account",
        "worker",
        "serial",
        F.when(F.col("serial").isNull(), site_of("worker")).otherwise(F.col("site")).alias("site"),
        fault.alias("fault"),
        F.when(F.coalesce("_was_good", F.lit(False)), F.col("_since")).otherwise(F.col("_first")).alias("since"),
    )


WORKER_MOVES_SQL = """
WITH scans AS (
  SELECT *, CASE WHEN starts_with(worker, 'tq') THEN 'M' WHEN length(worker) = 5 THEN 'D'
                 WHEN length(worker) = 6 OR starts_with(worker, 'rig') THEN 'H' END AS habit
  FROM machine_scans WHERE serial IS NOT NULL AND account IS NOT NULL AND worker IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY serial, scanned_ts ORDER BY scan_id) = 1
),
steps AS (
  SELECT *, row_number() OVER w AS n, lag(account) OVER w AS from_account, lag(worker) OVER w AS from_worker,
         lag(habit) OVER w AS from_habit
  FROM scans WINDOW w AS (PARTITION BY serial ORDER BY scanned_ts)
)
SELECT serial, scanned_ts AS moved_ts, from_account, from_worker, from_habit,
       account AS to_account, worker AS to_worker, habit AS to_habit,
       (SELECT min(poll_ts) FROM worker_samples p
        WHERE p.account = s.account AND p.worker = s.worker AND p.poll_ts >= s.scanned_ts) AS listed_ts
FROM steps s WHERE n > 1 AND (account <> from_account OR habit IS DISTINCT FROM from_habit)
"""


def worker_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines renamed to another site's naming habit or moved to another account, and
    when the pool first listed the new name.

    A machine's scans are compared in order of time; of scans at the same time the smallest
    scan_id counts, and scans without account or worker are skipped. Only samples of names
    that machines moved to are followed up.
    """
    f = Fleet(spark, data_dir)
    named = f.scans.where("serial IS NOT NULL AND account IS NOT NULL AND worker IS NOT NULL")
    scans = named.groupBy("serial", "scanned_ts").agg(F.min_by(F.struct("account", "worker"), "scan_id").alias("_s"))
    here = F.struct("_s.account", "_s.worker", site_of(F.col("_s.worker")).alias("habit"))
    steps = scans.select("serial", F.col("scanned_ts").alias("moved_ts"), here.alias("to")).withColumn(
        "from", F.lag("to").over(Window.partitionBy("serial").orderBy("moved_ts"))
    )
    changed = (F.col("from.account") != F.col("to.account")) | ~F.col("from.habit").eqNullSafe(F.col("to.habit"))
    moves = steps.where(F.col("from").isNotNull() & changed).select(
        "serial",
        "moved_ts",
        *[F.col(f"{side}.{part}").alias(f"{side}_{part}") for side in ("from", "to") for part in ("account", "worker", "habit")],
    )
    samples = f.samples.select(F.col("account").alias("to_account"), F.col("worker").alias("to_worker"), "poll_ts")
    listed = (
        samples.join(moves.select("serial", "moved_ts", "to_account", "to_worker"), ["to_account", "to_worker"])
        .where(F.col("poll_ts") >= F.col("moved_ts"))
        .groupBy("serial", "moved_ts")
        .agg(F.min("poll_ts").alias("listed_ts"))
    )
    return moves.join(listed, ["serial", "moved_ts"], "left")


REGISTRY_AUDIT_SQL = with_ctes(
    MACHINES,
    """
, found AS (
  SELECT account, site, count(*) AS machines, count(*) FILTER (site IS NOT NULL AND
           site IS DISTINCT FROM CASE WHEN starts_with(worker, 'tq') THEN 'M' WHEN length(worker) = 5 THEN 'D'
                                      WHEN length(worker) = 6 OR starts_with(worker, 'rig') THEN 'H' END) AS misnamed
  FROM machines WHERE account IS NOT NULL GROUP BY account, site
)
SELECT coalesce(g.account, f.account) AS account, coalesce(g.site, f.site) AS site, g.registered_count,
       coalesce(machines, 0)::BIGINT AS machines, (g.registered_count - coalesce(machines, 0))::BIGINT AS diff,
       coalesce(misnamed, 0)::BIGINT AS misnamed
FROM registry g FULL OUTER JOIN found f ON g.account = f.account AND g.site IS NOT DISTINCT FROM f.site
""",
)


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered counts against the machines found standing at each site.

    ``misnamed`` counts machines whose name follows another site's habit or none, so that
    the pool's listing counts them elsewhere. Machines without a site form a group of their own.
    """
    f = Fleet(spark, data_dir)
    misnamed = F.col("site").isNotNull() & ~site_of("worker").eqNullSafe(F.col("site"))
    found = (
        mc.current_machines(f.scans)
        .where(F.col("account").isNotNull())
        .groupBy("account", "site")
        .agg(F.count(F.lit(1)).alias("machines"), F.count_if(misnamed).alias("misnamed"))
    )
    # the registry has no null sites, so equal keys leave machines without a site apart
    both = f.registry.select("account", "site", "registered_count").join(found, ["account", "site"], "full_outer")
    machines = F.coalesce("machines", F.lit(0)).cast("long")
    return both.select(
        "account",
        "site",
        "registered_count",
        machines.alias("machines"),
        (F.col("registered_count") - machines).alias("diff"),
        F.coalesce("misnamed", F.lit(0)).cast("long").alias("misnamed"),
    )
