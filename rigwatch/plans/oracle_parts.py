"""Common-table-expression text shared by the reference SQL of the jobs.

Each job module carries reference SQL for DuckDB, written straight from the
job's definition over views named after the landed tables. The tests run it
next to the Spark job and compare the results. These fragments define the
shared notions once: readings, site, state, cycles and runs. Times are cut
at UTC days and hours with ``timezone('UTC', ts)``.
"""

# readings: first-received copy per (account, poll_ts, worker); site by naming habit
READINGS = """
readings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account, poll_ts, worker
                                 ORDER BY received_ts, sample_id) AS rn
    FROM worker_samples WHERE worker IS NOT NULL) t WHERE rn = 1
),
site_readings AS (
  SELECT *, CASE WHEN starts_with(worker, 'tq') THEN 'M'
                 WHEN length(worker) = 5 THEN 'D'
                 WHEN length(worker) = 6 OR starts_with(worker, 'rig') THEN 'H' END AS site,
         CAST(timezone('UTC', poll_ts) AS DATE) AS day,
         timezone('UTC', date_trunc('hour', timezone('UTC', poll_ts))) AS hour_start
  FROM readings
)"""

# states: reading state from the coin threshold
STATES = (
    READINGS
    + """,
thresholds AS (SELECT coin, max(min_hashrate) AS min_hashrate FROM coin_thresholds GROUP BY coin),
states AS (
  SELECT r.*, t.min_hashrate,
         CASE WHEN r.hashrate IS NULL THEN 'unknown'
              WHEN r.hashrate <= 0 THEN 'offline'
              WHEN t.min_hashrate IS NOT NULL AND r.hashrate < t.min_hashrate THEN 'low'
              ELSE 'ok' END AS state
  FROM site_readings r LEFT JOIN thresholds t ON r.coin = t.coin
)"""
)

# cycles: one status per account and poll_ts
CYCLES = """
cycles AS (
  SELECT account, poll_ts,
         CASE max(CASE status WHEN 'ok' THEN 3 WHEN 'empty' THEN 2 ELSE 1 END)
              WHEN 3 THEN 'ok' WHEN 2 THEN 'empty' ELSE 'error' END AS status
  FROM pool_polls GROUP BY account, poll_ts
)"""

# runs of equal state over consecutive 15-minute cycles
RUNS = (
    STATES
    + """,
marked AS (
  SELECT *, CASE WHEN lag(state) OVER w = state
                  AND poll_ts - lag(poll_ts) OVER w = INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS st
  FROM states WINDOW w AS (PARTITION BY account, worker ORDER BY poll_ts)
),
numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY account, worker ORDER BY poll_ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM marked
),
runs AS (
  SELECT account, worker, any_value(state) AS state, min(poll_ts) AS start_ts,
         max(poll_ts) AS end_ts, count(*)::BIGINT AS readings, (15 * count(*))::BIGINT AS minutes
  FROM numbered GROUP BY account, worker, run_id
)"""
)


def with_ctes(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip() + "\n"


# alerts over the registry table (a view named ``registry``: account, site,
# registered_count, doc_id - the table written by the registry load)
ALERTS = (
    STATES
    + ","
    + CYCLES
    + """,
live AS (
  SELECT account, poll_ts, site, count(*) AS n FROM site_readings WHERE site IS NOT NULL GROUP BY ALL
),
missing_counts AS (
  SELECT c.account, c.poll_ts, g.site, g.registered_count,
         coalesce(l.n, 0)::BIGINT AS listed, (g.registered_count - coalesce(l.n, 0))::BIGINT AS missing
  FROM cycles c JOIN registry g ON g.account = c.account
  LEFT JOIN live l ON l.account = c.account AND l.poll_ts = c.poll_ts AND l.site = g.site
  WHERE c.status IN ('ok', 'empty')
),
alerts_all AS (
  SELECT account, poll_ts, site, state AS kind, count(*)::BIGINT AS machines
  FROM states WHERE state IN ('offline', 'low') GROUP BY ALL
  UNION ALL
  SELECT account, poll_ts, site, 'missing' AS kind, missing AS machines FROM missing_counts WHERE missing > 0
),
gated AS (
  SELECT * FROM alerts_all
  WHERE NOT (kind = 'offline' AND (hour(timezone('UTC', poll_ts)) >= 23 OR hour(timezone('UTC', poll_ts)) < 7))
)"""
)

# resolved routes: own routes per channel, else the defaults of that channel
ROUTES = """
r AS (
  SELECT DISTINCT account, lower(trim(channel)) AS channel, trim(address) AS address
  FROM alert_routes WHERE enabled
),
accounts AS (SELECT account FROM pool_polls UNION SELECT account FROM worker_samples),
own AS (SELECT r.* FROM r JOIN accounts a ON r.account = a.account),
defaults AS (SELECT channel, address FROM r WHERE account IS NULL),
routes AS (
  SELECT account, channel, address FROM own
  UNION ALL
  SELECT a.account, d.channel, d.address FROM accounts a CROSS JOIN defaults d
  WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.account = a.account AND o.channel = d.channel)
)"""
