"""Removal of lines that many documents repeat, with a store of line hashes.

The store holds levelled runs: tables of line hashes, bucketed and sorted by hash, with
the number of documents and the largest doc_id per line. A new batch is merge-anti-joined
with the runs, which are not shuffled for it: lines that no run knows form a run of their
own at level 0, and what the batch adds to known lines is kept apart. No line is thus in
two runs, and a level that is full is merged into one run of the next level. Each batch has
a name, and a batch that the store has taken in already changes nothing.

A line's key is the line without surrounding white space, with A-Z lower-cased.
Short keys never count. Null or empty text is one empty line. Rows that share a
doc_id count as separate documents and lose the same lines. An empty batch adds no
line. Only doc_id and text are read.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm.tables import checkpointed, read, working_path
from rigwatch.llm.text import WHITE, ascii_lower

MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: parts in which a whole table is taken in
BATCHES = 4
_RUN = "line binary, documents long, last_doc long"
_LIST = "version long, runs array<struct<level: int, name: string>>, known array<string>, batches array<string>"


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _digest(line: Column) -> Column:
    """Hash of a line's key, or null when the key is too short to count."""
    key = F.trim(line, F.lit(WHITE))
    return F.when(F.char_length(key) >= MIN_CHARS, F.unhex(F.md5(ascii_lower(key))))


class LineStore:
    """Runs of line hashes at ``path``; ``fanout`` runs of a level make one of the next.

    ``buckets`` must not change for a path. Each change writes a new list of runs; runs that
    were merged stay on disk for readers of older lists until their owner deletes them.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int, fanout: int = 4):
        self.spark, self.path, self.buckets, self.fanout = spark, path, buckets, fanout
        spark.createDataFrame([], _LIST).coalesce(1).write.mode("ignore").parquet(f"{path}/lists")

    def contents(self) -> Row:
        """The latest list: runs with their levels, additions to known lines, and batches taken in."""
        lists = self.spark.read.schema(_LIST).parquet(f"{self.path}/lists")
        return lists.orderBy(F.desc("version")).first() or Row(version=0, runs=[], known=[], batches=[])

    def _table(self, run: str) -> str:
        """The catalog's name for a run, which tells Spark how it is bucketed and sorted."""
        name = f"lines_{hashlib.md5(f'{self.path}/{run}'.encode()).hexdigest()}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (line BINARY, documents BIGINT, last_doc BIGINT) USING parquet "
            f"CLUSTERED BY (line) SORTED BY (line) INTO {self.buckets} BUCKETS LOCATION '{self.path}/{run}'"
        )
        return name

    def _write(self, lines: DataFrame, run: str) -> None:
        lines.select("line", "documents", "last_doc").repartition(self.buckets, "line").write.insertInto(
            self._table(run), overwrite=True
        )

    def _run(self, run: str) -> DataFrame:
        return self.spark.table(self._table(run))

    def add(self, lines: DataFrame, batch: str) -> None:
        """Take in a batch of (doc_id, line), then merge the levels that are full."""
        now = self.contents()
        if batch in now.batches:
            return
        version, runs = now.version + 1, [(run.level, run.name) for run in now.runs]
        own = lines.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc"))
        own = checkpointed(own.repartition(self.buckets, "line"))
        new, known = own, []
        for _, run in runs:
            new = new.join(self._run(run).select("line"), "line", "left_anti")
            known.append(own.join(self._run(run).select("line"), "line", "left_semi"))
        self._write(new, f"run-{version}-0")
        if known:
            reduce(DataFrame.unionByName, known).write.mode("overwrite").parquet(f"{self.path}/known-{version}")
        runs.append((0, f"run-{version}-0"))
        level = 0
        while len(full := [run for at, run in runs if at == level]) >= self.fanout:
            self._write(reduce(DataFrame.unionByName, map(self._run, full)), f"run-{version}-{level + 1}")
            runs = [(at, run) for at, run in runs if at != level] + [(level + 1, f"run-{version}-{level + 1}")]
            level += 1
        row = (version, sorted(runs), now.known + [f"known-{version}"] * bool(known), now.batches + [batch])
        self.spark.createDataFrame([row], _LIST).coalesce(1).write.mode("append").parquet(f"{self.path}/lists")

    def repeated(self) -> DataFrame:
        """Lines found in at least MIN_DOCUMENTS documents, and the last document with each."""
        now = self.contents()
        if not now.runs:
            return self.spark.createDataFrame([], "line binary, last_doc long")
        added = self.spark.createDataFrame([], _RUN)
        if now.known:
            added = self.spark.read.schema(_RUN).parquet(*[f"{self.path}/{part}" for part in now.known])
        added = added.groupBy("line").agg(F.sum("documents").alias("more"), F.max("last_doc").alias("later_doc"))
        return reduce(
            DataFrame.unionByName,
            [
                self._run(run.name)
                .join(added, "line", "left")
                .where(F.col("documents") + F.coalesce("more", F.lit(0)) >= MIN_DOCUMENTS)
                .select("line", F.greatest("last_doc", "later_doc").alias("last_doc"))
                for run in now.runs
            ],
        )


def new_store(spark: SparkSession) -> LineStore:
    """An empty store for one run, with as many buckets as the session has shuffle partitions."""
    return LineStore(spark, working_path(spark, "lines"), int(spark.conf.get("spark.sql.shuffle.partitions")))


def document_lines(docs: DataFrame) -> DataFrame:
    """doc_id and line (hash) of every line that counts, once per document."""
    keys = F.array_distinct(F.filter(F.transform(_lines(), _digest), lambda k: k.isNotNull()))
    return docs.select("doc_id", F.explode(keys).alias("line"))


def drop_repeated_lines(store: LineStore, docs: DataFrame) -> DataFrame:
    """Remove from ``docs`` the lines that the store counts as repeated.

    Returns doc_id, text (the lines that stay), n_lines and n_dropped. A repeated
    line stays only in the largest doc_id that holds it.
    """
    repeated = checkpointed(store.repeated())
    drops = (
        document_lines(docs)
        .join(repeated, "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("drops"))
    )
    stays = F.filter(_lines(), lambda line: ~F.coalesce(F.array_contains("drops", _digest(line)), F.lit(False)))
    return (
        docs.select("doc_id", "text")
        .join(drops, "doc_id", "left")
        .withColumn("kept", F.when(F.col("drops").isNull(), _lines()).otherwise(stays))
        .select(
            "doc_id",
            F.array_join("kept", "\n").alias("text"),
            F.size(_lines()).cast("long").alias("n_lines"),
            (F.size(_lines()) - F.size("kept")).cast("long").alias("n_dropped"),
        )
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many repeated lines each document loses, and the digest of what is left."""
    docs, store = read(spark, data_dir, "documents"), new_store(spark)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES))
    for batch in range(BATCHES):
        store.add(document_lines(docs.where(part == batch)), f"part {batch}")
    kept = drop_repeated_lines(store, docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


REPEATED_LINES_SQL = r"""
WITH parts AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents
), keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM parts
), common AS (
  SELECT key, max(doc_id) AS last_doc FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
  SELECT doc_id, line, place, last_doc IS NOT NULL AND last_doc <> doc_id AS dropped
  FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
