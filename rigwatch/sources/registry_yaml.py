"""Parse landed registry YAML files into flat entry rows.

A registry file maps accounts to their registered machine count per site::

    account-record:
      meadow000015: {M: 3, H: '2.0'}
      delta000002:
        D: 1

Files are small and many (they grow with the number of accounts), so each
one is parsed by PyYAML inside a ``mapInPandas`` task; everything after the
parse is plain Spark. Values are kept as the text written in the file (quotes
removed) rather than YAML's typed reading, so ``3.0e1`` and ``'30.0'`` stay
what the operator typed and the count rules decide what they mean.

Output, one row per site entry (plus one row per file that fails and one per
account without sites)::

    doc_id, loaded_ts, parsed, error, account, account_pos, entry_ok,
    site, site_pos, raw_value
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rigwatch.workers import ensure_importable

ROOT_KEY = "account-record"
# plain YAML scalars that mean "no value"
NULL_WORDS = ("~", "null", "Null", "NULL", "")

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("loaded_ts", T.TimestampType()),
        T.StructField("parsed", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("account_pos", T.IntegerType()),
        T.StructField("entry_ok", T.BooleanType()),
        T.StructField("site", T.StringType()),
        T.StructField("site_pos", T.IntegerType()),
        T.StructField("raw_value", T.StringType()),
    ]
)


def _scalar_text(node, body: str) -> str | None:
    import yaml

    if isinstance(node, yaml.ScalarNode):
        if node.style is None and node.value in NULL_WORDS:
            return None
        return node.value
    return body[node.start_mark.index : node.end_mark.index]


def _key_text(node, body: str) -> str:
    import yaml

    if isinstance(node, yaml.ScalarNode):
        return node.value
    return body[node.start_mark.index : node.end_mark.index]


def _mapping_items(node) -> list:
    """Key/value node pairs of a mapping; a repeated key keeps its last value at
    the place of its first appearance, as a YAML load into a dict would."""
    seen: dict = {}
    order: list = []
    for k, v in node.value:
        key = k.value if hasattr(k, "value") and isinstance(k.value, str) else id(k)
        if key not in seen:
            order.append(key)
        seen[key] = (k, v)
    return [seen[k] for k in order]


def parse_body(body: str | None) -> tuple[str | None, list]:
    """Return (error, accounts). ``accounts`` lists (account, entry_ok, [(site, text)])."""
    import yaml

    if body is None:
        return "empty file", []
    try:
        root = yaml.compose(body, Loader=yaml.SafeLoader)
    except yaml.YAMLError as exc:
        return f"yaml error: {str(exc).splitlines()[0]}", []
    if not isinstance(root, yaml.MappingNode):
        return "no mapping at top level", []
    record = None
    for k, v in _mapping_items(root):
        if isinstance(k, yaml.ScalarNode) and k.value == ROOT_KEY:
            record = v
    if record is None:
        return f"no {ROOT_KEY} section", []
    if not isinstance(record, yaml.MappingNode):
        return f"{ROOT_KEY} is not a mapping", []
    accounts = []
    for k, v in _mapping_items(record):
        account = _key_text(k, body)
        if isinstance(v, yaml.MappingNode):
            sites = [(_key_text(sk, body), _scalar_text(sv, body)) for sk, sv in _mapping_items(v)]
            accounts.append((account, True, sites))
        else:
            accounts.append((account, False, []))
    return None, accounts


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for doc_id, loaded_ts, body in zip(pdf["doc_id"], pdf["loaded_ts"], pdf["body"]):
            error, accounts = parse_body(body)
            if error is not None:
                rows.append((doc_id, loaded_ts, False, error, None, None, None, None, None, None))
                continue
            for a_pos, (account, entry_ok, sites) in enumerate(accounts):
                if not sites:
                    rows.append((doc_id, loaded_ts, True, None, account, a_pos, entry_ok, None, None, None))
                for s_pos, (site, text) in enumerate(sites):
                    rows.append((doc_id, loaded_ts, True, None, account, a_pos, entry_ok, site, s_pos, text))
        yield pd.DataFrame(rows, columns=ENTRY_SCHEMA.fieldNames())


def registry_entries(docs: DataFrame) -> DataFrame:
    """Flat entry rows of every registry file (see the module docstring)."""
    ensure_importable(docs.sparkSession)
    return docs.select("doc_id", "loaded_ts", "body").mapInPandas(_parse_batches, ENTRY_SCHEMA)
