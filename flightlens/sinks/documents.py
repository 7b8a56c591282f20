"""Search-index documents in bulk form, written as newline-delimited JSON.

Each document becomes an (action, source) pair of JSON texts.  Both are kept
in one row and written as one two-line record, so no file boundary can
separate an action from its document.  A mapping of field types is written
beside the data (``_mapping``, ignored by data readers because of the
leading underscore).

* ``export_bulk`` appends: documents carry no id, so a rerun adds another copy.
* ``export_snapshot`` replaces: documents carry fixed ids and each run
  publishes a new version of the index folder (see ``sinks.tables``).
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.sinks.tables import publish

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _field_type(name: str, dtype: T.DataType) -> str:
    if name.endswith("coordinates"):
        return "geo_point"
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return "integer"
    if isinstance(dtype, T.LongType):
        return "long"
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "double"
    return "keyword"


def field_mapping(docs: DataFrame, exclude: tuple[str, ...] = ()) -> dict:
    """Index mapping with one typed property per document field."""
    props = {
        f.name: {"type": _field_type(f.name, f.dataType)}
        for f in docs.schema.fields
        if f.name not in exclude
    }
    return {"mappings": {"properties": props}}


def json_documents(docs: DataFrame) -> DataFrame:
    """One JSON object text (``value``) per row, every field included, NULLs as JSON null."""
    return docs.select(F.to_json(F.struct(*[F.col(c) for c in docs.columns]), JSON_OPTIONS).alias("value"))


def bulk_actions(
    docs: DataFrame,
    index: str | Column,
    id_col: str | None = None,
    exclude: tuple[str, ...] = (),
) -> DataFrame:
    """(index_name, action, source) rows, led by ``id_col`` when given: the bulk form of each document.

    ``index`` is an index name or a column giving each document's index.
    ``source`` holds every document field except ``id_col`` and ``exclude``,
    NULLs as JSON null; text is UTF-8, not escaped to ASCII.
    """
    skip = set(exclude) | ({id_col} if id_col else set())
    fields = [c for c in docs.columns if c not in skip]
    index_col = F.lit(index) if isinstance(index, str) else index
    meta = [index_col.alias("_index")]
    if id_col is not None:
        meta.append(F.col(id_col).cast("string").alias("_id"))
    action = F.to_json(F.struct(F.struct(*meta).alias("index")), JSON_OPTIONS)
    source = F.to_json(F.struct(*[F.col(c) for c in fields]), JSON_OPTIONS)
    cols = [index_col.alias("index_name"), action.alias("action"), source.alias("source")]
    if id_col is not None:
        cols = [F.col(id_col)] + cols
    return docs.select(*cols)


def _write_mapping(docs: DataFrame, path: str, exclude: tuple[str, ...] = ()) -> None:
    text = json.dumps(field_mapping(docs, exclude), ensure_ascii=False)
    spark = docs.sparkSession
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("ignore").text(f"{path}/_mapping")


def _pairs(actions: DataFrame) -> Column:
    return F.concat_ws("\n", "action", "source").alias("value")


def export_bulk(docs: DataFrame, index: str, path: str) -> DataFrame:
    """Append ``docs`` to ``<path>`` as bulk NDJSON without ids; returns the bulk rows."""
    actions = bulk_actions(docs, index)
    actions.select(_pairs(actions)).write.mode("append").text(path)
    _write_mapping(docs, path)
    return actions


def export_bulk_by(docs: DataFrame, index_col: str, path: str) -> DataFrame:
    """Append ``docs`` as bulk NDJSON, one index per value of ``index_col``.

    ``index_col`` names each document's index and is not a document field;
    each index lands in its own folder ``<path>/index_name=<value>/``.
    """
    actions = bulk_actions(docs, F.col(index_col), exclude=(index_col,))
    actions.select("index_name", _pairs(actions)).write.mode("append").partitionBy("index_name").text(path)
    _write_mapping(docs, path, exclude=(index_col,))
    return actions


def export_snapshot(docs: DataFrame, index: str, path: str, id_col: str) -> DataFrame:
    """Publish ``docs`` with fixed ids as the new current version of ``<path>``.

    Returns (id, index_name, action, source) rows of the published snapshot.
    """
    actions = bulk_actions(docs, index, id_col=id_col)
    publish(actions, path, writer=lambda df, p: df.select(_pairs(df)).write.text(p))
    _write_mapping(docs, path, exclude=(id_col,))
    return actions
