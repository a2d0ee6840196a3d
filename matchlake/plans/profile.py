"""Which fields the landed match JSON has, per game patch."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.exprs import patch_of
from matchlake.operators.joins import counted_side
from matchlake.plans.documents import is_json_object


class _Object(list):
    """An object's (key, value) pairs, repeated keys included."""


def json_fields(body: str) -> tuple[str | None, Counter[tuple[str, str]]]:
    """The document's game version, and how often each (path, type) occurs in it."""
    document = json.loads(body, object_pairs_hook=_Object, parse_int=float)
    found: Counter[tuple[str, str]] = Counter()
    version, rest = None, [("", document)]
    while rest:
        path, value = rest.pop()
        kind = ("object" if isinstance(value, _Object) else "array" if isinstance(value, list) else "null" if value is None
                else "boolean" if isinstance(value, bool) else "string" if isinstance(value, str) else "number")
        if value is not document:
            found[path, kind] += 1
        if kind == "object":
            rest += [(f"{path}.{k}" if value is not document else k, v) for k, v in value]
        elif kind == "array":
            rest += [(path + "[]", v) for v in value]
    info = dict(document).get("info")
    if isinstance(info, _Object):
        version = dict(info).get("gameVersion")
    return version if isinstance(version, str) else None, found


def document_field_profile(match_docs: DataFrame) -> DataFrame:
    """Per patch, path and JSON type: documents with such a value, and such values in them.

    Each document that is a JSON object counts once, however often it landed under
    its ``doc_seq``. Tasks add up their own documents first.
    """
    docs = match_docs.select("doc_seq", "body").filter(is_json_object("body"))
    # Only documents that landed again are compared, so few bodies are shuffled.
    again, _ = counted_side(
        docs.groupBy("doc_seq").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("doc_seq").checkpoint())
    once = docs.join(again, "doc_seq", "left_anti").unionByName(
        docs.join(again, "doc_seq", "left_semi").dropDuplicates(["doc_seq"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents: Counter = Counter()
            values: Counter = Counter()
            for body in batch.column("body").to_pylist():
                version, found = json_fields(body)
                for (path, kind), n in found.items():
                    documents[version, path, kind] += 1
                    values[version, path, kind] += n
            keys = list(documents)
            columns = [pa.array([k[i] for k in keys], pa.string()) for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([documents[k] for k in keys], pa.int64()), pa.array([values[k] for k in keys], pa.int64())],
                names=["version", "path", "type", "documents", "occurrences"])

    counts = once.select("body").mapInArrow(run, "version string, path string, type string, documents long, occurrences long")
    return counts.groupBy(patch_of("version").alias("patch"), "path", "type").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
