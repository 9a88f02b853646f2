"""Declared schemas of the landed tables and a reader that uses them.

Reading with a declared schema (rather than inferring) keeps the column types stable
across files and lets Parquet push filters and prune columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "collections": "collection string, dim int, metric string, alias string, created_at timestamp",
    "agents": (
        "agent_id string, name string, kind string, capabilities array<string>, cost_per_call double, "
        "base_latency_ms double, embedding array<float>, active boolean"
    ),
    "points": (
        "point_id bigint, collection string, tenant string, vector array<float>, category string, "
        "status string, age bigint, score double, tags array<string>, "
        "geo struct<lat:double, lon:double>, body string, metadata string, updated_at timestamp"
    ),
    "point_changes": (
        "seq bigint, ts timestamp, received_at timestamp, op string, point_id bigint, collection string, "
        "vector array<float>, metadata string, replica string, clock array<bigint>"
    ),
    "search_log": (
        "query_id bigint, ts timestamp, collection string, tenant string, query_vector array<float>, "
        "query_text string, k int, ef_search int, filter string, agent_id string, latency_ms double, "
        "result_ids array<bigint>, result_distances array<float>, clicked_ids array<bigint>, "
        "quality double, success boolean"
    ),
    "judgments": "judgment_id bigint, query_id bigint, point_id bigint, grade int, rater string, judged_at timestamp",
    "graph_nodes": (
        "node_id bigint, labels array<string>, name string, age bigint, props string, "
        "embedding array<float>, created_at timestamp"
    ),
    "graph_edges": (
        "edge_id bigint, src bigint, dst bigint, type string, weight double, props string, created_at timestamp"
    ),
    "hyperedges": (
        "hid bigint, nodes array<bigint>, roles array<string>, type string, description string, "
        "confidence double, embedding array<float>, ts timestamp, expires_at timestamp, "
        "granularity string, latency_ms double"
    ),
    "triples": "s string, p string, o string, o_kind string, datatype string, lang string, graph string",
    "readings": (
        "station_id string, ts timestamp, received_at timestamp, variable string, value double, "
        "lat double, lon double, qc string"
    ),
    "bars": "symbol string, ts timestamp, open double, high double, low double, close double, volume bigint",
    "fills": (
        "fill_id bigint, account string, symbol string, ts timestamp, side string, qty double, "
        "price double, fee double, venue string"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``base_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
