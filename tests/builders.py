"""Small hand-built inputs for tests."""

from __future__ import annotations

from datetime import date, datetime, timezone

from costlens import schemas


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def line(
    partition_date: str,
    usage_end: str,
    service: str | None,
    sku: str | None,
    labels,
    cost: float,
    export_time: str | None = None,
    currency: str = "USD",
):
    """One cost line; unspecified fields get plain values."""
    end = ts(usage_end)
    return (
        "000000-000000-000000",
        ("svc", service),
        ("sku", sku),
        end,
        end,
        ("p1", "project-1"),
        None if labels is None else [{"key": k, "value": v} for k, v in labels],
        ("zone-a", "region-a"),
        ("projects/project-1/x",),
        ts(export_time) if export_time else end,
        float(cost),
        currency,
        (1.0, "hour"),
        (end.strftime("%Y%m"),),
        None,
        date.fromisoformat(partition_date),
    )


def lines_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LINE_ITEMS)


def registry_df(spark, rows):
    full = [tuple(r) + (None,) * (7 - len(r)) for r in rows]
    return spark.createDataFrame(full, schemas.ENV_REGISTRY)


def skus_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SKU_CATEGORIES)


def node(node_id, kinds, tags=None, instances=None, name=None, project="project-1", **reported):
    rep = {
        "id": f"projects/{project}/{node_id}",
        "name": name or node_id,
        "ctime": None,
        "tags": tags,
        "instances": instances,
        "users": reported.get("users"),
        "size_gb": reported.get("size_gb"),
        "address": reported.get("address"),
        "ip_address": reported.get("ip_address"),
        "instance_cores": reported.get("instance_cores"),
        "instance_memory": reported.get("instance_memory"),
    }
    ancestors = None if project is None else {"account": {"reported": {"name": project}}}
    return (node_id, kinds, rep, ancestors)


def nodes_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RESOURCES)


def edges_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RESOURCE_EDGES)
