"""Group locations that are replicas of each other and trace each replica's data to its origin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr

from twinsite.operators.graphs import AncestorTraversal, find_connected_components
from twinsite.operators.skew import salted_join
from twinsite.operators.timelines import as_of_join, latest_per_key
from twinsite.plans.files.locations import (
    LOCATION,
    SIDES,
    job_locations,
    location_contents,
)
from twinsite.plans.runs.ledger import (
    EVENT_ORDER,
    RUN_KEYS,
    WRITE_SUCCEEDED,
    get_sync_jobs,
)
from twinsite.workspace import materialize


def assign_location_groups(jobs: DataFrame) -> DataFrame:
    """Assign each job target and sync source a ``group_id`` shared by all locations connected to it by syncs.

    The group ID is the lowest ID of any job that references a location in the group.
    """
    job_paths = job_locations(jobs).filter(
        "path IS NOT NULL AND (side = 'target' OR kind = 'sync')"
    )
    # Use the lowest referencing job ID as the node ID. Locations that share it are connected by that job anyway.
    locations = materialize(
        job_paths.groupBy(*LOCATION).agg(F.min("job_id").alias("node")), "locations"
    )
    endpoint_aggs = F.min("node").alias("one"), F.max("node").alias("other")
    edges = (
        salted_join(job_paths, locations, LOCATION)
        .groupBy("job_id")
        .agg(*endpoint_aggs)
    )
    return materialize(
        find_connected_components(locations, edges).selectExpr(
            *LOCATION, "leader AS group_id"
        ),
        "copy-groups",
    )


def summarize_copy_groups(jobs: DataFrame) -> DataFrame:
    """Return each location's group with its size and site count. ``single_site`` groups cannot survive a site loss."""
    location_groups = assign_location_groups(jobs)
    group_sizes = location_groups.groupBy("group_id").agg(
        expr("count(*) AS locations"), expr("count(DISTINCT site_id) AS site_count")
    )
    return salted_join(location_groups, group_sizes, ["group_id"]).selectExpr(
        *LOCATION,
        "group_id",
        "locations",
        "site_count",
        "site_count = 1 AS single_site",
    )


def trace_location_origins(jobs: DataFrame) -> DataFrame:
    """Return each job target and sync source with the ``origin`` of its data.

    A location is a replica only if all of its writers are syncs from a single source. Otherwise its provenance is
    ambiguous and it is treated as its own origin, as is any location whose chain of sources leads to a cycle.
    """
    job_paths = job_locations(jobs).filter(
        "path IS NOT NULL AND (side = 'target' OR kind = 'sync')"
    )
    job_paths = job_paths.withColumn("node", concat("site_id", "path"))
    endpoint_aggs = (
        expr(f"max(if(side = '{side}', node, NULL)) AS {side}") for side in SIDES
    )
    # A sync whose source is missing or equal to its target is rejected, so it writes nothing.
    writes = (
        job_paths.groupBy("job_id", "kind")
        .agg(*endpoint_aggs)
        .filter("kind != 'sync' OR source != target")
    )
    unique_source = expr(
        "if(every(kind = 'sync') AND min(source) = max(source), min(source), NULL) AS parent"
    )
    parents = writes.groupBy(col("target").alias("node")).agg(unique_source)
    edges = materialize(
        job_paths.select(*LOCATION, "node").distinct().join(parents, "node", "left"),
        "copy-links",
    )
    return edges.join(AncestorTraversal(edges).ends(), "node").selectExpr(
        *LOCATION, "coalesce(root, node) AS origin"
    )


def find_recovery_replicas(jobs: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the replica to restore each stored dataset from if its site is lost, or nulls if there is none.

    Selects the most recently written location at another site that has the same origin, contains rows and has no
    unreadable files. An empty replica qualifies only if the dataset is also known to be empty. Keeping the best
    replica from each of the top two sites covers a whole origin and avoids a pairwise join of its locations.
    """
    origins = trace_location_origins(jobs)
    contents = location_contents(listing, origins).filter("files > 0")
    stored_datasets = materialize(
        origins.join(contents, list(LOCATION)), "stored-copies"
    )
    top_replicas = (
        stored_datasets.filter("unreadable = 0")
        .groupBy("origin", "site_id")
        .agg(
            expr(
                "max(struct(row_count > 0 AS has_rows, newest_at, site_id, path, row_count, bytes)) AS copy"
            )
        )
        .groupBy("origin")
        # The collected array is bounded to one entry per site.
        .agg(expr("slice(sort_array(collect_list(copy), false), 1, 2) AS best"))
    )
    return (
        salted_join(stored_datasets, top_replicas, ["origin"], "left")
        .withColumn(
            "spare", expr("get(best, if(get(best, 0).site_id = site_id, 1, 0))")
        )
        .withColumn(
            "spare",
            expr("if(spare.has_rows OR row_count = 0 AND unreadable = 0, spare, NULL)"),
        )
        .selectExpr(
            *LOCATION,
            "row_count",
            "newest_at",
            "spare.site_id AS spare_site_id",
            "spare.path AS spare_path",
            "spare.row_count AS spare_rows",
            "spare.bytes AS spare_bytes",
            "spare.newest_at AS spare_newest_at",
        )
    )


def estimate_recovery_times(
    recovery_replicas: DataFrame, site_links: DataFrame
) -> DataFrame:
    """Aggregate :func:`find_recovery_replicas` into datasets, bytes and transfer time per lost site and recovery site.

    Transfer time is null if there is no network link in that direction. Rows with a null ``spare_site_id``
    count the unrecoverable datasets.
    """
    route_keys = ["site_id", "spare_site_id"]
    bandwidths = (
        site_links.groupBy("to_site_id", "from_site_id")
        .sum("bytes_per_second")
        .toDF(*route_keys, "speed")
    )
    route_totals = recovery_replicas.groupBy(*route_keys).agg(
        expr("count(*) AS datasets"), expr("sum(spare_bytes) AS bytes")
    )
    return route_totals.join(bandwidths, route_keys, "left").selectExpr(
        *route_totals.columns, "try_divide(bytes, speed) AS transfer_seconds"
    )


def trace_data_origins(ledger: DataFrame, jobs: DataFrame) -> DataFrame:
    """Trace each sync job's latest write back to the ingest run that produced its data.

    A sync copies its upstream job's most recent prior write, which may have a different logical date.
    Each write is linked to that earlier write, and the resulting chain is traversed to its root.
    """
    success_events = (
        ledger.filter(WRITE_SUCCEEDED).select(*RUN_KEYS, *EVENT_ORDER).distinct()
    )
    job_attributes = jobs.selectExpr(
        "job_id",
        "kind = 'sync' AS is_copy",
        "if(kind = 'sync', upstream_job_id, NULL) AS read_job_id",
    )
    writes = materialize(success_events.join(job_attributes, "job_id"), "writes")

    edges = as_of_join(
        writes.selectExpr("event_id AS node", "read_job_id", "ts AS written_at"),
        writes.selectExpr("job_id AS read_job_id", *EVENT_ORDER),
        ["read_job_id"],
        "written_at",
        EVENT_ORDER,
        "copied",
        strictly_before=True,
    )
    roots = AncestorTraversal(
        materialize(edges.selectExpr("node", "copied.event_id AS parent"), "copy-links")
    ).ends()

    latest_sync_writes = latest_per_key(
        writes.filter("is_copy").select("job_id", *EVENT_ORDER), ["job_id"], EVENT_ORDER
    )
    origin_writes = writes.filter("NOT is_copy").selectExpr(
        "event_id AS root",
        "job_id AS origin_job_id",
        "logical_date AS origin_date",
        "ts AS origin_at",
    )
    writes_with_roots = materialize(
        latest_sync_writes.withColumnRenamed("event_id", "node").join(roots, "node"),
        "latest-copies",
    )
    writes_with_origins = salted_join(
        writes_with_roots, origin_writes, ["root"], "left"
    )
    return (
        get_sync_jobs(jobs)
        .join(writes_with_origins, "job_id", "left")
        .selectExpr(
            "job_id",
            "ts AS copied_at",
            "origin_job_id",
            "origin_date",
            "origin_at",
            "if(origin_job_id IS NULL, NULL, depth) AS hops",
        )
    )
