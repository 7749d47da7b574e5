"""Job configs: JSON documents (comments allowed) that describe a graph of sources (spouts) and stages (bolts)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.documents import (
    is_object,
    json_array,
    json_integer,
    json_number,
    json_string,
    with_parsed_json,
)
from fleetledger.functions.fields import serialize_affinity, effective_weight
from fleetledger.model import JOB
from fleetledger.scale.keyed import lookup, union_by_name, aggregate_by_key
from fleetledger.scale.sizing import spread
from fleetledger.scale.timeline import Timeline, lag_value

IMPLEMENTATION_KEY = ("kind", "comp_type", "cmd")


def with_config(rows: DataFrame, text: str = "config") -> DataFrame:
    """Parse the config in column ``text`` into ``doc``, which is null unless the config is a JSON object."""
    return with_parsed_json(rows, text, comments=True)


def can_register(doc: str) -> Column:
    """Check whether a parsed config has the ``general`` object that the registry requires."""
    return is_object(doc, "general")


def with_placement(rows: DataFrame, text: str = "config") -> DataFrame:
    """Add ``placement``: the config's ``weight`` and ``worker_affinity``, or null if it cannot be registered."""
    worker_names = F.transform(
        json_array("doc", "general.worker_affinity"), lambda name: json_string(name)
    )
    weight = effective_weight(json_number("doc", "general.weight"))
    placement = F.struct(
        weight.alias("weight"),
        serialize_affinity(worker_names).alias("worker_affinity"),
    )
    return (
        with_config(rows, text)
        .withColumn("placement", F.when(can_register("doc"), placement))
        .drop("doc")
    )


def extract_summary_fields(doc: str) -> dict[str, Column]:
    """Return columns for a parsed config's heartbeat interval, source and stage counts, and first source URL."""
    sizes = {
        f"n_{array}": F.zeroifnull(F.array_size(json_array(doc, array)))
        for array in ("spouts", "bolts")
    }
    return {
        "heartbeat": json_integer(doc, "general.heartbeat"),
        **{name: F.when(F.isnotnull(doc), size) for name, size in sizes.items()},
        "source_url": json_string(doc, "spouts[0].init.url"),
    }


def extract_components(doc: str) -> Column:
    """Return a parsed config's spouts and bolts as one array of structs with ``kind`` and the variant ``part``."""
    arrays = (
        f"transform(coalesce(try_variant_get({doc}, '$.{kind}s', 'array<variant>'), array()),"
        f" part -> named_struct('kind', '{kind}', 'part', part))"
        for kind in ("spout", "bolt")
    )
    return F.expr(f"concat({', '.join(arrays)})")


def count_component_usage(jobs: DataFrame) -> DataFrame:
    """Count the components, jobs, running jobs and clusters that use each source or stage implementation."""
    exploded = with_config(spread(jobs)).select(
        "id", "cluster_id", "status", F.inline(extract_components("doc"))
    )
    fields = {
        "comp_type": _string_or_empty("part", "type"),
        "cmd": _string_or_empty("part", "cmd"),
    }
    components = exploded.where(is_object("part")).withColumns(fields)
    counts_by_job = aggregate_by_key(
        components, [*IMPLEMENTATION_KEY, "cluster_id", "id", "status"], n="count(*)"
    )
    return aggregate_by_key(
        counts_by_job,
        IMPLEMENTATION_KEY,
        n_components="sum(n)",
        n_jobs="count(*)",
        n_running="count_if(status = 'running')",
        n_clusters="count(DISTINCT cluster_id)",
    )


def diff_components(jobs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the components that each registration adds, removes or replaces, relative to the previous valid config."""
    registrations = requests.where("op = 'register'").selectExpr(*JOB, "seq", "config")
    affected_jobs = lookup(
        jobs, registrations.selectExpr(*JOB).distinct(), JOB, "left_semi"
    )
    versions = union_by_name(
        aggregate_by_key(affected_jobs, JOB, config="min_by(config, id)"), registrations
    )
    timeline = (
        Timeline.of(versions, JOB, ["seq"], distinct=True)
        .transform(with_config)
        .where(can_register("doc"))
    )
    timeline = (
        timeline.derive(
            new=F.transform(extract_components("doc"), _build_component_struct)
        )
        .scan(old=lag_value("new"))
        .where("old <> new")
    )

    exploded = timeline.rows.selectExpr(
        *JOB,
        "seq",
        "size(old) AS n_old",
        "posexplode(concat(old, new)) AS (place, item)",
    )
    compared = aggregate_by_key(
        exploded.selectExpr("*", "item.*").where("component IS NOT NULL"),
        ["seq", "kind", "component", *JOB],
        old_cmd="min_by(cmd, place) FILTER (WHERE place < n_old)",
        new_cmd="min_by(cmd, place) FILTER (WHERE place >= n_old)",
    )
    effect = "CASE WHEN old_cmd IS NULL THEN 'added' WHEN new_cmd IS NULL THEN 'removed' ELSE 'replaced' END AS effect"
    changed = compared.where("NOT (old_cmd <=> new_cmd)")
    return changed.selectExpr(
        "seq", "kind", "component", *JOB, effect, "old_cmd", "new_cmd"
    )


def _build_component_struct(item: Column) -> Column:
    name = json_string(item["part"], "name")
    cmd = _string_or_empty(item["part"], "cmd")
    return F.struct(
        item["kind"].alias("kind"), name.alias("component"), cmd.alias("cmd")
    )


def _string_or_empty(component: Column | str, field: str) -> Column:
    return F.coalesce(json_string(component, field), F.lit(""))
