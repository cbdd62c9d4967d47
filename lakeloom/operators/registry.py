"""Model registry state from its event log, as of any time.

Events are ``register``, ``set_stage``, ``set_alias``, ``delete_alias`` and
``delete_version``, applied per model in (event_time, event_id) order. A version
exists from its register event until its delete_version event; events on versions
that do not exist at that point are ignored. Aliases are case-insensitive (kept in
lower case); setting an alias takes it from any other version of the model.

Rather than replaying each model's log in one task, the log is turned into
interval tables with window functions partitioned by (model, version) or
(model, alias):

* version lifetimes: ``[registered, deleted)``;
* stage intervals: ``[set_stage, next set_stage or deletion)``, stage ``None`` first;
* alias intervals: ``[set_alias, next set_alias of that alias, its delete_alias on
  that version, or that version's deletion)``.

The state at time T is then the intervals that contain T, and resolving requests
is an equi-join on (model, alias or stage or version) with a range condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

K = ["event_time", "event_id"]


def _key(prefix: str = "") -> F.Column:
    return F.struct(F.col(f"{prefix}event_time").alias("t"), F.col(f"{prefix}event_id").alias("i"))


def lifetimes(events: DataFrame) -> DataFrame:
    """Per registered (model, version): run_id, registered key and time, deletion key (or NULL)."""
    reg = (
        events.where(F.col("action") == "register")
        .groupBy("model_name", "version")
        .agg(F.min(F.struct(_key().alias("k"), F.col("run_id"))).alias("__r"))
        .select("model_name", "version", F.col("__r.k").alias("reg"), F.col("__r.run_id").alias("run_id"))
    )
    dels = events.where(F.col("action") == "delete_version").select("model_name", "version", _key().alias("dk"))
    first_del = (
        reg.join(dels, ["model_name", "version"])
        .where(F.col("dk") > F.col("reg"))
        .groupBy("model_name", "version")
        .agg(F.min("dk").alias("del"))
    )
    return reg.join(first_del, ["model_name", "version"], "left")


def _effective(events: DataFrame, life: DataFrame, actions: list[str]) -> DataFrame:
    """Events of ``actions`` on versions that exist at the event."""
    ev = events.where(F.col("action").isin(*actions)).withColumn("k", _key())
    return (
        ev.join(life.select("model_name", "version", "reg", "del"), ["model_name", "version"])
        .where((F.col("k") > F.col("reg")) & (F.col("del").isNull() | (F.col("k") < F.col("del"))))
        .drop("reg")
    )


def stage_intervals(events: DataFrame, life: DataFrame | None = None) -> DataFrame:
    """(model_name, version, stage as typed, start key, end key or NULL) for every stage held."""
    life = lifetimes(events) if life is None else life
    sets = _effective(events, life, ["set_stage"]).select(
        "model_name", "version", F.col("value").alias("stage"), F.col("k").alias("start"), "del"
    )
    initial = life.select("model_name", "version", F.lit("None").alias("stage"), F.col("reg").alias("start"), "del")
    allsets = initial.unionByName(sets)
    w = Window.partitionBy("model_name", "version").orderBy("start")
    nxt = F.lead("start").over(w)
    return allsets.select(
        "model_name", "version", "stage", "start",
        F.coalesce(nxt, F.col("del")).alias("end"),
    )


def alias_intervals(events: DataFrame, life: DataFrame | None = None) -> DataFrame:
    """(model_name, alias, version, start key, end key or NULL) for every alias assignment."""
    life = lifetimes(events) if life is None else life
    eff = _effective(events, life, ["set_alias", "delete_alias"]).withColumn("alias", F.lower("value"))
    sets = eff.where(F.col("action") == "set_alias").select("model_name", "alias", "version", "k")
    drops = eff.where(F.col("action") == "delete_alias").select("model_name", "alias", "version", "k")
    aliases = sets.select("model_name", "alias").distinct()
    deletions = life.where(F.col("del").isNotNull()).select("model_name", "version", F.col("del").alias("k"))
    removals = drops.unionByName(deletions.join(aliases, "model_name").select("model_name", "alias", "version", "k"))
    marked = sets.withColumn("is_set", F.lit(True)).unionByName(removals.withColumn("is_set", F.lit(False)))
    by_version = Window.partitionBy("model_name", "alias", "version").orderBy("k").rowsBetween(1, Window.unboundedFollowing)
    next_removal = F.min(F.when(~F.col("is_set"), F.col("k"))).over(by_version)
    with_removal = marked.withColumn("next_removal", next_removal).where("is_set")
    by_alias = Window.partitionBy("model_name", "alias").orderBy("k")
    next_set = F.lead("k").over(by_alias)
    return with_removal.select(
        "model_name", "alias", "version", F.col("k").alias("start"),
        F.least(next_set, F.col("next_removal")).alias("end"),
    )


def alias_state(events: DataFrame) -> DataFrame:
    """Aliases assigned after all events: model_name, alias, version, assigned_at."""
    return alias_intervals(events).where(F.col("end").isNull()).select(
        "model_name", "alias", "version", F.col("start.t").alias("assigned_at")
    )


def version_state(events: DataFrame) -> DataFrame:
    """Every registered version: run, registration time, last stage, current aliases, deleted flag."""
    life = lifetimes(events)
    stages = stage_intervals(events, life)
    last_stage = stages.groupBy("model_name", "version").agg(F.max_by("stage", "start").alias("stage"))
    current_aliases = (
        alias_intervals(events, life).where(F.col("end").isNull())
        .groupBy("model_name", "version").agg(F.sort_array(F.collect_set("alias")).alias("aliases"))
    )
    return (
        life.join(last_stage, ["model_name", "version"], "left")
        .join(current_aliases, ["model_name", "version"], "left")
        .select(
            "model_name", "version", "run_id",
            F.col("reg.t").alias("registered_at"),
            F.coalesce("stage", F.lit("None")).alias("stage"),
            F.coalesce("aliases", F.array().cast("array<string>")).alias("aliases"),
            F.col("del").isNotNull().alias("deleted"),
        )
    )


def parse_model_ref(ref: F.Column) -> dict[str, F.Column]:
    """Split ``NAME@alias``, ``NAME/Stage`` or ``NAME/version`` into name, kind and value."""
    has_alias = ref.contains("@")
    has_slash = ref.contains("/")
    name = F.when(has_alias, F.regexp_extract(ref, r"^(.*)@[^@]*$", 1)).when(
        has_slash, F.regexp_extract(ref, r"^(.*)/[^/]*$", 1)
    )
    tail = F.when(has_alias, F.regexp_extract(ref, r"@([^@]*)$", 1)).when(
        has_slash, F.regexp_extract(ref, r"/([^/]*)$", 1)
    )
    kind = F.when(has_alias, F.lit("alias")).when(
        has_slash, F.when(tail.rlike(r"^[0-9]+$"), F.lit("version")).otherwise(F.lit("stage"))
    )
    return {"name": name, "kind": kind, "value": tail}


def resolve_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Per request: the model version its reference meant at ``sent_at``, or NULL.

    Aliases compare ignoring case; ``NAME/Stage`` gives the highest existing version
    in that stage (ignoring case); ``NAME/N`` gives version N if it existed.
    """
    life = lifetimes(events)
    ref = parse_model_ref(F.col("model_ref"))
    reqs = requests.select(
        "request_id", F.col("sent_at").alias("T"),
        F.when(F.col("model_ref").isNotNull(), ref["name"]).alias("model_name"),
        ref["kind"].alias("ref_kind"), ref["value"].alias("ref_value"),
    )

    def inside(start: str, end: str) -> F.Column:
        return (F.col(f"{start}.t") <= F.col("T")) & (F.col(end).isNull() | (F.col(f"{end}.t") > F.col("T")))

    aliases = alias_intervals(events, life).select(
        "model_name", F.col("alias").alias("__a"), F.col("version").alias("__v"), "start", "end")
    by_alias = (
        reqs.where(F.col("ref_kind") == "alias").withColumn("__a", F.lower("ref_value"))
        .join(aliases, ["model_name", "__a"]).where(inside("start", "end"))
        .select("request_id", F.col("__v").alias("v"))
    )
    stages = stage_intervals(events, life).select(
        "model_name", F.lower("stage").alias("__s"), F.col("version").alias("__v"), "start", "end")
    by_stage = (
        reqs.where(F.col("ref_kind") == "stage").withColumn("__s", F.lower("ref_value"))
        .join(stages, ["model_name", "__s"]).where(inside("start", "end"))
        .select("request_id", F.col("__v").alias("v"))
    )
    versions = life.select("model_name", F.col("version").alias("__v"), F.col("reg"), F.col("del"))
    by_version = (
        reqs.where(F.col("ref_kind") == "version").withColumn("__v", F.col("ref_value").try_cast("bigint"))
        .join(versions, ["model_name", "__v"]).where(inside("reg", "del"))
        .select("request_id", F.col("__v").alias("v"))
    )
    found = by_alias.unionByName(by_stage).unionByName(by_version).groupBy("request_id").agg(
        F.max("v").alias("resolved_version")
    )
    return reqs.join(found, "request_id", "left").select("request_id", "model_name", "ref_kind", "resolved_version")
