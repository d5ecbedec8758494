"""One entry point per job: ``job(spark, tables, ...) -> DataFrame``.

``tables`` is the folder holding the input tables (``points.parquet``,
``point_sets.parquet``, ...).  Jobs that must leave tables behind (clean
points, quarantines, profiles, labelled tables, text reports) write them
under the session's ``spark.checkpoint.dir`` and return the written table
read back.  Set that option to a folder every executor can reach.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakflow.operators.assign import assign_clusters as _assign
from peakflow.operators.assign import inherit_label
from peakflow.operators.cutoff import choose_cutoff as _choose_cutoff
from peakflow.operators.peaks import list_centers as _list_centers
from peakflow.operators.peaks import mark_centers, select_centers as _select
from peakflow.operators.spread import per_group
from peakflow.functions import is_finite
from peakflow.plans import approx, compare, deliveries, halo, history, newpoints, reports, sets, silhouettes, sweeps, tuning
from peakflow.plans.cluster import LABELLED_COLUMNS, cluster_groups, max_k
from peakflow.plans.stages import StageStore
from peakflow.session import file_versions, partitioned_writer, run_folder, stable_folder, stored, write_table
from peakflow.sources import edits as E
from peakflow.sources import lines as L
from peakflow.sources import points as P
from peakflow.sources.sets import MODES
from peakflow.sources.sets import resolve_cluster_requests as _resolve_requests
from peakflow.sources.sets import resolve_set_parameters as _resolve_sets
from peakflow.sources.sets import skipped_sets
from peakflow.sources.tables import read_table

KEYS = ["set_id"]
# A stopped run of requests loses the work of one batch.
MOST_BATCHES = 4
CLUSTER_COLUMNS = ["set_id", *LABELLED_COLUMNS]


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def _clean(spark: SparkSession, tables: str) -> DataFrame:
    return P.clean_points(_read(spark, tables, "points"))


def _points(spark: SparkSession, tables: str) -> DataFrame:
    """The clean points, stored with the columns that clustering needs."""
    return P.placed_points(_read(spark, tables, "points")).transform(stored)


def _labelled(spark: SparkSession, tables: str) -> DataFrame:
    """The labelled table of every clustered set, with root_id (not written)."""
    return sets.cluster_sets(_points(spark, tables), _read(spark, tables, "point_sets"))


# ---------------------------------------------------------------- inputs


def clean_points(spark: SparkSession, tables: str) -> DataFrame:
    """Validate and deduplicate raw deliveries; write the clean table and the quarantine."""
    out = run_folder(spark, "clean_points")
    kept, rejected = P.split_clean(_read(spark, tables, "points"))
    write_table(rejected, f"{out}/rejected")
    return write_table(kept, f"{out}/clean")


def point_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per set: raw rows, distinct points, repeats, kept points, rejection reasons, late rows."""
    return P.point_quality_report(_read(spark, tables, "points"))


def late_point_report(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries that arrived over a day late, per set and UTC arrival day."""
    return P.late_point_report(_read(spark, tables, "points"))


def approx_distinct_points(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct points per set and observation month (exact up to 1,000)."""
    return P.approx_distinct_points(_read(spark, tables, "points"))


def coincident_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Spots where several clean points of a set share exact coordinates."""
    return P.coincident_groups(_clean(spark, tables))


def resolve_set_parameters(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised set defaults with a status."""
    return _resolve_sets(_read(spark, tables, "point_sets"))


def resolve_cluster_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests with parameters filled from the set defaults; quarantines the invalid ones."""
    out = run_folder(spark, "resolve_cluster_requests")
    r = _resolve_requests(_read(spark, tables, "cluster_requests"), _read(spark, tables, "point_sets"))
    r = write_table(r, f"{out}/resolved")
    write_table(r.where(F.col("status") != "ok"), f"{out}/quarantine")
    return r


def ingest_point_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Parse delivered files; write parsed points and quarantine invalid lines."""
    out = run_folder(spark, "ingest_point_lines")
    cl = L.classify_lines(_read(spark, tables, "point_lines")).transform(stored)
    write_table(L.invalid_lines(cl), f"{out}/quarantine")
    return write_table(L.parsed_points(cl), f"{out}/parsed")


def file_ingest_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivered file: lines by outcome, repeated valid lines, first invalid line."""
    return L.file_ingest_report(L.classify_lines(_read(spark, tables, "point_lines")))


def apply_point_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Merge edits into the clean table; write the new point table and the ignored edits."""
    out = run_folder(spark, "apply_point_edits")
    clean = _clean(spark, tables).transform(stored)
    cl = E.classify_edits(_read(spark, tables, "point_edits"), clean).transform(stored)
    write_table(E.ignored_edits(cl), f"{out}/quarantine")
    return write_table(E.apply_edits(clean, E.latest_valid_edits(cl)), f"{out}/points")


# ---------------------------------------------------------------- operators per set


def radius_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Ordered pairs of clean points of a set closer than its cutoff."""
    return sets.set_radius_pairs(_clean(spark, tables), _read(spark, tables, "point_sets"))


def local_density(spark: SparkSession, tables: str, include_self: bool = True) -> DataFrame:
    """Points of the same set strictly within the cutoff of each clean point."""
    return sets.set_local_density(_points(spark, tables), _read(spark, tables, "point_sets"), include_self)


def nearest_denser(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest strictly denser point of each clean point, at any distance."""
    return sets.set_nearest_denser(_points(spark, tables), _read(spark, tables, "point_sets"))


def farthest_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Distance from each clean point to the farthest point of its set."""
    return sets.set_farthest(_points(spark, tables))


def density_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile of every usable set; writes it and the skipped sets with reasons."""
    out = run_folder(spark, "density_profile")
    ps = _read(spark, tables, "point_sets")
    write_table(skipped_sets(ps, need_k=False), f"{out}/skipped")
    prof = sets.set_profile(_points(spark, tables), ps)
    return write_table(prof, f"{out}/profile")


def _profile_table(spark: SparkSession, tables: str) -> DataFrame:
    ps = _read(spark, tables, "point_sets")
    return sets.set_profile(_points(spark, tables), ps).transform(stored)


def select_centers(spark: SparkSession, tables: str) -> DataFrame:
    """The k points of greatest gamma per set, numbered."""
    ps = _read(spark, tables, "point_sets")
    params = sets.cluster_params(ps)
    prof = _profile_table(spark, tables).join(params.select("set_id", "k"), KEYS)
    return _select(prof, KEYS, "k", max(max_k(params), 1)).select(
        "set_id", "cluster", "point_id", "density", "delta", "gamma")


def assign_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Label of the first centre on each point's parent chain; depth in links."""
    return _labelled(spark, tables).select("set_id", "point_id", "cluster", "depth")


def inherit_label_step(spark: SparkSession, tables: str, rounds: int = 1) -> DataFrame:
    """Labels after ``rounds`` hops down the parent links from the centres.

    Each round is one self-join on parent_id; the state is checkpointed
    between rounds.
    """
    if rounds < 0:
        raise ValueError("rounds must be >= 0")
    ps = _read(spark, tables, "point_sets")
    params = sets.cluster_params(ps)
    prof = _profile_table(spark, tables).join(params.select("set_id", "k"), KEYS)
    centers = _select(prof, KEYS, "k", max(max_k(params), 1))
    st = mark_centers(prof.select("set_id", "point_id", "parent_id"), centers, KEYS).select(
        "set_id", "point_id", "parent_id", "cluster").transform(stored)
    for _ in range(rounds):
        st = inherit_label(st, KEYS).transform(stored)
    return st.select("set_id", "point_id", F.col("cluster").cast("int"))


def cluster_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Flagship: cluster every usable set with its own parameters.

    Writes the labelled table partitioned by set and the skipped sets with
    their reason, and returns the labelled table.
    """
    out = run_folder(spark, "cluster_sets")
    ps = _read(spark, tables, "point_sets")
    write_table(skipped_sets(ps, need_k=True), f"{out}/skipped")
    lab = sets.cluster_sets(_points(spark, tables), ps).select(*CLUSTER_COLUMNS)
    return write_table(lab, f"{out}/labelled", partition_by=["set_id"]).select(*CLUSTER_COLUMNS)


def density_peaks(spark: SparkSession, tables: str, set_id: int = 101, cutoff: float = 0.2,
                  k: int = 5, delta_mode: str = "nearest_denser",
                  include_self: bool = True) -> DataFrame:
    """Cluster one set with explicit parameters."""
    if not (isinstance(cutoff, (int, float)) and cutoff > 0 and cutoff != float("inf")):
        raise ValueError("cutoff must be positive and finite")
    if int(k) < 1:
        raise ValueError("k must be at least 1")
    if delta_mode not in MODES:
        raise ValueError(f"delta_mode must be one of {MODES}")
    pts = sets.set_points(_clean(spark, tables)).where(F.col("set_id") == F.lit(int(set_id)))
    params = spark.createDataFrame(
        [(int(set_id), float(cutoff), delta_mode, bool(include_self), int(k))],
        "set_id bigint, cutoff double, delta_mode string, include_self boolean, k int")
    lab = cluster_groups(pts, params, KEYS)
    return lab.select("point_id", "x", "y", "density", "parent_id", "delta", "gamma",
                      "is_center", "cluster", "depth")


# ---------------------------------------------------------------- reports on the labelled table


def cluster_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per set and cluster: centre, size, depth, bounding box, mean density."""
    return reports.cluster_summary(_labelled(spark, tables))


def list_centers(spark: SparkSession, tables: str) -> DataFrame:
    """Centres with scores and cluster sizes."""
    return _list_centers(_labelled(spark, tables).transform(stored), KEYS)


def unassigned_points(spark: SparkSession, tables: str) -> DataFrame:
    """Points whose chain ends at a root that is not a centre, with that root."""
    return reports.unassigned_points(_labelled(spark, tables))


def decision_graph(spark: SparkSession, tables: str, delta_bin: float | None = None) -> DataFrame:
    """density against delta per point, centres marked (binned with ``delta_bin``)."""
    return reports.decision_graph(_labelled(spark, tables), delta_bin)


def spatial_map(spark: SparkSession, tables: str, cells: int = 100) -> DataFrame:
    """Point counts per grid cell and cluster."""
    return reports.spatial_map(_labelled(spark, tables), _read(spark, tables, "point_sets"), cells)


def density_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Distribution of densities per set."""
    ps = _read(spark, tables, "point_sets")
    return reports.density_histogram(sets.set_profile(_points(spark, tables), ps))


def peak_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Both delta rules' scores and ranks per profiled point."""
    return reports.peak_scores(_profile_table(spark, tables))


def export_point_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report lines per labelled point; writes them as text, one folder per set."""
    out = run_folder(spark, "export_point_report")
    lines = reports.point_report_lines(_labelled(spark, tables)).transform(stored)
    partitioned_writer(lines.select("set_id", "line"), ["set_id"]).mode("overwrite").text(f"{out}/text")
    return lines


def cluster_purity(spark: SparkSession, tables: str) -> DataFrame:
    """Agreement of clusters with curated truth groups."""
    raw = _read(spark, tables, "points")
    truth = P.current_rows(raw, with_truth=True).select("point_id", "truth")
    return reports.cluster_purity(_labelled(spark, tables), truth)


def cluster_silhouettes(spark: SparkSession, tables: str) -> DataFrame:
    """How compact and well separated every cluster is, and its set as a whole."""
    return silhouettes.cluster_silhouettes(_labelled(spark, tables).transform(stored), KEYS)


def cluster_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every set's clusters month by month: their size, their origin and their new points."""
    return history.cluster_history(_read(spark, tables, "points"), sets.cluster_params(_read(spark, tables, "point_sets")))


def delta_mode_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Each set clustered under both delta rules, and how the labels differ."""
    ps = _read(spark, tables, "point_sets")
    params = sets.cluster_params(ps)
    return compare.delta_mode_comparison(_points(spark, tables), params)


# ---------------------------------------------------------------- sweeps and requests


def sweep_k(spark: SparkSession, tables: str, k_min: int = 3, k_max: int = 50) -> DataFrame:
    """Every usable set at each k of the range."""
    return sweeps.sweep_k(_profile_table(spark, tables), KEYS, k_min, k_max)


def sweep_samples(spark: SparkSession, tables: str, fractions=sweeps.DEFAULT_FRACTIONS,
                  seed: int = 0) -> DataFrame:
    """Nested samples of each set clustered on their own."""
    ps = _read(spark, tables, "point_sets")
    return sweeps.sweep_samples(_points(spark, tables),
                                sets.cluster_params(ps), fractions, seed)


def _work_folder(spark: SparkSession, job: str, tables: str, names: list[str]) -> str:
    """Folder of a restartable job's finished work; changed input files lead to another one."""
    files = [f for name in names for f in file_versions(spark, f"{tables}/{name}.parquet")]
    return stable_folder(spark, job, "2", *files)  # raise the number when stored tables change


def run_cluster_requests(spark: SparkSession, tables: str, batch: int = 5000) -> DataFrame:
    """Run every valid request at each k of its range.

    Requests are run in batches of about ``batch``, those on one set together; of many
    requests, a batch takes a larger share, since each batch has a fixed cost.
    Results are written per request to a folder keyed by the input tables, batch
    by batch; a rerun skips the requests already recorded as finished there.
    """
    store = StageStore(spark, _work_folder(spark, "run_cluster_requests", tables, ["points", "point_sets", "cluster_requests"]))
    req = _resolve_requests(_read(spark, tables, "cluster_requests"),
                            _read(spark, tables, "point_sets")).where(F.col("status") == "ok")
    done = store.committed("finished")
    finished = None
    for a in done:
        t = store.read("finished", a)
        finished = t if finished is None else finished.unionByName(t)
    todo = req if finished is None else req.join(finished, "request_id", "left_anti")
    todo = todo.transform(stored)
    n = todo.count()
    batches = min(-(-n // batch), MOST_BATCHES)
    points = _points(spark, tables) if n else None
    for i in range(batches):
        some = todo.where(F.pmod(F.xxhash64("set_id"), F.lit(batches)) == i)
        if some.isEmpty():
            continue
        res = sweeps.run_requests(points, some)
        attempt = store.commit("results", res, partition_by=["request_id"], tasks=4 * spark.sparkContext.defaultParallelism)
        store.commit("finished", some.select("request_id", F.lit(attempt).alias("attempt")))
    parts = []
    for a in store.committed("finished"):
        fin = store.read("finished", a)
        parts.append(store.read("results", fin.select("attempt").first()[0]))
    if not parts:
        return spark.createDataFrame([], "request_id bigint, k int, cluster int, center_id bigint, "
                                         "n_points bigint, max_depth int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(req.select("request_id"), "request_id", "left_semi").select(
        "request_id", "k", "cluster", "center_id", "n_points", "max_depth")


# ---------------------------------------------------------------- new points and edits


def label_new_points(spark: SparkSession, tables: str) -> DataFrame:
    """File points labelled by their nearest labelled point, without reclustering."""
    parsed = L.parsed_points(L.classify_lines(_read(spark, tables, "point_lines")))
    ps = _read(spark, tables, "point_sets")
    lab = _labelled(spark, tables).transform(stored)
    return newpoints.label_new_points(parsed, lab, sets.cluster_params(ps).select("set_id", "cutoff"))


def _edited(spark: SparkSession, tables: str):
    """The clean points, those after the edits, and the sets that the edits touch."""
    clean = _points(spark, tables)
    cl = E.classify_edits(_read(spark, tables, "point_edits"), clean)
    latest = E.latest_valid_edits(cl).transform(stored)
    after = sets.set_points(E.apply_edits(clean, latest)).transform(stored)
    return clean, after, per_group(E.touched_sets(clean, latest))


def refresh_clusters_after_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled table after the edits, reclustering only the sets the edits touched.

    Writes the labelled table partitioned by set; the untouched sets are
    carried over from the labelling before the edits, which isn't made for the sets it would be replaced for.
    """
    out = run_folder(spark, "refresh_clusters_after_edits")
    ps = _read(spark, tables, "point_sets")
    clean, after, touched = _edited(spark, tables)
    kept = clean.join(touched, KEYS, "left_anti")
    parts = [p for p in (kept, after.join(touched, KEYS, "left_semi")) if not p.isEmpty()] or [kept]
    labelled = [sets.cluster_sets(p, ps).select(*CLUSTER_COLUMNS) for p in parts]
    return write_table(reduce(DataFrame.unionByName, labelled), f"{out}/labelled", partition_by=["set_id"]).select(*CLUSTER_COLUMNS)


def label_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Points whose label (centre id) differs before and after the edits."""
    clean, after, touched = _edited(spark, tables)
    # Labels can only change in touched sets.  Both of their states are clustered together.
    edited = F.explode(F.array(F.lit(False), F.lit(True))).alias("edited")
    states = clean.withColumn("edited", F.lit(False)).unionByName(after.withColumn("edited", F.lit(True)))
    params = sets.cluster_params(_read(spark, tables, "point_sets")).select("*", edited)
    labelled = cluster_groups(states.join(touched, KEYS, "left_semi"), params, [*KEYS, "edited"], scores=False).select(
        *KEYS, "edited", "point_id", "center_id").transform(stored)
    b = labelled.where(~F.col("edited")).select("set_id", "point_id", F.col("center_id").alias("before_center"), F.lit(True).alias("in_b"))
    a = labelled.where("edited").select("set_id", "point_id", F.col("center_id").alias("after_center"), F.lit(True).alias("in_a"))
    j = b.join(a, ["set_id", "point_id"], "full")
    change = (F.when(F.col("in_b").isNull(), "added").when(F.col("in_a").isNull(), "removed")
              .otherwise("moved"))
    j = j.where(F.col("in_b").isNull() | F.col("in_a").isNull()
                | ~F.col("before_center").eqNullSafe(F.col("after_center")))
    return j.select("set_id", "point_id", "before_center", "after_center", change.alias("change"))


# ---------------------------------------------------------------- restartable clustering


def resume_cluster_sets(spark: SparkSession, tables: str) -> DataFrame:
    """cluster_sets in committed stages that a restarted run picks up.

    Stages (clean points, profile, labelled table) are committed one by one
    under a folder keyed by the input tables; a rerun reads every committed
    stage instead of recomputing it, and ignores half-written attempts.
    """
    store = StageStore(spark, _work_folder(spark, "resume_cluster_sets", tables, ["points", "point_sets"]))
    ps = _read(spark, tables, "point_sets")
    clean = store.get_or_build("clean", lambda: _clean(spark, tables))
    prof = store.get_or_build("profile", lambda: sets.set_profile(clean, ps), partition_by=["set_id"])
    lab = store.get_or_build(
        "labelled", lambda: sets.label_sets(prof, ps).select(*CLUSTER_COLUMNS), partition_by=["set_id"])
    return lab.select(*CLUSTER_COLUMNS)


# ---------------------------------------------------------------- approximate and automatic


def approx_local_density(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated local density with bounded work per point."""
    ps = _read(spark, tables, "point_sets")
    params = sets.cutoff_params(ps)
    pts = sets.set_points(_clean(spark, tables)).join(params.select("set_id", "cutoff"), KEYS)
    return approx.approx_local_density(pts, KEYS)


def approx_density_peaks(spark: SparkSession, tables: str, cell_fraction: float = 0.25) -> DataFrame:
    """Clustering with exact densities and parents found by coarse cells."""
    ps = _read(spark, tables, "point_sets")
    return approx.approx_density_peaks(_points(spark, tables), sets.cluster_params(ps),
                                       cell_fraction)


def choose_k_auto(spark: SparkSession, tables: str, factor: float = 5.0) -> DataFrame:
    """k per set: how many of its points stand out by their gamma at the set's cutoff."""
    params = sets.profile_params(_read(spark, tables, "point_sets"))
    profile = deliveries.ranked_profile(_points(spark, tables), params, KEYS)
    return approx.k_by_gamma(profile.select(*KEYS, "gamma").transform(stored), KEYS, factor)


# ---------------------------------------------------------------- parameters from the points


def choose_cutoff(spark: SparkSession, tables: str, share: float = 0.02) -> DataFrame:
    """A neighbour radius per set with clean points: about ``share`` of its pairs are nearer."""
    return _choose_cutoff(_points(spark, tables), KEYS, share).select("set_id", "n_points", "cutoff")


def tune_set_parameters(spark: SparkSession, tables: str, shares=tuning.SHARES, k_min: int = 3, k_max: int = 50) -> DataFrame:
    """The cutoff and k per set that agree best with the curators' truth groups."""
    raw = _read(spark, tables, "points")
    extents = _read(spark, tables, "point_sets").select("set_id", "extent").where(is_finite(F.col("extent")) & (F.col("extent") > 0))
    points = _points(spark, tables)
    return tuning.tune_parameters(points, P.current_truth(raw), extents, shares, k_min, k_max)


def cluster_halo(spark: SparkSession, tables: str) -> DataFrame:
    """Every labelled set's points as cluster core or halo."""
    params = sets.cluster_params(_read(spark, tables, "point_sets"))
    return halo.cluster_halo(_labelled(spark, tables).transform(stored), params, KEYS)


def cluster_all_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """One labelled table from raw deliveries, files and edits, without stored parameters.

    Each set gets its own cutoff (1 where all its points coincide) and number of
    clusters.  Writes the labelled table by set, the parameters chosen per
    set, and the rejected points, lines and edits with their reasons.
    """
    out = run_folder(spark, "cluster_all_deliveries")
    raw = _read(spark, tables, "points")
    current = P.current_rows(raw).withColumn("reason", P.rejection_reason(F.col("x"), F.col("y")))
    current = write_table(current, f"{out}/current")
    clean = current.where(F.col("reason").isNull()).drop("reason")
    write_table(current.where(F.col("reason").isNotNull()), f"{out}/rejected_points")
    lines = L.classify_lines(_read(spark, tables, "point_lines")).transform(stored)
    write_table(L.invalid_lines(lines).withColumn("reason", F.lit("malformed")), f"{out}/rejected_lines")
    edits = E.classify_edits(_read(spark, tables, "point_edits"), clean).transform(stored)
    write_table(E.ignored_edits(edits), f"{out}/rejected_edits")
    latest = E.latest_valid_edits(edits).transform(stored)
    points = write_table(deliveries.all_points(E.apply_edits(clean, latest), latest, current, L.parsed_points(lines)),
                         f"{out}/points")
    cutoffs = write_table(_choose_cutoff(points, KEYS).withColumn("cutoff", F.coalesce("cutoff", F.lit(1.0))),
                          f"{out}/cutoffs")
    profile = deliveries.ranked_profile(points, cutoffs, KEYS).drop("parent_dist", "far_dist", "delta")
    profile = write_table(profile, f"{out}/profile")
    labelled, chosen = deliveries.cluster_by_own_scale(profile, KEYS)
    write_table(cutoffs.select("set_id", "cutoff").join(chosen, KEYS), f"{out}/parameters")
    return write_table(labelled, f"{out}/labelled", partition_by=["set_id"]).select(*labelled.columns)
