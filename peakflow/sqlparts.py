"""Shared DuckDB SQL fragments for the brute-force queries.

The queries state in plain SQL what the Spark jobs return; the
tests run them in DuckDB over the same tables (registered as views under
their table names) and compare.  They are quadratic per set, so they are
only meant for small tables.
"""

# Current row per point (latest ingested_at; ties: greatest x then y, NULL and NaN lowest).
CURRENT = """
cur AS (
  SELECT point_id, set_id, x, y, observed_at, ingested_at,
         count(*) OVER (PARTITION BY point_id) AS n_copies,
         row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC,
           CASE WHEN x IS NULL OR isnan(x) THEN 0 ELSE 1 END DESC,
           CASE WHEN x IS NULL OR isnan(x) THEN NULL ELSE x END DESC NULLS LAST,
           CASE WHEN y IS NULL OR isnan(y) THEN 0 ELSE 1 END DESC,
           CASE WHEN y IS NULL OR isnan(y) THEN NULL ELSE y END DESC NULLS LAST,
           coalesce(isnan(x), false) DESC, coalesce(isnan(y), false) DESC,
           set_id DESC NULLS LAST, observed_at DESC NULLS LAST) AS rn
  FROM points),
clean AS (
  SELECT point_id, set_id, x, y, observed_at, ingested_at, n_copies
  FROM cur WHERE rn = 1 AND isfinite(x) AND isfinite(y))"""

# Normalised set parameters and the usability classes.
SETS = """
sets AS (
  SELECT set_id, extent, cutoff, k,
         coalesce(regexp_replace(lower(trim(delta_mode)), '[- ]', '_', 'g'), 'nearest_denser') AS mode
  FROM point_sets),
cut_sets AS (SELECT * FROM sets WHERE isfinite(cutoff) AND cutoff > 0),
prof_sets AS (SELECT * FROM cut_sets WHERE mode IN ('nearest_denser', 'farthest')),
clus_sets AS (SELECT * FROM prof_sets WHERE k >= 1)"""

# Profile of the points of a set class: pairs, density, parent, far_dist, delta, gamma.
PROFILE = """
{p}cp AS (SELECT c.set_id, c.point_id, c.x, c.y, s.cutoff, s.mode, s.k
       FROM {pts} c JOIN {sets} s USING (set_id)),
{p}pairs AS (
  SELECT a.set_id, a.point_id AS i, b.point_id AS j, a.cutoff,
         sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS d
  FROM {p}cp a JOIN {p}cp b USING (set_id)),
{p}dens AS (
  SELECT set_id, i AS point_id, count(*) FILTER (WHERE d < cutoff) AS density,
         coalesce(max(d) FILTER (WHERE i <> j), 0) AS far_dist
  FROM {p}pairs GROUP BY set_id, i),
{p}link AS (
  SELECT p.set_id, p.i AS point_id, p.j AS parent_id, p.d AS parent_dist
  FROM {p}pairs p JOIN {p}dens a ON a.set_id = p.set_id AND a.point_id = p.i
               JOIN {p}dens b ON b.set_id = p.set_id AND b.point_id = p.j
  WHERE b.density > a.density
  QUALIFY row_number() OVER (PARTITION BY p.set_id, p.i ORDER BY p.d, p.j) = 1),
{p}prof AS (
  SELECT {p}cp.set_id, {p}cp.point_id, {p}cp.x, {p}cp.y, d.density, l.parent_id, l.parent_dist, d.far_dist,
         CASE WHEN {p}cp.mode = 'farthest' THEN d.far_dist ELSE coalesce(l.parent_dist, d.far_dist) END AS delta,
         {p}cp.k
  FROM {p}cp JOIN {p}dens d USING (set_id, point_id) LEFT JOIN {p}link l USING (set_id, point_id)),
{p}prof2 AS (SELECT *, density * delta AS gamma FROM {p}prof)"""

# Centres and the label walk over prof2 (needs k >= 1).
LABELS = """
{p}ranked AS (
  SELECT *, row_number() OVER (PARTITION BY set_id ORDER BY gamma DESC, point_id) AS rnk FROM {p}prof2),
{p}walk AS (
  SELECT set_id, point_id, rnk AS cluster, 0 AS depth, point_id AS center_id
  FROM {p}ranked WHERE rnk <= k
  UNION ALL
  SELECT r.set_id, r.point_id, w.cluster, w.depth + 1, w.center_id
  FROM {p}walk w JOIN {p}ranked r ON r.set_id = w.set_id AND r.parent_id = w.point_id
  WHERE r.rnk > r.k),
{p}labelled AS (
  SELECT r.set_id, r.point_id, r.x, r.y, r.density, r.parent_id, r.delta, r.gamma,
         r.rnk <= r.k AS is_center, w.cluster::INTEGER AS cluster, w.depth::INTEGER AS depth,
         w.center_id
  FROM {p}ranked r LEFT JOIN {p}walk w USING (set_id, point_id))"""


def with_ctes(*parts: str, select: str, sets: str = "clus_sets", pts: str = "clean",
              prefix: str = "") -> str:
    """Join CTE fragments into one WITH RECURSIVE query ending in ``select``.

    ``prefix`` renames the profile and label CTEs, so one query can hold
    two clusterings.
    """
    body = ",".join(p.format(sets=sets, pts=pts, p=prefix) for p in parts)
    return "WITH RECURSIVE" + body + "\n" + select
