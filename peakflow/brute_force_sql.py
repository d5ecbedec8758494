"""Brute-force DuckDB SQL stating what each job returns.

Each constant is a complete query over views named as the input tables
(points, point_sets, point_lines, point_edits, cluster_requests).  They
compare every pair of points of a set, so they are for small tables only;
the tests run them and compare with the Spark jobs.
"""

from __future__ import annotations

from peakflow.sqlparts import CURRENT, LABELS, PROFILE, SETS, with_ctes

_LAB = ("set_id, point_id, x, y, density, parent_id, delta, gamma, is_center, cluster, depth, "
        "center_id")

RESOLVE_SET_PARAMETERS_SQL = with_ctes(SETS, select="""
SELECT set_id, cutoff, k, mode AS delta_mode,
       CASE WHEN cutoff IS NULL OR NOT isfinite(cutoff) OR cutoff <= 0 THEN 'bad_cutoff'
            WHEN k IS NULL OR k < 1 THEN 'bad_k'
            WHEN mode NOT IN ('nearest_denser', 'farthest') THEN 'bad_mode'
            ELSE 'ok' END AS status
FROM sets""")

RESOLVE_CLUSTER_REQUESTS_SQL = """
WITH r AS (
  SELECT q.request_id, q.set_id, q.k_min AS k_from, coalesce(q.k_max, q.k_min) AS k_to,
         coalesce(q.cutoff, s.cutoff) AS cutoff,
         coalesce(regexp_replace(lower(trim(q.delta_mode)), '[- ]', '_', 'g'),
                  regexp_replace(lower(trim(s.delta_mode)), '[- ]', '_', 'g'), 'nearest_denser') AS delta_mode,
         coalesce(q.include_self, true) AS include_self, s.set_id IS NOT NULL AS known
  FROM cluster_requests q LEFT JOIN point_sets s USING (set_id))
SELECT request_id, set_id, k_from, k_to, cutoff, delta_mode, include_self,
       CASE WHEN NOT known THEN 'unknown_set'
            WHEN k_from < 1 OR k_to < k_from THEN 'bad_k'
            WHEN cutoff IS NULL OR NOT isfinite(cutoff) OR cutoff <= 0 THEN 'bad_cutoff'
            WHEN delta_mode NOT IN ('nearest_denser', 'farthest') THEN 'bad_mode'
            ELSE 'ok' END AS status
FROM r"""

CLEAN_POINTS_SQL = with_ctes(CURRENT, select="SELECT * FROM clean")

POINT_QUALITY_REPORT_SQL = with_ctes(CURRENT, select="""
, raw AS (SELECT set_id, count(*) AS n_rows,
                 count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(observed_at) > 86400000000) AS n_late
          FROM points GROUP BY set_id),
per AS (SELECT set_id, count(*) AS n_points,
               count(*) FILTER (WHERE isfinite(x) AND isfinite(y)) AS n_kept,
               count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS n_null,
               count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND (isnan(x) OR isnan(y))) AS n_nan,
               count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
                                AND (isinf(x) OR isinf(y))) AS n_infinite
        FROM cur WHERE rn = 1 GROUP BY set_id)
SELECT coalesce(raw.set_id, per.set_id) AS set_id, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_points, 0) AS n_points, coalesce(n_rows, 0) - coalesce(n_points, 0) AS n_repeats,
       coalesce(n_kept, 0) AS n_kept, coalesce(n_null, 0) AS n_null, coalesce(n_nan, 0) AS n_nan,
       coalesce(n_infinite, 0) AS n_infinite, coalesce(n_late, 0) AS n_late
FROM raw FULL JOIN per USING (set_id)""").replace("clean AS", "clean0 AS", 1)

LATE_POINT_REPORT_SQL = """
SELECT set_id, DATE '1970-01-01' + CAST(floor(epoch_us(ingested_at) / 86400000000) AS INTEGER) AS arrival_day,
       count(*) AS n_late, count(DISTINCT point_id) AS n_points,
       max(epoch_us(ingested_at) - epoch_us(observed_at)) / 3600000000.0 AS max_delay_hours,
       min(observed_at) AS min_observed_at
FROM points WHERE epoch_us(ingested_at) - epoch_us(observed_at) > 86400000000
GROUP BY ALL"""

COINCIDENT_GROUPS_SQL = with_ctes(CURRENT, select="""
SELECT set_id, x + 0.0 AS x, y + 0.0 AS y, count(*) AS n_points, min(point_id) AS min_point_id,
       max(point_id) AS max_point_id
FROM (SELECT set_id, point_id, CASE WHEN x = 0 THEN 0.0 ELSE x END AS x,
             CASE WHEN y = 0 THEN 0.0 ELSE y END AS y FROM clean)
GROUP BY set_id, x, y HAVING count(*) >= 2""")

_LINES = r"""
WITH b AS (
  SELECT line_id, set_id, file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r]+|[ \t\r]+$', '', 'g') AS body
  FROM point_lines),
f AS (
  SELECT *, string_split(body, ',') AS parts,
         body = '' OR starts_with(body, '#') OR lower(replace(body, ' ', '')) = 'id,x,y' AS skipped
  FROM b),
g AS (
  SELECT *,
         regexp_replace(parts[1], '^[ \t]+|[ \t]+$', '', 'g') AS f0,
         regexp_replace(parts[2], '^[ \t]+|[ \t]+$', '', 'g') AS f1,
         regexp_replace(parts[3], '^[ \t]+|[ \t]+$', '', 'g') AS f2
  FROM f),
c AS (
  SELECT line_id, set_id, file_name, line_no, line,
         CASE WHEN skipped THEN 'skipped'
              WHEN len(parts) = 3 AND regexp_full_match(f0, '-?[0-9]+') AND TRY_CAST(f0 AS BIGINT) IS NOT NULL
                   AND regexp_full_match(f1, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                   AND regexp_full_match(f2, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                   AND isfinite(TRY_CAST(f1 AS DOUBLE)) AND isfinite(TRY_CAST(f2 AS DOUBLE)) THEN 'valid'
              ELSE 'invalid' END AS outcome,
         TRY_CAST(f0 AS BIGINT) AS point_id, TRY_CAST(f1 AS DOUBLE) AS x, TRY_CAST(f2 AS DOUBLE) AS y
  FROM g)"""

INGEST_POINT_LINES_SQL = _LINES + """
SELECT set_id, point_id, arg_min(x, line_id) AS x, arg_min(y, line_id) AS y,
       arg_min(file_name, line_id) AS file_name, count(*) AS n_lines
FROM c WHERE outcome = 'valid' GROUP BY set_id, point_id"""

FILE_INGEST_REPORT_SQL = _LINES + """
, v AS (SELECT *, row_number() OVER (PARTITION BY set_id, point_id ORDER BY line_id) AS rk
        FROM c WHERE outcome = 'valid')
SELECT c.file_name, max(c.set_id) AS set_id, count(*) AS n_lines,
       count(*) FILTER (WHERE outcome = 'skipped') AS n_skipped,
       count(*) FILTER (WHERE outcome = 'valid') AS n_valid,
       count(*) FILTER (WHERE outcome = 'invalid') AS n_invalid,
       coalesce(max(r.n), 0) AS n_repeated,
       min(line_no) FILTER (WHERE outcome = 'invalid') AS first_invalid_line
FROM c LEFT JOIN (SELECT file_name, count(*) AS n FROM v WHERE rk > 1 GROUP BY file_name) r USING (file_name)
GROUP BY c.file_name"""

_EDITS = """
e0 AS (SELECT DISTINCT * FROM point_edits),
e AS (
  SELECT e0.*, lower(trim(op)) AS nop, c.set_id AS clean_set_id
  FROM e0 LEFT JOIN clean c USING (point_id)),
ev AS (
  SELECT * FROM e
  WHERE nop = 'delete' OR (nop = 'upsert' AND isfinite(x) AND isfinite(y)
                           AND coalesce(set_id, clean_set_id) IS NOT NULL)),
last AS (
  SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY edited_at DESC, edit_id DESC) = 1),
edited AS (
  SELECT coalesce(c.point_id, l.point_id) AS point_id,
         CASE WHEN l.nop = 'upsert' THEN coalesce(l.set_id, c.set_id) ELSE c.set_id END AS set_id,
         CASE WHEN l.nop = 'upsert' THEN l.x ELSE c.x END AS x,
         CASE WHEN l.nop = 'upsert' THEN l.y ELSE c.y END AS y,
         l.edit_id AS last_edit_id
  FROM clean c FULL JOIN last l USING (point_id)
  WHERE l.nop IS NULL OR l.nop = 'upsert')"""

APPLY_POINT_EDITS_SQL = with_ctes(CURRENT, _EDITS, select="SELECT * FROM edited")

RADIUS_PAIRS_SQL = with_ctes(CURRENT, SETS, select="""
SELECT a.set_id, a.point_id, b.point_id AS neighbor_id,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS dist
FROM clean a JOIN clean b USING (set_id) JOIN cut_sets s USING (set_id)
WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < s.cutoff""")

LOCAL_DENSITY_SQL = with_ctes(CURRENT, SETS, PROFILE, sets="cut_sets",
                              select="SELECT set_id, point_id, density FROM dens")

NEAREST_DENSER_SQL = with_ctes(CURRENT, SETS, PROFILE, sets="cut_sets", select="""
SELECT cp.set_id, cp.point_id, l.parent_id, l.parent_dist
FROM cp LEFT JOIN link l USING (set_id, point_id)""")

FARTHEST_DISTANCE_SQL = with_ctes(CURRENT, select="""
SELECT a.set_id, a.point_id,
       coalesce(max(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)))
                FILTER (WHERE a.point_id <> b.point_id), 0) AS far_dist
FROM clean a JOIN clean b USING (set_id) GROUP BY a.set_id, a.point_id""")

DENSITY_PROFILE_SQL = with_ctes(CURRENT, SETS, PROFILE, sets="prof_sets", select="""
SELECT set_id, point_id, x, y, density, parent_id, parent_dist, far_dist, delta, gamma FROM prof2""")

CLUSTER_SETS_SQL = with_ctes(CURRENT, SETS, PROFILE, LABELS, select=f"SELECT {_LAB} FROM labelled")

SELECT_CENTERS_SQL = with_ctes(CURRENT, SETS, PROFILE, LABELS, select="""
SELECT set_id, rnk::INTEGER AS cluster, point_id, density, delta, gamma FROM ranked WHERE rnk <= k""")

ASSIGN_CLUSTERS_SQL = with_ctes(CURRENT, SETS, PROFILE, LABELS,
                                select="SELECT set_id, point_id, cluster, depth FROM labelled")

INHERIT_LABEL_STEP_SQL = with_ctes(CURRENT, SETS, PROFILE, LABELS, select="""
SELECT set_id, point_id, CASE WHEN depth <= 1 THEN cluster END AS cluster FROM labelled""")

RESUME_CLUSTER_SETS_SQL = CLUSTER_SETS_SQL
STREAM_CLUSTER_REFRESH_SQL = CLUSTER_SETS_SQL

DENSITY_PEAKS_SQL = with_ctes(
    CURRENT,
    """
sets AS (SELECT 101::BIGINT AS set_id, 0.2::DOUBLE AS cutoff, 5 AS k, 'nearest_denser' AS mode),
clus_sets AS (SELECT * FROM sets)""",
    PROFILE, LABELS,
    select="SELECT point_id, x, y, density, parent_id, delta, gamma, is_center, cluster, depth FROM labelled")

CLUSTER_SUMMARY_SQL = with_ctes(CURRENT, SETS, PROFILE, LABELS, select="""
SELECT set_id, cluster, max(center_id) AS center_id, count(*) AS n_points, max(depth) AS max_depth,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y, avg(density) AS mean_density
FROM labelled GROUP BY set_id, cluster""")

LIST_CENTERS_SQL = with_ctes(CURRENT, SETS, PROFILE, LABELS, select="""
SELECT l.set_id, l.point_id, l.x, l.y, l.cluster, l.density, l.delta, l.gamma, n.n_points
FROM labelled l JOIN (SELECT set_id, cluster, count(*) AS n_points FROM labelled
                      WHERE cluster IS NOT NULL GROUP BY ALL) n USING (set_id, cluster)
WHERE l.is_center""")

UNASSIGNED_POINTS_SQL = with_ctes(CURRENT, SETS, PROFILE, LABELS, select="""
, up(set_id, point_id, node) AS (
  SELECT set_id, point_id, point_id FROM labelled WHERE cluster IS NULL
  UNION ALL
  SELECT u.set_id, u.point_id, r.parent_id FROM up u JOIN ranked r
    ON r.set_id = u.set_id AND r.point_id = u.node WHERE r.parent_id IS NOT NULL)
SELECT l.set_id, l.point_id, l.x, l.y, l.density, u.node AS root_id
FROM labelled l JOIN up u USING (set_id, point_id)
JOIN ranked r ON r.set_id = u.set_id AND r.point_id = u.node
WHERE l.cluster IS NULL AND r.parent_id IS NULL""")

DECISION_GRAPH_SQL = with_ctes(CURRENT, SETS, PROFILE, LABELS, select="""
SELECT set_id, point_id, density, delta, gamma, is_center FROM labelled""")

CLUSTER_HALO_SQL = with_ctes(CURRENT, SETS, PROFILE, LABELS, select="""
, border AS (
  SELECT DISTINCT a.set_id, a.point_id, a.cluster, a.density
  FROM labelled a JOIN labelled b ON b.set_id = a.set_id AND b.cluster <> a.cluster JOIN sets s ON s.set_id = a.set_id
  WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < s.cutoff),
densest AS (SELECT set_id, cluster, max(density) AS border_density FROM border GROUP BY ALL)
SELECT l.set_id, l.point_id, l.cluster, l.density, b.point_id IS NOT NULL AS is_border, d.border_density,
       l.cluster IS NOT NULL AND (d.border_density IS NULL OR l.density > d.border_density) AS is_core
FROM labelled l LEFT JOIN border b USING (set_id, point_id)
LEFT JOIN densest d ON d.set_id = l.set_id AND d.cluster = l.cluster""")

CLUSTER_SILHOUETTES_SQL = with_ctes(CURRENT, SETS, PROFILE, LABELS, select="""
, near AS (
  SELECT a.set_id, a.point_id, a.cluster, b.cluster AS other, count(*) AS n,
         sum((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS total
  FROM labelled a JOIN labelled b ON b.set_id = a.set_id AND b.cluster IS NOT NULL
  WHERE a.cluster IS NOT NULL GROUP BY ALL),
ab AS (
  SELECT set_id, point_id, cluster, max(total / nullif(n - 1, 0)) FILTER (WHERE other = cluster) AS a,
         min(total / n) FILTER (WHERE other <> cluster) AS b
  FROM near GROUP BY ALL),
s AS (SELECT set_id, cluster, CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END AS s
      FROM ab WHERE b IS NOT NULL)
SELECT set_id, cluster, count(*) AS n_points, avg(s) AS silhouette,
       sum(sum(s)) OVER (PARTITION BY set_id) / sum(count(*)) OVER (PARTITION BY set_id) AS set_silhouette
FROM s GROUP BY set_id, cluster""")

SPATIAL_MAP_SQL = with_ctes(CURRENT, SETS, PROFILE, LABELS, select="""
SELECT l.set_id, floor(l.x / (s.extent / 100))::BIGINT AS cx, floor(l.y / (s.extent / 100))::BIGINT AS cy,
       l.cluster, count(*) AS n_points
FROM labelled l JOIN sets s USING (set_id) GROUP BY ALL""")

DENSITY_HISTOGRAM_SQL = with_ctes(CURRENT, SETS, PROFILE, sets="prof_sets", select="""
, h AS (SELECT set_id, density, count(*) AS n_points FROM prof2 GROUP BY ALL),
t AS (SELECT set_id, sum(n_points) AS total, max(density) AS top FROM h GROUP BY ALL)
SELECT h.set_id, h.density, h.n_points, h.n_points / t.total AS share,
       (SELECT n_points FROM h h2 WHERE h2.set_id = h.set_id AND h2.density = t.top) AS n_roots
FROM h JOIN t USING (set_id)""")

PEAK_SCORES_SQL = with_ctes(CURRENT, SETS, PROFILE, sets="prof_sets", select="""
, s AS (SELECT set_id, point_id, density, coalesce(parent_dist, far_dist) AS delta_nearest,
               far_dist AS delta_farthest FROM prof2)
SELECT *, density * delta_nearest AS gamma_nearest, density * delta_farthest AS gamma_farthest,
       row_number() OVER (PARTITION BY set_id ORDER BY density * delta_nearest DESC, point_id) AS rank_nearest,
       row_number() OVER (PARTITION BY set_id ORDER BY density * delta_farthest DESC, point_id) AS rank_farthest
FROM s""")

EXPORT_POINT_REPORT_SQL = with_ctes(CURRENT, SETS, PROFILE, LABELS, select="""
SELECT set_id, point_id,
       printf('(%.2f, %.2f)  -> id=%d,  \tid_of_closest_neighbor=%s,\tcluster=%s,\tdensity=%d,\tdistance_to_higher_density_point=%.4f',
              floor(x * 100 + 0.5) / 100, floor(y * 100 + 0.5) / 100, point_id,
              coalesce(parent_id::VARCHAR, 'None'), coalesce(cluster::VARCHAR, 'None'), density,
              floor(delta * 10000 + 0.5) / 10000) AS line
FROM labelled""").replace("\\t", chr(9))

CLUSTER_PURITY_SQL = with_ctes(CURRENT, SETS, PROFILE, LABELS, select="""
, tr AS (SELECT point_id, truth FROM cur JOIN points USING (point_id)
         WHERE false),
cmp AS (SELECT l.set_id, l.cluster, t.truth FROM labelled l JOIN truths t USING (point_id)
        WHERE l.cluster IS NOT NULL AND t.truth IS NOT NULL),
ct AS (SELECT set_id, cluster, truth, count(*) AS n FROM cmp GROUP BY ALL),
pc AS (SELECT set_id, cluster, sum(n) AS nc, max(n) AS maj FROM ct GROUP BY ALL),
pt AS (SELECT set_id, truth, sum(n) AS nt FROM ct GROUP BY ALL),
a AS (SELECT set_id, sum(nc) AS n_compared, sum(maj) AS n_majority, count(*) AS n_clusters,
             sum(nc * (nc - 1) / 2) AS sc FROM pc GROUP BY ALL),
b AS (SELECT set_id, count(*) AS n_truth_groups, sum(nt * (nt - 1) / 2) AS st FROM pt GROUP BY ALL),
s AS (SELECT set_id, sum(n * (n - 1) / 2) AS ss FROM ct GROUP BY ALL)
SELECT set_id, n_compared::BIGINT AS n_compared, n_majority::BIGINT AS n_majority,
       n_majority / n_compared AS purity, n_truth_groups, n_clusters,
       CASE WHEN n_compared * (n_compared - 1) / 2 = 0 THEN 1.0
            ELSE (n_compared * (n_compared - 1) / 2 - sc - st + 2 * ss) / (n_compared * (n_compared - 1) / 2) END
         AS pair_agreement
FROM a JOIN b USING (set_id) JOIN s USING (set_id)""")

_TRUTH = """
truths AS (
  SELECT point_id, truth FROM (
    SELECT point_id, truth, row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC,
           CASE WHEN x IS NULL OR isnan(x) THEN 0 ELSE 1 END DESC,
           CASE WHEN x IS NULL OR isnan(x) THEN NULL ELSE x END DESC NULLS LAST,
           CASE WHEN y IS NULL OR isnan(y) THEN 0 ELSE 1 END DESC,
           CASE WHEN y IS NULL OR isnan(y) THEN NULL ELSE y END DESC NULLS LAST,
           coalesce(isnan(x), false) DESC, coalesce(isnan(y), false) DESC,
           set_id DESC NULLS LAST, observed_at DESC NULLS LAST, truth DESC NULLS LAST) AS rn
    FROM points) WHERE rn = 1)"""
CLUSTER_PURITY_SQL = CLUSTER_PURITY_SQL.replace("""
, tr AS (SELECT point_id, truth FROM cur JOIN points USING (point_id)
         WHERE false),""", "," + _TRUTH + ",")

_CLEAN_NO_COPIES = "SELECT point_id, set_id, x, y, observed_at, ingested_at FROM clean"
STREAM_CLEAN_POINTS_SQL = with_ctes(CURRENT, select=_CLEAN_NO_COPIES)
STREAM_POINT_LINES_SQL = INGEST_POINT_LINES_SQL
STREAM_APPLY_EDITS_SQL = APPLY_POINT_EDITS_SQL

STREAM_SET_DAY_COUNTS_SQL = """
SELECT set_id, DATE '1970-01-01' + CAST(floor(epoch_us(observed_at) / 86400000000) AS INTEGER) AS day,
       count(*) AS n_rows, count(DISTINCT point_id) AS n_points,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(observed_at) > 86400000000) AS n_late
FROM points GROUP BY ALL"""

SWEEP_K_SQL = with_ctes(CURRENT, SETS, PROFILE, sets="prof_sets", select="""
, ranked AS (SELECT *, row_number() OVER (PARTITION BY set_id ORDER BY gamma DESC, point_id) AS rnk FROM prof2),
rk AS (SELECT r.*, ks.range::INTEGER AS kk FROM ranked r CROSS JOIN range(3, 51) ks),
walkk AS (
  SELECT set_id, kk, point_id, rnk AS cluster, point_id AS center_id FROM rk WHERE rnk <= kk
  UNION ALL
  SELECT r.set_id, r.kk, r.point_id, w.cluster, w.center_id
  FROM walkk w JOIN rk r ON r.set_id = w.set_id AND r.kk = w.kk AND r.parent_id = w.point_id
  WHERE r.rnk > r.kk),
tot AS (SELECT set_id, count(*) AS n FROM prof2 GROUP BY ALL),
lab AS (SELECT set_id, kk, count(*) AS nl FROM walkk GROUP BY ALL)
SELECT w.set_id, w.kk AS k, w.cluster::INTEGER AS cluster, max(w.center_id) AS center_id,
       count(*) AS n_points, max(t.n - l.nl) AS n_unassigned
FROM walkk w JOIN tot t USING (set_id) JOIN lab l USING (set_id, kk)
GROUP BY w.set_id, w.kk, w.cluster""")

_REQ = RESOLVE_CLUSTER_REQUESTS_SQL.replace("WITH r AS (", "WITH rr AS (")
_REQ = _REQ[:_REQ.rindex("FROM r")] + "FROM rr"
RUN_CLUSTER_REQUESTS_SQL = with_ctes(CURRENT, select="""
, req AS (""" + _REQ + """),
ok AS (SELECT * FROM req WHERE status = 'ok'),
cp AS (SELECT o.request_id, c.point_id, c.x, c.y, o.cutoff, o.delta_mode AS mode, o.include_self
       FROM clean c JOIN ok o USING (set_id)),
pairs AS (SELECT a.request_id, a.point_id AS i, b.point_id AS j, a.cutoff, a.include_self,
                 sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS d
          FROM cp a JOIN cp b USING (request_id)),
dens AS (SELECT request_id, i AS point_id,
                count(*) FILTER (WHERE d < cutoff) - CASE WHEN bool_and(include_self) THEN 0 ELSE 1 END AS density,
                coalesce(max(d) FILTER (WHERE i <> j), 0) AS far_dist
         FROM pairs GROUP BY request_id, i),
link AS (SELECT p.request_id, p.i AS point_id, p.j AS parent_id, p.d AS parent_dist
         FROM pairs p JOIN dens a ON a.request_id = p.request_id AND a.point_id = p.i
                      JOIN dens b ON b.request_id = p.request_id AND b.point_id = p.j
         WHERE b.density > a.density
         QUALIFY row_number() OVER (PARTITION BY p.request_id, p.i ORDER BY p.d, p.j) = 1),
prof AS (SELECT cp.request_id, cp.point_id, d.density, l.parent_id,
                d.density * CASE WHEN cp.mode = 'farthest' THEN d.far_dist
                                 ELSE coalesce(l.parent_dist, d.far_dist) END AS gamma
         FROM cp JOIN dens d USING (request_id, point_id) LEFT JOIN link l USING (request_id, point_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY gamma DESC, point_id) AS rnk FROM prof),
rk AS (SELECT r.*, g.kk FROM ranked r JOIN ok o USING (request_id)
       CROSS JOIN LATERAL (SELECT range::INTEGER AS kk FROM range(o.k_from, o.k_to + 1)) g),
walkk AS (
  SELECT request_id, kk, point_id, rnk AS cluster, point_id AS center_id, 0 AS depth FROM rk WHERE rnk <= kk
  UNION ALL
  SELECT r.request_id, r.kk, r.point_id, w.cluster, w.center_id, w.depth + 1
  FROM walkk w JOIN rk r ON r.request_id = w.request_id AND r.kk = w.kk AND r.parent_id = w.point_id
  WHERE r.rnk > r.kk)
SELECT request_id, kk AS k, cluster::INTEGER AS cluster, max(center_id) AS center_id, count(*) AS n_points,
       max(depth)::INTEGER AS max_depth
FROM walkk GROUP BY request_id, kk, cluster""")

DELTA_MODE_COMPARISON_SQL = with_ctes(CURRENT, SETS, PROFILE, select="""
, two AS (
  SELECT set_id, point_id, parent_id, k, 'n' AS m, density * coalesce(parent_dist, far_dist) AS g FROM prof2
  UNION ALL
  SELECT set_id, point_id, parent_id, k, 'f' AS m, density * far_dist AS g FROM prof2),
rk AS (SELECT *, row_number() OVER (PARTITION BY set_id, m ORDER BY g DESC, point_id) AS rnk FROM two),
w2 AS (
  SELECT set_id, m, point_id, point_id AS center_id FROM rk WHERE rnk <= k
  UNION ALL
  SELECT r.set_id, r.m, r.point_id, w.center_id
  FROM w2 w JOIN rk r ON r.set_id = w.set_id AND r.m = w.m AND r.parent_id = w.point_id WHERE r.rnk > r.k),
lab AS (SELECT r.set_id, r.point_id, r.m, r.rnk <= r.k AS c, w.center_id
        FROM rk r LEFT JOIN w2 w USING (set_id, m, point_id)),
j AS (SELECT a.set_id, a.point_id, a.c AS c1, b.c AS c2, a.center_id AS l1, b.center_id AS l2
      FROM lab a JOIN lab b ON a.set_id = b.set_id AND a.point_id = b.point_id AND a.m = 'n' AND b.m = 'f')
SELECT set_id, count(*) AS n_points, count(*) FILTER (WHERE c1 AND c2) AS shared_centers,
       count(*) FILTER (WHERE l1 IS NULL) AS unassigned_nearest,
       count(*) FILTER (WHERE l2 IS NULL) AS unassigned_farthest,
       count(*) FILTER (WHERE l1 IS DISTINCT FROM l2) AS n_changed
FROM j GROUP BY set_id""")

_PARSED = INGEST_POINT_LINES_SQL.replace("WITH b AS (", "b AS (", 1)
LABEL_NEW_POINTS_SQL = with_ctes(CURRENT, SETS, PROFILE, LABELS, select="""
, """ + _PARSED.replace("\nSELECT set_id, point_id, arg_min", "\n, parsed AS (SELECT set_id, point_id, arg_min", 1)
    .replace("GROUP BY set_id, point_id", "GROUP BY set_id, point_id)", 1) + """
SELECT q.set_id, q.point_id, l.point_id AS nearest_id,
       sqrt((q.x - l.x) * (q.x - l.x) + (q.y - l.y) * (q.y - l.y)) AS dist, l.cluster, l.center_id
FROM parsed q JOIN labelled l ON l.set_id = q.set_id AND l.cluster IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY q.set_id, q.point_id
                           ORDER BY sqrt((q.x - l.x) * (q.x - l.x) + (q.y - l.y) * (q.y - l.y)), l.point_id) = 1""")

REFRESH_CLUSTERS_AFTER_EDITS_SQL = with_ctes(CURRENT, _EDITS, SETS, PROFILE, LABELS, pts="edited",
                                             select=f"SELECT {_LAB} FROM labelled")

_BEFORE = with_ctes(CURRENT, _EDITS, SETS, PROFILE, LABELS, select="")
_AFTER = ",".join(part.format(sets="clus_sets", pts="edited", p="a_") for part in (PROFILE, LABELS))
LABEL_CHANGES_SQL = _BEFORE.rstrip() + "," + _AFTER + """
SELECT coalesce(b.set_id, a.set_id) AS set_id, coalesce(b.point_id, a.point_id) AS point_id,
       b.center_id AS before_center, a.center_id AS after_center,
       CASE WHEN b.point_id IS NULL THEN 'added' WHEN a.point_id IS NULL THEN 'removed' ELSE 'moved' END AS change
FROM labelled b FULL JOIN a_labelled a ON a.set_id = b.set_id AND a.point_id = b.point_id
WHERE b.point_id IS NULL OR a.point_id IS NULL OR b.center_id IS DISTINCT FROM a.center_id"""


TABLES = {
    "resolve_set_parameters": RESOLVE_SET_PARAMETERS_SQL,
    "resolve_cluster_requests": RESOLVE_CLUSTER_REQUESTS_SQL,
    "clean_points": CLEAN_POINTS_SQL,
    "point_quality_report": POINT_QUALITY_REPORT_SQL,
    "late_point_report": LATE_POINT_REPORT_SQL,
    "coincident_groups": COINCIDENT_GROUPS_SQL,
    "ingest_point_lines": INGEST_POINT_LINES_SQL,
    "file_ingest_report": FILE_INGEST_REPORT_SQL,
    "apply_point_edits": APPLY_POINT_EDITS_SQL,
    "radius_pairs": RADIUS_PAIRS_SQL,
    "local_density": LOCAL_DENSITY_SQL,
    "nearest_denser": NEAREST_DENSER_SQL,
    "farthest_distance": FARTHEST_DISTANCE_SQL,
    "density_profile": DENSITY_PROFILE_SQL,
    "select_centers": SELECT_CENTERS_SQL,
    "assign_clusters": ASSIGN_CLUSTERS_SQL,
    "inherit_label_step": INHERIT_LABEL_STEP_SQL,
    "cluster_sets": CLUSTER_SETS_SQL,
    "density_peaks": DENSITY_PEAKS_SQL,
    "cluster_summary": CLUSTER_SUMMARY_SQL,
    "list_centers": LIST_CENTERS_SQL,
    "unassigned_points": UNASSIGNED_POINTS_SQL,
    "decision_graph": DECISION_GRAPH_SQL,
    "cluster_halo": CLUSTER_HALO_SQL,
    "cluster_silhouettes": CLUSTER_SILHOUETTES_SQL,
    "spatial_map": SPATIAL_MAP_SQL,
    "density_histogram": DENSITY_HISTOGRAM_SQL,
    "peak_scores": PEAK_SCORES_SQL,
    "export_point_report": EXPORT_POINT_REPORT_SQL,
    "cluster_purity": CLUSTER_PURITY_SQL,
    "resume_cluster_sets": RESUME_CLUSTER_SETS_SQL,
    "stream_cluster_refresh": STREAM_CLUSTER_REFRESH_SQL,
    "stream_clean_points": STREAM_CLEAN_POINTS_SQL,
    "stream_point_lines": STREAM_POINT_LINES_SQL,
    "stream_apply_edits": STREAM_APPLY_EDITS_SQL,
    "stream_set_day_counts": STREAM_SET_DAY_COUNTS_SQL,
    "sweep_k": SWEEP_K_SQL,
    "run_cluster_requests": RUN_CLUSTER_REQUESTS_SQL,
    "delta_mode_comparison": DELTA_MODE_COMPARISON_SQL,
    "label_new_points": LABEL_NEW_POINTS_SQL,
    "refresh_clusters_after_edits": REFRESH_CLUSTERS_AFTER_EDITS_SQL,
    "label_changes": LABEL_CHANGES_SQL,
}


def brute_force_queries() -> dict[str, str]:
    """Job name to its brute-force SQL."""
    return dict(TABLES)
