"""Reference SQL (DuckDB dialect) for the profiling jobs, used to test them."""

from __future__ import annotations

from erawise.plans.preparation_sql import SMALL

FEATURES = [f"feature_{i:02d}" for i in range(32)]

PANEL_QUALITY_REPORT_SQL = f"""
WITH per_id AS (
  SELECT era, data_type, id, count(*) AS copies, bool_or(target IS NULL) AS target_null,
         bool_or({' OR '.join(f'{f} IS NULL' for f in FEATURES)}) AS feature_null
  FROM panel_rows GROUP BY era, data_type, id)
SELECT era, data_type, sum(copies) AS n_stored, count(*) AS n_ids,
       sum(copies) - count(*) AS n_repeated, count_if(target_null) AS n_target_null,
       count_if(feature_null) AS n_feature_null
FROM per_id GROUP BY era, data_type"""

TARGET_VALUE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT id, data_type, target FROM panel_rows),
c AS (SELECT data_type, target, count(*) AS n_rows FROM d GROUP BY data_type, target)
SELECT data_type, target, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY data_type) AS share
FROM c"""

FEATURE_VALUE_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (target, target_aux, era) FROM panel_rows),
l AS (SELECT * FROM d UNPIVOT INCLUDE NULLS (code FOR feature IN (COLUMNS('feature_.*'))))
SELECT feature, data_type, code, count(*) AS n_rows FROM l GROUP BY feature, data_type, code"""

FEATURE_MISSING_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM panel_rows),
cols AS (SELECT CAST(row_number() OVER () - 1 AS INT) AS column_index, column_name
         FROM (DESCRIBE panel_rows)),
l AS (SELECT * FROM (SELECT id AS _rid, COLUMNS(*)::VARCHAR FROM d)
      UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (_rid)))))
SELECT c.column_index, c.column_name,
       count_if(l.v IS NULL OR l.v = 'nan') AS n_missing, count(*) AS n_rows
FROM l JOIN cols c USING (column_name) GROUP BY ALL"""

FEATURE_CORRELATION_MATRIX_SQL = f"""
WITH eras AS (SELECT era, row_number() OVER (ORDER BY era) - 1 AS pos
              FROM (SELECT DISTINCT era FROM panel_rows WHERE data_type = 'validation')),
d AS (SELECT DISTINCT id, target, {SMALL} FROM panel_rows p JOIN eras e USING (era)
      WHERE p.data_type = 'validation' AND e.pos % 4 = 0),
l AS (SELECT id, name, CAST(v AS DOUBLE) AS v FROM d
      UNPIVOT INCLUDE NULLS (v FOR name IN (target, {SMALL}))),
pairs AS (SELECT a.name AS col_a, b.name AS col_b, a.v AS x, b.v AS y
          FROM l a JOIN l b USING (id) WHERE a.v IS NOT NULL AND b.v IS NOT NULL)
SELECT col_a, col_b,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y)
            THEN CASE WHEN col_a = col_b THEN 1.0 ELSE corr(x, y) END END AS corr,
       count(*) AS n_rows
FROM pairs GROUP BY col_a, col_b"""

MODEL_PREDICTION_CORRELATION_SQL = """
WITH latest AS (
  SELECT model_name, id, CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction,
         row_number() OVER (PARTITION BY model_name, id ORDER BY submitted_at DESC) AS rn
  FROM model_predictions),
v AS (SELECT DISTINCT id FROM panel_rows WHERE data_type = 'validation'),
l AS (SELECT model_name, id, prediction FROM latest JOIN v USING (id)
      WHERE rn = 1 AND prediction IS NOT NULL),
models AS (SELECT DISTINCT model_name FROM model_predictions),
grid AS (SELECT a.model_name AS model_a, b.model_name AS model_b FROM models a, models b),
pairs AS (SELECT a.model_name AS model_a, b.model_name AS model_b, a.prediction AS x,
                 b.prediction AS y
          FROM l a JOIN l b USING (id)),
s AS (SELECT model_a, model_b, count(*) AS n,
             CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
                  THEN CASE WHEN model_a = model_b THEN 1.0 ELSE corr(x, y) END END AS corr
      FROM pairs GROUP BY model_a, model_b)
SELECT g.model_a, g.model_b, s.corr, coalesce(s.n, 0) AS n_rows
FROM grid g LEFT JOIN s USING (model_a, model_b)"""

META_MODEL_COVERAGE_SQL = """
WITH vt AS (SELECT DISTINCT id, era FROM panel_rows WHERE data_type IN ('validation', 'test')),
cov AS (SELECT vt.era, count(*) AS n_panel_ids, count(m.id) AS n_with_meta
        FROM vt LEFT JOIN meta_model m ON m.id = vt.id GROUP BY vt.era),
un AS (SELECT era, count(*) AS n_meta_unmatched FROM meta_model m
       WHERE NOT EXISTS (SELECT 1 FROM panel_rows p WHERE p.id = m.id) GROUP BY era),
eras AS (SELECT era FROM cov UNION SELECT era FROM meta_model)
SELECT e.era, coalesce(c.n_panel_ids, 0) AS n_panel_ids, coalesce(c.n_with_meta, 0) AS n_with_meta,
       coalesce(u.n_meta_unmatched, 0) AS n_meta_unmatched,
       CASE WHEN coalesce(c.n_panel_ids, 0) > 0 THEN c.n_with_meta / c.n_panel_ids END AS share_covered
FROM eras e LEFT JOIN cov c USING (era) LEFT JOIN un u USING (era)"""
