"""Reference SQL (DuckDB dialect) for the live-round jobs, used to test them."""

from __future__ import annotations

FEATURES = ", ".join(f"feature_{i:02d}" for i in range(32))

_LATEST_LIVE = """
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY round, id ORDER BY landed_at DESC) AS rn
                       FROM live_rows) WHERE rn = 1)"""

_LATEST_PRED = """
lp AS (SELECT model_name, id, CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction,
              submitted_at,
              row_number() OVER (PARTITION BY model_name, id ORDER BY submitted_at DESC) AS rn
       FROM model_predictions)"""

LAND_LIVE_ROUND_SQL = f"""WITH {_LATEST_LIVE}
SELECT round, id, landed_at, {FEATURES} FROM cur"""

SCAN_CURRENT_ROUND_SQL = f"""WITH {_LATEST_LIVE}
SELECT round, id, {FEATURES} FROM cur WHERE round = (SELECT max(round) FROM live_rows)"""

LIVE_ROUND_INVENTORY_SQL = f"""WITH
r AS (SELECT round, count(DISTINCT landed_at) AS n_landings, min(landed_at) AS first_landed_at,
             max(landed_at) AS last_landed_at FROM live_rows GROUP BY round),
o AS (SELECT *, row_number() OVER (PARTITION BY round, id ORDER BY landed_at) AS a,
                row_number() OVER (PARTITION BY round, id ORDER BY landed_at DESC) AS d FROM live_rows),
f AS (SELECT * FROM o WHERE a = 1), l AS (SELECT * FROM o WHERE d = 1),
i AS (SELECT f.round, f.id, f.landed_at AS first_seen,
             {' OR '.join(f'f.feature_{i:02d} IS DISTINCT FROM l.feature_{i:02d}' for i in range(32))} AS changed
      FROM f JOIN l ON f.round = l.round AND f.id = l.id)
SELECT r.round, r.n_landings, r.first_landed_at, r.last_landed_at, count(*) AS n_ids,
       count_if(i.first_seen > r.first_landed_at + INTERVAL 1 HOUR) AS n_late,
       count_if(i.changed) AS n_changed
FROM r JOIN i ON r.round = i.round
GROUP BY r.round, r.n_landings, r.first_landed_at, r.last_landed_at"""

ROUND_SUBMISSION_SQL = f"""WITH {_LATEST_LIVE},{_LATEST_PRED}
SELECT cur.round, cur.id, lp.prediction FROM cur JOIN lp ON lp.id = cur.id
WHERE lp.rn = 1 AND lp.model_name = 'gbt_small_v1' AND lp.prediction IS NOT NULL"""

SUBMISSION_COVERAGE_SQL = f"""WITH {_LATEST_LIVE},{_LATEST_PRED},
hist AS (SELECT model_name, id, count(DISTINCT submitted_at) AS n_sub FROM model_predictions GROUP BY ALL),
models AS (SELECT DISTINCT model_name FROM model_predictions),
rounds AS (SELECT round, count(*) AS n_live FROM cur GROUP BY round),
s AS (SELECT lp.model_name, cur.round, count(lp.prediction) AS n_predicted,
             count_if(h.n_sub > 1) AS n_resubmitted
      FROM cur JOIN lp ON lp.id = cur.id AND lp.rn = 1
      JOIN hist h ON h.model_name = lp.model_name AND h.id = lp.id
      GROUP BY lp.model_name, cur.round)
SELECT m.model_name, r.round, r.n_live, coalesce(s.n_predicted, 0) AS n_predicted,
       r.n_live - coalesce(s.n_predicted, 0) AS n_missing,
       coalesce(s.n_resubmitted, 0) AS n_resubmitted
FROM models m CROSS JOIN rounds r
LEFT JOIN s ON s.model_name = m.model_name AND s.round = r.round"""

ORPHAN_PREDICTIONS_SQL = """
SELECT model_name, id, count(*) AS n_rows, max(submitted_at) AS last_submitted_at
FROM model_predictions p
WHERE NOT EXISTS (SELECT 1 FROM panel_rows r WHERE r.id = p.id)
  AND NOT EXISTS (SELECT 1 FROM live_rows l WHERE l.id = p.id)
GROUP BY model_name, id"""

LATEST_MODEL_PREDICTIONS_SQL = f"""WITH {_LATEST_PRED},
hist AS (SELECT model_name, id, count(DISTINCT submitted_at) AS n_submissions
         FROM model_predictions GROUP BY ALL)
SELECT lp.model_name, lp.id, lp.prediction, lp.submitted_at, h.n_submissions
FROM lp JOIN hist h USING (model_name, id) WHERE lp.rn = 1"""
