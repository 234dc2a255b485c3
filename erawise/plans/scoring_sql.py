"""Reference SQL (DuckDB dialect) for the scoring jobs, used to test them.

Each constant computes the same result as the job of the same name in ``erawise.plans.scoring``
over tables registered under their own names. The SQL uses plain windows (``rank()`` per era),
an independent formulation from the bucketed ranking of the Spark jobs.
"""

from __future__ import annotations

from erawise.functions.normal import inverse_normal_cdf_sql
from erawise.plans.preparation_sql import embargo_ctes, leak_free_embargo_ctes

SMALL_FEATURES = ("feature_00", "feature_03", "feature_05", "feature_08", "feature_14",
                  "feature_17", "feature_22", "feature_24")

_SCORED = """
latest AS (
  SELECT model_name, id, CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction,
         row_number() OVER (PARTITION BY model_name, id ORDER BY submitted_at DESC, prediction DESC) AS rn
  FROM model_predictions),
val AS (SELECT DISTINCT id, era, target{features} FROM panel_rows
        WHERE data_type = 'validation' {val_filter}),
scored AS (
  SELECT l.model_name, v.id, v.era, l.prediction, v.target, mm.meta_model{vfeatures}
  FROM latest l JOIN val v ON l.id = v.id LEFT JOIN meta_model mm ON mm.id = v.id
  WHERE l.rn = 1)"""


def _scored(features=SMALL_FEATURES, val_filter: str = "") -> str:
    return _SCORED.format(features="".join(f", {f}" for f in features),
                          vfeatures="".join(f", v.{f}" for f in features), val_filter=val_filter)


def _avg_rank(value: str, group: str) -> str:
    return (f"(rank() OVER (PARTITION BY {group} ORDER BY {value})"
            f" + (count(*) OVER (PARTITION BY {group}, {value}) - 1) / 2.0)")


def _corr_ctes(source: str, group: str, value: str) -> str:
    """CTEs ending in ``corr_out(group..., score, n_rows)`` for the contest correlation."""
    spow = "sign({x}) * pow(abs({x}), 1.5)"
    return f"""
grp AS (SELECT {group}, avg(target) AS tm FROM {source} GROUP BY {group}),
kept AS (SELECT s.*, s.target - g.tm AS t FROM {source} s JOIN grp g USING ({group})
         WHERE s.{value} IS NOT NULL AND s.target IS NOT NULL),
ranked AS (SELECT *, ({_avg_rank(value, group)} - 0.5) / count(*) OVER (PARTITION BY {group}) AS u
           FROM kept),
gauss AS (SELECT *, {inverse_normal_cdf_sql('u')} AS g FROM ranked),
powered AS (SELECT {group}, {spow.format(x='g')} AS x, {spow.format(x='t')} AS y FROM gauss),
sums AS (SELECT {group}, count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
                THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS score
         FROM powered GROUP BY {group}),
corr_out AS (SELECT {group}, sums.score, coalesce(sums.n, 0) AS n_rows
             FROM grp LEFT JOIN sums USING ({group}))"""


def _mmc_ctes(source: str, group: str, features=SMALL_FEATURES) -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in
                            ("prediction", "target", "meta_model", *features))
    return f"""
cc AS (SELECT * FROM {source} WHERE {complete}),
cu AS (SELECT {group}, target,
         ({_avg_rank('prediction', group)} - 0.5) / count(*) OVER (PARTITION BY {group}) AS up,
         ({_avg_rank('meta_model', group)} - 0.5) / count(*) OVER (PARTITION BY {group}) AS um
       FROM cc),
cg AS (SELECT {group}, {inverse_normal_cdf_sql('up')} AS p, {inverse_normal_cdf_sql('um')} AS m,
         4 * (target - avg(target) OVER (PARTITION BY {group})) AS t FROM cu),
mmc_out AS (SELECT {group},
              CASE WHEN sum(m * m) <> 0
                   THEN (sum(t * p) - sum(p * m) / sum(m * m) * sum(t * m)) / count(*) END AS score,
              count(*) AS n_rows
            FROM cg GROUP BY {group})"""


_SUMMARY = """
series{sfx} AS (
  SELECT *, sum(score) OVER w AS cumulative FROM {scores} WHERE score IS NOT NULL
  WINDOW w AS (PARTITION BY {group} ORDER BY era ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
peaks{sfx} AS (
  SELECT *, max(cumulative) OVER (PARTITION BY {group} ORDER BY era
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM series{sfx}),
summary{sfx} AS (
  SELECT {group}, avg(score) AS mean, stddev_pop(score) AS std,
         CASE WHEN stddev_pop(score) <> 0 THEN avg(score) / stddev_pop(score) END AS sharpe,
         max(peak - cumulative) AS max_drawdown, count(*) AS n_eras
  FROM peaks{sfx} GROUP BY {group})"""


def _summary(scores: str, group: str, suffix: str = "") -> str:
    return _SUMMARY.format(scores=scores, group=group, sfx=suffix)


SCORED_VALIDATION_ROWS_SQL = f"""WITH {_scored(())}
SELECT model_name, id, era, prediction, target, meta_model FROM scored"""

PER_ERA_CORR_SCORES_SQL = f"""WITH {_scored()},{_corr_ctes('scored', 'model_name, era', 'prediction')}
SELECT model_name, era, score, n_rows FROM corr_out"""

PER_ERA_MMC_SCORES_SQL = f"""WITH {_scored()},{_mmc_ctes('scored', 'model_name, era')}
SELECT model_name, era, score, n_rows FROM mmc_out"""

def _era_scores(val_filter: str = "") -> str:
    return f"""{_scored(val_filter=val_filter)},{_corr_ctes('scored', 'model_name, era', 'prediction')},
{_mmc_ctes('scored', 'model_name, era')},
era_scores AS (SELECT model_name, 'corr' AS metric, era, score FROM corr_out
               UNION ALL SELECT model_name, 'mmc' AS metric, era, score FROM mmc_out)"""


_ERA_SCORES = _era_scores()

MODEL_METRICS_REPORT_SQL = f"""WITH {_ERA_SCORES},{_summary('era_scores', 'model_name, metric')}
SELECT model_name, metric, mean, std, sharpe, max_drawdown, n_eras FROM summary"""

SCORE_DRAWDOWN_SERIES_SQL = f"""WITH {_ERA_SCORES},{_summary('era_scores', 'model_name, metric')}
SELECT model_name, metric, era, score, cumulative, peak, peak - cumulative AS drawdown FROM peaks"""

GAUSSIANIZED_ERA_RANKS_SQL = f"""WITH {_scored()},
kept AS (SELECT * FROM scored WHERE prediction IS NOT NULL),
ranked AS (SELECT model_name, id, era, {_avg_rank('prediction', 'model_name, era')} AS avg_rank,
             count(*) OVER (PARTITION BY model_name, era) AS n FROM kept)
SELECT model_name, id, era, avg_rank, (avg_rank - 0.5) / n AS u,
       {inverse_normal_cdf_sql('(avg_rank - 0.5) / n')} AS gauss FROM ranked"""

PREDICTION_RMSE_SQL = f"""WITH {_scored()}
SELECT model_name, sqrt(avg((prediction - target) * (prediction - target))) AS rmse,
       count(*) AS n_rows
FROM scored WHERE prediction IS NOT NULL AND target IS NOT NULL GROUP BY model_name"""

VALIDATION_WITH_META_MODEL_SQL = """
SELECT v.id, v.era, v.data_type, v.target, m.meta_model
FROM (SELECT DISTINCT id, era, data_type, target FROM panel_rows
      WHERE data_type IN ('validation', 'test')) v
LEFT JOIN meta_model m ON m.id = v.id"""

_TWO_MODELS = f"""{_ERA_SCORES},
pair AS (SELECT metric, era,
           max(CASE WHEN model_name = 'gbt_small_v1' THEN score END) AS old_score,
           max(CASE WHEN model_name = 'gbt_small_v2' THEN score END) AS new_score
         FROM era_scores WHERE model_name IN ('gbt_small_v1', 'gbt_small_v2')
         GROUP BY metric, era)"""

COMPARE_DEPLOYED_AND_NEW_SQL = f"""WITH {_TWO_MODELS}
SELECT metric, era, old_score, new_score, new_score - old_score AS difference FROM pair"""

MODEL_DEGRADATION_CHECK_SQL = f"""WITH {_TWO_MODELS},
shared AS (SELECT * FROM pair WHERE old_score IS NOT NULL AND new_score IS NOT NULL),
old_s AS (SELECT metric, era, old_score AS score FROM shared),
new_s AS (SELECT metric, era, new_score AS score FROM shared),
{_summary('old_s', 'metric', '_o')},
{_summary('new_s', 'metric', '_n')},
lo AS (UNPIVOT (SELECT metric, mean, std, sharpe, max_drawdown FROM summary_o)
       ON mean, std, sharpe, max_drawdown INTO NAME stat VALUE old_value),
ln AS (UNPIVOT (SELECT metric, mean, std, sharpe, max_drawdown FROM summary_n)
       ON mean, std, sharpe, max_drawdown INTO NAME stat VALUE new_value),
j AS (SELECT coalesce(lo.metric, ln.metric) AS metric, coalesce(lo.stat, ln.stat) AS stat,
             lo.old_value, ln.new_value
      FROM lo FULL JOIN ln ON lo.metric = ln.metric AND lo.stat = ln.stat),
d AS (SELECT *, coalesce(CASE WHEN stat IN ('mean', 'sharpe') THEN old_value - new_value > 0.01
                              ELSE new_value - old_value > 0.01 END, false) AS degraded FROM j)
SELECT metric, stat, old_value, new_value, degraded, bool_or(degraded) OVER () AS retrain FROM d"""

META_MODEL_CORR_SCORES_SQL = f"""WITH
src AS (SELECT v.era, v.target, m.meta_model
        FROM (SELECT DISTINCT id, era, target FROM panel_rows WHERE data_type = 'validation') v
        JOIN meta_model m ON m.id = v.id),{_corr_ctes('src', 'era', 'meta_model')}
SELECT era, score, n_rows FROM corr_out"""

FEATURE_TARGET_ERA_CORR_SQL = f"""WITH
base AS (SELECT DISTINCT * EXCLUDE (data_type, target_aux) FROM panel_rows
         WHERE data_type IN ('train', 'validation')),
long_rows AS (SELECT * FROM base
              UNPIVOT INCLUDE NULLS (code_raw FOR feature IN (COLUMNS('feature_.*')))),
src AS (SELECT feature, era, target, CAST(code_raw AS DOUBLE) AS code FROM long_rows),
{_corr_ctes('src', 'feature, era', 'code')}
SELECT feature, era, score, n_rows FROM corr_out"""

EMBARGOED_VALIDATION_REPORT_SQL = f"""WITH {embargo_ctes()},
{_era_scores("AND era IN (SELECT era FROM p_kept WHERE data_type = 'validation')")},
{_summary('era_scores', 'model_name, metric')}
SELECT model_name, metric, mean, std, sharpe, max_drawdown, n_eras FROM summary"""

LEAK_FREE_VALIDATION_REPORT_SQL = f"""WITH {leak_free_embargo_ctes()},
{_era_scores("AND era IN (SELECT era FROM p_kept WHERE data_type = 'validation')")},
{_summary('era_scores', 'model_name, metric')}
SELECT model_name, metric, mean, std, sharpe, max_drawdown, n_eras FROM summary"""
