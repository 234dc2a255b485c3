"""Reference SQL (DuckDB dialect) for the preparation jobs, used to test them."""

from __future__ import annotations

SMALL = "feature_00, feature_03, feature_05, feature_08, feature_14, feature_17, feature_22, feature_24"
MEDIUM = ("feature_00, feature_01, feature_02, feature_03, feature_05, feature_08, feature_09, "
          "feature_10, feature_14, feature_17, feature_18, feature_22, feature_24, feature_25, "
          "feature_27, feature_28")

_ERAS = """
p_eras AS (SELECT data_type, era, CAST(row_number() OVER (PARTITION BY data_type ORDER BY era) - 1 AS INT) AS pos
         FROM (SELECT DISTINCT data_type, era FROM panel_rows))"""


def _embargo(anchor_filter: str, first: int) -> str:
    removed = ", ".join(f"printf('%04d', anchor + {k})" for k in range(first, first + 4))
    return f"""{_ERAS},
p_anchor AS (SELECT max(CAST(era AS INT)) AS anchor FROM p_eras WHERE data_type = 'train' {anchor_filter}),
p_kept AS (SELECT e.data_type, e.era FROM p_eras e, p_anchor
         WHERE e.pos % 4 = 0 AND e.data_type IN ('train', 'validation')
           AND NOT (e.data_type = 'validation' AND e.era IN ({removed})))"""


def embargo_ctes() -> str:
    """CTEs ending in ``p_kept(data_type, era)``: the prepared splits' surviving eras."""
    return _embargo('AND pos % 4 = 0', 0)


def leak_free_embargo_ctes() -> str:
    """CTEs ending in ``p_kept``: strided eras, validation without the 4 eras after training."""
    return _embargo('', 1)


PREPARE_DOWNSAMPLED_SPLITS_SQL = f"""WITH {_embargo('AND pos % 4 = 0', 0)}
SELECT DISTINCT p.data_type AS split, p.id, p.era, p.target, {SMALL}
FROM panel_rows p JOIN p_kept k ON p.data_type = k.data_type AND p.era = k.era"""

PUBLISH_PREPARED_SPLITS_SQL = f"""WITH {_embargo('AND pos % 4 = 0', 0)}
SELECT DISTINCT 'v5.0' AS version, p.data_type AS split, p.id, p.era, p.target, {SMALL}
FROM panel_rows p JOIN p_kept k ON p.data_type = k.data_type AND p.era = k.era"""

EMBARGO_VALIDATION_CODE_FORM_SQL = f"""WITH {_embargo('AND pos % 4 = 0', 0)}
SELECT p.era, count(DISTINCT p.id) AS n_rows
FROM panel_rows p JOIN p_kept k ON p.data_type = k.data_type AND p.era = k.era
WHERE p.data_type = 'validation' GROUP BY p.era"""

EMBARGO_VALIDATION_LEAK_FREE_SQL = f"""WITH {_embargo('', 1)}
SELECT p.era, count(DISTINCT p.id) AS n_rows
FROM panel_rows p JOIN p_kept k ON p.data_type = k.data_type AND p.era = k.era
WHERE p.data_type = 'validation' GROUP BY p.era"""

ERA_STRIDE_DOWNSAMPLE_SQL = f"""WITH {_ERAS}
SELECT DISTINCT p.id, p.era, p.data_type, e.pos AS era_position
FROM panel_rows p JOIN p_eras e ON p.data_type = e.data_type AND p.era = e.era
WHERE e.pos % 4 = 0"""

ERA_POSITIONS_SQL = f"""WITH {_ERAS}
SELECT data_type, era, pos AS era_position, CAST(era AS INT) AS era_number,
       era = max(era) OVER (PARTITION BY data_type) AS is_last
FROM p_eras"""

ERA_FOLD_ASSIGNMENT_SQL = """
SELECT era, CAST(ntile(3) OVER (ORDER BY era) - 1 AS INT) AS fold, n_rows
FROM (SELECT era, count(DISTINCT id) AS n_rows FROM panel_rows WHERE data_type = 'train'
      GROUP BY era)"""

SCAN_FEATURE_SET_SQL = f"""
SELECT DISTINCT id, era, data_type, target, {MEDIUM} FROM panel_rows"""

FEATURE_MANIFEST_CHECK_SQL = """
WITH cols AS (SELECT column_name FROM (DESCRIBE panel_rows)),
items AS (SELECT set_name, CAST(generate_subscripts(features, 1) - 1 AS INT) AS list_index,
                 unnest(features) AS feature FROM feature_sets)
SELECT set_name, list_index, feature, feature IN (SELECT column_name FROM cols) AS in_panel
FROM items"""

NUMERIC_EXPORT_SQL = f"""WITH {_embargo('AND pos % 4 = 0', 0)},
rows AS (SELECT DISTINCT p.id, p.target, {SMALL}
         FROM panel_rows p JOIN p_kept k ON p.data_type = k.data_type AND p.era = k.era
         WHERE p.data_type = 'train')
SELECT CAST(target AS DOUBLE) AS target,
       {', '.join(f'CAST({f} AS DOUBLE) AS {f}' for f in SMALL.split(', '))}
FROM rows"""
