"""Reference SQL (DuckDB dialect) for the bulk scoring jobs, used to test them."""

from __future__ import annotations

_NUM = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_ARRAY = rf"\s*\[\s*({_NUM}(\s*,\s*{_NUM})*)?\s*\]\s*"

_DECODED = f"""
counted AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY replied_at DESC) AS rn,
                                 count(*) OVER (PARTITION BY batch_id) AS n_attempts,
                                 min(replied_at) OVER (PARTITION BY batch_id) AS first_replied_at
                          FROM scoring_replies) WHERE rn = 1),
acc AS (SELECT *, coalesce(lower(trim(reply_type)) = 'application/json'
                           AND regexp_full_match(reply_body, '{_ARRAY}'), false) AS accepted FROM counted),
vals AS (SELECT *, CASE WHEN accepted THEN CAST(CAST(reply_body AS JSON) AS DOUBLE[]) END AS v FROM acc),
expl AS (SELECT batch_id, replied_at, accepted, v, unnest(row_ids) AS id,
                generate_subscripts(row_ids, 1) - 1 AS row_index FROM vals),
decoded AS (SELECT batch_id, CAST(row_index AS INT) AS row_index, id,
                   CASE WHEN accepted AND row_index < len(v) THEN v[row_index + 1] END AS prediction,
                   CASE WHEN NOT accepted THEN 'rejected' WHEN row_index < len(v) THEN 'ok'
                        ELSE 'missing' END AS status, replied_at
            FROM expl)"""

DECODE_SCORING_REPLIES_SQL = f"""WITH {_DECODED}
SELECT batch_id, row_index, id, prediction, status FROM decoded"""

SCORING_REPLY_AUDIT_SQL = f"""WITH {_DECODED}
SELECT a.batch_id, a.n_attempts, a.first_replied_at, a.replied_at AS last_replied_at,
       CAST(len(a.row_ids) AS INT) AS n_rows,
       (SELECT count(*) FROM decoded d WHERE d.batch_id = a.batch_id AND d.status = 'ok') AS n_predicted,
       CASE WHEN NOT a.accepted THEN 'rejected'
            WHEN coalesce(len(a.v), 0) >= len(a.row_ids) THEN 'ok' ELSE 'short' END AS final_status
FROM vals a"""

BULK_BATCH_SCORING_SQL = f"""WITH {_DECODED},
best AS (SELECT id, prediction FROM (
           SELECT *, row_number() OVER (PARTITION BY id ORDER BY replied_at DESC, batch_id DESC) AS r
           FROM decoded) WHERE r = 1),
test AS (SELECT DISTINCT * FROM panel_rows WHERE data_type = 'test')
SELECT test.*, best.prediction FROM test LEFT JOIN best USING (id)"""
