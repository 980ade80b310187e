-- Verdict per old key of the crosswalk, with merge targets and chains.
WITH per_key AS (
    SELECT old_key, count(*) AS n_rows, count(DISTINCT new_key) AS targets, min(new_key) AS target
    FROM account_xwalk
    GROUP BY old_key
),
verdicts AS (
    SELECT old_key,
        CASE WHEN targets = 1 THEN target END AS new_key,
        CASE WHEN targets = 0 THEN 'no_target' WHEN targets = 1 THEN 'ok' ELSE 'conflict' END AS verdict,
        n_rows
    FROM per_key
)
SELECT v.old_key, v.new_key, v.verdict, v.n_rows,
    v.verdict = 'ok' AND (SELECT count(*) FROM verdicts o WHERE o.verdict = 'ok' AND o.new_key = v.new_key) >= 2
        AS merge_target,
    v.verdict = 'ok' AND EXISTS (SELECT 1 FROM account_xwalk x WHERE x.old_key = v.new_key) AS chained
FROM verdicts v
