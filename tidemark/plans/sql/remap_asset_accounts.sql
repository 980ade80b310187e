-- Asset distributions with the account re-keyed through valid mappings.
WITH valid AS (
    SELECT old_key, min(new_key) AS new_key
    FROM account_xwalk
    GROUP BY old_key
    HAVING count(DISTINCT new_key) = 1
),
merge_source AS (
    SELECT old_key, new_key AS target
    FROM valid
    WHERE new_key IN (SELECT new_key FROM valid GROUP BY new_key HAVING count(*) >= 2)
)
SELECT a.asset_id, a.asset_class,
    coalesce((SELECT new_key FROM valid WHERE old_key = a.account), a.account) AS account,
    a.amount, a.dist_date, a.loaded_at
FROM asset_dists a
