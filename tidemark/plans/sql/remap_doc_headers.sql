-- Document headers with the three account columns re-keyed through valid mappings.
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
SELECT d.doc_id, d.doc_number, d.project_code, d.doc_type, d.doc_date,
    coalesce((SELECT new_key FROM valid WHERE old_key = d.debit_account), d.debit_account) AS debit_account,
    coalesce((SELECT new_key FROM valid WHERE old_key = d.credit_account), d.credit_account) AS credit_account,
    coalesce((SELECT new_key FROM valid WHERE old_key = d.overhead_account), d.overhead_account) AS overhead_account,
    d.loaded_at
FROM project_docs d
