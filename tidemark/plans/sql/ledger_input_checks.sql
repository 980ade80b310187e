-- Profile of the ledger inputs.
SELECT 'project_dists' AS table_name, 'null_doc_id' AS check_name, count(*) FILTER (WHERE doc_id IS NULL) AS n_rows FROM project_dists
UNION ALL SELECT 'project_dists', 'null_account', count(*) FILTER (WHERE account IS NULL) FROM project_dists
UNION ALL SELECT 'project_dists', 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM project_dists
UNION ALL SELECT 'project_dists', 'repeated_row', (SELECT count(*) FROM project_dists) - (SELECT count(*) FROM (SELECT DISTINCT * FROM project_dists))
UNION ALL SELECT 'project_dists', 'missing_header', count(*) FROM project_dists l
    WHERE l.doc_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM project_docs d WHERE d.doc_id = l.doc_id)
UNION ALL SELECT 'project_docs', 'repeated_row', (SELECT count(*) FROM project_docs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM project_docs))
UNION ALL SELECT 'project_docs', 'null_debit_account', count(*) FILTER (WHERE debit_account IS NULL) FROM project_docs
UNION ALL SELECT 'asset_dists', 'repeated_row', (SELECT count(*) FROM asset_dists) - (SELECT count(*) FROM (SELECT DISTINCT * FROM asset_dists))
UNION ALL SELECT 'asset_dists', 'null_account', count(*) FILTER (WHERE account IS NULL) FROM asset_dists
