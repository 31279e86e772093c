SELECT 'staging' AS layer, * FROM {staging_report}
UNION ALL SELECT 'dimension', * EXCLUDE (rows_checked) FROM {dimension_report}
UNION ALL SELECT 'fact', * FROM {fact_report}
UNION ALL SELECT 'mart', * FROM {mart_report}
