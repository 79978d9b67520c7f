SELECT * EXCLUDE (total_rows) FROM maintenance_findings
