-- with: audit_records
SELECT * EXCLUDE (params_number) FROM audit_records
