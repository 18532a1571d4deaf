SELECT dataset, check_name, violations, violations = 0 AS passed
FROM (
    UNPIVOT report_checks ON COLUMNS(* EXCLUDE (dataset, row_count))
    INTO NAME check_name VALUE violations
)
