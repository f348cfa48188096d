SELECT * EXCLUDE (faults), array_to_string(faults, ',') AS reasons
FROM sales_faults
WHERE len(faults) > 0
