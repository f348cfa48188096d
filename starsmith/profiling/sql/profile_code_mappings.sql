SELECT DISTINCT
    'gen' AS column_name,
    gen AS raw_value,
    coalesce(
        MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))],
        'n/a'
    ) AS clean_value
FROM erp_cust_az12
UNION
SELECT
    'cntry',
    cntry,
    coalesce(
        MAP {
            'US': 'United States', 'USA': 'United States', 'UNITED STATES': 'United States',
            'DE': 'Germany', 'GERMANY': 'Germany', '': 'n/a'
        }[upper(trim(cntry, ' '))],
        cntry,
        'n/a'
    )
FROM erp_loc_a101
