WITH people AS (
    SELECT DISTINCT
        cst_id,
        bdate,
        translate(
            cst_firstname || ' ' || cst_lastname,
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS name
    FROM silver_customers
    JOIN silver_demographics ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
    WHERE bdate >= DATE '1924-01-01' AND cst_firstname <> '' AND cst_lastname <> ''
),
-- DuckDB's levenshtein counts bytes, so each pair is first spelled in one-byte letters.
pairs AS (
    SELECT
        a.cst_id AS customer_id_a,
        b.cst_id AS customer_id_b,
        a.bdate,
        array_to_string(list_sort(list_distinct(string_split(a.name || b.name, ''))), '') AS used,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS narrow,
        levenshtein(translate(a.name, used, narrow), translate(b.name, used, narrow)) AS distance
    FROM people a
    JOIN people b ON a.bdate = b.bdate AND a.cst_id < b.cst_id
)
SELECT customer_id_a, customer_id_b, min(bdate) AS birth_date, min(distance)::INT AS name_distance
FROM pairs
WHERE distance <= 2
GROUP BY customer_id_a, customer_id_b
