-- DuckDB's edit distance counts bytes, so the edit is spelled out in characters.
WITH people AS (
    SELECT DISTINCT cst_id, bdate, upper(cst_firstname || ' ' || cst_lastname) AS name
    FROM join_demographics
    WHERE cst_firstname <> '' AND cst_lastname <> ''
)
SELECT a.cst_id AS customer_id_a, b.cst_id AS customer_id_b, min(a.bdate) AS birthdate,
    min((a.name <> b.name)::INT) AS name_distance
FROM people AS a JOIN people AS b ON a.bdate = b.bdate AND a.cst_id < b.cst_id
WHERE list_bool_or([
    left(a.name, kept) = left(b.name, kept)
        AND (substr(a.name, kept + 2) IN (substr(b.name, kept + 1), substr(b.name, kept + 2))
            OR substr(a.name, kept + 1) = substr(b.name, kept + 2))
    FOR kept IN range(length(a.name) + 1)
])
GROUP BY ALL
