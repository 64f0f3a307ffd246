-- uses: rate_products
-- For each row of "progress" with a confirmed code, the unasked codes placed by their distance.
SELECT id, evidence, distance, CAST(row_number() OVER (PARTITION BY id ORDER BY distance, evidence) AS INT) AS place
FROM (
    SELECT id, evidence, asked,
           round(1 - coalesce(product / nullif(sqrt(own_square * sum(product)
               FILTER (list_contains(confirmed, evidence))
                                                                 OVER (PARTITION BY id)), 0), 0), 9) AS distance
    FROM (
        SELECT id, asked, confirmed, evidence, own_square, sum(product) AS product
        FROM (SELECT *, unnest(confirmed) AS other FROM progress) JOIN rate_products USING (other)
        GROUP BY ALL
    )
)
WHERE NOT list_contains(asked, evidence)
