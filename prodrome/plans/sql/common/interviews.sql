-- uses: rate_vectors
-- The "openings" carried on adaptively to 25 questions.
WITH RECURSIVE turns AS (
    SELECT id, asked, confirmed, says_yes,
           list_reduce(list(rates), lambda a, b: list_transform(a, lambda x, i: x + b[i])) AS centre
    FROM openings LEFT JOIN rate_vectors ON list_contains(confirmed, evidence)
    GROUP BY id, asked, confirmed, says_yes
    UNION ALL
    SELECT id, asked || [evidence], if(is_yes, confirmed || [evidence], confirmed), says_yes,
           if(is_yes, list_transform(centre, lambda x, i: x + rates[i]), centre)
    FROM (SELECT *, list_contains(says_yes, evidence) AS is_yes FROM turns JOIN (
        SELECT id, min({
            distance: round(1 - coalesce(list_dot_product(centre, rates)
                / nullif(sqrt(list_dot_product(centre, centre) * list_dot_product(rates, rates)), 0), 0), 9),
            code: evidence
        }).code AS evidence
        FROM turns JOIN rate_vectors ON NOT list_contains(asked, evidence)
        WHERE len(asked) < 25
        GROUP BY id
    ) USING (id) JOIN rate_vectors USING (evidence))
)
SELECT id, asked, confirmed FROM turns QUALIFY len(asked) = max(len(asked)) OVER (PARTITION BY id)
