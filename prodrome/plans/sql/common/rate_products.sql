-- uses: rate_vectors
-- The cosine of a code with the mean of some others follows from these dot products alone.
SELECT a.evidence, b.evidence AS other, list_dot_product(a.rates, b.rates) AS product,
       list_dot_product(a.rates, a.rates) AS own_square
FROM rate_vectors a, rate_vectors b
