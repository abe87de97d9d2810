WITH f AS (
  SELECT sample_id, any_value(sepal_length) AS a, any_value(sepal_width) AS b, any_value(petal_length) AS c,
         any_value(petal_width) AS d, lower(trim(any_value(species))) AS species
  FROM flower_samples GROUP BY sample_id
), v AS (
  SELECT species FROM f
  WHERE a > 0 AND b > 0 AND c > 0 AND d > 0 AND species IN ('alba', 'borealis', 'caerulea')
), n AS (SELECT species, count(*) AS n FROM v GROUP BY species)
SELECT species, n, CAST(row_number() OVER (ORDER BY n DESC, species) - 1 AS DOUBLE) AS label FROM n
