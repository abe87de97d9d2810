WITH f AS (
  SELECT sample_id, any_value(sepal_length) AS sepal_length, any_value(sepal_width) AS sepal_width,
         any_value(petal_length) AS petal_length, any_value(petal_width) AS petal_width,
         lower(trim(any_value(species))) AS species
  FROM flower_samples GROUP BY sample_id
), r AS (
  SELECT *, CASE
      WHEN sepal_length IS NULL OR sepal_width IS NULL OR petal_length IS NULL OR petal_width IS NULL THEN 'missing_measure'
      WHEN sepal_length <= 0 OR sepal_width <= 0 OR petal_length <= 0 OR petal_width <= 0 THEN 'non_positive'
      WHEN species IS NULL THEN 'no_label'
      WHEN species NOT IN ('alba', 'borealis', 'caerulea') THEN 'unknown_species' END AS reason
  FROM f
)
SELECT sample_id, sepal_length, sepal_width, petal_length, petal_width, species, reason IS NULL AS is_valid, reason FROM r
