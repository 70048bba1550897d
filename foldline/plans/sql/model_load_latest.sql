WITH sizes AS (
  SELECT version, model, feature_set, count(*) AS stored FROM model_store GROUP BY ALL
), complete AS (
  SELECT c.version, c.model, c.feature_set
  FROM model_commits c JOIN sizes s USING (version, model, feature_set)
  WHERE c.n_rows = s.stored
), newest AS (
  SELECT model, feature_set, max(version) AS version FROM complete GROUP BY ALL
)
SELECT m.* FROM model_store m JOIN newest n USING (model, feature_set, version)
