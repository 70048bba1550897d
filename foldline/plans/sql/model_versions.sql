WITH sizes AS (
  SELECT model, feature_set, version, count(*) AS n_rows FROM model_store GROUP BY ALL
), listed AS (
  SELECT s.model, s.feature_set, s.version, s.n_rows,
         coalesce(c.n_rows = s.n_rows, false) AS complete, c.rows_seen
  FROM sizes s LEFT JOIN model_commits c USING (model, feature_set, version)
)
SELECT model, feature_set, version, n_rows, complete, rows_seen,
       coalesce(version = max(CASE WHEN complete THEN version END)
                OVER (PARTITION BY model, feature_set), false) AS latest
FROM listed
