"""DuckDB reference queries for the model weight reports, used as test oracles."""

MEAN_FOLD_WEIGHTS = """
SELECT model, idx,
       CASE field WHEN 'body' THEN 'body_' || term WHEN 'subject' THEN 'subj_' || term ELSE scales.feature END
           AS feature,
       n_folds, mean_coef
FROM (SELECT model, idx, count(*)::INTEGER AS n_folds, avg(coef) AS mean_coef FROM model_weights GROUP BY model, idx)
LEFT JOIN model_vocabulary USING (idx)
LEFT JOIN model_scales AS scales USING (idx)
"""

TOP_FEATURES = f"""
WITH means AS ({MEAN_FOLD_WEIGHTS})
SELECT * FROM (
    SELECT model, 'phishing' AS direction,
           (row_number() OVER (PARTITION BY model ORDER BY mean_coef DESC, idx))::INTEGER AS rank_no, feature, mean_coef
    FROM means
    UNION ALL
    SELECT model, 'legitimate', (row_number() OVER (PARTITION BY model ORDER BY mean_coef, idx))::INTEGER,
           feature, mean_coef
    FROM means
) WHERE rank_no <= 20
"""

SIGNAL_WEIGHTS = """
SELECT model, feature, (row_number() OVER (PARTITION BY model ORDER BY avg(coef) DESC, idx))::INTEGER AS rank_no,
       avg(coef) AS mean_coef
FROM model_weights JOIN model_scales USING (idx) GROUP BY model, idx, feature
"""
