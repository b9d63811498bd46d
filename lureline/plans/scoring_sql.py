"""The strongest signals of each message, stated in DuckDB SQL as a second opinion for the tests."""

from lureline.plans.signals_sql import INBOX_SIGNAL_VALUES

TOP_SIGNALS = f"""
WITH contributions AS (
    SELECT message_id, feature, idx, amount / maxabs * mean_coef AS contribution
    FROM ({INBOX_SIGNAL_VALUES})
    JOIN model_scales USING (feature)
    JOIN (SELECT idx, avg(coef) AS mean_coef FROM model_weights WHERE model = 'svm' GROUP BY idx) USING (idx)
)
SELECT message_id,
       (row_number() OVER (PARTITION BY message_id ORDER BY abs(contribution) DESC, idx DESC))::INTEGER AS rank_no,
       feature, contribution, CASE WHEN contribution < 0 THEN 'legitimate' ELSE 'phishing' END AS direction
FROM contributions QUALIFY rank_no <= 5
"""
