"""DuckDB reference queries that the tests use to cross-check the evaluation jobs."""

from lureline.plans.corpus_sql import PARSED_EMAILS, STRIPPED_EMAILS

_LABELLED_PREDICTIONS = """
SELECT DISTINCT detector, kind, row_id, score + 0 AS score, label,
       score > CASE kind WHEN 'margin' THEN 0 ELSE 0.5 END AS flagged
FROM detector_scores WHERE label IS NOT NULL AND isfinite(score)
"""

_OUTCOMES = """
    count(*) FILTER (label = 1 AND flagged) AS tp, count(*) FILTER (label = 0 AND flagged) AS fp,
    count(*) FILTER (label = 0 AND NOT flagged) AS tn, count(*) FILTER (label = 1 AND NOT flagged) AS fn"""


def _mid_rank(partition_by: str) -> str:
    n_tied = f"count(*) OVER (PARTITION BY {partition_by}, score)"
    return (
        f"rank() OVER (PARTITION BY {partition_by} ORDER BY score) + ({n_tied} - 1) / 2"
    )


# ROC AUC from the Mann-Whitney rank-sum formula.
_AUC = "(sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)"

CONFUSION_COUNTS = f"SELECT detector, count(*) AS n_scored, {_OUTCOMES} FROM ({_LABELLED_PREDICTIONS}) GROUP BY detector"

CLASSIFICATION_REPORT = f"""
WITH counts AS ({CONFUSION_COUNTS}), classes AS (
    SELECT detector, entry, support, correct,
           coalesce(correct / nullif(predicted, 0), 0) AS p, coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (
        SELECT detector, 'Legitimate' AS entry, tn AS correct, tn + fn AS predicted, tn + fp AS support FROM counts
        UNION ALL SELECT detector, 'Phishing', tp, tp + fp, tp + fn FROM counts
    )
)
SELECT detector, entry, p AS precision_score, r AS recall_score, f AS f1_score, support FROM classes
UNION ALL
SELECT detector, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY detector
UNION ALL
SELECT detector, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY detector
UNION ALL
SELECT detector, 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY detector
"""

ROC_AUC = f"""
SELECT detector, count(*) FILTER (label = 1) AS n_phishing, count(*) FILTER (label = 0) AS n_legit, {_AUC} AS auc
FROM (SELECT *, {_mid_rank("detector")} AS mid_rank FROM ({_LABELLED_PREDICTIONS})) GROUP BY detector
"""

ROC_CURVE = f"""
SELECT DISTINCT detector, dense_rank() OVER above AS point_no, score AS threshold,
       (sum(label) OVER above)::BIGINT AS tp, (sum(1 - label) OVER above)::BIGINT AS fp,
       sum(label) OVER above / nullif(sum(label) OVER whole, 0) AS tpr,
       sum(1 - label) OVER above / nullif(sum(1 - label) OVER whole, 0) AS fpr
FROM ({_LABELLED_PREDICTIONS})
WINDOW whole AS (PARTITION BY detector), above AS (PARTITION BY detector ORDER BY score DESC)
"""

OPERATING_POINTS = f"""
WITH priced AS (SELECT *, unnest([0.001, 0.01, 0.05])::DOUBLE AS budget FROM ({ROC_CURVE}))
SELECT * FROM (
    SELECT detector, budget, threshold, tp, fp, tpr, fpr FROM priced WHERE fpr <= budget
    UNION ALL SELECT detector, budget, NULL, 0, 0, 0 * tpr, 0 * fpr FROM priced WHERE point_no = 1)
QUALIFY row_number() OVER (PARTITION BY detector, budget ORDER BY tp DESC, threshold DESC NULLS LAST) = 1
"""

NORMALIZED_SCORES = """
SELECT DISTINCT detector, row_id, CASE kind
    WHEN 'margin' THEN coalesce((score - min(score) OVER own) / nullif(max(score) OVER own - min(score) OVER own, 0), 0)
    ELSE score END AS unit_score
FROM detector_scores WHERE isfinite(score) WINDOW own AS (PARTITION BY detector)
"""

CALIBRATION_BINS = f"""
SELECT detector, least(greatest(floor(10 * score), 0), 9)::INTEGER AS bin_no,
       count(*) AS n_scored, avg(score) AS mean_score, avg(label) AS phishing_rate
FROM ({_LABELLED_PREDICTIONS}) WHERE kind = 'probability' GROUP BY detector, bin_no
"""

TOP_MISCLASSIFICATIONS = f"""
WITH mistakes AS (
    SELECT detector, CASE WHEN flagged THEN 'false_positive' ELSE 'false_negative' END AS mistake,
           (row_number() OVER (
               PARTITION BY detector, flagged ORDER BY CASE WHEN flagged THEN score END DESC, score, row_id
           ))::INTEGER AS rank_no,
           row_id, score
    FROM ({_LABELLED_PREDICTIONS}) WHERE flagged <> (label = 1) QUALIFY rank_no <= 5
)
SELECT mistakes.*, dataset_name, left(subject, 80) AS subject, left(sender_email, 60) AS sender_email,
       left(text, 120) AS text_preview
FROM mistakes LEFT JOIN ({PARSED_EMAILS}) USING (row_id)
"""

METRICS_BY_SOURCE = f"""
SELECT detector, dataset_name, {_OUTCOMES}, {_AUC} AS auc
FROM (
    SELECT *, {_mid_rank("detector, dataset_name")} AS mid_rank
    FROM ({_LABELLED_PREDICTIONS}) LEFT JOIN (SELECT row_id, dataset_name FROM ({STRIPPED_EMAILS})) USING (row_id)
) GROUP BY detector, dataset_name
"""

DETECTOR_COMPARISON = f"""
WITH marked AS (SELECT detector, row_id, flagged = (label = 1) AS hit FROM ({_LABELLED_PREDICTIONS}))
SELECT a.detector AS detector_a, b.detector AS detector_b, count(*) AS n_shared,
       count(*) FILTER (a.hit AND b.hit) AS n_both_right, count(*) FILTER (a.hit > b.hit) AS n_only_a,
       count(*) FILTER (a.hit < b.hit) AS n_only_b, count(*) FILTER (NOT a.hit AND NOT b.hit) AS n_both_wrong,
       coalesce((n_only_a - n_only_b) / sqrt(nullif(n_only_a + n_only_b, 0)), 0) AS z_score,
       CASE WHEN z_score > 1.96 THEN a.detector WHEN z_score < -1.96 THEN b.detector END AS better_detector
FROM marked a JOIN marked b ON a.row_id = b.row_id AND a.detector < b.detector GROUP BY a.detector, b.detector
"""
