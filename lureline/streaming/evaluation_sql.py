"""DuckDB reference query that the tests use to verify the final streaming detector metrics."""

from lureline.plans.evaluation_sql import CONFUSION_COUNTS

DETECTOR_METRICS = f"""
SELECT detector, tp, fp, tn, fn, tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score
FROM ({CONFUSION_COUNTS})
"""
