"""Cross-validation reuses the feature matrix built for fitting to score held-out emails."""

from lureline.operators.experiments import cross_validate
from lureline.operators.signals import SIGNALS
from lureline.sources.folders import ScratchFolder


def test_feature_matrix_is_not_materialized_twice(spark, monkeypatch):
    written_columns = []
    original_store = ScratchFolder.store
    monkeypatch.setattr(
        ScratchFolder,
        "store",
        lambda *args: written_columns.extend(args[1].columns) or original_store(*args),
    )
    signal_exprs = (f"id % 2 AS {name}" for name in SIGNALS)
    emails_df = spark.range(18).selectExpr(
        "id AS row_id",
        "int(id % 2) AS label",
        "'hi' AS text",
        "'' AS subject",
        *signal_exprs,
    )
    rows = cross_validate(emails_df).collect()
    assert [(row.n_fit, row.n_held_out, row.auc) for row in rows] == [(12, 6, 1.0)] * 9
    assert "features" not in written_columns
