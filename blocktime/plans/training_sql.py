"""DuckDB SQL equivalents of the :mod:`blocktime.plans.training` queries that fit no model."""

_METRIC_LISTS = ", ".join(
    f"list(CASE WHEN isfinite({metric}) THEN {metric} END ORDER BY epoch) AS {metric}"
    for metric in ("loss", "accuracy", "rmse", "val_loss", "val_accuracy", "val_rmse")
)

RUN_HISTORIES = f"""
SELECT run_id, list(epoch ORDER BY epoch) AS epochs, {_METRIC_LISTS}
FROM (SELECT DISTINCT * FROM training_history) GROUP BY run_id
"""

EARLY_STOPS = """
WITH logged AS (
    SELECT DISTINCT run_id, epoch, val_loss FROM training_history
), measured AS (
    SELECT *, isfinite(val_loss) AND val_loss < coalesce(
        min(val_loss) FILTER (isfinite(val_loss)) OVER (
            PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 'Infinity') AS improves
    FROM logged WHERE val_loss IS NOT NULL
), stops AS (
    SELECT run_id, min(epoch) AS stop FROM (
        SELECT * FROM measured
        QUALIFY count(*) FILTER (NOT improves) OVER (
            PARTITION BY run_id ORDER BY epoch ROWS 2 PRECEDING) = 3
    ) GROUP BY run_id
)
SELECT run_id, stop IS NOT NULL AS stopped, coalesce(stop, max(epoch)) AS last_epoch,
    max(epoch) FILTER (improves AND epoch <= coalesce(stop, epoch)) AS best_epoch,
    min(logged.val_loss) FILTER (improves AND epoch <= coalesce(stop, epoch)) AS best_val_loss,
    count(*) FILTER (epoch > stop) AS epochs_saved
FROM logged LEFT JOIN measured USING (run_id, epoch) LEFT JOIN stops USING (run_id)
GROUP BY run_id, stop
"""
