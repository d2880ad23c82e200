-- uses: group_metrics
SELECT * EXCLUDE (log_loss, calibration_error), n_stays < 30 AS small_group
FROM group_metrics
WHERE dimension <> 'split'
