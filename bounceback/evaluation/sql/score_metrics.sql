-- uses: group_metrics
SELECT model_name, subgroup AS split, n_stays, n_readmitted, mean_risk, brier, log_loss, calibration_error, auc
FROM group_metrics
WHERE dimension IN ('all', 'split')
