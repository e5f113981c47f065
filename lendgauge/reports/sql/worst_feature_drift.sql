SELECT feature, feature_type, psi AS max_psi, if(psi IS NULL, NULL, split) AS worst_side, severity
FROM split_drift_report QUALIFY row_number() OVER (PARTITION BY feature ORDER BY psi DESC NULLS LAST, split) = 1
