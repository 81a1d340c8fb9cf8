"""User account analysis: duplicate detection, identity resolution, nationality imputation and anomaly detection."""
