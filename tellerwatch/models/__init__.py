"""Models trained on withdrawals: fraud scoring, account segmentation and anomaly detection."""
