"""Training, evaluation, persistence and scoring for the churn, watch-time and segmentation models."""
