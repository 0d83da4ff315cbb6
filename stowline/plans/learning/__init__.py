"""Models that impute missing values in the target tables and score contracts, with holdout sets for evaluation."""
