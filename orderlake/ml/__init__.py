"""Churn model: splitting, class weights, MLlib forests, evaluation and scoring."""
