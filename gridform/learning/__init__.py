"""The top-five classifier, with distributed training and hyperparameter tuning."""
