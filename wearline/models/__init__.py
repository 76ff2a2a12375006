"""Remaining useful life (RUL) models, with distributed training, tuning and explainability."""
