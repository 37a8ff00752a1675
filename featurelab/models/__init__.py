"""Classifiers with distributed training, stored as tables and applied as column expressions."""
