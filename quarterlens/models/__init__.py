"""Random forests on MLlib: fitting, validation, tuning and explanation."""
