"""Event classifiers on MLlib: fitting, validating, saving and loading."""
