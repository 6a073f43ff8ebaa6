"""DataFrame transformations for validation, metrics, scoring and reports."""
