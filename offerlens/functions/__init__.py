"""Row-level functions: column expressions and small executor-side helpers."""
