"""Column expressions and small helpers that process Arrow batches on executors."""
