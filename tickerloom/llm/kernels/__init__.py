"""Kernels for steps with no built-in Spark function. Each runs inside a task on a bounded batch of texts or keys."""
