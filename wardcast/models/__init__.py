"""Feature definitions, boosted-tree training on MLlib, and saved model versions."""
