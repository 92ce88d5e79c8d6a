"""Domain-agnostic DataFrame operations. Each composes with ``DataFrame.transform``."""
