"""Report plans built from the operators: full, investigation and batch reports."""
