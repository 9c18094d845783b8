"""Jobs built from the operators: refresh windows, extracts, the mart store and reports."""
