"""Column rules: URL levels, day-first event times and strict JSON reading."""
