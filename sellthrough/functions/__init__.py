"""Column expressions shared by the operators: text keys, calendar periods, guarded ratios."""
