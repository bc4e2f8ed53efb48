"""Jobs composed from the operators: the credit-panel cleaning preset,
its component repairs, statistics, splits, features, models and reports."""
