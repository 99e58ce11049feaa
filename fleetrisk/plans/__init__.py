"""Multi-operator plans: the feature table, the fleet view and the reports."""
