"""Table-level data quality: rules, suites, the quality gate and audits."""
