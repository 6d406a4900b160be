"""Pipeline jobs that read their inputs, apply the models and write the output tables."""
