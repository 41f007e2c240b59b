"""Table operators: cleaning, versioning, ranking, profiling, evaluation,
feature preparation, models and linear algebra on long tables."""
