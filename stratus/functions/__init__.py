"""Column expressions shared by the jobs: event-time parsing, zone handling,
deterministic ids, JSON validation and text clean-up. All are built from
Spark's own functions, so they run inside whole-stage code generation."""
