"""Column expressions shared by the jobs: genre flags and vectors, message and XML decoding."""
